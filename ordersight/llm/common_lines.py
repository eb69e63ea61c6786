"""Removes lines that many documents share, such as menus, notices and footers.

Lines are told apart by their key: the line without white space at its ends and
with A to Z in lower case. Keys are exploded to rows and hashed, the different
documents per hash are counted, and of a key that reaches the threshold only the
lines in the document with the smallest id stay. Every text is then put together
again from the stretches between its dropped positions.

Everything is built from SQL functions. Only hashes and positions are shuffled
to decide; a text moves once, to meet its dropped positions. The few hashes that
make up a large share of all lines are joined by broadcast, so that a line found
everywhere does not land in one task.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import documents, stored

BLANKS = " \t\n\x0b\x0c\r"
MIN_CHARS = 10
MIN_DOCUMENTS = 2
# a hash with more than one in so many of all shared lines counts as frequent; there are fewer than that
FREQUENT = 1000
HASH = ["hash_a", "hash_b"]
DOCUMENT = ["id", "text_hash"]


def lines_of(text: Column) -> Column:
    """The lines of a text; null and empty texts have one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    return F.translate(F.btrim(line, F.lit(BLANKS)), string.ascii_uppercase, string.ascii_lowercase)


def _text_hash(text: Column) -> Column:
    return F.xxhash64(F.coalesce(text, F.lit("")))


def dropped_lines(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", *,
                  min_documents: int = MIN_DOCUMENTS, min_chars: int = MIN_CHARS) -> DataFrame:
    """(id, text_hash, positions): per document the sorted positions of the lines to drop, from 0."""
    text = F.col(f"`{text_col}`")
    lines = (docs.select(F.col(f"`{id_col}`").alias("id"), _text_hash(text).alias("text_hash"),
                         F.posexplode(lines_of(text)).alias("position", "line"))
             .withColumn("key", line_key(F.col("line")))
             .where((F.length("key") >= min_chars) & F.col("id").isNotNull())
             # two different 64-bit hashes: a collision of both is out of reach
             .select(F.xxhash64("key").alias("hash_a"), F.xxhash64(F.lit(1), "key").alias("hash_b"), *DOCUMENT, "position"))
    lines = stored(lines, "common-lines/lines")
    # the ends of the ids tell whether a hash has more than one, which settles most lines
    shared = (lines.groupBy(*HASH).agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"),
                                       F.count(F.lit(1)).alias("n_lines")).where("first_id < last_id").drop("last_id"))
    if min_documents > 2:
        counts = lines.groupBy(*HASH).agg(F.count_distinct("id").alias("n_ids")).where(F.col("n_ids") >= min_documents)
        shared = shared.join(counts, HASH, "left_semi")
    shared = stored(shared, "common-lines/shared")
    is_frequent = F.col("n_lines") * FREQUENT > (shared.agg(F.sum("n_lines")).first()[0] or 0)
    frequent = F.broadcast(shared.where(is_frequent))
    found = lines.join(frequent, HASH).unionByName(
        lines.join(frequent, HASH, "left_anti").join(shared.where(~is_frequent), HASH))
    return (found.where(F.col("id") > F.col("first_id")).groupBy(*DOCUMENT)
            .agg(F.sort_array(F.collect_set("position")).alias("positions")))


def without_common_lines(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", *,
                         min_documents: int = MIN_DOCUMENTS, min_chars: int = MIN_CHARS) -> DataFrame:
    """`docs` and `n_lines` (before), `n_dropped` and `kept`, the text without the dropped lines.

    A null text counts as an empty one. Rows with the same id are one document.
    Rows without an id stay whole and are not counted. Columns named like the
    results are replaced.
    """
    results = ["n_lines", "n_dropped", "kept"]
    drops = dropped_lines(docs, text_col, id_col, min_documents=min_documents, min_chars=min_chars)
    text = F.col(f"row.`{text_col}`")
    rows = (docs.select(F.struct("*").alias("row"))
            .select("row", F.col(f"row.`{id_col}`").alias("id"), _text_hash(text).alias("text_hash"))
            .join(drops, DOCUMENT, "left").withColumn("lines", lines_of(text)))
    # the stretches between one dropped position and the next, the ends of the text included
    before = F.concat(F.array(F.lit(-1)), "positions")
    stretches = F.zip_with(before, F.concat("positions", F.array(F.size("lines"))),
                           lambda a, b: F.slice("lines", a + 2, b - a - 1))
    kept = F.when(F.col("positions").isNull(), F.coalesce(text, F.lit(""))).otherwise(F.array_join(F.flatten(stretches), "\n"))
    return rows.select(*[F.col(f"row.`{c}`").alias(c) for c in docs.columns if c not in results],
                       F.size("lines").cast("long").alias("n_lines"),
                       F.coalesce(F.size("positions"), F.lit(0)).cast("long").alias("n_dropped"), kept.alias("kept"))


def common_lines_job(spark: SparkSession, tables: str) -> DataFrame:
    """Per document how many lines it has and loses, and a digest of the text that stays."""
    rows = without_common_lines(documents(spark, tables).select("doc_id", "text"))
    return rows.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


# Reference SQL (DuckDB) of the job's result.
COMMON_LINES_SQL = """WITH lines AS (
  SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
         generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS position
  FROM documents),
keyed AS (
  SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
  FROM lines),
shared AS (SELECT key, min(doc_id) AS first_id FROM keyed WHERE length(key) >= 10 GROUP BY key HAVING min(doc_id) < max(doc_id)),
judged AS (
  SELECT doc_id, line, position, coalesce(keyed.doc_id > first_id, false) AS dropped FROM keyed LEFT JOIN shared USING (key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (WHERE dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (WHERE NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id"""

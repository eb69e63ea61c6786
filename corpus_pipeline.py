"""From raw documents to packed training sequences.

The stages run in order, each on all rows that the one before has kept. Every
result is written as Parquet and read again, so a stage never repeats earlier
work and a lost executor costs only its own tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.llm.common import documents, quoted, stored
from ordersight.llm.packing import packed_documents
from ordersight.llm.personal_data import personal_data
from ordersight.llm.repeats import without_repeats
from ordersight.llm.simhash import near_duplicates
from ordersight.llm.toxicity import toxicity_scores

TOXIC = 0.3


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents with a toxicity score below 0.3."""
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    rows = docs.select(F.struct("*").alias("row"), "doc_id", "text")
    return toxicity_scores(rows, labels, keep_text=False).where(F.col("score") < TOXIC).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id.

    A row without an id goes by a large number made from its text. Of repeated
    rows one stays; different texts under one id are different documents.
    """
    made = F.xxhash64("text").bitwiseAND(F.lit((1 << 62) - 1)).bitwiseOR(F.lit(1 << 62))
    keyed = docs.select(F.struct("*").alias("row"), F.coalesce(F.col("doc_id").cast("long"), made).alias("key"), "text")
    groups = near_duplicates(keyed, "key")
    kept = groups.where(F.col("key") == F.col("component_id")).select("key").distinct()
    return (keyed.join(kept, "key", "left_semi").withColumn("text_key", F.md5(F.coalesce("text", F.lit(""))))
            .dropDuplicates(["key", "text_key"]).select("row.*"))


def cut_repeats(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, without passages that an earlier one holds."""
    rows = without_repeats(beside_text(docs), whole_characters=True)
    return with_text(rows, F.col("kept").cast("string"), docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, with placeholders for personal data."""
    return with_text(personal_data(beside_text(docs)), F.col("masked"), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The place of every token in sequences of 2048."""
    return packed_documents(docs)


def beside_text(docs: DataFrame) -> DataFrame:
    """(row, doc_id, text): the other columns in one, where no result can take their place."""
    others = [F.col(quoted(c)) for c in docs.columns if c != "text"]
    return docs.select(F.struct(*others).alias("row"), "doc_id", "text")


def with_text(rows: DataFrame, text: Column, columns: list[str]) -> DataFrame:
    """The rows that `beside_text` put aside with a new text and its length, in the order of `columns`."""
    rows = rows.select("row.*", text.alias("text"))
    if "n_chars" in columns:
        rows = rows.withColumn("n_chars", F.length("text").cast("long"))
    return rows.select(*[quoted(c) for c in columns])


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """The result of all stages on the documents in the folder `tables`."""
    docs = documents(spark, tables)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), f"corpus/{name.replace(' ', '-')}")
    return docs

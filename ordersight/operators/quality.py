"""Checks on the feed as delivered: keys, versions, repeats, lateness and column profiles."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.exact import percent_of
from ..functions.money import TOTAL_TYPE
from ..functions.sqltext import enriched_select
from ..sources.feed import LINE_KEY, ORDER_COLUMN_NAMES, ORDER_COLUMNS
from .enrich import orders_enriched


def key_violations(feed: DataFrame) -> DataFrame:
    """Order ids held by more than one row, with their row and extract counts."""
    return (feed.where(F.col("order_id").isNotNull())
            .groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct("extract_id").alias("n_extracts"))
            .where(F.col("n_rows") > 1))


def drop_repeated_deliveries(feed: DataFrame) -> DataFrame:
    """One row per extract line.

    A line delivered twice is identical in every column, so a plain `distinct`
    keeps one copy. Few lines are, so rows are dealt by their key before they are
    compared: comparing them in each file first would spill nearly all of them.
    """
    return feed.repartition(*LINE_KEY).distinct()


def extract_reconciliation(feed: DataFrame, extracts: DataFrame) -> DataFrame:
    """Per Parquet extract: rows, repeated deliveries, missing ids, revenue and date span.

    The feed is reduced to one row per extract before the join, so the join
    sees two tables of extract size.
    """
    enriched = orders_enriched(feed)
    per_extract = enriched.groupBy("extract_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("line_no").alias("_lines"),
        F.count(F.when(F.col("order_id").isNull(), 1)).alias("null_order_ids"),
        F.sum("revenue").cast(TOTAL_TYPE).alias("revenue"),
        F.min("date").alias("min_date"),
        F.max("date").alias("max_date"),
    )
    parquet = extracts.where(F.col("file_format") == "parquet").select("extract_id", "exported_at")
    joined = parquet.join(per_extract, "extract_id", "left")
    return joined.select(
        "extract_id", "exported_at",
        F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce(F.col("n_rows") - F.col("_lines"), F.lit(0)).cast("long").alias("repeated_rows"),
        F.coalesce(F.col("null_order_ids"), F.lit(0)).cast("long").alias("null_order_ids"),
        "revenue", "min_date", "max_date",
    )


def is_csv_record() -> Column:
    """Whether a CSV line is a record: not a header, and more than commas and spaces."""
    return (F.col("line_no") > 1) & ~F.col("line").rlike(r"\A[, ]*\z")


def transfer_reconciliation(manifests: DataFrame, extracts: DataFrame, feed: DataFrame, lines: DataFrame) -> DataFrame:
    """Per extract found anywhere: records sent, received and lost, and what that means.

    A record delivered twice counts once. Header lines and lines of only commas
    and spaces are no records; malformed CSV records are. Status is
    `no_manifest`, `not_received` (the extract was never registered), `short`,
    `surplus` or `complete`.
    """
    delivered = feed.select("extract_id", "line_no", F.lit("parquet").alias("format")).unionByName(
        lines.select("extract_id", F.when(is_csv_record(), F.col("line_no")).alias("line_no"), F.lit("csv").alias("format")))
    received = delivered.distinct().groupBy("extract_id").agg(F.count("line_no").alias("n_received"))
    joined = (manifests.select("extract_id", "rows_sent").join(received, "extract_id", "full")
              .join(extracts.select("extract_id", F.lit(True).alias("registered")), "extract_id", "full"))
    counted = joined.withColumn("rows_received", F.coalesce("n_received", F.lit(0)).cast("long"))
    lost = F.col("rows_sent") - F.col("rows_received")
    status = (F.when(F.col("rows_sent").isNull(), "no_manifest").when(F.col("registered").isNull(), "not_received")
              .when(lost > 0, "short").when(lost < 0, "surplus").otherwise("complete"))
    return counted.select("extract_id", "rows_sent", "rows_received", lost.alias("rows_lost"), status.alias("status"))


def order_version_conflicts(feed: DataFrame) -> DataFrame:
    """Order ids stored in two or more differing versions, naming the columns that changed.

    A count over the ids alone finds the orders with several rows; only their
    rows are compared. They are collapsed to distinct versions (exact repeats
    vanish map-side); then each column's min, max and NULL presence per order
    tell whether it took more than one value, NULL counting as a value.
    """
    others = sorted(c for c in ORDER_COLUMN_NAMES if c != "order_id")
    repeated = feed.groupBy("order_id").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1 and order_id is not null")
    versions = (feed.join(repeated, "order_id", "left_semi")
                .groupBy(*ORDER_COLUMN_NAMES).agg(F.count(F.lit(1)).alias("_n")))
    aggs = [F.sum("_n").cast("long").alias("n_rows"), F.count(F.lit(1)).alias("n_versions")]
    for c in others:
        aggs += [F.min(c).alias(f"_min_{c}"), F.max(c).alias(f"_max_{c}"),
                 F.count(c).alias(f"_nn_{c}")]
    per_order = versions.groupBy("order_id").agg(*aggs).where(F.col("n_versions") > 1)
    flags = []
    for c in others:
        several = ((F.col(f"_min_{c}") != F.col(f"_max_{c}"))
                   | ((F.col(f"_nn_{c}") > 0) & (F.col(f"_nn_{c}") < F.col("n_versions"))))
        flags.append(F.when(several, F.lit(c)))
    return per_order.select("order_id", "n_rows", "n_versions",
                            F.array_compact(F.array(*flags)).alias("changed"))


def _profile_value(name: str, kind: str) -> F.Column:
    c = F.col(name)
    if kind == "double":
        # adding 0.0 turns -0.0 into 0.0, so numbers compare by value
        return (c + F.lit(0.0)).cast("string")
    return c.cast("string")


def extract_profile(feed: DataFrame) -> DataFrame:
    """Per order column: rows, NULLs, distinct non-null values and padded text values.

    The 15 columns are unpivoted into (column, value) pairs and counted per
    distinct pair, which Spark pre-aggregates map-side; a second small
    aggregate per column finishes the counts.
    """
    pairs = F.array(*[
        F.struct(F.lit(name).alias("column_name"), _profile_value(name, kind).alias("value"),
                 F.lit(kind == "string").alias("is_text"))
        for name, kind in ORDER_COLUMNS
    ])
    long = feed.select(F.inline(pairs))
    per_value = long.groupBy("column_name", "value", "is_text").agg(F.count(F.lit(1)).alias("_n"))
    padded_value = (F.col("value") == "") | F.col("value").rlike(r"^[ \t]|[ \t]\z")
    per_column = per_value.groupBy("column_name").agg(
        F.sum("_n").cast("long").alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("_n"))), F.lit(0)).cast("long").alias("nulls"),
        F.count("value").alias("distinct_values"),
        F.coalesce(F.sum(F.when(F.col("value").isNotNull() & padded_value, F.col("_n"))), F.lit(0))
         .cast("long").alias("_padded"),
        F.max(F.col("is_text").cast("int")).alias("_text"),
    )
    # The fifteen column names as a small table, so an empty feed still gives
    # one row per column (with zero counts).
    names = feed.sparkSession.createDataFrame(
        [(name, kind == "string") for name, kind in ORDER_COLUMNS], "column_name string, _is_text boolean")
    zero = F.lit(0).cast("long")
    return names.join(per_column, "column_name", "left").select(
        "column_name",
        F.coalesce(F.col("n_rows"), zero).alias("n_rows"),
        F.coalesce(F.col("nulls"), zero).alias("nulls"),
        F.coalesce(F.col("distinct_values"), zero).alias("distinct_values"),
        F.when(F.col("_is_text"), F.coalesce(F.col("_padded"), zero)).cast("long").alias("padded"),
    )


def late_arrivals(feed: DataFrame, extracts: DataFrame, days: int = 7) -> DataFrame:
    """Per order month: rows, rows exported more than `days` days after the order date, their revenue."""
    # few extracts and days remain before the join, however many orders there are
    daily = (orders_enriched(feed).where(F.col("date").isNotNull()).groupBy("extract_id", "date", "month")
             .agg(F.count(F.lit(1)).alias("rows"), F.sum("revenue").alias("revenue")))
    exported = extracts.select("extract_id", F.to_date("exported_at").alias("_export_day"))
    late = F.datediff(F.col("_export_day"), F.col("date")) > F.lit(days)
    return daily.join(exported, "extract_id").groupBy("month").agg(
        F.sum("rows").alias("n_rows"),
        F.coalesce(F.sum(F.when(late, F.col("rows"))), F.lit(0)).cast("long").alias("late_rows"),
        F.coalesce(F.sum(F.when(late, F.col("revenue"))), F.lit(0)).cast(TOTAL_TYPE).alias("late_revenue"),
    )


def _micros(time: str) -> Column:
    """Microseconds of a plain time since 1970, without a time zone."""
    seconds = F.unix_date(F.to_date(time)) * F.lit(86_400).cast("long") + F.hour(time) * 3600 + F.minute(time) * 60
    return seconds * 1_000_000 + (F.extract(F.lit("SECOND"), time) * 1_000_000).cast("long")


def extract_timeliness(extracts: DataFrame, late_after_hours: int = 24) -> DataFrame:
    """Per source system: extracts, files arriving late, and the export-to-arrival delay.

    A file is late when it arrives more than `late_after_hours` after export.
    The median and 95th percentile delay come from `percentile_approx`, whose
    per-group memory is bounded; counts, shares and the maximum are exact.
    """
    delay = (_micros("received_at") - _micros("exported_at")) / F.lit(60_000_000.0)
    timed = extracts.select("source", delay.alias("delay_min"))
    late = F.col("delay_min") > F.lit(late_after_hours * 60.0)
    grouped = timed.groupBy("source").agg(
        F.count(F.lit(1)).alias("n_extracts"),
        F.count(F.when(late, 1)).alias("late_files"),
        F.percentile_approx("delay_min", 0.5).alias("median_delay_minutes"),
        F.percentile_approx("delay_min", 0.95).alias("p95_delay_minutes"),
        F.max("delay_min").alias("max_delay_minutes"),
    )
    return grouped.select(
        "source", "n_extracts", "late_files",
        percent_of(F.col("late_files"), F.col("n_extracts")).cast("decimal(10,2)").alias("late_share_pct"),
        "median_delay_minutes", "p95_delay_minutes", "max_delay_minutes")


@F.pandas_udf(T.StringType())
def name_key(names: pd.Series) -> pd.Series:
    """Product name in Unicode NFC with edge white space removed; case kept."""
    return names.map(lambda s: None if s is None else unicodedata.normalize("NFC", s).strip())


def product_identity_conflicts(feed: DataFrame) -> DataFrame:
    """Product names that split into several spellings, categories or product ids.

    Rows are first reduced to distinct (name, category, id) triples, so the
    Python normalisation runs once per distinct spelling, not per row.
    """
    triples = (feed.where(F.col("product_name").isNotNull())
               .select("product_name", "category", "product_id").distinct())
    keyed = triples.withColumn("name_key", name_key(F.col("product_name")))
    per_key = keyed.groupBy("name_key").agg(
        F.countDistinct("product_name").alias("n_spellings"),
        F.countDistinct("category").alias("n_categories"),
        F.countDistinct("product_id").alias("n_product_ids"),
        F.array_sort(F.collect_set("category")).alias("categories"),
    )
    return per_key.where((F.col("n_spellings") > 1) | (F.col("n_categories") > 1)
                         | (F.col("n_product_ids") > 1))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables `order_feed` and `feed_extracts`.

KEY_VIOLATIONS_SQL = """SELECT order_id, count(*) AS n_rows, count(DISTINCT extract_id) AS n_extracts
FROM order_feed WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1"""

DROP_REPEATED_DELIVERIES_SQL = "SELECT DISTINCT * FROM order_feed"

EXTRACT_RECONCILIATION_SQL = f"""WITH e AS ({enriched_select('order_feed')}),
p AS (SELECT extract_id, count(*) AS n_rows, count(DISTINCT line_no) AS lines,
             count(*) FILTER (WHERE order_id IS NULL) AS null_order_ids,
             CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue, min(date) AS min_date, max(date) AS max_date
      FROM e GROUP BY extract_id)
SELECT x.extract_id, x.exported_at, coalesce(p.n_rows, 0) AS n_rows,
       coalesce(p.n_rows - p.lines, 0) AS repeated_rows, coalesce(p.null_order_ids, 0) AS null_order_ids,
       p.revenue, p.min_date, p.max_date
FROM feed_extracts x LEFT JOIN p USING (extract_id) WHERE x.file_format = 'parquet'"""

_OTHERS = sorted(c for c in ORDER_COLUMN_NAMES if c != "order_id")
_CHANGED = ", ".join(
    f"CASE WHEN count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) > 1 THEN '{c}' END"
    for c in _OTHERS)
_ALL = ", ".join(ORDER_COLUMN_NAMES)

ORDER_VERSION_CONFLICTS_SQL = f"""WITH v AS (
  SELECT {_ALL}, count(*) AS n FROM order_feed WHERE order_id IS NOT NULL GROUP BY ALL)
SELECT order_id, CAST(sum(n) AS BIGINT) AS n_rows, count(*) AS n_versions,
       list_filter([{_CHANGED}], lambda x: x IS NOT NULL) AS changed
FROM v GROUP BY order_id HAVING count(*) > 1"""


def _profile_sql(name: str, kind: str) -> str:
    padded = (f"count(*) FILTER (WHERE {name} = '' OR regexp_matches({name}, '^[ \t]|[ \t]$'))"
              if kind == "string" else "CAST(NULL AS BIGINT)")
    return (f"SELECT '{name}' AS column_name, count(*) AS n_rows, count(*) - count({name}) AS nulls, "
            f"count(DISTINCT {name}) AS distinct_values, {padded} AS padded FROM order_feed")


EXTRACT_PROFILE_SQL = "\nUNION ALL ".join(_profile_sql(n, k) for n, k in ORDER_COLUMNS)

LATE_ARRIVALS_SQL = f"""WITH e AS ({enriched_select('order_feed')})
SELECT month, count(*) AS n_rows,
       count(*) FILTER (WHERE CAST(x.exported_at AS DATE) - e.date > 7) AS late_rows,
       CAST(coalesce(sum(CASE WHEN CAST(x.exported_at AS DATE) - e.date > 7
                              THEN coalesce(revenue, 0) ELSE 0 END), 0) AS DECIMAL(38,2)) AS late_revenue
FROM e JOIN feed_extracts x USING (extract_id) WHERE e.date IS NOT NULL GROUP BY month"""

PRODUCT_IDENTITY_CONFLICTS_SQL = """WITH k AS (
  SELECT trim(nfc_normalize(product_name)) AS name_key, product_name, category, product_id
  FROM order_feed WHERE product_name IS NOT NULL)
SELECT name_key, count(DISTINCT product_name) AS n_spellings, count(DISTINCT category) AS n_categories,
       count(DISTINCT product_id) AS n_product_ids,
       list_sort(list_filter(list_distinct(list(category)), lambda x: x IS NOT NULL)) AS categories
FROM k GROUP BY name_key
HAVING count(DISTINCT product_name) > 1 OR count(DISTINCT category) > 1 OR count(DISTINCT product_id) > 1"""

TRANSFER_RECONCILIATION_SQL = """WITH r AS (
  SELECT extract_id, count(DISTINCT line_no) AS n FROM order_feed GROUP BY extract_id
  UNION ALL
  SELECT extract_id, count(DISTINCT line_no) FILTER (WHERE line_no > 1 AND trim(line, ', ') <> '')
  FROM csv_lines GROUP BY extract_id),
ids AS (SELECT extract_id FROM r UNION SELECT extract_id FROM extract_manifests UNION SELECT extract_id FROM feed_extracts),
c AS (SELECT extract_id, m.rows_sent,
             CAST(coalesce((SELECT sum(n) FROM r WHERE r.extract_id = ids.extract_id), 0) AS BIGINT) AS rows_received
      FROM ids LEFT JOIN extract_manifests m USING (extract_id))
SELECT extract_id, rows_sent, rows_received, rows_sent - rows_received AS rows_lost,
       CASE WHEN rows_sent IS NULL THEN 'no_manifest'
            WHEN extract_id NOT IN (SELECT extract_id FROM feed_extracts) THEN 'not_received'
            WHEN rows_sent > rows_received THEN 'short' WHEN rows_sent < rows_received THEN 'surplus'
            ELSE 'complete' END AS status
FROM c"""

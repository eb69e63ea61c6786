"""Jobs that store tables: replace, partitioned write, de-duplication, CSV loads and upserts.

Each returns the stored table read back, so a caller sees what was written,
not what was planned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.cleaning import standardised_orders
from ..operators.enrich import orders_enriched
from ..operators.history import order_history
from ..operators.quality import drop_repeated_deliveries
from ..operators.upsert import CURRENT_COLUMNS, latest_versions, with_export_time
from ..sources import csv_extracts
from ..sources.feed import FEED_COLUMN_NAMES, ORDER_COLUMN_NAMES, csv_lines, feed_extracts, order_feed
from ..sources.tables import qualified, replace_table, table_exists

ORDERS_TABLE = "orders"
ENRICHED_BY_MONTH_TABLE = "orders_enriched_by_month"
ORDER_LINES_TABLE = "order_lines"
CSV_ROWS_TABLE = "csv_order_rows"
CSV_QUARANTINE_TABLE = "csv_quarantine"
CURRENT_ORDERS_TABLE = "current_orders"
ORDER_HISTORY_TABLE = "order_history"
STANDARDISED_TABLE = "standardised_orders"


def latest_extract_id(feed: DataFrame, extracts: DataFrame) -> int | None:
    """The extract of the feed with the latest export time, ties to the highest id."""
    present = feed.select("extract_id").distinct()
    row = (extracts.join(present, "extract_id")
           .agg(F.max(F.struct("exported_at", "extract_id")).alias("m")).first())
    return None if row is None or row.m is None else row.m.extract_id


def table_replace(feed: DataFrame, extracts: DataFrame, extract_id: int | None = None,
                  table: str = ORDERS_TABLE) -> DataFrame:
    """Make the stored order table exactly one extract's rows and report the stored count.

    The extract id is a single value, so the filter on it reaches the Parquet
    scan as a pushed-down predicate.
    """
    spark = feed.sparkSession
    chosen = extract_id if extract_id is not None else latest_extract_id(feed, extracts)
    rows = feed.where(F.col("extract_id") == F.lit(chosen)).select(*ORDER_COLUMN_NAMES)
    stored = replace_table(rows, table)
    n = stored.count()
    return spark.createDataFrame([(chosen, n)], "extract_id bigint, n_rows bigint")


def table_replace_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table_replace(order_feed(spark, tables_dir), feed_extracts(spark, tables_dir))


def enriched_table_write(feed: DataFrame, table: str = ENRICHED_BY_MONTH_TABLE) -> DataFrame:
    """Store the enriched rows partitioned by month (NULL month its own partition); read back.

    Rows are dealt by month before the write, so a month has few files; Spark
    splits large months and merges small ones.
    """
    enriched = orders_enriched(feed.select(*FEED_COLUMN_NAMES))
    stored = replace_table(enriched.hint("rebalance", "month"), table, partition_by=["month"])
    return stored.select(*enriched.columns)


def enriched_table_write_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enriched_table_write(order_feed(spark, tables_dir))


def drop_repeated_deliveries_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per extract line, stored as a table and read back."""
    unique = drop_repeated_deliveries(order_feed(spark, tables_dir).select(*FEED_COLUMN_NAMES))
    return replace_table(unique, ORDER_LINES_TABLE)


def extract_csv_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of the CSV extracts, stored as a table and read back."""
    return replace_table(csv_extracts.load_csv_extracts(csv_lines(spark, tables_dir)), CSV_ROWS_TABLE)


def extract_quarantine_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refused CSV lines with reasons, stored as a table and read back."""
    return replace_table(csv_extracts.quarantine(csv_lines(spark, tables_dir)), CSV_QUARANTINE_TABLE)


def extract_header_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return csv_extracts.header_check(csv_lines(spark, tables_dir))


def upsert_into_table(candidates: DataFrame, table: str = CURRENT_ORDERS_TABLE, *,
                      start_empty: bool = False) -> DataFrame:
    """Merge rows carrying `exported_at` into the stored current-orders table by order id.

    The stored table keeps each row's export time, so later merges compare
    versions the same way; merging is a max, so it is idempotent and order-free.
    """
    spark = candidates.sparkSession
    incoming = candidates.select(*CURRENT_COLUMNS, "exported_at")
    if not start_empty and table_exists(spark, table):
        incoming = incoming.unionByName(spark.table(qualified(table)).select(*CURRENT_COLUMNS, "exported_at"))
    return replace_table(latest_versions(incoming, keep_export_time=True), table)


def order_upsert_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the stored current-orders table from every Parquet extract; return it.

    A full rebuild is an upsert of all extracts into an empty table.
    """
    feed, extracts = order_feed(spark, tables_dir), feed_extracts(spark, tables_dir)
    stored = upsert_into_table(with_export_time(feed, extracts), start_empty=True)
    return stored.select(*CURRENT_COLUMNS)


def combined_order_upsert_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the CSV extracts (quarantining refused lines), then upsert both formats together."""
    lines = csv_lines(spark, tables_dir)
    csv_rows = replace_table(csv_extracts.load_csv_extracts(lines), CSV_ROWS_TABLE)
    replace_table(csv_extracts.quarantine(lines), CSV_QUARANTINE_TABLE)
    feed, extracts = order_feed(spark, tables_dir), feed_extracts(spark, tables_dir)
    both = feed.select(*FEED_COLUMN_NAMES).unionByName(csv_rows.select(*FEED_COLUMN_NAMES))
    stored = upsert_into_table(with_export_time(both, extracts), table="current_orders_all_formats",
                               start_empty=True)
    return stored.select(*CURRENT_COLUMNS)


def order_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each order with the time it was valid, stored as a table and read back."""
    history = order_history(order_feed(spark, tables_dir), feed_extracts(spark, tables_dir))
    return replace_table(history, ORDER_HISTORY_TABLE)


def standardised_orders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed's lines with cleaned values, stored as a table and read back."""
    return replace_table(standardised_orders(order_feed(spark, tables_dir)), STANDARDISED_TABLE)


# Reference SQL (DuckDB): the latest exported extract of the feed and its row count.
TABLE_REPLACE_SQL = """WITH x AS (
  SELECT extract_id FROM feed_extracts WHERE extract_id IN (SELECT extract_id FROM order_feed)
  ORDER BY exported_at DESC, extract_id DESC LIMIT 1)
SELECT x.extract_id, (SELECT count(*) FROM order_feed f WHERE f.extract_id = x.extract_id) AS n_rows
FROM x"""

"""One run over everything delivered: Parquet extracts, CSV extracts and dropped CSV files.

Values are cleaned first, so that spellings split neither orders nor groups. Then
the latest version of each order is kept. Dropped files carry no export time, so
they only add orders that no extract holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.cleaning import standardised_rows
from ..operators.upsert import latest_versions, with_export_time
from ..sources import csv_extracts
from ..sources.feed import FEED_COLUMN_NAMES, ORDER_COLUMN_NAMES
from ..sources.tables import replace_table
from .report_file import full_run, read_report

QUARANTINE_TABLE = "csv_quarantine"


def clean_current_orders(extracted: DataFrame, dropped: DataFrame, extracts: DataFrame) -> DataFrame:
    """One cleaned row per order id.

    `extracted` holds the rows of both kinds of extract; of these the latest exported
    version wins. `dropped` holds rows of CSV files with `file_no` and `record_no`;
    of these the one with the highest wins. Repeated deliveries fall away with the older versions.
    """
    exported = with_export_time(standardised_rows(extracted), extracts)
    placed = dropped.select(F.col("file_no").alias("extract_id"), F.col("record_no").alias("line_no"), *ORDER_COLUMN_NAMES)
    # before any export, so every extract wins over a dropped file
    unexported = standardised_rows(placed).withColumn("exported_at", F.lit("0001-01-01").cast("timestamp_ntz"))
    columns = [*FEED_COLUMN_NAMES, "exported_at"]
    both = exported.withColumn("line_no", F.col("line_no").cast("long")).select(*columns).unionByName(unexported.select(*columns))
    return latest_versions(both)


def all_sources_report_run(feed: DataFrame, lines: DataFrame, dropped: DataFrame, extracts: DataFrame,
                           out_dir: str, *, table: str = "orders") -> DataFrame:
    """A full run over the clean, current orders of all deliveries; the report's data, read back.

    `lines` are the raw lines of the CSV extracts. Those that cannot be loaded are
    stored with their reasons.
    """
    spark = feed.sparkSession
    replace_table(csv_extracts.quarantine(lines), QUARANTINE_TABLE)
    extracted = feed.select(*FEED_COLUMN_NAMES).unionByName(csv_extracts.load_csv_extracts(lines).select(*FEED_COLUMN_NAMES))
    full_run(clean_current_orders(extracted, dropped, extracts), out_dir, table=table)
    return read_report(spark, f"{out_dir}/report_file")

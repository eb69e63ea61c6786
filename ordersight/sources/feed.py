"""The order feed's tables and their column schema.

Every table is read lazily from Parquet, so Catalyst prunes columns and pushes
filters into the scan. Columns bind by name and are cast to the schema's
types; extra columns are kept, a missing one is an error naming it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The 15 order columns, in their canonical order, with their Spark types.
ORDER_COLUMNS: list[tuple[str, str]] = [
    ("order_id", "string"),
    ("date", "date"),
    ("customer_id", "string"),
    ("customer_segment", "string"),
    ("product_id", "string"),
    ("product_name", "string"),
    ("category", "string"),
    ("sub_category", "string"),
    ("region", "string"),
    ("city", "string"),
    ("units", "int"),
    ("unit_price", "double"),
    ("discount", "double"),
    ("shipping_cost", "double"),
    ("returned", "string"),
]
ORDER_COLUMN_NAMES = [name for name, _ in ORDER_COLUMNS]
TEXT_COLUMNS = [name for name, kind in ORDER_COLUMNS if kind == "string"]

# An extract line is identified by these two columns.
LINE_KEY = ["extract_id", "line_no"]
FEED_COLUMNS: list[tuple[str, str]] = [("extract_id", "bigint"), ("line_no", "int")] + ORDER_COLUMNS
FEED_COLUMN_NAMES = [name for name, _ in FEED_COLUMNS]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of a folder that holds `<name>.parquet` files."""
    return spark.read.parquet(table_path(tables_dir, name))


def conform(df: DataFrame, columns: list[tuple[str, str]] = FEED_COLUMNS) -> DataFrame:
    """Bind columns by name and cast them to the schema; extra columns follow unchanged."""
    present = set(df.columns)
    missing = [name for name, _ in columns if name not in present]
    if missing:
        raise ValueError(f"input lacks order column(s): {', '.join(missing)}")
    wanted = {name for name, _ in columns}
    typed = [F.col(name).cast(kind).alias(name) for name, kind in columns]
    extra = [F.col(c) for c in df.columns if c not in wanted]
    return df.select(*typed, *extra)


def order_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of the Parquet extracts, as delivered (repeats included)."""
    return conform(read_table(spark, tables_dir, "order_feed"))


def feed_extracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per extract file: id, source, format and export/arrival times."""
    return read_table(spark, tables_dir, "feed_extracts")


def csv_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw text lines of the CSV extracts."""
    return read_table(spark, tables_dir, "csv_lines")


def extract_manifests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many records the shop systems say they sent, per extract."""
    return read_table(spark, tables_dir, "extract_manifests")

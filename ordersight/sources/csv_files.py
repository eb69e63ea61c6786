"""Headed CSV order files read from a path.

Files are read as text columns by header name (Spark binds a given schema by
position, which would mix up shuffled columns), then cast to the order
schema. Only an empty field is NULL unless more NULL tokens are given, so
text such as `NA` stays a value. Dates are ISO unless a format is given; a bad
date becomes NULL, and a bad number is an error naming its column.
"""

from __future__ import annotations

import csv

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .feed import ORDER_COLUMN_NAMES, ORDER_COLUMNS

_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "inferSchema": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "enforceSchema": "false",
    "mode": "PERMISSIVE",
    # a quoted empty field is read as this marker and turned back into ""
    "emptyValue": "\u0000",
}
_EMPTY_MARK = "\u0000"


def _by_header(spark: SparkSession, path: str, options: dict[str, str]) -> DataFrame:
    """All rows as text columns, each file bound by its own header.

    One job finds every file's first line. Only the different headers reach the
    driver; with more than one, each file's rows meet their header by a join.
    """
    lines = spark.read.text(path).select(
        "value", F.col("_metadata.file_path").alias("file"),
        F.struct("_metadata.file_block_start", F.monotonically_increasing_id()).alias("place"))
    headers = lines.groupBy("file").agg(F.min_by("value", "place").alias("header"))
    layouts = {h.header: next(csv.reader([h.header.removeprefix("\ufeff")]), [])
               for h in headers.select("header").distinct().orderBy("header").collect()}
    if len(layouts) < 2:
        return spark.read.options(**options).csv(path)
    fields = [f"f{i}" for i in range(max(map(len, layouts.values())))]
    records = (spark.read.options(**options | {"header": "false"}).schema(", ".join(f"{f} string" for f in fields)).csv(path)
               .select(F.array(*fields).alias("values"), F.col("_metadata.file_path").alias("file")))
    named = headers.join(spark.createDataFrame(list(layouts.items()), "header string, names array<string>"), "header")
    first = F.replace(F.get("values", 0), F.lit("\ufeff"), F.lit(""))
    record = F.concat(F.array(first), F.slice("values", 2, F.greatest(F.size("names") - 1, F.lit(0))))
    rows = records.join(named.select("file", "names"), "file").where(~record.eqNullSafe(F.col("names")))
    columns = dict.fromkeys(name for names in layouts.values() for name in names)
    return rows.select(*[F.get("values", F.array_position("names", F.lit(c)).cast("int") - 1).alias(c) for c in columns])


def read_orders_csv(spark: SparkSession, path: str, *, date_format: str | None = None,
                    null_tokens: tuple[str, ...] = (), line_breaks: bool = True) -> DataFrame:
    """Order rows from headed CSV files at `path`, typed by the order schema.

    Columns bind by header name, in any order; extra columns are kept as text
    after the 15 order columns. A missing order column raises an error naming it.
    Files may order their columns differently. Quoted text may hold line breaks,
    so one task reads a file from start to end; with `line_breaks` off, Spark
    splits large files, and every line must be a whole record.
    """
    raw = _by_header(spark, path, _READ_OPTIONS | {"multiLine": str(line_breaks).lower()})
    missing = [name for name, _ in ORDER_COLUMNS if name not in raw.columns]
    if missing:
        raise ValueError(f"CSV input lacks order column(s): {', '.join(missing)}")

    def typed(name: str, kind: str):
        c = F.col(f"`{name}`")
        c = F.when(c == _EMPTY_MARK, F.lit("")).otherwise(c)
        if null_tokens:
            c = F.when(c.isin(*null_tokens), F.lit(None)).otherwise(c)
        if kind == "string":
            return c.alias(name)
        if kind == "date":
            parsed = (F.try_to_timestamp(c, F.lit(date_format)) if date_format
                      else F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), c.try_cast("date")))
            return F.to_date(parsed).alias(name)
        # a non-empty value that does not parse fails the job with the column's name
        value = F.trim(c)
        return F.when(value.isNull() | (value == ""), F.lit(None).cast(kind)).otherwise(
            F.coalesce(value.try_cast(kind),
                       F.raise_error(F.concat(F.lit(f"bad number in {name}: "), value)).cast(kind))
        ).alias(name)

    order_names = {name for name, _ in ORDER_COLUMNS}
    extra = [F.col(f"`{c}`") for c in raw.columns if c not in order_names]
    return raw.select(*[typed(name, kind) for name, kind in ORDER_COLUMNS], *extra)


def _most_fields(spark: SparkSession, path: str, options: dict[str, str]) -> int:
    """How many fields the widest header among the files at `path` has, at least.

    Read as one column, every longer record keeps its raw text in the second.
    """
    raw = (spark.read.options(**options).option("columnNameOfCorruptRecord", "raw").schema("first string, raw string").csv(path)
           .select(F.lower(F.coalesce("raw", "first")).alias("raw"))
           .where(F.contains("raw", F.lit("order_id")) & F.contains("raw", F.lit("product_id"))))
    # commas in quoted fields separate nothing
    plain = F.regexp_replace("raw", r'(^|,)"[^"]*+(?:""[^"]*+)*+(?:"|\z)', "$1")
    return (raw.agg(F.max(F.length(plain) - F.length(F.replace(plain, F.lit(","), F.lit(""))))).first()[0] or 0) + 1


def read_dropped_files(spark: SparkSession, path: str, *, with_place: bool = False) -> DataFrame:
    """Order rows from CSV files that shops drop by hand, whatever their layout.

    Each file's fields bind by its own header, in any order and case; other
    columns are left out, and a column that a file lacks is NULL in its rows, as
    are the last fields of a record that ends early. Dates may be yyyy-mm-dd or
    dd/mm/yyyy. A number or date that cannot be read is NULL. Quoted text may run
    over lines, so one task reads a file from start to end. Empty lines and
    repeated headers are no records; a file without a header is an error.
    `with_place` adds `file`, the record's file, and `record_no`, which grows down the file.
    """
    options = _READ_OPTIONS | {"header": "false", "multiLine": "true", "recursiveFileLookup": "true"}
    fields = [f"f{i}" for i in range(_most_fields(spark, path, options))]
    lines = (spark.read.options(**options)
             .schema(", ".join(f"{f} string" for f in fields)).csv(path)
             .select(F.array(*fields).alias("values"), F.col("_metadata.file_path").alias("file"),
                     F.monotonically_increasing_id().alias("record_no")))
    names = F.transform("values", lambda v: F.lower(F.trim(F.replace(v, F.lit("\ufeff"), F.lit("")))))
    lines = lines.where(F.exists("values", lambda v: v.isNotNull())).withColumn("names", names)
    is_header = F.coalesce(F.array_contains("names", "order_id") & F.array_contains("names", "product_id"), F.lit(False))
    headers = lines.where(is_header).groupBy("file").agg(F.min("names").alias("header"))
    rows = lines.where(~is_header).select("file", "record_no", "values").join(headers, "file", "left")
    header = F.coalesce("header", F.raise_error(F.concat(F.lit("no header in "), F.col("file"))).cast("array<string>"))

    def typed(name: str, kind: str) -> Column:
        value = F.get("values", (F.array_position("header", name) - 1).cast("int"))
        if kind == "string":
            return F.when(value == _EMPTY_MARK, F.lit("")).otherwise(value).alias(name)
        if kind == "date":
            value = F.regexp_replace(value, r"^([0-9]{2})/([0-9]{2})/([0-9]{4})\z", "$3-$2-$1")
            value = F.when(value.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), value)
        return F.trim(value).try_cast(kind).alias(name)

    place = ["file", "record_no"] if with_place else []
    return rows.withColumn("header", header).select(*[typed(name, kind) for name, kind in ORDER_COLUMNS], *place)


# Text may hold line breaks, so one task reads a file from start to end: about 70 MB of orders.
ROWS_PER_FILE = 500_000


def write_orders_csv(orders: DataFrame, path: str, *, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write order rows as headed CSV files into a new folder, quoting text that needs it.

    No file holds more than `rows_per_file` rows, however many a task writes.
    """
    (orders.write.mode("errorifexists").option("maxRecordsPerFile", rows_per_file).option("header", "true").option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .option("nullValue", "").option("emptyValue", '""').csv(path))


# Reference SQL (DuckDB): order rows written as CSV and read back are the
# feed's 15 order columns, unchanged.
ORDER_COLUMNS_SQL = f"SELECT {', '.join(ORDER_COLUMN_NAMES)} FROM order_feed"

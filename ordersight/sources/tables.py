"""Stored tables and CSV result folders.

Tables are external Spark catalog tables in one database, written with
each version in a folder of its own. Each write goes to a new folder under the session's shared
checkpoint folder (on a cluster, shared storage), and replacing a table points
the catalog entry at the new folder: readers see the old or the new content,
never a mix, and no file written earlier is deleted.

Exported results work alike: each export to a folder is a new version in a
sub-folder, and a row appended to the folder's list of versions makes it the
current one. `current_version` names it for other programs.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_root

DATABASE = "ordersight"

# CSV layout of exported results: a header, comma separators, double-quote
# quoting with doubled inner quotes, NULL as an empty field, text untrimmed.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
# On reading, a quoted empty field is first mapped to this marker, so that it
# comes back as an empty string while an unquoted empty field is NULL.
_EMPTY_MARK = "\u0000"


def qualified(name: str, database: str = DATABASE) -> str:
    return f"{database}.{name}"


def ensure_database(spark: SparkSession, database: str = DATABASE) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")


def table_location(spark: SparkSession, name: str, database: str = DATABASE) -> str:
    """A new folder for one version of table `name`."""
    return f"{checkpoint_root(spark)}/tables/{database}/{name}/{uuid.uuid4().hex}"


def table_exists(spark: SparkSession, name: str, database: str = DATABASE) -> bool:
    return spark.catalog.tableExists(qualified(name, database))


def replace_table(df: DataFrame, name: str, *, partition_by: list[str] | None = None,
                  database: str = DATABASE) -> DataFrame:
    """Make table `name` hold exactly `df` and return the stored table, read back.

    The rows go to a new folder first, so a failed write leaves the table as it
    was, and `df` may read the table it replaces. Then the catalog entry of this
    external table moves to the new folder; earlier folders stay untouched.
    """
    spark = df.sparkSession
    ensure_database(spark, database)
    path, table = table_location(spark, name, database), qualified(name, database)
    df.write.partitionBy(*partition_by or []).parquet(path)
    alike = (not partition_by and table_exists(spark, name, database)
             and [(f.name, f.dataType) for f in spark.table(table).schema] == [(f.name, f.dataType) for f in df.schema]
             and not any(c.isPartition for c in spark.catalog.listColumns(table)))
    if alike:
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
        spark.catalog.refreshTable(table)
        return spark.table(table)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)
    dealt = f"PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)})" if partition_by else ""
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet {dealt} LOCATION '{path}'")
    if partition_by:
        spark.catalog.recoverPartitions(table)
    return spark.table(table)


def read_if_written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet files at `path`; empty if nothing has been written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


VERSIONS = "number long, folder string"


def write_version(spark: SparkSession, path: str, write: Callable[[str], None]) -> None:
    """Let `write` fill a new sub-folder of `path`, then make it the current version.

    A write that fails leaves the current version as it was.
    """
    folder = f"version-{uuid.uuid4().hex}"
    write(f"{path}/{folder}")
    last = read_if_written(spark, f"{path}/_versions", VERSIONS).agg(F.max("number")).first()[0] or 0
    spark.createDataFrame([(last + 1, folder)], VERSIONS).coalesce(1).write.mode("append").parquet(f"{path}/_versions")


def current_version(spark: SparkSession, path: str) -> str:
    """The folder of the current version at `path`, or `path` itself if it has no versions."""
    last = read_if_written(spark, f"{path}/_versions", VERSIONS).agg(F.max(F.struct("number", "folder"))).first()[0]
    return f"{path}/{last.folder}" if last else path


def write_csv(df: DataFrame, path: str, *, single_file: bool = False) -> None:
    """Export `df` to `path` as headed CSV files, in place of an earlier export."""
    out = df.coalesce(1) if single_file else df
    write_version(df.sparkSession, path, lambda folder: out.write.options(**CSV_WRITE_OPTIONS).csv(folder))


def read_csv(spark: SparkSession, path: str, schema_like: DataFrame | None = None,
             types: list[tuple[str, str]] | None = None) -> DataFrame:
    """Read an export or a plain folder of headed CSV files, binding columns by header name and casting them.

    Give either a DataFrame whose column names and types to restore, or a list
    of (name, type) pairs.
    """
    # text may hold line breaks, so records can span lines
    options = {**CSV_WRITE_OPTIONS, "multiLine": "true", "emptyValue": _EMPTY_MARK, "inferSchema": "false"}
    raw = spark.read.options(**options).csv(current_version(spark, path))
    if types is None:
        types = [(f.name, f.dataType.simpleString()) for f in schema_like.schema.fields]
    missing = [n for n, _ in types if n not in raw.columns]
    if missing:
        raise ValueError(f"CSV folder {path} lacks column(s): {', '.join(missing)}")

    def restore(name: str, kind: str):
        c = F.col(f"`{name}`")
        text = F.when(c == _EMPTY_MARK, F.lit("")).otherwise(c)
        return (text if kind == "string" else text.cast(kind)).alias(name)

    return raw.select(*[restore(n, k) for n, k in types])

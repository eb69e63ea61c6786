"""Apply Parquet extracts to the current-orders table, resumably.

The state folder holds a log of applied extracts and, per commit, the winning
rows of each extract in it (a delta). Pending extracts are those of the feed
that the log does not name, whatever their export time, so one that turns up
late is applied like any other. The log append, a single file, is the commit
point: a stop before it leaves a folder that nobody reads, and the next start
applies those extracts again.

The current table is the latest version of every order over all deltas. Since
that is a maximum, the order of commits does not matter. `compact` merges the
deltas into a base, so that reads stay cheap. One load may write a state folder
at a time.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.positions import with_positions
from ..operators.upsert import CURRENT_COLUMNS, latest_versions, with_export_time
from ..session import checkpoint_root, new_work_dir
from ..sources.feed import FEED_COLUMN_NAMES, feed_extracts, order_feed
from ..sources.tables import read_if_written

LOG = "extract_id bigint, exported_at timestamp_ntz, n_rows bigint, commit_no bigint, delta string"
BASES = "commit_no bigint, base string"
# deltas that may pile up before a load merges them
MAX_DELTAS = 50


class StopRequested(RuntimeError):
    """Raised by the stop hook used to interrupt a load on purpose."""


def applied_log(spark: SparkSession, state_dir: str) -> DataFrame:
    """(extract_id, seq, n_rows) per applied extract; seq is its place by export time, then id."""
    log = read_if_written(spark, f"{state_dir}/log", LOG)
    return with_positions(log, [F.col("exported_at"), F.col("extract_id")], name="seq").select(
        "extract_id", F.col("seq").cast("long"), "n_rows")


def _parts(spark: SparkSession, state_dir: str) -> tuple[int, list[str]]:
    """The last commit, and the folders whose rows make up the current table."""
    base = read_if_written(spark, f"{state_dir}/bases", BASES).orderBy(F.desc("commit_no")).first()
    done = base.commit_no if base else 0
    deltas = (read_if_written(spark, f"{state_dir}/log", LOG).where(F.col("commit_no") > done)
              .select("commit_no", "delta").distinct().orderBy("commit_no").collect())
    return (deltas[-1].commit_no if deltas else done), [*([base.base] if base else []), *[d.delta for d in deltas]]


def current_table(spark: SparkSession, state_dir: str) -> DataFrame | None:
    """The current orders after the last commit, or None before the first."""
    _, parts = _parts(spark, state_dir)
    return latest_versions(spark.read.parquet(*parts), keep_export_time=True) if parts else None


def compact(spark: SparkSession, state_dir: str) -> None:
    """Merge the base and all deltas into a new base."""
    commit_no, parts = _parts(spark, state_dir)
    if len(parts) > 1:
        path = f"{state_dir}/base/{uuid.uuid4().hex}"
        latest_versions(spark.read.parquet(*parts), keep_export_time=True).write.parquet(path)
        spark.createDataFrame([(commit_no, path)], BASES).coalesce(1).write.mode("append").parquet(f"{state_dir}/bases")


def extract_winners(rows: DataFrame, batch: DataFrame) -> DataFrame:
    """The latest version of each order among the rows of the extracts in `batch`.

    `batch` has one row per extract of a commit, so each task gets all of it and
    the orders are shuffled once, by their id.
    """
    return latest_versions(with_export_time(rows, F.broadcast(batch)), keep_export_time=True)


def resumable_extract_load(feed: DataFrame, extracts: DataFrame, state_dir: str, *,
                           extracts_per_commit: int = 256, stop_hook=None) -> DataFrame:
    """Apply every extract that the log does not name, in export order; return the log.

    `stop_hook(commit_no, stage)` is called before ("table") and after
    ("log") each commit's delta is written; raising from it interrupts the load.
    """
    spark = feed.sparkSession
    # counted once, however many commits follow
    counted = new_work_dir(spark, "extract_sizes")
    feed.groupBy("extract_id").agg(F.count(F.lit(1)).alias("n_rows")).write.parquet(counted)
    sizes = spark.read.parquet(counted)
    rows = feed.select(*FEED_COLUMN_NAMES)
    commit_no, parts = _parts(spark, state_dir)
    while True:
        log = read_if_written(spark, f"{state_dir}/log", LOG)
        pending = (extracts.select("extract_id", "exported_at").join(sizes, "extract_id")
                   .join(log, "extract_id", "left_anti")
                   .orderBy("exported_at", "extract_id").limit(extracts_per_commit).collect())
        if not pending:
            break
        commit_no += 1
        batch = spark.createDataFrame(pending, "extract_id bigint, exported_at timestamp_ntz, n_rows bigint")
        if stop_hook:
            stop_hook(commit_no, "table")
        delta = f"{state_dir}/deltas/{commit_no}-{uuid.uuid4().hex}"
        # the ids reach the scan, which then reads only these extracts
        own = rows.where(F.col("extract_id").isin([r.extract_id for r in pending]))
        extract_winners(own, batch).write.parquet(delta)
        if stop_hook:
            stop_hook(commit_no, "log")
        (batch.select("*", F.lit(commit_no).cast("long").alias("commit_no"), F.lit(delta).alias("delta"))
              .coalesce(1).write.mode("append").parquet(f"{state_dir}/log"))
        parts.append(delta)
        if len(parts) > MAX_DELTAS:
            compact(spark, state_dir)
            commit_no, parts = _parts(spark, state_dir)
    return applied_log(spark, state_dir)


def resumable_extract_load_job(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Apply the pending extracts of a folder of tables; return the applied-extract log.

    Without a state folder, each folder of tables has its own under the
    session's checkpoint folder, so a second call goes on where the first stopped.
    """
    name = hashlib.md5(tables_dir.encode()).hexdigest()
    state = state_dir or f"{checkpoint_root(spark)}/ordersight/resumable_extract_load/{name}"
    return resumable_extract_load(order_feed(spark, tables_dir), feed_extracts(spark, tables_dir), state)


# Reference SQL (DuckDB): the applied-extract log after a complete load.
APPLIED_LOG_SQL = """WITH n AS (SELECT extract_id, count(*) AS n_rows FROM order_feed GROUP BY extract_id)
SELECT x.extract_id, row_number() OVER (ORDER BY x.exported_at, x.extract_id) AS seq, n.n_rows
FROM feed_extracts x JOIN n USING (extract_id)"""

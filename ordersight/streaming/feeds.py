"""Continuous versions of the order jobs, on Structured Streaming.

Every stream reads extract files as they land in a folder (any file source
works the same way) and runs in micro-batches with a checkpoint, so a stopped
job restarts where it left off:

* current orders: lines are stored per batch and merged into a stored table by
  the latest (exported_at, extract_id, line_no), so a late file can never undo a
  newer version;
* monthly trend and daily revenue: streaming sums per key, complete mode;
* headline KPIs: exact distinct ids, by joining each batch's ids to the stored
  ones, and running totals;
* CSV lines: lines are kept by file, and a file is parsed again whenever new
  lines of it (or its header) arrive.

Sinks write each micro-batch's output into a new folder
`batch_id=<n>/attempt=<id>` and then append a commit marker. Readers take one
committed attempt per batch, so a batch replayed after a failure is neither
lost nor counted twice, and nothing written earlier is deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions import measures as M
from ..functions.money import TOTAL_TYPE
from ..operators.enrich import orders_enriched
from ..operators.summaries import one_row_join
from ..operators.upsert import CURRENT_COLUMNS, latest_versions, with_export_time
from ..sources import csv_extracts
from ..sources.feed import FEED_COLUMNS
from ..sources.tables import read_if_written

FEED_SCHEMA = ", ".join(f"{name} {kind}" for name, kind in FEED_COLUMNS)
COMMITS = "batch_id long, attempt string"
LINES_SCHEMA = "extract_id bigint, line_no int, line string"


def read_stream(spark: SparkSession, folder: str, schema: str = FEED_SCHEMA,
                files_per_batch: int | None = None) -> DataFrame:
    """Parquet files landing under `folder` (sub-folders included) as a stream."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _attempt_folder(path: str, batch_id: int) -> tuple[str, str]:
    # a letter first, so the folder name is always read back as text
    attempt = "a" + uuid.uuid4().hex
    return attempt, f"{path}/batch_id={batch_id}/attempt={attempt}"


def _commit(spark: SparkSession, path: str, batch_id: int, attempt: str) -> None:
    (spark.createDataFrame([(batch_id, attempt)], COMMITS).coalesce(1)
     .write.mode("append").parquet(f"{path}/_commits"))


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write one micro-batch's output to a new attempt folder, then commit it."""
    attempt, folder = _attempt_folder(path, batch_id)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(folder)
    _commit(df.sparkSession, path, batch_id, attempt)


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """Every micro-batch's committed output, with its batch_id (one attempt per batch)."""
    data = spark.read.parquet(path).withColumn("batch_id", F.col("batch_id").cast("long"))
    chosen = (spark.read.parquet(f"{path}/_commits")
              .groupBy("batch_id").agg(F.max("attempt").alias("attempt")))
    return data.join(chosen, ["batch_id", "attempt"], "left_semi").drop("attempt")


def latest_batch(spark: SparkSession, path: str) -> DataFrame:
    """The output of the last micro-batch (for sinks that rewrite the whole result)."""
    out = read_batches(spark, path)
    last = out.agg(F.max("batch_id").alias("batch_id"))
    return out.join(last, "batch_id").drop("batch_id")


def _run(query: StreamingQuery, wait: bool) -> StreamingQuery:
    if wait:
        query.awaitTermination()
    return query


def _start(df: DataFrame, mode: str, sink: Callable[[DataFrame, int], None], checkpoint: str,
           available_now: bool) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_stream(df: DataFrame, mode: str, sink: Callable[[DataFrame, int], None], checkpoint: str,
                 available_now: bool, wait: bool) -> StreamingQuery:
    """Start a stream into `sink` and, if asked, wait until it ends."""
    return _run(_start(df, mode, sink, checkpoint, available_now), wait)


# -- current orders ------------------------------------------------------------------

# micro-batches whose lines may pile up before they are merged into the stored table
MERGE_EVERY = 50


def order_upsert_stream(rows: DataFrame, extracts: Callable[[], DataFrame], out: str, checkpoint: str, *,
                        merge_every: int = MERGE_EVERY, available_now: bool = True,
                        wait: bool = True) -> StreamingQuery:
    """Keep the current version of every order as extract rows stream in.

    Each micro-batch stores its lines as they are. Every `merge_every` batches they
    are merged into the stored current orders, which rewrites these; a run that is
    waited for and takes only what is there now merges once, at its end. `extracts`
    is called at each merge for the extracts registered by then. Lines of an extract
    that is not registered yet wait beside the stored orders until it is.
    """
    spark = rows.sparkSession
    merge_at_end = available_now and wait

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.where(F.col("order_id").isNotNull()).select(*CURRENT_COLUMNS), f"{out}/lines", batch_id)
        if not merge_at_end and (batch_id + 1) % merge_every == 0:
            merge_orders(spark, out, extracts())

    query = _run(_start(rows, "append", sink, checkpoint, available_now), wait)
    if wait:
        merge_orders(spark, out, extracts())
    return query


def last_batch(spark: SparkSession, path: str) -> int:
    """The last committed micro-batch at `path`, -1 before the first."""
    last = read_if_written(spark, f"{path}/_commits", COMMITS).agg(F.max("batch_id")).first()[0]
    return -1 if last is None else last


def _order_lines(spark: SparkSession, out: str) -> tuple[int, int, DataFrame]:
    """The last merged and the last stored batch, and all lines that may still win an order."""
    merged, last = last_batch(spark, f"{out}/orders"), last_batch(spark, f"{out}/lines")
    parts = [read_batches(spark, f"{out}/orders").where(F.col("batch_id") == merged)] if merged >= 0 else []
    if merged >= 0 and last_batch(spark, f"{out}/waiting") >= merged:
        parts.append(read_batches(spark, f"{out}/waiting").where(F.col("batch_id") == merged))
    if last > merged:
        parts.append(read_batches(spark, f"{out}/lines").where(F.col("batch_id") > merged))
    lines = [p.select(*CURRENT_COLUMNS) for p in parts] or [spark.createDataFrame([], FEED_SCHEMA).select(*CURRENT_COLUMNS)]
    return merged, last, reduce(DataFrame.unionByName, lines)


def merge_orders(spark: SparkSession, out: str, extracts: DataFrame) -> None:
    """Merge the lines stored since the last merge into the stored current orders."""
    merged, last, lines = _order_lines(spark, out)
    if last > merged:
        # first the waiting lines: the stored orders name the merge that counts
        write_batch(lines.join(extracts, "extract_id", "left_anti").select(*CURRENT_COLUMNS), f"{out}/waiting", last)
        write_batch(latest_versions(with_export_time(lines, extracts)).select(*CURRENT_COLUMNS), f"{out}/orders", last)


def current_orders(spark: SparkSession, out: str, extracts: DataFrame) -> DataFrame:
    """The current orders of an upsert stream, given the extracts registered by now.

    These are the stored orders, unless lines came after the last merge or waited then.
    """
    merged, last, lines = _order_lines(spark, out)
    if 0 <= merged == last == last_batch(spark, f"{out}/waiting"):
        if read_batches(spark, f"{out}/waiting").where(F.col("batch_id") == merged).isEmpty():
            return read_batches(spark, f"{out}/orders").where(F.col("batch_id") == merged).select(*CURRENT_COLUMNS)
    return latest_versions(with_export_time(lines, extracts)).select(*CURRENT_COLUMNS)


# -- aggregates ------------------------------------------------------------------------

def monthly_trend_stream(rows: DataFrame, out: str, checkpoint: str, *, available_now: bool = True,
                         wait: bool = True) -> StreamingQuery:
    """Streaming sums per order month; the sink stores the finished trend after every batch."""
    sums = orders_enriched(rows).groupBy("month").agg(*M.trend_measures())

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(M.finish_rate(batch), out, batch_id)

    return _run(_start(sums, "complete", sink, checkpoint, available_now), wait)


def daily_revenue_stream(rows: DataFrame, out: str, checkpoint: str, *, available_now: bool = True,
                         wait: bool = True) -> StreamingQuery:
    """Streaming rows, revenue and net revenue per order date; rows without a date left out."""
    daily = (orders_enriched(rows).where(F.col("date").isNotNull())
             .groupBy(F.col("date").alias("day"))
             .agg(F.count(F.lit(1)).alias("n_rows"), M.revenue_total().alias("revenue"),
                  M.net_revenue_total().alias("net_revenue")))

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out, batch_id)

    return _run(_start(daily, "complete", sink, checkpoint, available_now), wait)


# what the KPIs read, and the totals that each KPI row carries on from the one before
KPI_INPUT = ["order_id", "customer_id", "date", "units", "unit_price", "discount", "shipping_cost", "returned"]
KPI_TOTALS = ["total_orders", "unique_customers", "total_revenue", "total_net_revenue", "discounts", "disc_n", "returns", "rows"]


def kpis_stream(rows: DataFrame, out: str, checkpoint: str, *, available_now: bool = True,
                wait: bool = True) -> StreamingQuery:
    """Exact headline KPIs over a stream; the KPI row is stored anew after every batch.

    A batch's distinct order and customer ids are joined to those stored before, and
    the new ones are stored as well. Ids seen are thus files, not streaming state, and
    take no memory between batches. All totals are carried on from the row before.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(_new_ids(batch, f"{out}/seen", batch_id), f"{out}/seen", batch_id)
        write_batch(_kpi_row(batch, out, batch_id), f"{out}/kpis", batch_id)

    return _run(_start(rows.select(*KPI_INPUT), "append", sink, checkpoint, available_now), wait)


def streamed_kpis(spark: SparkSession, out: str) -> DataFrame:
    """The KPI row that a KPI stream stored last."""
    return latest_batch(spark, f"{out}/kpis").select(
        "total_orders", "unique_customers",
        F.col("total_revenue").cast(TOTAL_TYPE), F.col("total_net_revenue").cast(TOTAL_TYPE),
        "avg_discount_pct", "return_rate_pct")


def _new_ids(batch: DataFrame, seen: str, batch_id: int) -> DataFrame:
    """The distinct (kind, id) pairs of a micro-batch that no earlier one has stored at `seen`."""
    ids = (batch.select(F.explode(F.array(
        F.struct(F.lit("order").alias("kind"), F.col("order_id").alias("id")),
        F.struct(F.lit("customer").alias("kind"), F.col("customer_id").alias("id")))).alias("p"))
        .select("p.*").where(F.col("id").isNotNull()).distinct())
    if batch_id == 0:
        return ids
    stored = (read_batches(batch.sparkSession, seen).where(F.col("batch_id") < batch_id)
              .select("kind", "id", F.lit(True).alias("stored")))
    # an outer join can hash the batch's ids; an anti join would hash or sort all stored ones
    return ids.hint("shuffle_hash").join(stored, ["kind", "id"], "left").where(F.col("stored").isNull()).select("kind", "id")


def _kpi_row(batch: DataFrame, out: str, batch_id: int) -> DataFrame:
    """The KPI row after a micro-batch whose new ids are stored (exact distinct counts, exact rounding)."""
    spark = batch.sparkSession
    new = read_batches(spark, f"{out}/seen").where(F.col("batch_id") == batch_id).agg(
        F.count(F.when(F.col("kind") == "order", 1)).alias("total_orders"),
        F.count(F.when(F.col("kind") == "customer", 1)).alias("unique_customers"))
    sums = orders_enriched(batch).agg(
        M.revenue_total().alias("total_revenue"), M.net_revenue_total().alias("total_net_revenue"),
        M.discount_total().alias("discounts"), F.count("discount").alias("disc_n"),
        M.returns_count().alias("returns"), M.row_count().alias("rows"))
    totals = one_row_join(new, sums).select(*KPI_TOTALS)
    if batch_id > 0:
        before = read_batches(spark, f"{out}/kpis").where(F.col("batch_id") == batch_id - 1).select(*KPI_TOTALS)
        totals = totals.unionByName(before).agg(*[F.sum(c).cast(totals.schema[c].dataType).alias(c) for c in KPI_TOTALS])
    return totals.select(
        "*", M.mean_discount_pct(F.col("discounts"), F.col("disc_n")).alias("avg_discount_pct"),
        M.return_rate(F.col("returns"), F.col("rows")).alias("return_rate_pct"))


# -- CSV lines -------------------------------------------------------------------------

# Raw CSV lines are stored in this many buckets of extract id, so a batch
# re-reads only the buckets of the files it touched.
LINE_BUCKETS = 256


def _line_bucket() -> Column:
    return F.pmod(F.xxhash64("extract_id"), F.lit(LINE_BUCKETS)).cast("int")


def csv_ingest_stream(lines: DataFrame, out: str, checkpoint: str, *, available_now: bool = True,
                      wait: bool = True) -> StreamingQuery:
    """Parse CSV extract lines as they arrive, in any order and with repeats.

    Each micro-batch stores its raw lines by (batch, extract bucket), then
    re-parses every file it touched from all of that file's stored lines, so
    a record waits for its header and a repeated line is loaded once. Only
    the buckets of touched files are read back (partition pruning); their
    number is bounded by LINE_BUCKETS. The parsed rows and refused lines of
    those files are stored under the batch id and replace the files' earlier
    output.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        raw = batch.withColumn("bucket", _line_bucket())
        write_batch(raw, f"{out}/raw", batch_id, partition_by=["bucket"])
        touched = raw.select("extract_id", "bucket").distinct()
        write_batch(touched.select("extract_id"), f"{out}/touched", batch_id)
        buckets = [r.bucket for r in touched.select("bucket").distinct().collect()]
        stored = read_batches(spark, f"{out}/raw").where(F.col("bucket").isin(buckets))
        file_lines = (stored.select("extract_id", "line_no", "line")
                      .join(touched.select("extract_id"), "extract_id", "left_semi"))
        write_batch(csv_extracts.load_csv_extracts(file_lines), f"{out}/loaded", batch_id)
        write_batch(csv_extracts.quarantine(file_lines), f"{out}/quarantine", batch_id)

    return _run(_start(lines, "append", sink, checkpoint, available_now), wait)


def _latest_per_file(spark: SparkSession, out: str, part: str) -> DataFrame:
    last = read_batches(spark, f"{out}/touched").groupBy("extract_id").agg(F.max("batch_id").alias("batch_id"))
    return read_batches(spark, f"{out}/{part}").join(last, ["extract_id", "batch_id"]).drop("batch_id")


def streamed_csv_rows(spark: SparkSession, out: str) -> DataFrame:
    """Loaded rows of a CSV ingest stream: each file as parsed after its latest lines."""
    return _latest_per_file(spark, out, "loaded")


def streamed_csv_quarantine(spark: SparkSession, out: str) -> DataFrame:
    return _latest_per_file(spark, out, "quarantine")



# -- reference SQL (DuckDB) for the final state of the daily stream --------------------

DAILY_REVENUE_SQL = """WITH e AS (
  SELECT date,
    CAST(ROUND(CAST(units AS DECIMAL(10,0)) * CAST(unit_price AS DECIMAL(12,4))
               * (1 - CAST(discount AS DECIMAL(10,6))), 2) AS DECIMAL(18,2)) AS revenue,
    CAST(ROUND(CAST(units AS DECIMAL(10,0)) * CAST(unit_price AS DECIMAL(12,4))
               * (1 - CAST(discount AS DECIMAL(10,6))) - CAST(shipping_cost AS DECIMAL(14,4)), 2)
         AS DECIMAL(18,2)) AS net_revenue
  FROM order_feed WHERE date IS NOT NULL)
SELECT date AS day, count(*) AS n_rows, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue,
       CAST(sum(net_revenue) AS DECIMAL(38,2)) AS net_revenue
FROM e GROUP BY date"""

"""Watch deliveries as they stream in, and alert when an extract stays short.

What has arrived of an extract is kept as bitmaps of its line numbers: a line that
is delivered twice, or a batch that is repeated after a failure, sets the same bits.
After each micro-batch a review compares the bitmaps with the manifests. It logs
only what changed, so that one alert is raised per short extract, also across
restarts, and withdrawn when the missing rows arrive.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.quality import is_csv_record
from .feeds import last_batch, read_batches, start_stream, write_batch

WAITING = "1 hour"
_PLACE = ["extract_id", "format", "bucket"]
_WATCH = ("extract_id long, rows_sent long, rows_received long, waiting_since timestamp, alerted_at timestamp, "
          "change string, batch_id long")


def delivered_lines(feed: DataFrame, lines: DataFrame) -> DataFrame:
    """The records of both kinds of extracts, as (extract_id, format, line_no); works on streams."""
    return feed.select("extract_id", F.lit("parquet").alias("format"), F.col("line_no").cast("long")).unionByName(
        lines.where(is_csv_record()).select("extract_id", F.lit("csv").alias("format"), F.col("line_no").cast("long")))


def deliveries_stream(feed: DataFrame, lines: DataFrame, manifests: Callable[[], DataFrame], out: str, checkpoint: str, *,
                      waiting: str = WAITING, available_now: bool = True, wait: bool = True) -> StreamingQuery:
    """Record what arrives and review the manifests after every micro-batch.

    `manifests` is called at each review for the manifests known by then. While
    nothing arrives no review runs: let a scheduler call `review` then.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        arrived = (batch.groupBy("extract_id", "format", F.expr("bitmap_bucket_number(line_no)").alias("bucket"))
                   .agg(F.expr("bitmap_construct_agg(bitmap_bit_position(line_no))").alias("lines")))
        write_batch(arrived, f"{out}/arrived", batch_id)
        review(batch.sparkSession, out, manifests(), waiting)

    return start_stream(delivered_lines(feed, lines), "append", sink, checkpoint, available_now, wait)


def _watched(spark: SparkSession, out: str) -> DataFrame:
    """Every logged change, with the number of its review as batch_id."""
    if last_batch(spark, f"{out}/watch") < 0:
        return spark.createDataFrame([], _WATCH)
    return read_batches(spark, f"{out}/watch")


def watch_list(spark: SparkSession, out: str) -> DataFrame:
    """The latest state of every extract with a manifest."""
    state = F.struct("rows_sent", "rows_received", "waiting_since", "alerted_at")
    return _watched(spark, out).groupBy("extract_id").agg(F.max_by(state, "batch_id").alias("s")).select("extract_id", "s.*")


def review(spark: SparkSession, out: str, manifests: DataFrame, waiting: str = WAITING, at: datetime | None = None) -> None:
    """Compare what has arrived with the manifests, and log alerts raised and withdrawn.

    An extract waits from its first review, or from the last time a row of it
    arrived. Extracts that are complete are not looked at again unless their
    manifest changes. `at` is the time of the review, by default now.
    """
    now = F.current_timestamp() if at is None else F.lit(at)
    state = watch_list(spark, out)
    complete = state.where("rows_received >= rows_sent")
    pending = manifests.select("extract_id", "rows_sent").join(complete, ["extract_id", "rows_sent"], "left_anti")
    if last_batch(spark, f"{out}/arrived") < 0:
        arrived = spark.createDataFrame([], "extract_id long, n long")
    else:
        arrived = (read_batches(spark, f"{out}/arrived").join(pending, "extract_id", "left_semi")
                   .groupBy(*_PLACE).agg(F.expr("bitmap_or_agg(lines)").alias("lines"))
                   .groupBy("extract_id").agg(F.sum(F.expr("bitmap_count(lines)")).alias("n")))
    before = state.select("extract_id", F.col("rows_received").alias("earlier"), F.col("waiting_since").alias("since"),
                          F.col("alerted_at").alias("alerted"))
    rows = pending.join(arrived, "extract_id", "left").join(before, "extract_id", "left")
    received = F.coalesce("n", F.lit(0)).cast("long")
    since = F.when(F.col("earlier") == received, F.col("since")).otherwise(now)
    raised = F.when(since + F.expr(f"interval {waiting}") <= now, now)
    alerted = F.when(received < F.col("rows_sent"), F.coalesce("alerted", raised))
    change = (F.when(F.col("alerted").isNull() & F.col("alerted_at").isNotNull(), "raised")
              .when(F.col("alerted").isNotNull() & F.col("alerted_at").isNull(), "withdrawn"))
    rows = rows.select("extract_id", "rows_sent", received.alias("rows_received"), since.alias("waiting_since"),
                       alerted.alias("alerted_at"), "earlier", "alerted").withColumn("change", change)
    changed = rows.where(F.col("change").isNotNull() | ~F.col("earlier").eqNullSafe(F.col("rows_received")))
    write_batch(changed.drop("earlier", "alerted"), f"{out}/watch", last_batch(spark, f"{out}/watch") + 1)


def alert_log(spark: SparkSession, out: str) -> DataFrame:
    """Every alert raised or withdrawn, by number of the review."""
    return _watched(spark, out).where("change IS NOT NULL").select(
        F.col("batch_id").alias("review"), "extract_id", "change", "rows_sent", "rows_received")


def open_alerts(spark: SparkSession, out: str) -> DataFrame:
    """The extracts that are short now and have an alert, with the rows they lack."""
    return watch_list(spark, out).where("alerted_at IS NOT NULL").select(
        "extract_id", "rows_sent", "rows_received", (F.col("rows_sent") - F.col("rows_received")).alias("rows_missing"))


MISSING_ROWS_SQL = """WITH r AS (
  SELECT extract_id, count(DISTINCT line_no) AS n FROM order_feed GROUP BY extract_id
  UNION ALL
  SELECT extract_id, count(DISTINCT line_no) FILTER (WHERE line_no > 1 AND trim(line, ', ') <> '')
  FROM csv_lines GROUP BY extract_id),
c AS (SELECT extract_id, rows_sent, CAST(coalesce(sum(n), 0) AS BIGINT) AS rows_received
      FROM extract_manifests LEFT JOIN r USING (extract_id) GROUP BY extract_id, rows_sent)
SELECT *, rows_sent - rows_received AS rows_missing FROM c WHERE rows_sent > rows_received"""

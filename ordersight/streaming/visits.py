"""Shop visits from a stream of events that arrive in any order.

A user's events form one visit as long as each comes at most a gap after the one
before. Every micro-batch is reduced to partial visits, which merge into the stored
ones: an event that comes late lengthens its visit or joins two, and the order of
arrival does not matter. A visit is returned once it is closed, that is when events
more than a gap younger than its last one have been seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from .feeds import last_batch, read_batches, start_stream, write_batch

EVENTS_SCHEMA = "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, props string"
GAP = "30 minutes"
# micro-batches whose events may pile up before they are merged into the stored visits
MERGE_EVERY = 20
COLUMNS = ["user_id", "started_at", "ended_at", "n_events", "purchases"]


def partial_visits(events: DataFrame, gap: str = GAP) -> DataFrame:
    """Events of a user in one stretch of the clock, a gap long, as one row.

    They belong to one visit whatever else arrives. The sums combine before the
    shuffle, and what is left of a very busy user is bounded by time, not by events.
    """
    counted = events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    return counted.groupBy("user_id", F.window("ts", gap).alias("stretch")).agg(
        F.min("ts").alias("started_at"), F.max("ts").alias("ended_at"), F.count(F.lit(1)).alias("n_events"),
        F.count(F.when(F.col("event_type") == "purchase", 1)).alias("purchases")).select(*COLUMNS)


def merged_visits(stored: DataFrame, fresh: DataFrame, gap: str = GAP) -> DataFrame:
    """Stored visits and new partial ones as whole visits.

    `late_events` counts the events that came after their visit, or a part of it,
    had been returned.
    """
    known = stored.select(*COLUMNS, "late_events", is_closed(stored, gap).alias("returned"), F.lit(0).cast("long").alias("fresh"))
    parts = known.unionByName(fresh.select(*COLUMNS, F.lit(0).cast("long").alias("late_events"), F.lit(False).alias("returned"),
                                           F.col("n_events").alias("fresh")))
    in_order = Window.partitionBy("user_id").orderBy("started_at", "ended_at")
    reach = F.max("ended_at").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow - 1))
    opens = reach.isNull() | (F.col("started_at") > reach + F.expr(f"interval {gap}"))
    numbered = (parts.withColumn("opens", opens.cast("int"))
                .withColumn("visit", F.sum("opens").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    return numbered.groupBy("user_id", "visit").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("n_events").alias("n_events"),
        F.sum("purchases").alias("purchases"),
        (F.sum("late_events") + F.when(F.max("returned"), F.sum("fresh")).otherwise(0)).alias("late_events")).drop("visit")


def is_closed(visits: DataFrame, gap: str = GAP):
    """Whether a visit ended more than a gap before the last event of all."""
    last = visits.select(F.max("ended_at")).scalar()
    return F.col("ended_at") + F.expr(f"interval {gap}") < last


def stored_visits(spark: SparkSession, out: str) -> DataFrame:
    """All visits as last merged, open ones included."""
    last = last_batch(spark, f"{out}/visits")
    if last < 0:
        return spark.createDataFrame([], "user_id long, started_at timestamp_ntz, ended_at timestamp_ntz, "
                                         "n_events long, purchases long, late_events long")
    return read_batches(spark, f"{out}/visits").where(F.col("batch_id") == last).drop("batch_id")


def merge_visits(spark: SparkSession, out: str, gap: str = GAP) -> None:
    """Merge the events since the last merge into the stored visits."""
    merged, last = last_batch(spark, f"{out}/visits"), last_batch(spark, f"{out}/parts")
    if last > merged:
        fresh = read_batches(spark, f"{out}/parts").where(F.col("batch_id") > merged)
        write_batch(merged_visits(stored_visits(spark, out), fresh, gap), f"{out}/visits", last)


def visits_stream(events: DataFrame, out: str, checkpoint: str, *, gap: str = GAP, merge_every: int = MERGE_EVERY,
                  available_now: bool = True, wait: bool = True) -> StreamingQuery:
    """Group events into visits as they stream in.

    Events without a user or time are left out. The visits are merged every
    `merge_every` batches and at the end of a run that is waited for. A restart
    goes on from the checkpoint; each event counts once.
    """
    spark = events.sparkSession

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(partial_visits(batch, gap), f"{out}/parts", batch_id)
        if (batch_id + 1) % merge_every == 0:
            merge_visits(spark, out, gap)

    query = start_stream(events, "append", sink, checkpoint, available_now, wait)
    if wait:
        merge_visits(spark, out, gap)
    return query


def closed_visits(spark: SparkSession, out: str, gap: str = GAP) -> DataFrame:
    """The closed visits of a stream, one row each."""
    visits = stored_visits(spark, out)
    return visits.where(is_closed(visits, gap)).select(*COLUMNS)


def late_events(spark: SparkSession, out: str) -> DataFrame:
    """Visits that changed after they had been returned, with how many events came late."""
    return stored_visits(spark, out).where("late_events > 0").select("user_id", "started_at", "ended_at", "late_events")


CLOSED_VISITS_SQL = """WITH e AS (SELECT user_id, ts, event_type FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
s AS (SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens
      FROM e),
v AS (SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY ts) AS visit FROM s)
SELECT user_id, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS n_events,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases
FROM v GROUP BY user_id, visit HAVING max(ts) + INTERVAL 30 MINUTE < (SELECT max(ts) FROM e)"""

"""Visits and short deliveries from streams, over restarts and late arrivals."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from row_checks import rows_of
from ordersight.operators.quality import transfer_reconciliation
from ordersight.session import new_work_dir
from ordersight.sources.feed import FEED_COLUMN_NAMES, csv_lines, extract_manifests, feed_extracts, order_feed, read_table
from ordersight.streaming import deliveries, feeds, visits

NOON = datetime(2024, 5, 1, 12)


def run_visits(spark, waves, work):
    """Land each wave of events, then run the stream until it has read it."""
    for wave in waves:
        wave.write.mode("append").parquet(f"{work}/in")
        events = feeds.read_stream(spark, f"{work}/in", schema=visits.EVENTS_SCHEMA, files_per_batch=2)
        visits.visits_stream(events, f"{work}/out", f"{work}/ck", merge_every=1)


def brute(rows):
    """Closed visits of (user, time, type) rows, one row after the other."""
    rows = sorted((u, t, k == "purchase") for u, t, k in rows if u is not None and t is not None)
    found = []
    for user, ts, bought in rows:
        if found and found[-1][0] == user and ts - found[-1][2] <= timedelta(minutes=30):
            found[-1][2:] = [ts, found[-1][3] + 1, found[-1][4] + bought]
        else:
            found.append([user, ts, ts, 1, int(bought)])
    last = max(r[1] for r in rows)
    return sorted(tuple(v) for v in found if last - v[2] > timedelta(minutes=30))


def test_visits_equal_a_row_by_row_search_in_any_order(spark, odd_dir):
    events = read_table(spark, odd_dir, "events")
    part = F.pmod(F.xxhash64("event_id", "ts"), F.lit(3))
    work = new_work_dir(spark, "visits-test")
    run_visits(spark, [events.where(part == i).repartition(3) for i in range(3)], work)
    want = brute([tuple(r) for r in events.select("user_id", "ts", "event_type").collect()])
    assert sorted(map(tuple, visits.closed_visits(spark, f"{work}/out").collect())) == want


def test_a_late_event_joins_two_visits_and_is_reported(spark):
    def events(*minutes):
        rows = [(m, NOON + timedelta(minutes=m), 1, "purchase" if m == 25 else "view", None, None) for m in minutes]
        return spark.createDataFrame(rows, visits.EVENTS_SCHEMA).coalesce(1)

    work = new_work_dir(spark, "visits-test")
    run_visits(spark, [events(0, 50, 200)], work)
    assert [r.n_events for r in visits.closed_visits(spark, f"{work}/out").orderBy("started_at").collect()] == [1, 1]
    assert visits.late_events(spark, f"{work}/out").count() == 0
    run_visits(spark, [events(25, 230)], work)
    assert [tuple(r) for r in visits.closed_visits(spark, f"{work}/out").collect()] == [
        (1, NOON, NOON + timedelta(minutes=50), 3, 1)]  # 200 and 230 are exactly a gap apart, and still open
    assert [r.late_events for r in visits.late_events(spark, f"{work}/out").collect()] == [1]


def test_short_extracts_equal_the_reconciliation_after_a_restart(spark, odd_dir):
    feed, lines, manifests = order_feed(spark, odd_dir), csv_lines(spark, odd_dir), extract_manifests(spark, odd_dir)
    work = new_work_dir(spark, "deliveries-test")
    for i in range(2):
        half = F.pmod(F.xxhash64("extract_id", "line_no"), F.lit(2)) == i
        feed.where(half).select(*FEED_COLUMN_NAMES).repartition(2).write.mode("append").parquet(f"{work}/rows")
        lines.where(half).repartition(2).write.mode("append").parquet(f"{work}/lines")
        deliveries.deliveries_stream(
            feeds.read_stream(spark, f"{work}/rows", files_per_batch=1),
            feeds.read_stream(spark, f"{work}/lines", schema=feeds.LINES_SCHEMA, files_per_batch=1),
            lambda: manifests, f"{work}/out", f"{work}/ck", waiting="0 seconds")
    lost = transfer_reconciliation(manifests, feed_extracts(spark, odd_dir), feed, lines).where("rows_lost > 0")
    want = lost.select("extract_id", "rows_sent", "rows_received", F.col("rows_lost").alias("rows_missing"))
    assert want.count() > 0
    assert rows_of(deliveries.open_alerts(spark, f"{work}/out")) == rows_of(want)
    changes = deliveries.alert_log(spark, f"{work}/out").groupBy("extract_id").agg(
        F.sum(F.when(F.col("change") == "raised", 1).otherwise(-1)).alias("open"), F.count("change").alias("n")).collect()
    short = {r.extract_id for r in want.collect()}
    assert {r.extract_id: (r.open, r.n) for r in changes} == {
        r.extract_id: (1, 1) if r.extract_id in short else (0, 2) for r in changes}


def test_an_alert_waits_is_raised_once_and_withdrawn(spark):
    out = new_work_dir(spark, "deliveries-test")
    manifests = spark.createDataFrame([(1, 2), (2, 0)], "extract_id long, rows_sent long")
    at = lambda minutes: deliveries.review(spark, out, manifests, "30 minutes", NOON + timedelta(minutes=minutes))
    log = lambda: [r.change for r in deliveries.alert_log(spark, out).orderBy("review").collect()]
    at(0)
    at(29)
    assert log() == []
    at(30)
    at(60)
    assert log() == ["raised"]
    line = spark.createDataFrame([(1, "parquet", 1), (1, "parquet", 2)], "extract_id long, format string, line_no long")
    arrived = line.groupBy("extract_id", "format", F.expr("bitmap_bucket_number(line_no)").alias("bucket")).agg(
        F.expr("bitmap_construct_agg(bitmap_bit_position(line_no))").alias("lines"))
    feeds.write_batch(arrived, f"{out}/arrived", 0)
    at(61)
    assert log() == ["raised", "withdrawn"]
    assert deliveries.open_alerts(spark, out).count() == 0

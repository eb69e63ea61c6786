"""Streams end where the batch jobs end, across restarts and late files."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from row_checks import rows_of
from ordersight.operators import summaries as S
from ordersight.operators.enrich import orders_enriched
from ordersight.operators.upsert import order_upsert
from ordersight.session import new_work_dir
from ordersight.sources import csv_extracts as X
from ordersight.sources.feed import FEED_COLUMN_NAMES, csv_lines, feed_extracts, order_feed
from ordersight.streaming import feeds


def land(spark, tables_dir, folder, first: bool):
    """Write the first or second half of the extracts (in arrival order) as files."""
    order = feed_extracts(spark, tables_dir).select(
        "extract_id", F.row_number().over(Window.orderBy("received_at", "extract_id")).alias("arrival"))
    rows = order_feed(spark, tables_dir).select(*FEED_COLUMN_NAMES).join(order, "extract_id")
    half = F.col("arrival") % 2 == (1 if first else 0)
    rows.where(half).repartition(3, "arrival", "line_no").write.mode("append").parquet(folder)


def run_twice(spark, tables_dir, start):
    """Land half the files, run, then land the rest and restart from the checkpoint."""
    work = new_work_dir(spark, "stream-test")
    for first in (True, False):
        land(spark, tables_dir, f"{work}/in", first)
        start(feeds.read_stream(spark, f"{work}/in", files_per_batch=2), work)
    return work


def test_order_upsert_stream(spark, odd_dir):
    extracts = feed_extracts(spark, odd_dir)
    work = run_twice(spark, odd_dir, lambda rows, w: feeds.order_upsert_stream(
        rows, lambda: extracts, f"{w}/out", f"{w}/ck", merge_every=2))
    want = order_upsert(order_feed(spark, odd_dir), extracts)
    assert rows_of(feeds.current_orders(spark, f"{work}/out", extracts)) == rows_of(want)


def test_rows_that_arrive_before_their_extract_is_registered_wait(spark, odd_dir):
    extracts, feed = feed_extracts(spark, odd_dir), order_feed(spark, odd_dir)
    late = feed.agg(F.max("extract_id")).first()[0]
    known = extracts.where(F.col("extract_id") != late)
    work = run_twice(spark, odd_dir, lambda rows, w: feeds.order_upsert_stream(
        rows, lambda: known, f"{w}/out", f"{w}/ck"))
    assert rows_of(feeds.current_orders(spark, f"{work}/out", known)) == rows_of(order_upsert(feed, known))
    assert rows_of(feeds.current_orders(spark, f"{work}/out", extracts)) == rows_of(order_upsert(feed, extracts))


def test_monthly_trend_stream(spark, odd_dir):
    work = run_twice(spark, odd_dir, lambda rows, w: feeds.monthly_trend_stream(rows, f"{w}/out", f"{w}/ck"))
    want = S.monthly_trend(orders_enriched(order_feed(spark, odd_dir)))
    assert rows_of(feeds.latest_batch(spark, f"{work}/out")) == rows_of(want)


def test_kpis_stream(spark, odd_dir):
    work = run_twice(spark, odd_dir, lambda rows, w: feeds.kpis_stream(rows, f"{w}/out", f"{w}/ck"))
    want = S.kpis(orders_enriched(order_feed(spark, odd_dir)))
    assert rows_of(feeds.streamed_kpis(spark, f"{work}/out")) == rows_of(want)
    assert feeds.read_batches(spark, f"{work}/out/kpis").count() > 1  # stored as the stream went on


def test_kpis_are_exact_after_every_batch_without_ids_in_memory(spark, odd_dir):
    feed, work = order_feed(spark, odd_dir).select(*FEED_COLUMN_NAMES), new_work_dir(spark, "stream-test")
    thirds, wanted = F.pmod(F.xxhash64("order_id", "line_no"), F.lit(3)), []
    for i in range(3):
        feed.where(thirds == i).coalesce(1).write.mode("append").parquet(f"{work}/in")
        wanted.append(S.kpis(orders_enriched(feed.where(thirds <= i))).select("total_orders", "unique_customers", "total_revenue").first())
    # the second stream starts anew, as if every batch were repeated after a failure
    for run in ("first", "second"):
        query = feeds.kpis_stream(feeds.read_stream(spark, f"{work}/in", files_per_batch=1), f"{work}/out", f"{work}/{run}")
        assert not any(p.stateOperators for p in query.recentProgress)
        stored = feeds.read_batches(spark, f"{work}/out/kpis").orderBy("batch_id")
        assert stored.select("total_orders", "unique_customers", "total_revenue").collect() == wanted


def test_csv_ingest_stream(spark, odd_dir):
    lines = csv_lines(spark, odd_dir)
    work = new_work_dir(spark, "csv-stream-test")
    # lines land in three chunks that mix files and line order
    chunk = F.pmod(F.xxhash64("line_no", "line"), F.lit(3))
    for i in range(3):
        lines.where(chunk == i).write.mode("append").parquet(f"{work}/in")
        feeds.csv_ingest_stream(feeds.read_stream(spark, f"{work}/in", schema=feeds.LINES_SCHEMA,
                                                  files_per_batch=2), f"{work}/out", f"{work}/ck")
    assert rows_of(feeds.streamed_csv_rows(spark, f"{work}/out")) == rows_of(X.load_csv_extracts(lines))
    assert rows_of(feeds.streamed_csv_quarantine(spark, f"{work}/out")) == rows_of(X.quarantine(lines))

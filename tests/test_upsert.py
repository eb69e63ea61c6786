"""Current orders: brute force, order independence and resumable loading."""

from __future__ import annotations

import datetime

import pytest

from row_checks import rows_of
from edge_rows import FEED_SCHEMA
from ordersight.operators.upsert import CURRENT_COLUMNS, order_upsert
from ordersight.plans.resumable import StopRequested, current_table, resumable_extract_load
from ordersight.session import new_work_dir
from ordersight.sources.feed import feed_extracts, order_feed

T = datetime.datetime


def test_latest_export_wins_and_ties(spark):
    # Made-up rows: extract 2 is exported after extract 3 but arrives later; ties on
    # export time go to the higher extract id, then the higher line.
    extracts = spark.createDataFrame([
        (1, T(2024, 1, 1)), (2, T(2024, 3, 1)), (3, T(2024, 2, 1)), (4, T(2024, 3, 1))],
        "extract_id bigint, exported_at timestamp_ntz")
    base = ("2024-01-01", "C", "Consumer", "P", "N", "Cat", "Sub", "R", "City", 1, 1.0, 0.0, 0.0)

    def row(e, line, oid, returned):
        d, c, s, p, n, cat, sub, r, city, u, price, disc, ship = base
        return (e, line, oid, datetime.date(2024, 1, 1), c, s, p, n, cat, sub, r, city, u, price, disc, ship,
                returned)

    feed = spark.createDataFrame([
        row(1, 1, "A", "No"), row(2, 1, "A", "Yes"), row(3, 1, "A", "No"),
        row(2, 2, "B", "No"), row(4, 1, "B", "Yes"),
        row(1, 2, "C", "No"), row(1, 3, "C", "Yes"), row(1, 3, "C", "Yes"),
        row(1, 4, None, "Yes"),
    ], FEED_SCHEMA)
    got = {r.order_id: (r.extract_id, r.line_no, r.returned) for r in order_upsert(feed, extracts).collect()}
    assert got == {"A": (2, 1, "Yes"), "B": (4, 1, "Yes"), "C": (1, 3, "Yes")}


def test_result_does_not_depend_on_input_order(spark, odd_dir):
    feed, extracts = order_feed(spark, odd_dir), feed_extracts(spark, odd_dir)
    a = rows_of(order_upsert(feed, extracts))
    b = rows_of(order_upsert(feed.repartition(7).orderBy("line_no"), extracts))
    assert a == b


@pytest.mark.parametrize("stop_at", [(2, "table"), (2, "log"), (4, "log")])
def test_resumable_load_survives_stops(spark, small_dir, stop_at):
    feed, extracts = order_feed(spark, small_dir), feed_extracts(spark, small_dir)
    state = new_work_dir(spark, "resumable-test")

    def hook(commit_no, stage):
        if (commit_no, stage) == stop_at:
            raise StopRequested(f"stop at {commit_no} {stage}")

    with pytest.raises(StopRequested):
        resumable_extract_load(feed, extracts, state, extracts_per_commit=3, stop_hook=hook)
    log = resumable_extract_load(feed, extracts, state, extracts_per_commit=3).collect()
    assert sorted(r.seq for r in log) == list(range(1, len(log) + 1))
    assert len({r.extract_id for r in log}) == len(log)
    assert sum(r.n_rows for r in log) == feed.count()
    want = order_upsert(feed, extracts).select(*CURRENT_COLUMNS)
    assert rows_of(current_table(spark, state).select(*CURRENT_COLUMNS)) == rows_of(want)


def test_combined_upsert_without_csv_rows_equals_parquet_upsert(spark, odd_dir):
    from ordersight.operators.upsert import combined_order_upsert
    feed, extracts = order_feed(spark, odd_dir), feed_extracts(spark, odd_dir)
    no_csv = feed.limit(0)
    assert rows_of(combined_order_upsert(feed, no_csv, extracts)) == rows_of(order_upsert(feed, extracts))

"""Distributed helpers against plain Python: global positions and block-wise running totals."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from edge_rows import edge_feed
from ordersight.operators.positions import with_positions
from ordersight.operators.upsert import running_totals
from ordersight.session import new_work_dir
from ordersight.sources.csv_files import read_orders_csv, write_orders_csv
from ordersight.sources.feed import ORDER_COLUMN_NAMES


def test_positions_follow_the_order(spark):
    rnd = random.Random(3)
    # a skewed key: half the rows share one value of `a`
    rows = [(rnd.choice([0] * 10 + list(range(1, 40))), i, rnd.random()) for i in range(2000)]
    df = spark.createDataFrame(rows, "a int, b int, x double")
    order = [F.col("a").desc(), F.col("b").asc()]
    got = {(r.a, r.b): r.position for r in with_positions(df, order, num_partitions=7).collect()}
    want = {(a, b): i for i, (a, b, _) in enumerate(sorted(rows, key=lambda t: (-t[0], t[1])), start=1)}
    assert got == want


def test_running_totals_cross_blocks(spark):
    rnd = random.Random(5)
    rows = [(rnd.choice(["m1", "m2", None]), seq, rnd.randint(-5, 9)) for seq in range(1, 60)]
    df = spark.createDataFrame(rows, "month string, seq long, d long")
    got = {(r.month, r.seq): r.total for r in running_totals(df, "month", "seq", {"d": "total"}, block=4).collect()}
    want, acc = {}, {}
    for month, seq, d in sorted(rows, key=lambda t: t[1]):
        acc[month] = acc.get(month, 0) + d
        want[(month, seq)] = acc[month]
    assert got == want


def test_csv_files_round_trip_and_missing_column(spark):
    orders = edge_feed(spark).select(*ORDER_COLUMN_NAMES)
    folder = f"{new_work_dir(spark, 'csv-files-test')}/orders"
    write_orders_csv(orders.select(*reversed(ORDER_COLUMN_NAMES)), folder)
    back = read_orders_csv(spark, folder)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, orders.collect()), key=repr)
    short = f"{new_work_dir(spark, 'csv-files-test')}/short"
    write_orders_csv(orders.drop("shipping_cost"), short)
    try:
        read_orders_csv(spark, short)
        raise AssertionError("a missing column must be reported")
    except ValueError as err:
        assert "shipping_cost" in str(err)

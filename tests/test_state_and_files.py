"""Stored state and files: late extracts, failed writes, positions, long and broken CSV text."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from ordersight.operators.positions import with_positions
from ordersight.operators.quality import extract_timeliness
from ordersight.operators.upsert import CURRENT_COLUMNS, order_upsert
from ordersight.plans.resumable import compact, current_table, resumable_extract_load
from ordersight.session import new_work_dir
from ordersight.sources.csv_extracts import load_csv_extracts
from ordersight.sources.csv_files import read_orders_csv, write_orders_csv
from ordersight.sources.feed import ORDER_COLUMN_NAMES, ORDER_COLUMNS, feed_extracts, order_feed
from ordersight.sources.tables import read_csv, replace_table, write_csv
from row_checks import rows_of


def test_extract_exported_earlier_but_found_later_is_applied(spark, small_dir):
    feed, extracts = order_feed(spark, small_dir), feed_extracts(spark, small_dir)
    present = feed.select("extract_id").distinct().join(extracts, "extract_id").orderBy("exported_at").collect()
    late = present[0].extract_id
    state = new_work_dir(spark, "late-extract")
    first = resumable_extract_load(feed.where(F.col("extract_id") != late), extracts, state).collect()
    assert late not in {r.extract_id for r in first}
    log = resumable_extract_load(feed, extracts, state, extracts_per_commit=2).collect()
    assert {r.extract_id: r.seq for r in log} == {r.extract_id: i + 1 for i, r in enumerate(present)}
    want = rows_of(order_upsert(feed, extracts).select(*CURRENT_COLUMNS))
    assert rows_of(current_table(spark, state).select(*CURRENT_COLUMNS)) == want
    compact(spark, state)
    assert rows_of(current_table(spark, state).select(*CURRENT_COLUMNS)) == want


def test_failed_write_keeps_the_stored_table(spark):
    replace_table(spark.range(5), "kept_after_failure")
    broken = spark.range(5).select(F.when(F.col("id") < 3, F.col("id")).otherwise(
        F.raise_error(F.lit("made up to fail")).cast("long")).alias("id"))
    with pytest.raises(Exception, match="made up to fail"):
        replace_table(broken, "kept_after_failure")
    assert spark.table("ordersight.kept_after_failure").count() == 5
    doubled = replace_table(spark.table("ordersight.kept_after_failure").selectExpr("id * 2 AS id"), "kept_after_failure")
    assert sorted(r.id for r in doubled.collect()) == [0, 2, 4, 6, 8]


def test_positions_are_complete_over_many_rows(spark):
    rows = spark.range(400_000).select(F.xxhash64("id").alias("k"), F.col("id").cast("string").alias("text"))
    path = new_work_dir(spark, "positions-test")
    with_positions(rows, [F.col("k")], num_partitions=9).write.parquet(path)
    stored = spark.read.parquet(path)
    assert stored.agg(F.count_distinct("position"), F.min("position"), F.max("position")).first()[:] == (400_000, 1, 400_000)
    ordered = [r.k for r in stored.orderBy("position").select("k").collect()]
    assert ordered == sorted(ordered)


def test_very_long_quoted_field_loads(spark):
    name = 'x""y,' * 20_000  # made up: a field far longer than any real name
    values = {c: "1" for c in ORDER_COLUMN_NAMES} | {"date": "2024-01-02", "product_name": f'"{name}"'}
    lines = spark.createDataFrame([(1, 1, ",".join(values)), (1, 2, ",".join(values.values()))],
                                  "extract_id long, line_no int, line string")
    assert load_csv_extracts(lines).first().product_name == 'x"y,' * 20_000


def test_files_with_different_column_orders_bind_by_name(spark):
    path = new_work_dir(spark, "csv-orders")
    row = {c: "1" for c in ORDER_COLUMN_NAMES} | {"date": "2024-01-02", "city": "Pune"}
    for names in (list(row), list(row)[::-1]):
        text = ",".join(names) + "\n" + ",".join(row[n] for n in names)
        spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("append").text(path)
    got = read_orders_csv(spark, path).collect()
    assert [(r.city, r.date, r.units) for r in got] == [("Pune", datetime.date(2024, 1, 2), 1)] * 2


def test_order_files_keep_line_breaks_in_text(spark):
    # made-up names, untidy on purpose
    names = ['Lamp\nwith "shade", red', "a\r\nb", "plain", None, "", " edge "]
    rows = spark.createDataFrame([(n, i) for i, n in enumerate(names)], "product_name string, units int")
    orders = rows.select(*[F.col(c) if c in rows.columns else F.lit(None).cast(kind).alias(c) for c, kind in ORDER_COLUMNS])
    alike, mixed = new_work_dir(spark, "csv-breaks"), new_work_dir(spark, "csv-breaks")
    write_orders_csv(orders, f"{alike}/in")
    write_orders_csv(orders.where("units < 3"), f"{mixed}/a")
    write_orders_csv(orders.where("units >= 3").select(*reversed(ORDER_COLUMN_NAMES)), f"{mixed}/b")
    assert rows_of(read_orders_csv(spark, f"{alike}/in")) == rows_of(orders)
    assert rows_of(read_orders_csv(spark, f"{mixed}/*")) == rows_of(orders)


def test_text_with_line_breaks_survives_an_export(spark):
    path = new_work_dir(spark, "csv-export")
    rows = spark.createDataFrame([("a\nb", 1), ('c "d", e', 2)], "name string, n long")
    write_csv(rows, path)
    assert rows_of(read_csv(spark, path, schema_like=rows)) == rows_of(rows)


def test_delays_do_not_depend_on_the_session_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:  # two hours over the change to summer time
        extracts = spark.sql("SELECT 'shop' AS source, TIMESTAMP_NTZ '2024-03-10 01:00:00' AS exported_at, "
                             "TIMESTAMP_NTZ '2024-03-10 03:00:00' AS received_at")
        assert extract_timeliness(extracts).first().max_delay_minutes == 120.0
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_written_files_are_bounded(spark, odd_dir):
    orders = order_feed(spark, odd_dir).select(*ORDER_COLUMN_NAMES).limit(10).coalesce(1)
    folder = f"{new_work_dir(spark, 'bounded-csv-test')}/in"
    write_orders_csv(orders, folder, rows_per_file=4)
    assert spark.read.text(folder).select("_metadata.file_path").distinct().count() == 3
    assert read_orders_csv(spark, folder).count() == 10

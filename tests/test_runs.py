"""Whole runs, exports, stored tables and SQL over the view."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from row_checks import rows_of
from edge_rows import FEED_SCHEMA
from ordersight.operators import summaries as S
from ordersight.operators.enrich import orders_enriched
from ordersight.plans import runs, storage_jobs
from ordersight.session import new_work_dir
from ordersight.sources.feed import ORDER_COLUMN_NAMES, feed_extracts, order_feed
from ordersight.sources.tables import current_version, qualified, read_csv, replace_table, write_csv


def test_report_run_counts(spark, tiny_dir):
    feed = order_feed(spark, tiny_dir)
    got = {r.name: r.n_rows for r in runs.report_run(feed, new_work_dir(spark, "run-test")).collect()}
    e = orders_enriched(feed)
    assert got["kpis"] == 1 and got["report_kpis"] == 6 and got["month_extremes"] == 1
    assert got["monthly_trend"] == got["report_monthly"] == got["monthly_series"] == S.monthly_trend(e).count()
    assert got["product_returns"] == got["report_returns"] == S.product_returns(e).count()
    assert got["return_watchlist"] == min(8, got["product_returns"])
    assert len(got) == 17
    no_charts = runs.report_run(feed, new_work_dir(spark, "run-test"), charts=False).collect()
    assert {r.name for r in no_charts} == set(got) - set(runs.CHARTS)


def test_short_layout(spark, tiny_dir):
    out = new_work_dir(spark, "exports-test")
    counts = runs.run_all_exports(order_feed(spark, tiny_dir), out, short=True).collect()
    assert len(counts) == 7
    seg = spark.read.option("header", "true").csv(current_version(spark, f"{out}/by_segment"))
    assert "rev_per_customer" in seg.columns and "revenue_per_customer" not in seg.columns
    assert "rank" not in spark.read.option("header", "true").csv(current_version(spark, f"{out}/top_products")).columns


def test_csv_round_trip_keeps_text(spark):
    # Made-up values with commas, quotes, accents, edge spaces, empty text and NULLs.
    df = spark.createDataFrame(
        [("a,b", ' "q" ', "è", 1, None), ("", None, "x ", 2, "1.50"), (None, "plain", "", None, "-0.01")],
        "region string, city string, note string, n bigint, amount string").selectExpr(
        "region", "city", "note", "n", "CAST(amount AS DECIMAL(38,2)) AS amount")
    back = runs.result_csv_export(df, f"{new_work_dir(spark, 'csv-test')}/out")
    assert rows_of(back) == rows_of(df)
    assert back.dtypes == df.dtypes


def test_a_later_export_is_what_readers_see(spark):
    path = new_work_dir(spark, "export-twice")
    first, second = spark.range(5), spark.range(3, 6)
    assert rows_of(runs.result_csv_export(first, path)) == rows_of(first)
    assert rows_of(runs.result_csv_export(second, path)) == rows_of(second)
    broken = spark.range(2).select(F.raise_error(F.lit("made up to fail")).cast("long").alias("id"))
    with pytest.raises(Exception, match="made up to fail"):
        write_csv(broken, path)
    assert rows_of(read_csv(spark, path, schema_like=second)) == rows_of(second)


def test_result_csv_export_equals_by_region(spark, odd_dir):
    by_region = S.by_region(orders_enriched(order_feed(spark, odd_dir)))
    back = runs.result_csv_export(by_region, f"{new_work_dir(spark, 'csv-test')}/by_region")
    assert rows_of(back) == rows_of(by_region)


def test_table_replace_keeps_only_the_last_load(spark, tiny_dir):
    feed, extracts = order_feed(spark, tiny_dir), feed_extracts(spark, tiny_dir)
    ids = sorted(r.extract_id for r in feed.select("extract_id").distinct().collect())
    first = storage_jobs.table_replace(feed, extracts, extract_id=ids[0], table="replace_test").collect()
    second = storage_jobs.table_replace(feed, extracts, extract_id=ids[1], table="replace_test").collect()
    stored = spark.table(qualified("replace_test"))
    assert stored.count() == second[0].n_rows == feed.where(f"extract_id = {ids[1]}").count()
    assert first[0].extract_id == ids[0] and stored.columns == ORDER_COLUMN_NAMES


def test_enriched_table_write_round_trip(spark, tiny_dir):
    feed = order_feed(spark, tiny_dir)
    back = storage_jobs.enriched_table_write(feed, table="enriched_test")
    assert rows_of(back) == rows_of(orders_enriched(feed))


def test_sql_script_run_is_idempotent(spark, tiny_dir):
    replace_table(order_feed(spark, tiny_dir).select(*ORDER_COLUMN_NAMES), "script_orders")
    a = {r.name: r.n_rows for r in runs.sql_script_run(spark, table="script_orders", view="script_view").collect()}
    b = {r.name: r.n_rows for r in runs.sql_script_run(spark, table="script_orders", view="script_view").collect()}
    assert a == b and len(a) == 7 and a["kpis"] == 1


def test_sql_on_view_answers_user_sql(spark):
    from edge_rows import EDGE_ROWS
    feed = spark.createDataFrame(EDGE_ROWS, FEED_SCHEMA)
    got = runs.sql_on_view(feed, "SELECT count(*) AS n, CAST(sum(revenue) AS STRING) AS r FROM orders_enriched")
    assert [tuple(x) for x in got.collect()] == [(6, "5.54")]


def test_stakeholder_report_sections(spark, tiny_dir):
    report = runs.stakeholder_report(order_feed(spark, tiny_dir))
    sections = {r.section for r in report.select("section").distinct().collect()}
    assert sections == {"1_kpis", "2_monthly", "3_extremes", "4_top_products", "5_returns", "6_how_to"}
    assert report.where("section = '1_kpis'").count() == 3 + 6

"""Wide rows are shuffled once, not reduced in vain before, and only with the columns that are needed."""

from __future__ import annotations

from pyspark.sql import functions as F

from ordersight.operators import quality as Q
from ordersight.operators.cleaning import standardised_orders
from ordersight.operators.history import order_history
from ordersight.operators.upsert import combined_order_upsert, order_upsert
from ordersight.plans import jobs
from ordersight.plans.all_sources import clean_current_orders
from ordersight.plans.resumable import current_table, extract_winners, resumable_extract_load
from ordersight.session import new_work_dir
from ordersight.sources.csv_extracts import load_csv_extracts, quarantine
from ordersight.sources.feed import ORDER_COLUMN_NAMES, feed_extracts, order_feed
from ordersight.streaming import feeds


def plan_of(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def reduces_after_shuffle(df, capsys) -> bool:
    """Whether no aggregate runs before the rows are dealt by their key."""
    above, below = plan_of(df, capsys).split("Exchange hashpartitioning(", 1)
    return ("Aggregate" in above or "Window" in above) and "Aggregate" not in below


def test_orders_are_reduced_after_the_shuffle(spark, odd_dir, capsys):
    assert reduces_after_shuffle(order_upsert(order_feed(spark, odd_dir), feed_extracts(spark, odd_dir)), capsys)


def test_orders_of_both_formats_are_reduced_after_the_shuffle(spark, odd_dir, capsys):
    feed = order_feed(spark, odd_dir)
    assert reduces_after_shuffle(combined_order_upsert(feed, feed, feed_extracts(spark, odd_dir)), capsys)


def test_applied_extracts_are_reduced_after_the_shuffle(spark, tiny_dir, capsys):
    state = new_work_dir(spark, "applied-test")
    resumable_extract_load(order_feed(spark, tiny_dir), feed_extracts(spark, tiny_dir), state)
    assert reduces_after_shuffle(current_table(spark, state), capsys)


def test_orders_of_a_commit_are_shuffled_once(spark, odd_dir, capsys):
    extracts = feed_extracts(spark, odd_dir).select("extract_id", "exported_at")
    batch = spark.createDataFrame(extracts.collect(), extracts.schema)
    winners = extract_winners(order_feed(spark, odd_dir), batch)
    assert plan_of(winners, capsys).count("Exchange hashpartitioning(") == 1


def test_split_csv_records_are_not_shuffled(spark, capsys):
    # two made-up lines, whose size Spark does not know beforehand
    lines = spark.createDataFrame([(1, 1, ",".join(ORDER_COLUMN_NAMES)), (1, 2, "A" + "," * 14)], feeds.LINES_SCHEMA)
    for rows in (load_csv_extracts(lines), quarantine(lines)):
        assert "SortMergeJoin" not in plan_of(rows, capsys)


def test_history_is_reduced_after_one_shuffle(spark, odd_dir, capsys):
    history = order_history(order_feed(spark, odd_dir), feed_extracts(spark, odd_dir))
    assert reduces_after_shuffle(history, capsys)
    assert plan_of(history, capsys).count("Exchange hashpartitioning(") == 1


def test_repeated_lines_are_dropped_after_the_shuffle(spark, odd_dir, capsys):
    assert reduces_after_shuffle(Q.drop_repeated_deliveries(order_feed(spark, odd_dir)), capsys)


def test_lines_are_cleaned_after_one_shuffle(spark, odd_dir, capsys):
    assert reduces_after_shuffle(standardised_orders(order_feed(spark, odd_dir)), capsys)


def test_all_deliveries_are_shuffled_by_order_only(spark, odd_dir, capsys):
    feed, extracts = order_feed(spark, odd_dir), feed_extracts(spark, odd_dir)
    dropped = feed.withColumns({"file_no": F.col("extract_id"), "record_no": F.col("line_no").cast("long")})
    assert "hashpartitioning(extract_id" not in plan_of(clean_current_orders(feed, dropped, extracts), capsys)


def test_current_kpis_shuffle_only_what_they_read(spark, odd_dir, capsys):
    assert "product_name" not in plan_of(jobs.current_kpis_job(spark, odd_dir), capsys)


def test_current_trend_shuffles_only_what_it_reads(spark, odd_dir, capsys):
    assert "customer_id" not in plan_of(jobs.current_monthly_trend_job(spark, odd_dir), capsys)


def test_orders_for_price_changes_carry_only_what_is_compared(spark, odd_dir, capsys):
    columns = ["product_id", "date", "unit_price"]
    current = jobs.current_orders(spark, odd_dir, columns)
    assert reduces_after_shuffle(current, capsys)
    assert current.columns == ["order_id", *columns, "extract_id", "line_no"]
    assert "product_name" not in plan_of(current, capsys)


def test_prices_of_a_day_are_reduced_after_the_shuffle(spark, odd_dir, capsys):
    below = plan_of(jobs.price_changes_job(spark, odd_dir), capsys).rsplit("partial_max", 1)[1]
    assert "Exchange hashpartitioning(product_id" in below.split("FileScan")[0]


def test_orders_for_the_current_trend_are_reduced_after_the_shuffle(spark, odd_dir, capsys):
    assert reduces_after_shuffle(jobs.current_orders(spark, odd_dir, jobs.AMOUNT_COLUMNS), capsys)


def test_scoring_shuffles_no_orders(spark, tiny_dir, capsys):
    assert "hashpartitioning(" not in plan_of(jobs.return_risk_scores_job(spark, tiny_dir), capsys)


def test_streamed_orders_are_read_as_merged(spark, odd_dir, capsys):
    work, extracts = new_work_dir(spark, "merged-test"), feed_extracts(spark, odd_dir)
    order_feed(spark, odd_dir).write.parquet(f"{work}/in")
    feeds.order_upsert_stream(feeds.read_stream(spark, f"{work}/in"), lambda: extracts, f"{work}/out", f"{work}/ck")
    assert "hashpartitioning(order_id" not in plan_of(feeds.current_orders(spark, f"{work}/out", extracts), capsys)

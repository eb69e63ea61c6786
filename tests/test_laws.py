"""Laws that tie results together, checked on the odd tables."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from row_checks import rows_of
from ordersight.operators import breakdowns as B
from ordersight.operators import quality as Q
from ordersight.operators import summaries as S
from ordersight.operators.enrich import orders_enriched
from ordersight.operators.upsert import monthly_restatements, order_upsert
from ordersight.sources.feed import feed_extracts, order_feed


def total(df, column):
    return df.agg(F.sum(column)).first()[0]


def test_revenue_agrees_across_summaries(spark, odd_dir):
    e = orders_enriched(order_feed(spark, odd_dir))
    kpis = S.kpis(e).first()
    for summary in (S.monthly_trend(e), S.by_category(e), S.by_region(e), S.by_segment(e)):
        assert total(summary, "revenue") == kpis.total_revenue
    assert total(S.monthly_trend(e), "net_revenue") == kpis.total_net_revenue
    rates = [r.return_rate_pct for r in S.by_region(e).collect()]
    assert all(0 <= r <= 100 for r in rates)


def test_rollups_add_up(spark, odd_dir):
    e = orders_enriched(order_feed(spark, odd_dir))
    rows = B.region_rollup(e).collect()
    cities = [r for r in rows if r.level == "city"]
    regions = {r.region: r for r in rows if r.level == "region"}
    grand = [r for r in rows if r.level == "total"][0]
    for region, sub in regions.items():
        mine = [c for c in cities if c.region == region]
        assert sum(c.orders for c in mine) == sub.orders
    assert sum(r.orders for r in regions.values()) == grand.orders
    assert grand.revenue == S.kpis(e).first().total_revenue


def test_reconciliation_and_monthly_splits_add_up(spark, odd_dir):
    feed, extracts = order_feed(spark, odd_dir), feed_extracts(spark, odd_dir)
    assert total(Q.extract_reconciliation(feed, extracts), "n_rows") == feed.count()
    e = orders_enriched(feed)
    by_month = {r.month: r.orders for r in S.monthly_trend(e).collect()}
    split = B.monthly_by_region(e).groupBy("month").agg(F.sum("orders").alias("o")).collect()
    assert {r.month: r.o for r in split} == by_month


def test_current_orders_laws(spark, odd_dir):
    feed, extracts = order_feed(spark, odd_dir), feed_extracts(spark, odd_dir)
    current = order_upsert(feed, extracts)
    ce = orders_enriched(current)
    assert S.kpis(ce).first().total_orders == current.count()
    assert total(S.monthly_trend(ce), "orders") == current.count()
    last = (monthly_restatements(feed, extracts)
            .withColumn("_r", F.row_number().over(Window.partitionBy("month").orderBy(F.desc("seq"))))
            .where("_r = 1"))
    want = {r.month: r.revenue for r in S.monthly_trend(ce).collect()}
    got = {r.month: r.revenue_after for r in last.collect()}
    # a month whose revenue never left NULL has no restatement row
    assert all(got[m] == want.get(m) for m in got)
    assert all(m in got for m, v in want.items() if v is not None)


def test_results_do_not_depend_on_partitioning(spark, odd_dir):
    feed = order_feed(spark, odd_dir)
    shuffled = feed.repartition(13, "line_no").sortWithinPartitions(F.rand(7))
    for build in (S.kpis, S.by_segment, S.product_returns, B.customer_summary):
        assert rows_of(build(orders_enriched(feed))) == rows_of(build(orders_enriched(shuffled)))

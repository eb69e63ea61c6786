"""Row amounts and summaries on hand-built rows whose results are worked out by hand."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from edge_rows import edge_feed
from ordersight.operators import breakdowns as B
from ordersight.operators import charts as C
from ordersight.operators import quality as Q
from ordersight.operators import summaries as S
from ordersight.operators.enrich import orders_enriched


def dec(x):
    return None if x is None else Decimal(x)


def test_row_amounts(spark):
    rows = orders_enriched(edge_feed(spark)).orderBy("line_no").collect()
    got = [(r.revenue, r.net_revenue, r.is_returned) for r in rows]
    assert got == [
        (dec("1.01"), dec("1.01"), 0),   # an exact half cent rounds away from zero
        (dec("1.01"), dec("-1.00"), 1),  # net from the unrounded product, not -0.99
        (dec("2.02"), dec("2.02"), 0),   # lower-case yes is not a return
        (dec("0.00"), dec("-1.00"), 0),
        (dec("1.50"), None, 0),
        (None, None, 1),
    ]
    assert [r.month for r in rows] == ["2025-01", "2025-01", "2025-02", "2025-03", None, "2025-04"]


def test_kpis(spark):
    r = S.kpis(orders_enriched(edge_feed(spark))).collect()
    assert [tuple(x) for x in r] == [(4, 3, dec("5.54"), dec("1.03"), dec("40.00"), dec("33.33"))]


def test_kpis_empty_input(spark):
    empty = edge_feed(spark).limit(0)
    r = S.kpis(orders_enriched(empty)).collect()
    assert [tuple(x) for x in r] == [(0, 0, None, None, None, None)]


def test_monthly_trend(spark):
    r = [tuple(x) for x in S.monthly_trend(orders_enriched(edge_feed(spark))).collect()]
    assert r == [
        (None, 1, dec("1.50"), None, dec("0.00")),
        ("2025-01", 2, dec("2.02"), dec("0.01"), dec("50.00")),
        ("2025-02", 1, dec("2.02"), dec("2.02"), dec("0.00")),
        ("2025-03", 0, dec("0.00"), dec("-1.00"), dec("0.00")),
        ("2025-04", 1, None, None, dec("100.00")),
    ]


def test_by_segment(spark):
    r = [tuple(x) for x in S.by_segment(orders_enriched(edge_feed(spark))).collect()]
    assert r == [
        ("Trade", 2, 2, dec("3.03"), dec("1.52")),
        ("Retail", 2, 3, dec("2.51"), dec("1.26")),
        ("Guest", 0, 0, dec("0.00"), None),
    ]


def test_product_returns_and_watchlist(spark):
    e = orders_enriched(edge_feed(spark))
    r = [tuple(x) for x in S.product_returns(e).collect()]
    assert r == [("Lamp", "Home", 2, 1, dec("50.00"), dec("1.01"))]
    w = [tuple(x) for x in C.return_watchlist(S.product_returns(e, min_orders=0)).collect()]
    assert [x[1:3] for x in w] == [("Rug", "Home"), ("Lamp", "Home"), ("Lamp", "Office"), ("Mat", "Home")]
    assert [x[4] for x in w] == ["high", "high", "low", "low"]


def test_top_products_order(spark):
    r = S.top_products(orders_enriched(edge_feed(spark))).collect()
    assert [(x.rank, x.product_name, x.category) for x in r] == [
        (1, "Lamp", "Office"), (2, "Lamp", "Home"), (3, "Mat", "Home"), (4, "Rug", "Home")]


def test_month_extremes_and_region_totals(spark):
    e = orders_enriched(edge_feed(spark))
    assert [tuple(x) for x in C.month_extremes(S.monthly_trend(e)).collect()] == [("2025-01", "2025-03")]
    assert [tuple(x)[:2] for x in C.region_totals(S.by_region(e)).collect()] == [
        ("N", dec("2.02")), ("S", dec("2.02"))]


def test_month_extremes_without_revenue(spark):
    e = orders_enriched(edge_feed(spark).where("discount IS NULL"))
    assert [tuple(x) for x in C.month_extremes(S.monthly_trend(e)).collect()] == [(None, None)]


def test_key_violations(spark):
    assert [tuple(x) for x in Q.key_violations(edge_feed(spark)).collect()] == [("X2", 2, 1)]


def test_rollup_adds_up(spark):
    e = orders_enriched(edge_feed(spark))
    rows = B.category_rollup(e).collect()
    total = [r for r in rows if r.level == "total"]
    assert len(total) == 1 and total[0].revenue == dec("5.54") and total[0].orders == 5
    cats = {r.category: r.revenue for r in rows if r.level == "category"}
    assert cats == {"Home": dec("3.52"), "Office": dec("2.02")}


def test_band_edges(spark):
    df = spark.createDataFrame([(Decimal("10.00"),), (Decimal("10.01"),), (Decimal("20.00"),), (Decimal("20.01"),)],
                               "r decimal(10,2)")
    assert [x.b for x in df.select(C.rate_band(df.r).alias("b")).collect()] == ["low", "medium", "medium", "high"]


def test_month_extremes_tie_goes_to_null_month_first(spark):
    monthly = spark.createDataFrame(
        [(None, Decimal("5.00")), ("2024-01", Decimal("5.00")), ("2024-02", Decimal("1.00")),
         ("2024-03", Decimal("1.00")), ("2024-04", None)],
        "month string, revenue decimal(38,2)")
    assert [tuple(x) for x in C.month_extremes(monthly).collect()] == [(None, "2024-02")]


def test_tie_at_the_top_k_cut(spark):
    # Made-up rows: twelve products with the same net revenue; the first ten by
    # name, then category, are kept.
    from edge_rows import FEED_SCHEMA
    import datetime
    products = [(f"Item {c}", "Z") for c in "KJIHGFEDCB"] + [("Item A", "Z"), ("Item A", "Y")]
    rows = [(1, i, f"O{i}", datetime.date(2025, 1, 1), "C", "Retail", f"P{i}", name, cat, "S", "N", "A",
             1, 10.0, 0.0, 0.0, "No")
            for i, (name, cat) in enumerate(products, start=1)]
    top = S.top_products(orders_enriched(spark.createDataFrame(rows, FEED_SCHEMA))).collect()
    got = [(r.rank, r.product_name, r.category) for r in top]
    names = sorted({(r[7], r[8]) for r in rows})
    assert got == [(i, n, c) for i, (n, c) in enumerate(names[:10], start=1)]
    assert got[0][1:] == ("Item A", "Y") and got[1][1:] == ("Item A", "Z")


def test_zero_total_gives_null_share(spark):
    feed = edge_feed(spark).withColumn("discount", F.lit(1.0))
    shares = {r.revenue_share_pct for r in S.by_category(orders_enriched(feed)).collect()}
    assert shares == {None}
    mix = {r.share_pct for r in C.category_mix(S.by_category(orders_enriched(feed))).collect()}
    assert mix == {None}


def test_rollups_of_no_rows_keep_the_total(spark):
    e = orders_enriched(edge_feed(spark).limit(0))
    assert [tuple(r) for r in B.category_rollup(e).collect()] == [("total", None, None, 0, None, None)]
    assert [tuple(r) for r in B.region_rollup(e).collect()] == [("total", None, None, 0, None, None, None)]

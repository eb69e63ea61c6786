"""The seven headline summaries over enriched order rows.

Each function takes the enriched rows (`orders_enriched`) and returns a lazy
DataFrame. Grouped measures are sums and counts, which Spark pre-aggregates
map-side, so a hot key (one reseller, one best-selling product) costs one row
per map partition in the shuffle, not all its rows. Ratios are derived from
the totals afterwards with exact integer rounding.

Every query has a DuckDB statement beside it (`*_SQL`) over the raw
`order_feed` table that states the same result independently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import measures as M
from ..functions.money import TOTAL_TYPE
from ..functions.sqltext import cents, enriched_select, pct, ratio


def kpis(enriched: DataFrame, unique_orders: bool = False) -> DataFrame:
    """One row: distinct orders and customers, gross and net revenue, mean discount, return rate.

    The distinct counts and the sums are two aggregates over disjoint columns,
    joined as two single rows. Parquet reads each column set once either way,
    but the sums then stay a plain global aggregate instead of riding through
    the Expand and shuffle that exact distinct counts need. Empty input gives
    (0, 0, NULL, NULL, NULL, NULL). With `unique_orders` no order id repeats:
    counting them is enough, and one aggregate reads the rows once.
    """
    ids = [F.countDistinct("order_id").alias("total_orders"), F.countDistinct("customer_id").alias("unique_customers")]
    sums = [
        M.revenue_total().alias("total_revenue"),
        M.net_revenue_total().alias("total_net_revenue"),
        M.discount_total().alias("_discounts"),
        F.count("discount").alias("_disc_n"),
        M.returns_count().alias("_returns"),
        M.row_count().alias("_rows"),
    ]
    if unique_orders:
        row = enriched.agg(F.count("order_id").alias("total_orders"), *ids[1:], *sums)
    else:
        row = one_row_join(enriched.agg(*ids), enriched.agg(*sums))
    return row.select(
        "total_orders", "unique_customers", "total_revenue", "total_net_revenue",
        M.mean_discount_pct(F.col("_discounts"), F.col("_disc_n")).alias("avg_discount_pct"),
        M.return_rate(F.col("_returns"), F.col("_rows")).alias("return_rate_pct"),
    )


def one_row_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Put two single-row results side by side (an equi-join on a constant key)."""
    return (left.withColumn("_one", F.lit(1))
            .join(right.withColumn("_one", F.lit(1)), "_one")
            .drop("_one"))


def monthly_trend(enriched: DataFrame) -> DataFrame:
    """Per order month: orders, revenue, net revenue, return rate; NULL month is one group."""
    grouped = enriched.groupBy("month").agg(*M.trend_measures())
    return M.finish_rate(grouped).orderBy(F.col("month").asc_nulls_first())


def by_category(enriched: DataFrame) -> DataFrame:
    """Per (category, sub_category): orders, units, revenue and its share of all revenue."""
    grouped = enriched.groupBy("category", "sub_category").agg(
        M.orders_count().alias("orders"),
        M.units_sold().alias("units_sold"),
        M.revenue_total().alias("revenue"),
    )
    # The grand total over the grouped rows; the window sees one row per pair.
    grand = F.sum("revenue").over(Window.partitionBy())
    return grouped.withColumn(
        "revenue_share_pct", M.share_pct(F.col("revenue"), grand).cast("decimal(10,2)")
    ).orderBy(F.col("revenue").desc_nulls_last(), F.col("category").asc_nulls_first(),
              F.col("sub_category").asc_nulls_first())


def by_region(enriched: DataFrame) -> DataFrame:
    """Per (region, city): orders, gross and net revenue, return rate."""
    grouped = enriched.groupBy("region", "city").agg(*M.trend_measures())
    return M.finish_rate(grouped).orderBy(
        F.col("revenue").desc_nulls_last(), F.col("region").asc_nulls_first(),
        F.col("city").asc_nulls_first())


def by_segment(enriched: DataFrame) -> DataFrame:
    """Per customer segment (exact text): customers, orders, revenue, revenue per customer."""
    grouped = enriched.groupBy("customer_segment").agg(
        M.customers_count().alias("customers"),
        M.orders_count().alias("orders"),
        M.revenue_total().alias("revenue"),
    )
    return grouped.withColumn(
        "revenue_per_customer", M.amount_per(F.col("revenue"), F.col("customers")).cast(TOTAL_TYPE)
    ).orderBy(F.col("revenue").desc_nulls_last(), F.col("customer_segment").asc_nulls_first())


def _product_totals(enriched: DataFrame) -> DataFrame:
    return enriched.groupBy("product_name", "category")


def product_returns(enriched: DataFrame, min_orders: int = 1) -> DataFrame:
    """Return counts and rate per product (name, category) with more than `min_orders` orders."""
    grouped = _product_totals(enriched).agg(
        M.orders_count().alias("total_orders"),
        M.returns_count().alias("total_returns"),
        M.row_count().alias("_rows"),
        M.returned_revenue_total().alias("returned_revenue"),
    ).where(F.col("total_orders") > F.lit(min_orders))
    return grouped.select(
        "product_name", "category", "total_orders", "total_returns",
        M.return_rate(F.col("total_returns"), F.col("_rows")).alias("return_rate_pct"),
        "returned_revenue",
    ).orderBy(*returns_order())


def returns_order() -> list:
    """Report order of product returns: rate descending, then name and category, NULL first."""
    return [F.col("return_rate_pct").desc_nulls_last(), F.col("product_name").asc_nulls_first(),
            F.col("category").asc_nulls_first()]


def product_sales(enriched: DataFrame) -> DataFrame:
    """Per product (name, category): units sold, gross and net revenue."""
    return _product_totals(enriched).agg(
        M.units_sold().alias("units_sold"),
        M.revenue_total().alias("gross_revenue"),
        M.net_revenue_total().alias("net_revenue"),
    )


def top_products_order() -> list:
    return [F.col("net_revenue").desc_nulls_last(), F.col("product_name").asc_nulls_first(),
            F.col("category").asc_nulls_first()]


def top_products(enriched: DataFrame, k: int = 10) -> DataFrame:
    """The k products with the highest net revenue, ranked 1..k.

    orderBy + limit plans as TakeOrderedAndProject: each partition keeps its
    own top k, so no full sort of the products happens.
    """
    top = product_sales(enriched).orderBy(*top_products_order()).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*top_products_order())))
    return ranked.select("rank", "product_name", "category", "units_sold", "gross_revenue",
                         "net_revenue")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw table `order_feed`.

_E = f"WITH e AS ({enriched_select('order_feed')})"

KPIS_SQL = f"""{_E}
SELECT count(DISTINCT order_id) AS total_orders,
       count(DISTINCT customer_id) AS unique_customers,
       CAST(sum(revenue) AS DECIMAL(38,2)) AS total_revenue,
       CAST(sum(net_revenue) AS DECIMAL(38,2)) AS total_net_revenue,
       CAST({ratio('sum(CAST(discount AS DECIMAL(10,6)) * 1000000)', 'count(discount) * 10000')} AS DECIMAL(10,2)) AS avg_discount_pct,
       CAST({pct('sum(is_returned)', 'count(*)')} AS DECIMAL(10,2)) AS return_rate_pct
FROM e"""

MONTHLY_TREND_SQL = f"""{_E}
SELECT month, count(order_id) AS orders,
       CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue,
       CAST(sum(net_revenue) AS DECIMAL(38,2)) AS net_revenue,
       CAST({pct('sum(is_returned)', 'count(*)')} AS DECIMAL(10,2)) AS return_rate_pct
FROM e GROUP BY month ORDER BY month NULLS FIRST"""

BY_CATEGORY_SQL = f"""{_E}, g AS (
  SELECT category, sub_category, count(order_id) AS orders,
         CAST(sum(units) AS BIGINT) AS units_sold,
         CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue
  FROM e GROUP BY category, sub_category),
t AS (SELECT sum(revenue) AS total FROM g)
SELECT category, sub_category, orders, units_sold, revenue,
       CAST({ratio(cents('revenue') + ' * 100', cents('t.total'))} AS DECIMAL(10,2)) AS revenue_share_pct
FROM g, t"""

BY_REGION_SQL = f"""{_E}
SELECT region, city, count(order_id) AS orders,
       CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue,
       CAST(sum(net_revenue) AS DECIMAL(38,2)) AS net_revenue,
       CAST({pct('sum(is_returned)', 'count(*)')} AS DECIMAL(10,2)) AS return_rate_pct
FROM e GROUP BY region, city"""

BY_SEGMENT_SQL = f"""{_E}, g AS (
  SELECT customer_segment, count(DISTINCT customer_id) AS customers, count(order_id) AS orders,
         CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue
  FROM e GROUP BY customer_segment)
SELECT customer_segment, customers, orders, revenue,
       CAST({ratio(cents('revenue'), 'customers * 100')} AS DECIMAL(38,2)) AS revenue_per_customer
FROM g"""

PRODUCT_RETURNS_SQL = f"""{_E}
SELECT product_name, category, count(order_id) AS total_orders,
       CAST(sum(is_returned) AS BIGINT) AS total_returns,
       CAST({pct('sum(is_returned)', 'count(*)')} AS DECIMAL(10,2)) AS return_rate_pct,
       CAST(coalesce(sum(CASE WHEN is_returned = 1 THEN coalesce(revenue, 0) ELSE 0 END), 0) AS DECIMAL(38,2)) AS returned_revenue
FROM e GROUP BY product_name, category HAVING count(order_id) > 1"""

TOP_PRODUCTS_SQL = f"""{_E}, g AS (
  SELECT product_name, category, CAST(sum(units) AS BIGINT) AS units_sold,
         CAST(sum(revenue) AS DECIMAL(38,2)) AS gross_revenue,
         CAST(sum(net_revenue) AS DECIMAL(38,2)) AS net_revenue
  FROM e GROUP BY product_name, category)
SELECT CAST(row_number() OVER (ORDER BY net_revenue DESC NULLS LAST, product_name ASC NULLS FIRST,
                               category ASC NULLS FIRST) AS INTEGER) AS rank,
       product_name, category, units_sold, gross_revenue, net_revenue
FROM g ORDER BY rank LIMIT 10"""

ORDERS_ENRICHED_SQL = enriched_select("order_feed")

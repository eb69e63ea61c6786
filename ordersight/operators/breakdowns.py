"""Finer breakdowns: month x dimension splits, roll-ups, customers, top products per category."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import measures as M
from ..functions.money import TOTAL_TYPE
from ..functions.sqltext import cents, enriched_select, pct, ratio
from .summaries import product_sales


def monthly_by_category(enriched: DataFrame) -> DataFrame:
    """Per (month, category): orders, units, gross and net revenue."""
    return enriched.groupBy("month", "category").agg(
        M.orders_count().alias("orders"),
        M.units_sold().alias("units_sold"),
        M.revenue_total().alias("revenue"),
        M.net_revenue_total().alias("net_revenue"),
    )


def monthly_by_region(enriched: DataFrame) -> DataFrame:
    """Per (month, region): orders, gross and net revenue, return rate."""
    return M.finish_rate(enriched.groupBy("month", "region").agg(*M.trend_measures()))


def monthly_by_segment(enriched: DataFrame) -> DataFrame:
    """Per (month, segment): distinct customers, orders, revenue, revenue per customer."""
    grouped = enriched.groupBy("month", "customer_segment").agg(
        M.customers_count().alias("customers"),
        M.orders_count().alias("orders"),
        M.revenue_total().alias("revenue"),
    )
    return grouped.withColumn(
        "revenue_per_customer", M.amount_per(F.col("revenue"), F.col("customers")).cast(TOTAL_TYPE))


def monthly_returns(enriched: DataFrame) -> DataFrame:
    """Per month: rows, returns, return rate and returned revenue."""
    grouped = enriched.groupBy("month").agg(
        M.row_count().alias("n_rows"),
        M.returns_count().alias("returns"),
        M.returned_revenue_total().alias("returned_revenue"),
    )
    return grouped.select(
        "month", "n_rows", "returns",
        M.return_rate(F.col("returns"), F.col("n_rows")).alias("return_rate_pct"),
        "returned_revenue",
    )


def _levels(grouping_id, names: list[str]) -> F.Column:
    """Level label from a two-key rollup's grouping id: detail, parent subtotal, total."""
    return (F.when(grouping_id == 0, F.lit(names[0]))
            .when(grouping_id == 1, F.lit(names[1]))
            .otherwise(F.lit(names[2])))


def category_rollup(enriched: DataFrame) -> DataFrame:
    """Sub-category rows, category subtotals and the grand total in one result.

    The order rows are aggregated once to (category, sub_category); the roll-up
    then runs over those few detail rows, so the fact rows are not expanded.
    """
    detail = enriched.groupBy("category", "sub_category").agg(
        M.orders_count().alias("orders"),
        M.units_sold().alias("units_sold"),
        M.revenue_total().alias("revenue"),
    )
    sums = [F.sum("orders").cast("long").alias("orders"),
            F.sum("units_sold").cast("long").alias("units_sold"),
            F.sum("revenue").cast(TOTAL_TYPE).alias("revenue")]
    rolled = detail.rollup("category", "sub_category").agg(*sums, F.grouping_id().alias("_g"))
    parts = rolled.where(F.col("_g") < 3).select(
        _levels(F.col("_g"), ["sub_category", "category", "total"]).alias("level"),
        "category", "sub_category", "orders", "units_sold", "revenue")
    # the grand total is a global aggregate, so it exists even for no rows
    grand = detail.agg(*sums).select(
        F.lit("total").alias("level"), F.lit(None).cast("string").alias("category"),
        F.lit(None).cast("string").alias("sub_category"), "orders", "units_sold", "revenue")
    return parts.unionByName(grand).withColumn(
        "orders", F.coalesce(F.col("orders"), F.lit(0)).cast("long"))


def region_rollup(enriched: DataFrame) -> DataFrame:
    """City rows, region subtotals and the grand total, with exact return rates."""
    detail = enriched.groupBy("region", "city").agg(*M.trend_measures())
    sums = [F.sum("orders").cast("long").alias("orders"),
            F.sum("revenue").cast(TOTAL_TYPE).alias("revenue"),
            F.sum("net_revenue").cast(TOTAL_TYPE).alias("net_revenue"),
            F.sum("_returns").cast("long").alias("_returns"),
            F.sum("_rows").cast("long").alias("_rows")]
    rolled = detail.rollup("region", "city").agg(*sums, F.grouping_id().alias("_g"))
    parts = rolled.where(F.col("_g") < 3).select(
        _levels(F.col("_g"), ["city", "region", "total"]).alias("level"),
        "region", "city", "orders", "revenue", "net_revenue", "_returns", "_rows")
    # the grand total is a global aggregate, so it exists even for no rows
    grand = detail.agg(*sums).select(
        F.lit("total").alias("level"), F.lit(None).cast("string").alias("region"),
        F.lit(None).cast("string").alias("city"), "orders", "revenue", "net_revenue", "_returns", "_rows")
    both = parts.unionByName(grand).withColumn("orders", F.coalesce(F.col("orders"), F.lit(0)).cast("long"))
    return M.finish_rate(both).select(
        "level", "region", "city", "orders", "revenue", "net_revenue", "return_rate_pct")


def customer_summary(enriched: DataFrame) -> DataFrame:
    """Per customer: orders, gross and net revenue, returns, first/last date, segments seen.

    The sums and dates are one aggregate; the two exact distinct counts are
    another, which Spark plans as an Expand with a partial aggregate per
    (customer, value), so a reseller account with a tenth of all rows is
    reduced map-side before it reaches a single task. The two per-customer
    results are joined on the customer id.
    """
    rows = enriched.where(F.col("customer_id").isNotNull())
    sums = rows.groupBy("customer_id").agg(
        M.orders_count().alias("n_rows"),
        M.revenue_total().alias("revenue"),
        M.net_revenue_total().alias("net_revenue"),
        M.returns_count().alias("returns"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    distinct = rows.groupBy("customer_id").agg(
        F.countDistinct("order_id").alias("distinct_orders"),
        F.countDistinct("customer_segment").alias("n_segments"),
    )
    return sums.join(distinct, "customer_id").select(
        "customer_id", "n_rows", "distinct_orders", "revenue", "net_revenue", "returns",
        "first_date", "last_date", "n_segments")


def top_products_per_category(enriched: DataFrame, k: int = 3) -> DataFrame:
    """The k products with the highest net revenue within each category (NULL is a category).

    A filter on row_number lets Spark insert a partial group limit before the
    shuffle, so a category with many products sends only its local top k.
    """
    order = Window.partitionBy("category").orderBy(
        F.col("net_revenue").desc_nulls_last(), F.col("product_name").asc_nulls_first())
    ranked = product_sales(enriched).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select(
        "category", F.col("rank").cast("int"), "product_name", "units_sold", "gross_revenue",
        "net_revenue")


def monthly_top_products(enriched: DataFrame, k: int = 5) -> DataFrame:
    """The k products (name, category) with the highest net revenue in each order month.

    Ranked by net revenue descending (NULL last), then name and category
    ascending (NULL first); NULL month is a month. Like the per-category
    ranking, the rank filter lets Spark cut each month to its local top k
    before the shuffle.
    """
    per_month = enriched.groupBy("month", "product_name", "category").agg(
        M.units_sold().alias("units_sold"),
        M.revenue_total().alias("gross_revenue"),
        M.net_revenue_total().alias("net_revenue"),
    )
    order = Window.partitionBy("month").orderBy(
        F.col("net_revenue").desc_nulls_last(), F.col("product_name").asc_nulls_first(),
        F.col("category").asc_nulls_first())
    ranked = per_month.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select(
        "month", F.col("rank").cast("int"), "product_name", "category", "units_sold", "gross_revenue",
        "net_revenue")


def segment_category_returns(enriched: DataFrame) -> DataFrame:
    """Returns per (customer segment, category): rows, returns, return rate, returned revenue."""
    grouped = enriched.groupBy("customer_segment", "category").agg(
        M.row_count().alias("n_rows"),
        M.returns_count().alias("returns"),
        M.returned_revenue_total().alias("returned_revenue"),
    )
    return grouped.select(
        "customer_segment", "category", "n_rows", "returns",
        M.return_rate(F.col("returns"), F.col("n_rows")).alias("return_rate_pct"),
        "returned_revenue",
    )


def customer_cohorts(enriched: DataFrame) -> DataFrame:
    """Per order month: active, new and returning customers, and revenue from new customers.

    A customer is new in the month of their first dated order and returning in
    later months. Only rows with a customer id and an order date count. Rows
    are reduced to (customer, month) pairs map-side first, so a reseller
    account with a tenth of all rows contributes one pair per month.
    """
    dated = enriched.where(F.col("customer_id").isNotNull() & F.col("month").isNotNull())
    pairs = dated.groupBy("customer_id", "month").agg(M.revenue_total().alias("_revenue"))
    first = pairs.groupBy("customer_id").agg(F.min("month").alias("_first"))
    tagged = pairs.join(first, "customer_id").withColumn("_new", F.col("month") == F.col("_first"))
    return tagged.groupBy("month").agg(
        F.count(F.lit(1)).alias("active_customers"),
        F.count(F.when(F.col("_new"), 1)).alias("new_customers"),
        F.count(F.when(~F.col("_new"), 1)).alias("returning_customers"),
        F.coalesce(F.sum(F.when(F.col("_new"), F.col("_revenue"))), F.lit(0)).cast(TOTAL_TYPE)
         .alias("new_customer_revenue"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw table `order_feed`.

_E = f"WITH e AS ({enriched_select('order_feed')})"
_RATE = f"CAST({pct('sum(is_returned)', 'count(*)')} AS DECIMAL(10,2))"

MONTHLY_BY_CATEGORY_SQL = f"""{_E}
SELECT month, category, count(order_id) AS orders, CAST(sum(units) AS BIGINT) AS units_sold,
       CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue, CAST(sum(net_revenue) AS DECIMAL(38,2)) AS net_revenue
FROM e GROUP BY month, category"""

MONTHLY_BY_REGION_SQL = f"""{_E}
SELECT month, region, count(order_id) AS orders,
       CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue, CAST(sum(net_revenue) AS DECIMAL(38,2)) AS net_revenue,
       {_RATE} AS return_rate_pct
FROM e GROUP BY month, region"""

MONTHLY_BY_SEGMENT_SQL = f"""{_E}, g AS (
  SELECT month, customer_segment, count(DISTINCT customer_id) AS customers, count(order_id) AS orders,
         CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue
  FROM e GROUP BY month, customer_segment)
SELECT month, customer_segment, customers, orders, revenue,
       CAST({ratio(cents('revenue'), 'customers * 100')} AS DECIMAL(38,2)) AS revenue_per_customer
FROM g"""

MONTHLY_RETURNS_SQL = f"""{_E}
SELECT month, count(*) AS n_rows, CAST(sum(is_returned) AS BIGINT) AS returns, {_RATE} AS return_rate_pct,
       CAST(coalesce(sum(CASE WHEN is_returned = 1 THEN coalesce(revenue, 0) ELSE 0 END), 0) AS DECIMAL(38,2)) AS returned_revenue
FROM e GROUP BY month"""

CATEGORY_ROLLUP_SQL = f"""{_E}
SELECT CASE grouping(category, sub_category) WHEN 0 THEN 'sub_category' WHEN 1 THEN 'category'
            ELSE 'total' END AS level,
       category, sub_category, count(order_id) AS orders, CAST(sum(units) AS BIGINT) AS units_sold,
       CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue
FROM e GROUP BY ROLLUP (category, sub_category)"""

REGION_ROLLUP_SQL = f"""{_E}
SELECT CASE grouping(region, city) WHEN 0 THEN 'city' WHEN 1 THEN 'region' ELSE 'total' END AS level,
       region, city, count(order_id) AS orders,
       CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue, CAST(sum(net_revenue) AS DECIMAL(38,2)) AS net_revenue,
       {_RATE} AS return_rate_pct
FROM e GROUP BY ROLLUP (region, city)"""

CUSTOMER_SUMMARY_SQL = f"""{_E}
SELECT customer_id, count(order_id) AS n_rows, count(DISTINCT order_id) AS distinct_orders,
       CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue, CAST(sum(net_revenue) AS DECIMAL(38,2)) AS net_revenue,
       CAST(sum(is_returned) AS BIGINT) AS returns, min(date) AS first_date, max(date) AS last_date,
       count(DISTINCT customer_segment) AS n_segments
FROM e WHERE customer_id IS NOT NULL GROUP BY customer_id"""

TOP_PRODUCTS_PER_CATEGORY_SQL = f"""{_E}, g AS (
  SELECT product_name, category, CAST(sum(units) AS BIGINT) AS units_sold,
         CAST(sum(revenue) AS DECIMAL(38,2)) AS gross_revenue,
         CAST(sum(net_revenue) AS DECIMAL(38,2)) AS net_revenue
  FROM e GROUP BY product_name, category),
r AS (SELECT *, row_number() OVER (PARTITION BY category ORDER BY net_revenue DESC NULLS LAST,
                                   product_name ASC NULLS FIRST) AS rn FROM g)
SELECT category, CAST(rn AS INTEGER) AS rank, product_name, units_sold, gross_revenue, net_revenue
FROM r WHERE rn <= 3"""

MONTHLY_TOP_PRODUCTS_SQL = f"""{_E}, g AS (
  SELECT month, product_name, category, CAST(sum(units) AS BIGINT) AS units_sold,
         CAST(sum(revenue) AS DECIMAL(38,2)) AS gross_revenue,
         CAST(sum(net_revenue) AS DECIMAL(38,2)) AS net_revenue
  FROM e GROUP BY month, product_name, category),
r AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY net_revenue DESC NULLS LAST,
                                   product_name ASC NULLS FIRST, category ASC NULLS FIRST) AS rn FROM g)
SELECT month, CAST(rn AS INTEGER) AS rank, product_name, category, units_sold, gross_revenue, net_revenue
FROM r WHERE rn <= 5"""

SEGMENT_CATEGORY_RETURNS_SQL = f"""{_E}
SELECT customer_segment, category, count(*) AS n_rows, CAST(sum(is_returned) AS BIGINT) AS returns,
       {_RATE} AS return_rate_pct,
       CAST(coalesce(sum(CASE WHEN is_returned = 1 THEN coalesce(revenue, 0) ELSE 0 END), 0) AS DECIMAL(38,2)) AS returned_revenue
FROM e GROUP BY customer_segment, category"""

CUSTOMER_COHORTS_SQL = f"""{_E}, p AS (
  SELECT customer_id, month, sum(revenue) AS revenue FROM e
  WHERE customer_id IS NOT NULL AND month IS NOT NULL GROUP BY customer_id, month),
f AS (SELECT customer_id, min(month) AS first_month FROM p GROUP BY customer_id)
SELECT month, count(*) AS active_customers,
       count(*) FILTER (WHERE month = first_month) AS new_customers,
       count(*) FILTER (WHERE month <> first_month) AS returning_customers,
       CAST(coalesce(sum(revenue) FILTER (WHERE month = first_month), 0) AS DECIMAL(38,2)) AS new_customer_revenue
FROM p JOIN f USING (customer_id) GROUP BY month"""

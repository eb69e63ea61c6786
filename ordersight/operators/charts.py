"""Chart datasets and the report's month extremes, derived from the summaries.

They read the (small) summary results, never the order rows again, so a run
that computes the summaries once can feed all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.measures import share_pct
from ..functions.money import TOTAL_TYPE, thousands
from ..functions.sqltext import cents, ratio
from .summaries import (BY_CATEGORY_SQL, BY_REGION_SQL, BY_SEGMENT_SQL, MONTHLY_TREND_SQL,
                        PRODUCT_RETURNS_SQL, returns_order)

# Severity bands of the return watchlist: above 20% is high, above 10% medium.
HIGH_RATE = 20
MEDIUM_RATE = 10


def month_extremes(monthly: DataFrame) -> DataFrame:
    """Best and weakest month by gross revenue; a tie goes to the earliest month, NULL first.

    Months with NULL revenue are ignored. Exactly one row; both NULL when no
    month has revenue.
    """
    rated = monthly.where(F.col("revenue").isNotNull())
    return rated.agg(
        F.min_by("month", F.struct((-F.col("revenue")).alias("r"), F.col("month").alias("m"))).alias("best_month"),
        F.min_by("month", F.struct(F.col("revenue").alias("r"), F.col("month").alias("m"))).alias("worst_month"),
    )


def monthly_series(monthly: DataFrame) -> DataFrame:
    """Gross and net revenue per month in thousands, exact."""
    return monthly.select(
        "month",
        thousands(F.col("revenue")).alias("revenue_k"),
        thousands(F.col("net_revenue")).alias("net_revenue_k"),
    ).orderBy(F.col("month").asc_nulls_first())


def category_mix(by_category: DataFrame) -> DataFrame:
    """Revenue per category with its share, half to even to 1 place; NULL categories dropped."""
    per = (by_category.where(F.col("category").isNotNull())
           .groupBy("category")
           .agg(F.coalesce(F.sum(F.coalesce(F.col("revenue"), F.lit(0))), F.lit(0)).cast(TOTAL_TYPE).alias("revenue")))
    whole = F.sum("revenue").over(Window.partitionBy())
    return per.withColumn(
        "share_pct", share_pct(F.col("revenue"), whole, 1, half_even=True).cast("decimal(10,1)")
    ).orderBy("revenue", "category")


def region_totals(by_region: DataFrame) -> DataFrame:
    """Revenue per region in rupees and thousands; NULL regions dropped."""
    per = (by_region.where(F.col("region").isNotNull())
           .groupBy("region")
           .agg(F.coalesce(F.sum(F.coalesce(F.col("revenue"), F.lit(0))), F.lit(0)).cast(TOTAL_TYPE).alias("revenue")))
    return per.withColumn("revenue_k", thousands(F.col("revenue"))).orderBy("revenue", "region")


def rate_band(rate) -> F.Column:
    return (F.when(rate > F.lit(HIGH_RATE), F.lit("high"))
            .when(rate > F.lit(MEDIUM_RATE), F.lit("medium"))
            .otherwise(F.lit("low")))


def return_watchlist(product_returns: DataFrame, n: int = 8) -> DataFrame:
    """The n products with the highest return rate, with position and severity band."""
    top = product_returns.orderBy(*returns_order()).limit(n)
    ranked = top.withColumn("position", F.row_number().over(Window.orderBy(*returns_order())))
    return ranked.select(
        F.col("position").cast("int"), "product_name", "category", "return_rate_pct",
        rate_band(F.col("return_rate_pct")).alias("band"),
    )


def segment_series(by_segment: DataFrame) -> DataFrame:
    """Revenue per customer segment in thousands, in the segment summary's order."""
    return by_segment.select("customer_segment", thousands(F.col("revenue")).alias("revenue_k"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw table `order_feed`.


MONTH_EXTREMES_SQL = f"""WITH m AS ({MONTHLY_TREND_SQL})
SELECT (SELECT month FROM m WHERE revenue IS NOT NULL
        ORDER BY revenue DESC, month ASC NULLS FIRST LIMIT 1) AS best_month,
       (SELECT month FROM m WHERE revenue IS NOT NULL
        ORDER BY revenue ASC, month ASC NULLS FIRST LIMIT 1) AS worst_month"""

_K = "CAST({0} AS DECIMAL(30,2)) * CAST(0.001 AS DECIMAL(4,3))"

MONTHLY_SERIES_SQL = f"""WITH m AS ({MONTHLY_TREND_SQL})
SELECT month, CAST({_K.format('revenue')} AS DECIMAL(38,5)) AS revenue_k,
       CAST({_K.format('net_revenue')} AS DECIMAL(38,5)) AS net_revenue_k
FROM m"""

CATEGORY_MIX_SQL = f"""WITH c AS ({BY_CATEGORY_SQL}),
g AS (SELECT category, CAST(coalesce(sum(coalesce(revenue, 0)), 0) AS DECIMAL(38,2)) AS revenue
      FROM c WHERE category IS NOT NULL GROUP BY category),
t AS (SELECT sum(revenue) AS total FROM g)
SELECT category, revenue,
       CAST({ratio(cents('revenue') + ' * 100', cents('t.total'), 1, half_even=True)} AS DECIMAL(10,1)) AS share_pct
FROM g, t"""

REGION_TOTALS_SQL = f"""WITH r AS ({BY_REGION_SQL}),
g AS (SELECT region, CAST(coalesce(sum(coalesce(revenue, 0)), 0) AS DECIMAL(38,2)) AS revenue
      FROM r WHERE region IS NOT NULL GROUP BY region)
SELECT region, revenue, CAST({_K.format('revenue')} AS DECIMAL(38,5)) AS revenue_k FROM g"""

RETURN_WATCHLIST_SQL = f"""WITH p AS ({PRODUCT_RETURNS_SQL}),
o AS (SELECT *, row_number() OVER (ORDER BY return_rate_pct DESC, product_name ASC NULLS FIRST,
                                   category ASC NULLS FIRST) AS position FROM p)
SELECT CAST(position AS INTEGER) AS position, product_name, category, return_rate_pct,
       CASE WHEN return_rate_pct > 20 THEN 'high' WHEN return_rate_pct > 10 THEN 'medium'
            ELSE 'low' END AS band
FROM o WHERE position <= 8"""

SEGMENT_SERIES_SQL = f"""WITH s AS ({BY_SEGMENT_SQL})
SELECT customer_segment, CAST({_K.format('revenue')} AS DECIMAL(38,5)) AS revenue_k FROM s"""

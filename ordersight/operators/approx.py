"""Approximate distinct counts for quick headline figures at scale.

Each group keeps a fixed-size HyperLogLog sketch (Spark's DataSketches
`hll_sketch_agg`), merged map-side, so memory does not grow with the number
of ids. With 2^14 buckets the relative standard error is about 0.8%, well
inside 5% of the exact count; an empty group gives 0. The sketch is one
object buffer, so the aggregate runs several times faster than
`approx_count_distinct` at the same accuracy, whose register array exceeds
what whole-stage code generation accepts. Sketches are mergeable, so daily
sketches could be stored and unioned later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.money import month_of

# log2 of the number of sketch buckets; 14 gives about 0.8% relative error.
LG_BUCKETS = 14


def _approx(column: str, lg_buckets: int) -> F.Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, lg_buckets)).cast("double")


def approx_kpis(feed: DataFrame, lg_buckets: int = LG_BUCKETS) -> DataFrame:
    """One row: estimated distinct order ids and distinct customer ids."""
    return feed.agg(_approx("order_id", lg_buckets).alias("total_orders_approx"),
                    _approx("customer_id", lg_buckets).alias("unique_customers_approx"))


def approx_customers_by_segment(feed: DataFrame, lg_buckets: int = LG_BUCKETS) -> DataFrame:
    """Estimated distinct customers per customer segment (exact text, NULL one segment)."""
    return feed.groupBy("customer_segment").agg(_approx("customer_id", lg_buckets).alias("customers_approx"))


def approx_monthly_customers(feed: DataFrame, lg_buckets: int = LG_BUCKETS) -> DataFrame:
    """Estimated distinct active customers per order month (NULL month included)."""
    return (feed.withColumn("month", month_of(F.col("date")))
            .groupBy("month").agg(_approx("customer_id", lg_buckets).alias("customers_approx")))

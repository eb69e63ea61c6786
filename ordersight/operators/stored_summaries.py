"""Monthly summaries that are stored once and combined later without rereading the orders.

Quantiles and distinct customers cannot be added up, but their sketches can be
merged. Each month has one sketch of each kind, a few kilobytes at any data size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.money import month_of

# size of a quantile sketch; its ranks are off by less than 0.15 points
QUANTILE_SIZE = 2048
# distinct counts are off by about 1% with 2^14 entries
DISTINCT_SIZE = 14
PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def monthly_order_values(enriched: DataFrame) -> DataFrame:
    """(month, n_rows, sketch) of the row revenues; rows without a date or revenue are left out."""
    return (enriched.where("month IS NOT NULL AND revenue IS NOT NULL").groupBy("month")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.kll_sketch_agg_double(F.col("revenue").cast("double"), F.lit(QUANTILE_SIZE)).alias("sketch")))


def order_value_percentiles(monthly: DataFrame) -> DataFrame:
    """Typical and high order values per month and year, from stored `monthly_order_values`."""
    years = monthly.groupBy(F.left("month", F.lit(4)).alias("period")).agg(
        F.sum("n_rows").alias("n_rows"), F.kll_merge_agg_double("sketch", F.lit(QUANTILE_SIZE)).alias("sketch"))
    periods = monthly.withColumnRenamed("month", "period").unionByName(years)
    return periods.select("period", "n_rows", *[
        F.kll_sketch_get_quantile_double("sketch", F.lit(share)).alias(name) for name, share in PERCENTILES.items()])


def monthly_customers(orders: DataFrame) -> DataFrame:
    """(month, sketch) of the different customers; rows without a date or customer are left out."""
    return (orders.where("date IS NOT NULL AND customer_id IS NOT NULL").groupBy(month_of(F.col("date")).alias("month"))
            .agg(F.theta_sketch_agg("customer_id", F.lit(DISTINCT_SIZE)).alias("sketch")))


def customer_overlap(monthly: DataFrame) -> DataFrame:
    """How many customers two months have together and in common, from stored `monthly_customers`.

    One row per two months, the earlier first.
    """
    months = monthly.agg(F.array_sort(F.collect_list("month")).alias("months")).first().months
    later = F.filter(F.array(*map(F.lit, months)).cast("array<string>"), lambda m: m > F.col("month"))
    pairs = monthly.select("month", F.col("sketch").alias("one"), F.explode(later).alias("later_month")).join(
        monthly.select(F.col("month").alias("later_month"), F.col("sketch").alias("other")), "later_month")
    return pairs.select(
        "month", "later_month",
        F.theta_sketch_estimate(F.theta_union("one", "other", F.lit(DISTINCT_SIZE))).cast("double").alias("customers_either"),
        F.theta_sketch_estimate(F.theta_intersection("one", "other")).cast("double").alias("customers_both"))

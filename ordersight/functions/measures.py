"""Measures shared by the summaries, each defined once.

Aggregates run in two steps: `group_measures` builds the partial-aggregatable
sums and counts (Spark combines them map-side before the shuffle), and the
ratio columns are derived from those totals afterwards, exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .exact import percent_of, round_ratio, to_units
from .money import DISCOUNT_TYPE, TOTAL_TYPE, total


def orders_count() -> Column:
    """Rows with a non-null order_id."""
    return F.count("order_id")


def row_count() -> Column:
    """All rows, NULL ids included; the denominator of every rate."""
    return F.count(F.lit(1))


def units_sold() -> Column:
    return F.sum("units").cast("long")


def revenue_total() -> Column:
    return total(F.col("revenue"))


def net_revenue_total() -> Column:
    return total(F.col("net_revenue"))


def returns_count() -> Column:
    return F.sum("is_returned").cast("long")


def returned_revenue_total() -> Column:
    """Revenue of returned rows, NULL revenue counting 0; 0.00 when none."""
    amount = F.when(F.col("is_returned") == 1, F.coalesce(F.col("revenue"), F.lit(0))).otherwise(0)
    return F.coalesce(F.sum(amount), F.lit(0)).cast(TOTAL_TYPE)


def customers_count() -> Column:
    """Exact distinct non-null customer ids."""
    return F.countDistinct("customer_id")


def return_rate(returns: Column, rows: Column) -> Column:
    """100 x returns / rows, half away from zero to 2 places; NULL for no rows."""
    return percent_of(returns, rows, 2).cast("decimal(10,2)")


def discount_total() -> Column:
    """Exact sum of the discounts, which may have up to 18 places."""
    return F.sum(F.col("discount").cast(DISCOUNT_TYPE))


def mean_discount_pct(discounts: Column, count: Column) -> Column:
    """100 x discounts / count, half away from zero to 2 places.

    Halves fall on multiples of 0.00005, so cutting the sum after 6 places does
    not move it across one.
    """
    cut = F.signum(discounts).cast("decimal(1,0)") * F.floor(F.abs(discounts), F.lit(6)).cast("decimal(24,6)")
    return round_ratio(to_units(cut, 6), count * F.lit(10000), 2).cast("decimal(10,2)")


def amount_per(amount: Column, count: Column) -> Column:
    """A 2-place amount divided by a count, half away from zero to 2 places, exact."""
    return round_ratio(to_units(amount, 2), count.cast("decimal(30,0)") * F.lit(100).cast("decimal(3,0)"), 2)


def share_pct(part: Column, whole: Column, places: int = 2, *, half_even: bool = False) -> Column:
    """100 x part / whole for 2-place amounts, rounded exactly."""
    return round_ratio(to_units(part, 2) * F.lit(100).cast("decimal(3,0)"), to_units(whole, 2),
                       places, half_even=half_even)


def trend_measures() -> list[Column]:
    """orders, revenue, net_revenue and the two rate inputs."""
    return [
        orders_count().alias("orders"),
        revenue_total().alias("revenue"),
        net_revenue_total().alias("net_revenue"),
        returns_count().alias("_returns"),
        row_count().alias("_rows"),
    ]


def finish_rate(df: DataFrame, name: str = "return_rate_pct") -> DataFrame:
    """Replace the helper columns `_returns`/`_rows` with the exact return rate."""
    return df.withColumn(name, return_rate(F.col("_returns"), F.col("_rows"))).drop("_returns", "_rows")

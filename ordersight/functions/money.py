"""Row amounts in exact decimal arithmetic.

The feed stores prices, discounts and shipping as doubles. Each double is taken
as the shortest decimal that prints it, which is also how Spark casts a double
to a decimal.

Nearly all values have few places: a price or shipping cost of up to 4 and a
discount of up to 6. Their full product
    units x unit_price x (1 - discount)
fits decimal(38,10) and is rounded once. Other values, such as the price
19.990000000000002 that a sum of doubles left behind, take a wider way: the
product is formed in two parts, whole and fraction of units x unit_price. An
amount that cannot be held exactly fails the job and names the row's values.

The amounts are SQL text over the feed's columns, so that stored views and
DataFrames share them. Both read the product from columns of their own, which
Spark then computes once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DISCOUNT_TYPE = "decimal(22,18)"   # fractions, and percentages keyed by mistake (10.0)
TOTAL_TYPE = "decimal(38,2)"


def _has_places(column: str, places: int, below: str) -> str:
    """Whether a double is the nearest one to a decimal of so many places: the
    quotient of two whole numbers is correctly rounded, so this test is exact."""
    return f"(abs({column}) < {below} AND rint({column} * 1e{places}) / 1e{places} = {column})"


def _holds(column: str, kind: str, below: str) -> str:
    return f"(abs({column}) < {below} AND CAST(CAST({column} AS {kind}) AS DOUBLE) = {column})"


_SHORT = f"{_has_places('unit_price', 4, '1e11')} AND {_has_places('discount', 6, '1e4')}"
_SHORT_PRODUCT = ("CAST(units AS DECIMAL(10,0)) * CAST(unit_price AS DECIMAL(15,4))"
                  " * CAST(1 - CAST(discount AS DECIMAL(10,6)) AS DECIMAL(11,6))")

_WIDE = (f"abs(units) < 1e9 AND {_holds('unit_price', 'DECIMAL(28,18)', '1e10')}"
         f" AND {_holds('discount', 'DECIMAL(20,18)', '99')} AND abs(units * unit_price) < 1e15")
_GROSS = "(CAST(units AS DECIMAL(9,0)) * CAST(unit_price AS DECIMAL(28,18)))"
_KEPT = "CAST(1 - CAST(discount AS DECIMAL(20,18)) AS DECIMAL(20,18))"
_REST = f"(CAST({_GROSS} - floor({_GROSS}) AS DECIMAL(18,18)) * {_KEPT})"
# cut at 18 places; a last digit 5 stands for whatever follows, so that rounding sees it
_WIDE_PRODUCT = (f"CAST(CAST(CAST(floor({_GROSS}) AS DECIMAL(16,0)) * {_KEPT} AS DECIMAL(35,19))"
                 f" + CAST((floor({_REST}, 18) + ceil({_REST}, 18)) * 0.5 AS DECIMAL(22,19)) AS DECIMAL(36,19))")
_FAILURE = ("raise_error(concat('cannot hold the row amount exactly: units ', units, ', unit_price ', unit_price,"
            " ', discount ', discount))")

# units x unit_price x (1 - discount) before rounding: in `short_amount_`, or where
# that is NULL in `wide_amount_`; NULL in both when one of the values is.
PRODUCT_SQL = {
    "short_amount_": f"CASE WHEN {_SHORT} THEN {_SHORT_PRODUCT} END",
    "wide_amount_": (f"CASE WHEN {_SHORT} THEN NULL WHEN NOT ({_WIDE}) THEN CAST({_FAILURE} AS DECIMAL(36,19))"
                     f" ELSE {_WIDE_PRODUCT} END"),
}

# Gross row revenue after discount, rounded half away from zero to cents.
REVENUE_SQL = "CAST(coalesce(round(short_amount_, 2), round(wide_amount_, 2)) AS DECIMAL(18,2))"

# The unrounded gross product minus shipping, then rounded to cents. This is not
# rounded revenue minus shipping: units 1, price 2.01, discount 0.5 and shipping 2
# give -1.00, where the rounded revenue 1.01 would give -0.99.
NET_REVENUE_SQL = (
    f"CASE WHEN short_amount_ IS NOT NULL AND {_has_places('shipping_cost', 4, '1e10')}"
    " THEN CAST(round(short_amount_ - CAST(shipping_cost AS DECIMAL(14,4)), 2) AS DECIMAL(18,2))"
    " ELSE CAST(round(coalesce(CAST(short_amount_ AS DECIMAL(36,19)), wide_amount_)"
    " - CAST(shipping_cost AS DECIMAL(34,18)), 2) AS DECIMAL(18,2)) END")

# 1 when `returned` is exactly 'Yes' (case and spaces count), else 0, NULL included.
RETURN_FLAG_SQL = "CAST(CASE WHEN returned = 'Yes' THEN 1 ELSE 0 END AS INT)"

# The order month as yyyy-MM text; NULL for a NULL date.
MONTH_SQL = "date_format(date, 'yyyy-MM')"


def return_flag(returned: Column) -> Column:
    """1 when `returned` is exactly 'Yes' (case and spaces count), else 0, NULL included."""
    return F.when(returned == F.lit("Yes"), F.lit(1)).otherwise(F.lit(0)).cast("int")


def month_of(date: Column) -> Column:
    """The order month as yyyy-MM text; NULL for a NULL date."""
    return F.date_format(date, "yyyy-MM")


def total(amount: Column) -> Column:
    """Sum of row amounts as decimal(38,2); NULLs skipped, NULL when none is present."""
    return F.sum(amount).cast(TOTAL_TYPE)


def thousands(amount: Column) -> Column:
    """A 2-place amount divided by 1000, exact (at most 5 places)."""
    return (amount.cast("decimal(38,2)") / F.lit(1000).cast("decimal(4,0)")).cast("decimal(38,5)")

"""Display text for report tables.

All formatting is done with built-in string functions, so report tables stay
ordinary DataFrames that any sink can write.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The currency sign shown before amounts: the Indian rupee sign, U+20B9.
RUPEE = "₹"


def count_text(n: Column) -> Column:
    """An integer with a comma every three digits: 1473 -> '1,473'."""
    return F.format_number(n.cast("long"), 0)


def plain_count_text(n: Column) -> Column:
    """An integer as plain digits, no grouping."""
    return n.cast("long").cast("string")


def money_text(amount: Column, symbol: str = RUPEE) -> Column:
    """The sign, then the amount rounded half to even to whole units, grouped by thousands.

    A minus follows the sign: -1235.5 gives '₹-1,236'; 37524.50 gives '₹37,524'.
    Rounding happens before formatting so that small negative amounts show as 0.
    """
    whole = F.bround(amount.cast("decimal(38,2)"), 0)
    return F.concat(F.lit(symbol), F.format_number(whole, 0))


def percent_text(pct: Column) -> Column:
    """A 2-place percentage with trailing zeros dropped but one decimal kept, then '%'.

    10.00 -> '10.0%', 33.30 -> '33.3%', 33.33 -> '33.33%'.
    """
    two_places = pct.cast("decimal(38,2)").cast("string")
    return F.concat(F.regexp_replace(two_places, r"(\.\d)0$", "$1"), F.lit("%"))

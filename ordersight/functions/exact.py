"""Exact rounding of ratios.

Rates, shares and per-customer amounts are rounded from the exact quotient,
never from a binary float or from a decimal quotient that Spark has already
cut to a fixed scale. Each ratio is reduced to two integer-valued decimals
and rounded with an integer quotient and remainder, all in built-in column
expressions that stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Width of the integer operands. 30 digits leave room for the quotient
# estimate below (decimal(38,8)) and hold any money total in cents.
_INT = "decimal(30,0)"


def _one() -> Column:
    return F.lit(1).cast("decimal(1,0)")


def floor_div(a: Column, b: Column) -> Column:
    """Exact floor(a / b) for integer-valued a >= 0 and b > 0."""
    a = a.cast(_INT)
    b = b.cast(_INT)
    # Spark's decimal quotient is rounded at 8 places, so its floor can be one
    # too high; the remainder check puts it right.
    q0 = F.floor(a / b).cast("decimal(31,0)")
    r0 = (a - q0 * b).cast("decimal(38,0)")
    return F.when(r0 < 0, q0 - _one()).when(r0 >= b, q0 + _one()).otherwise(q0)


def round_ratio(num: Column, den: Column, places: int, *, half_even: bool = False) -> Column:
    """num / den rounded to `places` decimals, exactly, as decimal(38, places).

    num and den must be integer-valued (longs, or decimals of scale 0); either
    may be negative. Halves go away from zero, or to the even neighbour when
    `half_even` is set. NULL when an input is NULL or den is 0.
    """
    scale = F.lit(10 ** places).cast("decimal(20,0)")
    n = num.cast(_INT)
    d = den.cast(_INT)
    an = (F.abs(n) * scale).cast(_INT)
    ad = F.abs(d)
    q = floor_div(an, ad)
    twice_rem = ((an - q * ad) * F.lit(2).cast("decimal(1,0)")).cast("decimal(38,0)")
    if half_even:
        odd = F.pmod(q, F.lit(2).cast("decimal(1,0)")) == 1
        up = (twice_rem > ad) | ((twice_rem == ad) & odd)
    else:
        up = twice_rem >= ad
    magnitude = F.when(up, q + _one()).otherwise(q).cast("decimal(38,0)")
    signed = F.when((n < 0) != (d < 0), -magnitude).otherwise(magnitude)
    value = (signed.cast(f"decimal(38,{places})") / scale).cast(f"decimal(38,{places})")
    return F.when(d == 0, F.lit(None).cast(f"decimal(38,{places})")).otherwise(value)


def percent_of(num: Column, den: Column, places: int = 2) -> Column:
    """100 x num / den rounded half away from zero, for integer-valued inputs."""
    hundred = F.lit(100).cast("decimal(3,0)")
    return round_ratio(num.cast(_INT) * hundred, den, places)


def to_units(amount: Column, scale: int) -> Column:
    """A decimal amount of at most `scale` places as an integer count of 10^-scale units."""
    return (amount * F.lit(10 ** scale).cast("decimal(20,0)")).cast(_INT)

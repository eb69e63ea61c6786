"""Text fragments for the reference SQL kept beside each query.

Each query may carry a DuckDB statement that states what it returns, used by
the tests as an independent check. These helpers spell out the same exact
arithmetic in DuckDB's dialect: decimals of the same widths, and ratios
rounded with integer division over HUGEINT so no float is involved.
"""

from __future__ import annotations

# Row amounts over a table `src` of order rows, in DuckDB SQL.
_PRODUCT = ("CAST(units AS DECIMAL(10,0)) * CAST(unit_price AS DECIMAL(12,4))"
            " * (1 - CAST(discount AS DECIMAL(10,6)))")


def enriched_select(src: str = "order_feed") -> str:
    """SELECT of all columns of `src` plus the four derived ones."""
    return f"""SELECT *,
      CAST(ROUND({_PRODUCT}, 2) AS DECIMAL(18,2)) AS revenue,
      CAST(ROUND({_PRODUCT} - CAST(shipping_cost AS DECIMAL(14,4)), 2) AS DECIMAL(18,2)) AS net_revenue,
      CASE WHEN returned = 'Yes' THEN 1 ELSE 0 END AS is_returned,
      strftime(date, '%Y-%m') AS month
    FROM {src}"""


def ratio(num: str, den: str, places: int = 2, half_even: bool = False) -> str:
    """num / den for integer-valued SQL expressions, rounded exactly to `places`."""
    m = 10 ** places
    a = f"abs(CAST({num} AS HUGEINT)) * {m}"
    b = f"abs(CAST({den} AS HUGEINT))"
    q = f"(({a}) // ({b}))"
    r2 = f"(2 * (({a}) % ({b})))"
    if half_even:
        bump = f"(CASE WHEN {r2} > {b} OR ({r2} = {b} AND {q} % 2 = 1) THEN 1 ELSE 0 END)"
    else:
        bump = f"(CASE WHEN {r2} >= {b} THEN 1 ELSE 0 END)"
    sign = f"(CASE WHEN (CAST({num} AS HUGEINT) < 0) <> (CAST({den} AS HUGEINT) < 0) THEN -1 ELSE 1 END)"
    unit = "0." + "0" * (places - 1) + "1"
    value = f"CAST({sign} * ({q} + {bump}) AS DECIMAL(30,0)) * {unit}"
    return f"(CASE WHEN CAST({den} AS HUGEINT) = 0 THEN NULL ELSE CAST({value} AS DECIMAL(38,{places})) END)"


def pct(num: str, den: str, places: int = 2) -> str:
    """100 x num / den for integer-valued expressions, half away from zero."""
    return ratio(f"(CAST({num} AS HUGEINT) * 100)", den, places)


def cents(amount: str) -> str:
    return f"CAST(({amount}) * 100 AS HUGEINT)"

"""Exact ratio rounding against Python fractions, and display text."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal, localcontext
from fractions import Fraction

import pytest

from ordersight.functions.exact import round_ratio
from ordersight.functions.measures import discount_total, mean_discount_pct
from ordersight.functions.text import count_text, money_text, percent_text, plain_count_text
from ordersight.operators.enrich import orders_enriched
from pyspark.sql import functions as F


def expected(n: int, d: int, places: int, half_even: bool) -> Decimal | None:
    if d == 0:
        return None
    q = Fraction(n, d) * 10 ** places
    sign = -1 if q < 0 else 1
    q = abs(q)
    whole, rest = divmod(q.numerator, q.denominator)
    twice = 2 * rest
    if twice > q.denominator or (twice == q.denominator and (not half_even or whole % 2 == 1)):
        whole += 1
    return Decimal(sign * whole).scaleb(-places)


def test_round_ratio_matches_fractions(spark):
    rnd = random.Random(7)
    cases = [(1, 3), (2, 3), (1, 8), (5, 8), (-5, 8), (5, -8), (0, 5), (7, 0), (1, 200), (3, 200),
             (10 ** 17 + 1, 3), (123456789012345678901, 7)]
    cases += [(rnd.randint(-10 ** 12, 10 ** 12), rnd.randint(1, 10 ** 6)) for _ in range(300)]
    cases += [(rnd.randint(0, 400), rnd.choice([2, 4, 8, 16, 40, 400])) for _ in range(300)]
    df = spark.createDataFrame([(str(n), str(d)) for n, d in cases], "n string, d string").select(
        F.col("n").cast("decimal(30,0)").alias("n"), F.col("d").cast("decimal(30,0)").alias("d"))
    for places, half_even in [(2, False), (1, True), (0, True), (3, False)]:
        got = df.select(round_ratio(F.col("n"), F.col("d"), places, half_even=half_even).alias("r")).collect()
        for (n, d), row in zip(cases, got):
            assert row.r == expected(n, d, places, half_even), (n, d, places, half_even)


def test_display_text(spark):
    df = spark.createDataFrame(
        [(Decimal("1234.50"), Decimal("10.00"), 1473), (Decimal("1235.50"), Decimal("33.30"), 0),
         (Decimal("-1235.50"), Decimal("33.33"), 1234567), (Decimal("-0.40"), Decimal("0.00"), 12),
         (Decimal("37524.50"), Decimal("100.00"), None), (None, None, None)],
        "amount decimal(18,2), pct decimal(10,2), n bigint")
    got = [tuple(r) for r in df.select(money_text(df.amount), percent_text(df.pct), count_text(df.n),
                                       plain_count_text(df.n)).collect()]
    assert got == [
        ("₹1,234", "10.0%", "1,473", "1473"),
        ("₹1,236", "33.3%", "0", "0"),
        ("₹-1,236", "33.33%", "1,234,567", "1234567"),
        ("₹0", "0.0%", "12", "12"),
        ("₹37,524", "100.0%", None, None),
        (None, None, None, None),
    ]


def cents(value: Decimal) -> Decimal:
    return value.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def test_row_amounts_are_exact_for_any_stored_double(spark):
    rnd = random.Random(11)
    # many places, many digits, and what sums of doubles leave behind
    rows = [(1000, 0.00125, 0.0, 0.0), (1, 123456789.0, 0.0, 0.0), (3, 19.990000000000002, 0.1 + 0.2, 1.1 * 3),
            (1, 9999999999.99, 0.0, 0.0), (2, 0.010000000000000002, 10.0, 0.0), (-1, 2.01, 0.5, 0.1 + 0.2)]
    rows += [(rnd.randint(1, 50), rnd.choice([round(rnd.uniform(0, 5000), rnd.randint(2, 9)), rnd.uniform(0.1, 1e5)]),
              rnd.choice([round(rnd.random(), 2), round(rnd.random(), 9), 0.1 * 3, 10.0]),
              rnd.choice([round(rnd.random() * 100, 2), 0.1 + 0.2, 17.123456])) for _ in range(1000)]
    df = spark.createDataFrame(rows, "units int, unit_price double, discount double, shipping_cost double")
    got = orders_enriched(df.selectExpr("*", "'Yes' AS returned", "current_date() AS date")).collect()
    with localcontext() as exact:
        exact.prec = 100
        for units, price, discount, shipping in rows:
            row = got.pop(0)
            product = units * Decimal(repr(price)) * (1 - Decimal(repr(discount)))
            assert (row.revenue, row.net_revenue) == (cents(product), cents(product - Decimal(repr(shipping)))), row
        mean = sum(Decimal(repr(r[2])) for r in rows) * 100 / len(rows)
    assert df.select((mean_discount_pct(discount_total(), F.count("discount"))).alias("m")).first().m == cents(mean)


def test_an_amount_that_cannot_be_held_names_its_row(spark):
    df = spark.sql("SELECT 1 AS units, 1.5E-19D AS unit_price, 0D AS discount, 0D AS shipping_cost,"
                   " 'No' AS returned, current_date() AS date")
    with pytest.raises(Exception, match="cannot hold the row amount exactly: units 1, unit_price 1.5E-19"):
        orders_enriched(df).collect()

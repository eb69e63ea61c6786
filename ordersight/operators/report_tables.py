"""The stakeholder report's tables as DataFrames of display text.

Each table carries a `position` column, because a stored DataFrame keeps no
row order of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import RUPEE, count_text, money_text, percent_text, plain_count_text
from .positions import with_positions
from .summaries import (KPIS_SQL, MONTHLY_TREND_SQL, PRODUCT_RETURNS_SQL, TOP_PRODUCTS_SQL,
                        returns_order)

# The six headline figures in report order: label, kpis column, kind of text.
KPI_LABELS = [
    ("Total Orders", "total_orders", "count"),
    ("Unique Customers", "unique_customers", "count"),
    ("Total Revenue", "total_revenue", "money"),
    ("Net Revenue", "total_net_revenue", "money"),
    ("Avg Discount", "avg_discount_pct", "percent"),
    ("Return Rate", "return_rate_pct", "percent"),
]


def report_kpis(kpis_row: DataFrame, symbol: str = RUPEE) -> DataFrame:
    """Six rows (position, metric, value) from the one-row KPI result."""
    fmt = {"count": count_text, "money": lambda c: money_text(c, symbol), "percent": percent_text}
    entries = [
        F.struct(F.lit(i).cast("int").alias("position"), F.lit(label).alias("metric"),
                 fmt[kind](F.col(column)).alias("value"))
        for i, (label, column, kind) in enumerate(KPI_LABELS, start=1)
    ]
    return kpis_row.select(F.inline(F.array(*entries)))


def report_monthly(monthly: DataFrame, symbol: str = RUPEE) -> DataFrame:
    """Month, plain order count, gross and net revenue as money text, return rate as percent text."""
    # One row per calendar month: a short table, ranked in one small task.
    ranked = monthly.withColumn(
        "position", F.row_number().over(Window.orderBy(F.col("month").asc_nulls_first())).cast("int"))
    return ranked.select(
        "position", "month",
        plain_count_text(F.col("orders")).alias("orders"),
        money_text(F.col("revenue"), symbol).alias("gross_revenue"),
        money_text(F.col("net_revenue"), symbol).alias("net_revenue"),
        percent_text(F.col("return_rate_pct")).alias("return_rate"),
    )


def report_top_products(top: DataFrame, symbol: str = RUPEE) -> DataFrame:
    """Product, category, units with grouping, gross and net revenue as money text."""
    return top.select(
        F.col("rank").cast("int").alias("position"),
        F.col("product_name").alias("product"),
        "category",
        count_text(F.col("units_sold")).alias("units"),
        money_text(F.col("gross_revenue"), symbol).alias("gross"),
        money_text(F.col("net_revenue"), symbol).alias("net"),
    )


def report_returns(product_returns: DataFrame) -> DataFrame:
    """Every product of the return analysis, with plain counts and the rate as percent text.

    Products are many, so positions come from a range-partitioned sort rather
    than a one-task window.
    """
    positioned = with_positions(product_returns, returns_order())
    return positioned.select(
        "position",
        F.col("product_name").alias("product"),
        "category",
        plain_count_text(F.col("total_orders")).alias("orders"),
        plain_count_text(F.col("total_returns")).alias("returns"),
        percent_text(F.col("return_rate_pct")).alias("return_rate"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw table `order_feed`.



def _money_sql(x: str) -> str:
    return f"('₹' || format('{{:,}}', CAST(round_even({x}, 0) AS HUGEINT)))"


def _count_sql(x: str) -> str:
    return f"format('{{:,}}', {x})"


def _pct_sql(x: str) -> str:
    return f"(regexp_replace(CAST(CAST({x} AS DECIMAL(10,2)) AS VARCHAR), '(\\.\\d)0$', '\\1') || '%')"


REPORT_KPIS_SQL = f"""WITH k AS ({KPIS_SQL})
SELECT 1 AS position, 'Total Orders' AS metric, {_count_sql('total_orders')} AS value FROM k
UNION ALL SELECT 2, 'Unique Customers', {_count_sql('unique_customers')} FROM k
UNION ALL SELECT 3, 'Total Revenue', {_money_sql('total_revenue')} FROM k
UNION ALL SELECT 4, 'Net Revenue', {_money_sql('total_net_revenue')} FROM k
UNION ALL SELECT 5, 'Avg Discount', {_pct_sql('avg_discount_pct')} FROM k
UNION ALL SELECT 6, 'Return Rate', {_pct_sql('return_rate_pct')} FROM k"""

REPORT_MONTHLY_SQL = f"""WITH m AS ({MONTHLY_TREND_SQL})
SELECT CAST(row_number() OVER (ORDER BY month ASC NULLS FIRST) AS INTEGER) AS position, month,
       CAST(orders AS VARCHAR) AS orders, {_money_sql('revenue')} AS gross_revenue,
       {_money_sql('net_revenue')} AS net_revenue, {_pct_sql('return_rate_pct')} AS return_rate
FROM m"""

REPORT_TOP_PRODUCTS_SQL = f"""WITH t AS ({TOP_PRODUCTS_SQL})
SELECT rank AS position, product_name AS product, category, {_count_sql('units_sold')} AS units,
       {_money_sql('gross_revenue')} AS gross, {_money_sql('net_revenue')} AS net
FROM t"""

REPORT_RETURNS_SQL = f"""WITH p AS ({PRODUCT_RETURNS_SQL})
SELECT CAST(row_number() OVER (ORDER BY return_rate_pct DESC, product_name ASC NULLS FIRST,
                               category ASC NULLS FIRST) AS INTEGER) AS position,
       product_name AS product, category, CAST(total_orders AS VARCHAR) AS orders,
       CAST(total_returns AS VARCHAR) AS returns, {_pct_sql('return_rate_pct')} AS return_rate
FROM p"""

"""Row enrichment: the four derived columns every summary reads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.money import MONTH_SQL, NET_REVENUE_SQL, PRODUCT_SQL, RETURN_FLAG_SQL, REVENUE_SQL

ENRICHED_COLUMNS = ["revenue", "net_revenue", "is_returned", "month"]


def orders_enriched(orders: DataFrame) -> DataFrame:
    """All input columns plus revenue, net_revenue, is_returned and month.

    A narrow projection: no shuffle, and Catalyst prunes whatever a later
    query does not read, down to the Parquet scan.
    """
    return orders.withColumns({name: F.expr(sql) for name, sql in PRODUCT_SQL.items()}).withColumns({
        "revenue": F.expr(REVENUE_SQL),
        "net_revenue": F.expr(NET_REVENUE_SQL),
        "is_returned": F.expr(RETURN_FLAG_SQL),
        "month": F.expr(MONTH_SQL),
    }).drop(*PRODUCT_SQL)

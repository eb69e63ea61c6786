"""Customers who order the same product again and again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAIR = ["customer_id", "product_id"]
MIN_ORDERS = 5


def frequent_pairs(orders: DataFrame, min_orders: int = MIN_ORDERS) -> DataFrame:
    """(customer_id, product_id, n_orders, last_date) of every pair in at least `min_orders` different orders.

    A first pass counts rows, which combine before the shuffle. Only pairs with
    enough rows can have enough orders, so the exact distinct count is left to them.
    """
    rows = orders.where("customer_id IS NOT NULL AND product_id IS NOT NULL AND order_id IS NOT NULL")
    enough = rows.groupBy(*PAIR).count().where(F.col("count") >= min_orders).select(*PAIR)
    return (rows.join(enough, PAIR, "left_semi").groupBy(*PAIR, "order_id").agg(F.max("date").alias("last_date"))
            .groupBy(*PAIR).agg(F.count(F.lit(1)).alias("n_orders"), F.max("last_date").alias("last_date"))
            .where(F.col("n_orders") >= min_orders))


# Reference SQL (DuckDB) over the raw table `order_feed`.
FREQUENT_PAIRS_SQL = f"""SELECT customer_id, product_id, count(DISTINCT order_id) AS n_orders, max(date) AS last_date
FROM order_feed WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND order_id IS NOT NULL
GROUP BY customer_id, product_id HAVING count(DISTINCT order_id) >= {MIN_ORDERS}"""

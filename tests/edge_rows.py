"""Small order tables built in the tests, with the rows that break naive code.

The rows are made up for the tests: a half-cent revenue, net revenue taken
from the unrounded product, a repeated id, lower-case 'yes', NULL ids,
customers, flags, dates, regions, shipping and discounts, and a full discount.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from ordersight.sources.feed import FEED_COLUMNS

FEED_SCHEMA = ", ".join(f"{name} {kind}" for name, kind in FEED_COLUMNS)

D = datetime.date

# extract_id, line_no, order_id, date, customer_id, segment, product_id, product_name, category,
# sub_category, region, city, units, unit_price, discount, shipping_cost, returned
EDGE_ROWS = [
    (1, 1, "X1", D(2025, 1, 31), "C1", "Retail", "P1", "Lamp", "Home", "Light", "N", "Alpha", 1, 2.01, 0.50, 0.0, "No"),
    (1, 2, "X2", D(2025, 1, 15), "C1", "Trade", "P1", "Lamp", "Home", "Light", "N", "Alpha", 1, 2.01, 0.50, 2.0, "Yes"),
    (1, 3, "X2", D(2025, 2, 1), "C2", "Trade", "P2", "Lamp", "Office", "Light", "S", "Alpha", 2, 1.01, 0.0, 0.0, "yes"),
    (1, 4, None, D(2025, 3, 1), None, "Guest", "P3", "Mat", "Home", "Floor", "S", "Beta", 1, 10.0, 1.00, 1.0, None),
    (1, 5, "X4", None, "C3", "Retail", "P3", "Mat", "Home", "Floor", None, "Gamma", 1, 1.50, 0.0, None, "No"),
    (1, 6, "X5", D(2025, 4, 10), "C3", "Retail", "P4", "Rug", "Home", "Floor", "N", "Alpha", 3, 5.0, None, 1.0, "Yes"),
]


def edge_feed(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(EDGE_ROWS, FEED_SCHEMA)

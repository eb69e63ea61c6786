"""The history of every order: each version with the time it was valid.

Extracts restate earlier orders. The history keeps what each order looked like
between two exports, so a report can be reproduced as of any past moment.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.feed import ORDER_COLUMN_NAMES
from .upsert import with_export_time

DETAILS = [c for c in ORDER_COLUMN_NAMES if c != "order_id"]


def order_history(feed: DataFrame, extracts: DataFrame) -> DataFrame:
    """One row per version: the order columns, version, valid_from and valid_to.

    Of rows exported at the same moment the highest (extract_id, line_no)
    counts. A row that repeats the version before it starts no new one. The
    last version has no valid_to. Rows without an order id are left out.

    Rows are dealt by order id once and then reduced to one per order and export
    time, so the window over an order never holds more rows than there were exports.
    """
    stated = (with_export_time(feed, extracts).where(F.col("order_id").isNotNull())
              .repartition("order_id").groupBy("order_id", "exported_at")
              .agg(F.max(F.struct("extract_id", "line_no", *DETAILS)).alias("now_")))
    by_time = Window.partitionBy("order_id").orderBy("exported_at")
    same = reduce(lambda a, b: a & b, [F.col(f"now_.{c}").eqNullSafe(F.col(f"before_.{c}")) for c in DETAILS])
    versions = (stated.withColumn("before_", F.lag("now_").over(by_time))
                .where(F.col("before_").isNull() | ~same))
    return versions.select(
        "order_id", *[F.col(f"now_.{c}").alias(c) for c in DETAILS],
        F.row_number().over(by_time).alias("version"), F.col("exported_at").alias("valid_from"),
        F.lead("exported_at").over(by_time).alias("valid_to")).select(
        *ORDER_COLUMN_NAMES, "version", "valid_from", "valid_to")


# Reference SQL (DuckDB) over the raw tables `order_feed` and `feed_extracts`.
_SAME = " AND ".join(f"{c} IS NOT DISTINCT FROM lag({c}) OVER w" for c in DETAILS)
ORDER_HISTORY_SQL = f"""WITH stated AS (
  SELECT f.*, x.exported_at FROM order_feed f JOIN feed_extracts x USING (extract_id) WHERE f.order_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY f.order_id, x.exported_at ORDER BY f.extract_id DESC, f.line_no DESC) = 1),
versions AS (
  SELECT *, lag(extract_id) OVER w IS NOT NULL AND {_SAME} AS repeated
  FROM stated WINDOW w AS (PARTITION BY order_id ORDER BY exported_at))
SELECT {', '.join(ORDER_COLUMN_NAMES)}, CAST(row_number() OVER w AS INT) AS version, exported_at AS valid_from,
       lead(exported_at) OVER w AS valid_to
FROM versions WHERE NOT repeated WINDOW w AS (PARTITION BY order_id ORDER BY exported_at)"""

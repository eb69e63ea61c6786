"""Figures along time: earlier prices, trailing windows, and what was known when."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import measures as M
from ..functions.money import TOTAL_TYPE
from ..functions.sqltext import enriched_select, pct, ratio
from ..session import new_work_dir
from .enrich import orders_enriched
from .upsert import ORDER_UPSERT_SQL, with_export_time


def price_changes(current: DataFrame) -> DataFrame:
    """Each order's unit price beside the price its product last sold at.

    Orders of a product follow each other by date, then order id; the previous one
    is the nearest with a price. Orders without a product or date have none and are
    none. A product's days are ordered one by one, and the last price of each day is
    carried on to later days, so a best-selling product is not one task.
    """
    spark, path = current.sparkSession, new_work_dir(current.sparkSession, "price_changes")
    current.select("order_id", "product_id", "date", "unit_price").write.parquet(path)
    rows = spark.read.parquet(path)
    priced = F.when(F.col("unit_price").isNotNull(), F.struct("unit_price", "date"))
    # dealt once for both uses below; reducing days before the shuffle would sort, and spill, all rows of a scan task
    dated = rows.where("product_id IS NOT NULL AND date IS NOT NULL").repartition("product_id", "date")
    earlier_today = (Window.partitionBy("product_id", "date").orderBy("order_id")
                     .rowsBetween(Window.unboundedPreceding, Window.currentRow - 1))
    earlier_days = (Window.partitionBy("product_id").orderBy("date")
                    .rowsBetween(Window.unboundedPreceding, Window.currentRow - 1))
    days = (dated.groupBy("product_id", "date")
            .agg(F.max(F.when(F.col("unit_price").isNotNull(), F.struct("order_id", "unit_price", "date"))).alias("last_"))
            .select("product_id", "date", F.last(F.when(F.col("last_").isNotNull(), F.struct("last_.unit_price", "last_.date")),
                                                 ignorenulls=True).over(earlier_days).alias("carried_")))
    found = (dated.withColumn("today_", F.last(priced, ignorenulls=True).over(earlier_today))
             .join(days, ["product_id", "date"]).withColumn("previous_", F.coalesce("today_", "carried_")))
    undated = rows.where("product_id IS NULL OR date IS NULL").select(
        "*", F.lit(None).cast("double").alias("previous_price"), F.lit(None).cast("date").alias("previous_date"))
    columns = ["order_id", "product_id", "date", "unit_price"]
    return found.select(*columns, F.col("previous_.unit_price").alias("previous_price"),
                        F.col("previous_.date").alias("previous_date")).unionByName(undated)


def trailing_days(enriched: DataFrame, days: int = 30) -> DataFrame:
    """Per category and day with rows: orders, revenue and return rate of that day and the days before it.

    Days without rows take up their place in the window. Rows are summed per day
    first, so the window only sees one row per category and day.
    """
    daily = (enriched.where(F.col("date").isNotNull()).groupBy("category", F.col("date").alias("day"))
             .agg(M.orders_count().alias("orders"), M.revenue_total().alias("revenue"),
                  M.returns_count().alias("_returns"), M.row_count().alias("_rows")))
    window = Window.partitionBy("category").orderBy(F.unix_date("day")).rangeBetween(1 - days, 0)
    sums = {c: F.sum(c).over(window).cast(TOTAL_TYPE if c == "revenue" else "long") for c in ("orders", "revenue", "_returns", "_rows")}
    return M.finish_rate(daily.select("category", "day", *[c.alias(name) for name, c in sums.items()]))


def kpis_at_month_ends(feed: DataFrame, extracts: DataFrame) -> DataFrame:
    """The headline figures over the orders as they were known at the end of each month.

    A version of an order counts from the month of its export until the month of
    the next one. It adds its amounts in the first and takes them back in the second,
    so running sums over the months give all figures in one pass over the feed.
    """
    month = F.trunc("exported_at", "month")
    exported = with_export_time(feed, extracts)
    spark, path = feed.sparkSession, new_work_dir(feed.sparkSession, "kpis_at_month_ends")
    details = ["customer_id", "units", "unit_price", "discount", "shipping_cost", "returned", "date"]
    # the last version of each order in each month
    (exported.where(F.col("order_id").isNotNull()).groupBy("order_id", month.alias("since"))
     .agg(F.max(F.struct("exported_at", "extract_id", "line_no", *details)).alias("v_"))
     .select("order_id", "since", *[f"v_.{c}" for c in details]).write.parquet(path))
    versions = spark.read.parquet(path).withColumn(
        "until", F.lead("since").over(Window.partitionBy("order_id").orderBy("since")))

    def both_ends(rows: DataFrame, *columns: Column | str) -> DataFrame:
        """Each row twice: from its first month on with sign 1, from its last one with sign -1."""
        ends = F.array(F.struct(F.col("since").alias("month"), F.lit(1).alias("sign")),
                       F.struct(F.col("until").alias("month"), F.lit(-1).alias("sign")))
        return rows.select(*columns, F.inline(ends)).where(F.col("month").isNotNull())

    def signed(value: Column) -> Column:
        return F.sum(value * F.col("sign"))

    amounts = both_ends(orders_enriched(versions), "revenue", "net_revenue", "discount", "is_returned").groupBy("month").agg(
        F.sum("sign").alias("total_orders"),
        *[signed(F.coalesce(c, F.lit(0))).cast(TOTAL_TYPE).alias(f"total_{c}") for c in ("revenue", "net_revenue")],
        *[signed(F.col(c).isNotNull().cast("int")).alias(f"n_{c}") for c in ("revenue", "net_revenue", "discount")],
        F.sum(F.coalesce(F.col("discount").cast("decimal(22,18)"), F.lit(0).cast("decimal(22,18)"))
              * F.col("sign").cast("decimal(1,0)")).cast("decimal(36,18)").alias("discounts"),
        signed(F.col("is_returned")).alias("returns"))
    # a customer counts while at least one current order is theirs
    by_time = Window.partitionBy("customer_id").orderBy("month")
    held = (both_ends(versions.where(F.col("customer_id").isNotNull()), "customer_id")
            .groupBy("customer_id", "month").agg(F.sum("sign").alias("change"))
            .select("month", F.col("change"), F.sum("change").over(by_time).alias("orders")))
    customers = held.groupBy("month").agg(F.sum(
        (F.col("orders") > 0).cast("int") - (F.col("orders") - F.col("change") > 0).cast("int")).alias("unique_customers"))
    # a few rows, one per month: every extract of the feed counts, also those without order ids
    ends = feed.select("extract_id").distinct().join(extracts, "extract_id").agg(F.min(month).alias("a"), F.max(month).alias("b"))
    months = ends.where("a IS NOT NULL").select(F.explode(F.expr("sequence(a, b, INTERVAL 1 MONTH)")).alias("month"))
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    changes = months.join(amounts, "month", "left").join(customers, "month", "left")
    known = changes.select("month", *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in changes.columns if c != "month"])

    def total(name: str) -> Column:
        return F.when(F.col(f"n_{name}") > 0, F.col(f"total_{name}")).cast(TOTAL_TYPE).alias(f"total_{name}")

    return known.select(F.last_day("month").alias("month_end"), "total_orders", "unique_customers",
                        total("revenue"), total("net_revenue"),
                        M.mean_discount_pct(F.col("discounts"), F.col("n_discount")).alias("avg_discount_pct"),
                        M.return_rate(F.col("returns"), F.col("total_orders")).alias("return_rate_pct"))


# -- reference SQL (DuckDB) ------------------------------------------------------------

_EARLIER = ("OVER (PARTITION BY product_id, date IS NULL ORDER BY date, order_id"
            " ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)")
PRICE_CHANGES_SQL = f"""WITH current_orders AS ({ORDER_UPSERT_SQL})
SELECT order_id, product_id, date, unit_price,
  CASE WHEN product_id IS NOT NULL AND date IS NOT NULL THEN last_value(unit_price IGNORE NULLS) {_EARLIER} END AS previous_price,
  CASE WHEN product_id IS NOT NULL AND date IS NOT NULL
       THEN last_value(CASE WHEN unit_price IS NOT NULL THEN date END IGNORE NULLS) {_EARLIER} END AS previous_date
FROM current_orders"""

TRAILING_30_DAYS_SQL = f"""WITH e AS ({enriched_select()}),
days AS (SELECT DISTINCT category, date AS day FROM e WHERE date IS NOT NULL)
SELECT d.category, d.day, count(e.order_id) AS orders, CAST(sum(e.revenue) AS DECIMAL(38,2)) AS revenue,
       CAST({pct("sum(e.is_returned)", "count(*)")} AS DECIMAL(10,2)) AS return_rate_pct
FROM days d JOIN e ON e.category IS NOT DISTINCT FROM d.category AND e.date BETWEEN d.day - 29 AND d.day
GROUP BY d.category, d.day"""

KPIS_AT_MONTH_ENDS_SQL = f"""WITH exported AS (
  SELECT e.*, x.exported_at FROM ({enriched_select()}) e JOIN feed_extracts x USING (extract_id)),
months AS (
  SELECT unnest(generate_series(date_trunc('month', min(exported_at)), date_trunc('month', max(exported_at)), INTERVAL 1 MONTH)) AS month
  FROM exported),
known AS (
  SELECT m.month AS known_in, e.* FROM months m LEFT JOIN exported e
    ON e.exported_at < m.month + INTERVAL 1 MONTH AND e.order_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY m.month, e.order_id ORDER BY e.exported_at DESC, e.extract_id DESC, e.line_no DESC) = 1)
SELECT last_day(known_in) AS month_end, count(order_id) AS total_orders, count(DISTINCT customer_id) AS unique_customers,
       CAST(sum(revenue) AS DECIMAL(38,2)) AS total_revenue, CAST(sum(net_revenue) AS DECIMAL(38,2)) AS total_net_revenue,
       CAST({ratio("sum(CAST(CAST(discount AS DECIMAL(10,6)) * 1000000 AS HUGEINT))", "(count(discount) * 10000)")} AS DECIMAL(10,2)) AS avg_discount_pct,
       CAST({pct("sum(is_returned)", "count(order_id)")} AS DECIMAL(10,2)) AS return_rate_pct
FROM known GROUP BY known_in"""

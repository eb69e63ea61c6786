"""Current orders: one row per order id, the latest exported version winning.

The winner of an order is the row with the greatest
(exported_at, extract_id, line_no). That is an ordinary aggregate, `max` of a
struct led by those three fields. Most orders have one row, so reducing
rows before the shuffle would sort (and spill) nearly all for nothing: they are
dealt by order id first, and each task reduces its orders one row at a time.
Since the winner is a maximum, the result does not depend on the order in which
extracts arrive or are merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.money import TOTAL_TYPE
from ..functions.sqltext import enriched_select
from .summaries import KPIS_SQL, MONTHLY_TREND_SQL
from ..sources.feed import LINE_KEY, ORDER_COLUMN_NAMES
from .enrich import orders_enriched
from .positions import with_positions

VERSION_ORDER = ["exported_at", "extract_id", "line_no"]
CURRENT_COLUMNS = ORDER_COLUMN_NAMES + LINE_KEY


def with_export_time(rows: DataFrame, extracts: DataFrame) -> DataFrame:
    """Attach each row's extract export time.

    An equi-join on extract_id: Spark broadcasts the extract table when its
    measured size is under the broadcast threshold and shuffles both sides
    otherwise, so nothing unbounded is broadcast.
    """
    return rows.join(extracts.select("extract_id", "exported_at"), "extract_id")


def latest_versions(candidates: DataFrame, keep_export_time: bool = False,
                    columns: list[str] = ORDER_COLUMN_NAMES, combine_first: bool = False) -> DataFrame:
    """Reduce rows carrying `exported_at` to the winning row per non-null order id.

    Name the order `columns` that are needed, and only these are shuffled. With
    `combine_first`, rows are also reduced before the shuffle: that spares the task of
    a hot order id, but sorts all rows of a scan task, which spills where they are many.
    """
    payload = [c for c in columns if c != "order_id"]
    rows = candidates.where(F.col("order_id").isNotNull()).select("order_id", *VERSION_ORDER, *payload)
    best = ((rows if combine_first else rows.repartition("order_id")).groupBy("order_id")
            .agg(F.max(F.struct(*VERSION_ORDER, *payload)).alias("_w")))
    cols = [F.col("order_id")] + [F.col(f"_w.{c}").alias(c) for c in payload + LINE_KEY]
    if keep_export_time:
        cols.append(F.col("_w.exported_at").alias("exported_at"))
    return best.select(*cols)


def order_upsert(feed: DataFrame, extracts: DataFrame, columns: list[str] = ORDER_COLUMN_NAMES,
                 combine_first: bool = False) -> DataFrame:
    """One current row per order id over all Parquet extracts, with the order `columns` named."""
    return latest_versions(with_export_time(feed, extracts), columns=columns, combine_first=combine_first)


def combined_order_upsert(feed: DataFrame, csv_rows: DataFrame, extracts: DataFrame) -> DataFrame:
    """As `order_upsert`, over Parquet rows and parsed CSV rows together."""
    both = feed.select(*LINE_KEY, *ORDER_COLUMN_NAMES).unionByName(
        csv_rows.select(*LINE_KEY, *ORDER_COLUMN_NAMES))
    return latest_versions(with_export_time(both, extracts))


def extract_sequence(feed: DataFrame, extracts: DataFrame) -> DataFrame:
    """The extracts present in the feed, numbered 1.. by (exported_at, extract_id)."""
    present = feed.select("extract_id").distinct()
    ordered = extracts.select("extract_id", "exported_at").join(present, "extract_id")
    return (with_positions(ordered, [F.col("exported_at"), F.col("extract_id")], name="seq")
            .select("extract_id", "exported_at", F.col("seq").cast("long")))


# Rows per block when running totals are split into blocks of the sequence.
RUNNING_BLOCK = 4096


def running_totals(df: DataFrame, key: str, seq: str, sums: dict[str, str],
                   block: int = RUNNING_BLOCK) -> DataFrame:
    """Add running sums over `seq` within each `key` (NULL is a key), block by block.

    A running sum over a whole key would put all of that key's rows in one
    task. Instead rows are cut into blocks of `block` sequence numbers: each
    block's totals (a small table) get a prefix sum across blocks, and the
    running sum inside a block adds to it. No task sees more than one block.
    """
    blocked = df.withColumn("_block", F.floor((F.col(seq) - 1) / F.lit(block)))
    totals = blocked.groupBy(key, "_block").agg(*[F.sum(c).alias(f"_bt_{c}") for c in sums])
    before = Window.partitionBy(key).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    prefix = totals.select(
        F.col(key).alias("_pk"), F.col("_block").alias("_pb"),
        *[F.coalesce(F.sum(f"_bt_{c}").over(before), F.lit(0)).alias(f"_bp_{c}") for c in sums])
    inside = Window.partitionBy(key, "_block").orderBy(seq).rowsBetween(Window.unboundedPreceding, 0)
    running = blocked.withColumns({f"_in_{c}": F.sum(c).over(inside) for c in sums})
    joined = running.join(prefix, F.col(key).eqNullSafe(F.col("_pk")) & (F.col("_block") == F.col("_pb")))
    return joined.select(
        *df.columns, *[(F.col(f"_bp_{c}") + F.col(f"_in_{c}")).alias(out) for c, out in sums.items()])


def monthly_restatements(feed: DataFrame, extracts: DataFrame) -> DataFrame:
    """How each extract, merged in export order, changed monthly revenue of the current orders.

    For every order, the extracts holding it form a chain of versions (the
    highest line of each extract). When version j arrives it adds its revenue
    to its month and takes version j-1's revenue away from that one's month.
    Summing these changes per (extract, month) and running them forward per
    month gives each month's revenue after every extract, without rebuilding
    the current table once per extract.
    """
    seq = extract_sequence(feed, extracts)
    enriched = orders_enriched(feed).where(F.col("order_id").isNotNull())
    # One version per (order, extract): its highest line.
    per_extract = (enriched.groupBy("order_id", "extract_id")
                   .agg(F.max(F.struct("line_no", "month", "revenue")).alias("_v"))
                   .select("order_id", "extract_id", F.col("_v.month").alias("month"),
                           F.col("_v.revenue").alias("revenue"))
                   .join(seq.select("extract_id", "seq"), "extract_id"))
    chain = Window.partitionBy("order_id").orderBy("seq")
    versions = per_extract.withColumns({
        "_prev_month": F.lag("month").over(chain),
        "_prev_revenue": F.lag("revenue").over(chain),
        "_has_prev": F.lag(F.lit(True)).over(chain),
    })

    def change(month, revenue, sign):
        return F.struct(
            F.col("seq"), month.alias("month"),
            (F.coalesce(revenue, F.lit(0)) * F.lit(sign)).cast(TOTAL_TYPE).alias("d_rev"),
            F.when(revenue.isNotNull(), F.lit(sign)).otherwise(F.lit(0)).cast("long").alias("d_known"),
        )

    changes = versions.select(F.explode(F.array(
        change(F.col("month"), F.col("revenue"), 1),
        F.when(F.col("_has_prev"), change(F.col("_prev_month"), F.col("_prev_revenue"), -1)),
    )).alias("c")).where(F.col("c").isNotNull()).select("c.*")
    per_step = changes.groupBy("seq", "month").agg(
        F.sum("d_rev").alias("d_rev"), F.sum("d_known").alias("d_known"))
    state = running_totals(per_step, "month", "seq", {"d_rev": "_rev", "d_known": "_known"})
    after = F.when(F.col("_known") > 0, F.col("_rev")).cast(TOTAL_TYPE)
    before_rev = F.col("_rev") - F.col("d_rev")
    before_known = F.col("_known") - F.col("d_known")
    before = F.when(before_known > 0, before_rev).cast(TOTAL_TYPE)
    result = state.select("seq", "month", before.alias("revenue_before"), after.alias("revenue_after"))
    return (result.where(~F.col("revenue_before").eqNullSafe(F.col("revenue_after")))
            .join(seq.select("extract_id", "seq"), "seq")
            .select("extract_id", "seq", "month", "revenue_before", "revenue_after"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables `order_feed` and `feed_extracts`.

_CURRENT_COLS = ", ".join(f"f.{c}" for c in CURRENT_COLUMNS)

ORDER_UPSERT_SQL = f"""SELECT {_CURRENT_COLS}
FROM order_feed f JOIN feed_extracts x USING (extract_id)
WHERE f.order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY f.order_id
                           ORDER BY x.exported_at DESC, f.extract_id DESC, f.line_no DESC) = 1"""

CURRENT_KPIS_SQL = KPIS_SQL.replace("FROM order_feed", f"FROM ({ORDER_UPSERT_SQL})")
CURRENT_MONTHLY_TREND_SQL = MONTHLY_TREND_SQL.replace("FROM order_feed", f"FROM ({ORDER_UPSERT_SQL})")

# Brute force: rebuild the current table after every extract and compare months.
MONTHLY_RESTATEMENTS_SQL = f"""WITH ex AS (
  SELECT extract_id, row_number() OVER (ORDER BY exported_at, extract_id) AS seq
  FROM feed_extracts WHERE extract_id IN (SELECT extract_id FROM order_feed)),
e AS ({enriched_select('order_feed')}),
v AS (SELECT e.order_id, ex.seq, e.line_no, e.month, e.revenue FROM e JOIN ex USING (extract_id)
      WHERE e.order_id IS NOT NULL),
w AS (SELECT ex.seq AS k, v.order_id, v.month, v.revenue FROM ex JOIN v ON v.seq <= ex.seq
      QUALIFY row_number() OVER (PARTITION BY ex.seq, v.order_id ORDER BY v.seq DESC, v.line_no DESC) = 1),
r AS (SELECT k, month, CAST(sum(revenue) AS DECIMAL(38,2)) AS rev FROM w GROUP BY k, month),
months AS (SELECT DISTINCT month FROM r),
grid AS (SELECT ex.seq AS k, ex.extract_id, months.month FROM ex, months),
g AS (SELECT grid.k, grid.extract_id, grid.month, r.rev FROM grid
      LEFT JOIN r ON r.k = grid.k AND r.month IS NOT DISTINCT FROM grid.month),
d AS (SELECT extract_id, k, month, lag(rev) OVER (PARTITION BY month ORDER BY k) AS revenue_before,
             rev AS revenue_after FROM g)
SELECT extract_id, CAST(k AS BIGINT) AS seq, month, revenue_before, revenue_after
FROM d WHERE revenue_before IS DISTINCT FROM revenue_after"""

"""Whole runs: store the order table, compute every result, export, and assemble the report.

A run computes each summary once over the stored order table and writes it as
a headed CSV folder. The chart datasets and report tables are then derived
from those written summaries, read back with their types, so the order rows
are scanned once per summary and never again for the derived data. Executors
lost mid-run only cost recomputing the summary being written.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..functions.money import MONTH_SQL, NET_REVENUE_SQL, PRODUCT_SQL, RETURN_FLAG_SQL, REVENUE_SQL
from ..operators import charts as C
from ..operators import report_tables as R
from ..operators import summaries as S
from ..operators.enrich import orders_enriched
from ..session import export_dir
from ..sources.feed import FEED_COLUMN_NAMES, ORDER_COLUMN_NAMES, ORDER_COLUMNS, order_feed
from ..sources.tables import (DATABASE, qualified, read_csv, replace_table, table_exists, table_location,
                              write_csv)

SUMMARIES: dict[str, Callable[[DataFrame], DataFrame]] = {
    "kpis": S.kpis,
    "monthly_trend": S.monthly_trend,
    "by_category": S.by_category,
    "by_region": S.by_region,
    "by_segment": S.by_segment,
    "product_returns": S.product_returns,
    "top_products": S.top_products,
}
# Chart datasets: name -> (summary it is drawn from, builder).
CHARTS: dict[str, tuple[str, Callable[[DataFrame], DataFrame]]] = {
    "monthly_series": ("monthly_trend", C.monthly_series),
    "category_mix": ("by_category", C.category_mix),
    "region_totals": ("by_region", C.region_totals),
    "return_watchlist": ("product_returns", C.return_watchlist),
    "segment_series": ("by_segment", C.segment_series),
}
REPORT_DATA: dict[str, tuple[str, Callable[[DataFrame], DataFrame]]] = {
    "month_extremes": ("monthly_trend", C.month_extremes),
    "report_kpis": ("kpis", R.report_kpis),
    "report_monthly": ("monthly_trend", R.report_monthly),
    "report_top_products": ("top_products", R.report_top_products),
    "report_returns": ("product_returns", R.report_returns),
}

# The shorter layout of the exported summaries: columns dropped and renamed.
SHORT_LAYOUT: dict[str, tuple[list[str], dict[str, str]]] = {
    "by_category": (["revenue_share_pct"], {}),
    "by_region": (["net_revenue"], {}),
    "product_returns": (["returned_revenue"], {}),
    "top_products": (["rank"], {}),
    "by_segment": ([], {"revenue_per_customer": "rev_per_customer"}),
}


def short_layout(name: str, df: DataFrame) -> DataFrame:
    drop, rename = SHORT_LAYOUT.get(name, ([], {}))
    out = df.drop(*drop)
    return out.withColumnsRenamed(rename) if rename else out


# results written at the same time; each is small next to the scan that it comes from
EXPORTS_AT_ONCE = 6


def _export(df: DataFrame, path: str) -> tuple[DataFrame, int]:
    """Write one result folder; return it read back with its types, and its row count."""
    write_csv(df, path)
    back = read_csv(df.sparkSession, path, schema_like=df)
    return back, back.count()


def _export_all(results: dict[str, DataFrame], paths: dict[str, str]) -> tuple[dict[str, DataFrame], list[tuple[str, int]]]:
    """Write the results side by side; return them read back, and their row counts."""
    with ThreadPoolExecutor(EXPORTS_AT_ONCE) as pool:
        # each thread carries the job settings of this one
        started = {name: pool.submit(inheritable_thread_target(_export), df, paths[name]) for name, df in results.items()}
        done = {name: future.result() for name, future in started.items()}
    return {name: back for name, (back, _) in done.items()}, [(name, n) for name, (_, n) in done.items()]


def _counts(spark: SparkSession, counts: list[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame(counts, "name string, n_rows bigint")


def export_summaries(enriched: DataFrame, out_dir: str, *, short: bool = False
                     ) -> tuple[dict[str, DataFrame], list[tuple[str, int]]]:
    """Compute the seven summaries over one input and write each as a CSV folder."""
    results = {name: build(enriched) for name, build in SUMMARIES.items()}
    if short:
        results = {name: short_layout(name, df) for name, df in results.items()}
    return _export_all(results, {name: f"{out_dir}/{name}" for name in results})


def run_all_exports(orders: DataFrame, out_dir: str, *, short: bool = False) -> DataFrame:
    """Compute and export the seven summaries over a shared input; (name, n_rows) per result."""
    _, counts = export_summaries(orders_enriched(orders), out_dir, short=short)
    return _counts(orders.sparkSession, counts)


def run_all_exports_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_all_exports(order_feed(spark, tables_dir), export_dir(spark, "run_all_exports"))


def report_run(orders: DataFrame, out_dir: str, *, charts: bool = True,
               table: str = "orders") -> DataFrame:
    """The full run: store the order table, export the summaries, chart data and report data.

    Returns (name, n_rows) for every dataset written. With `charts` off, no
    chart dataset is computed or written.
    """
    _, counts = write_datasets(orders, out_dir, charts=charts, table=table)
    return _counts(orders.sparkSession, counts)


def write_datasets(orders: DataFrame, out_dir: str, *, charts: bool = True, table: str = "orders"
                   ) -> tuple[dict[str, DataFrame], list[tuple[str, int]]]:
    """Every dataset of a full run, written under `out_dir` and read back, and their row counts."""
    stored = replace_table(orders.select(*ORDER_COLUMN_NAMES), table)
    summaries, counts = export_summaries(orders_enriched(stored), f"{out_dir}/results")
    derived = dict(CHARTS) if charts else {}
    derived.update(REPORT_DATA)
    folders = {name: "charts" if name in CHARTS else "report" for name in derived}
    written, more = _export_all({name: build(summaries[source]) for name, (source, build) in derived.items()},
                                {name: f"{out_dir}/{folder}/{name}" for name, folder in folders.items()})
    return summaries | written, counts + more


def report_run_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report_run(order_feed(spark, tables_dir), export_dir(spark, "report_run"))


def report_run_no_charts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report_run(order_feed(spark, tables_dir), export_dir(spark, "report_run_no_charts"),
                      charts=False)


def result_csv_export(result: DataFrame, path: str) -> DataFrame:
    """Export a result to `path` as headed CSV, in place of an earlier export, and read it back typed."""
    write_csv(result, path)
    return read_csv(result.sparkSession, path, schema_like=result)


def result_csv_export_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    by_region = S.by_region(orders_enriched(order_feed(spark, tables_dir)))
    return result_csv_export(by_region, export_dir(spark, "result_csv_export"))


# -- SQL over the published table and view --------------------------------------

# The enriched view in Spark SQL, with the amounts of the DataFrame enrichment.
ENRICHED_VIEW_SQL = f"""SELECT * EXCEPT ({", ".join(PRODUCT_SQL)}),
  {REVENUE_SQL} AS revenue,
  {NET_REVENUE_SQL} AS net_revenue,
  {RETURN_FLAG_SQL} AS is_returned,
  {MONTH_SQL} AS month
FROM (SELECT *, {", ".join(f"{sql} AS {name}" for name, sql in PRODUCT_SQL.items())} FROM {{orders}})"""

ORDER_TABLE_DDL = ", ".join(f"{name} {kind.upper()}" for name, kind in ORDER_COLUMNS)

# The default question answered over the view: revenue and returns per month.
DEFAULT_VIEW_QUERY = """SELECT month, count(order_id) AS orders, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue,
       CAST(sum(net_revenue) AS DECIMAL(38,2)) AS net_revenue, CAST(sum(is_returned) AS BIGINT) AS returns,
       count(*) AS n_rows
FROM orders_enriched GROUP BY month ORDER BY month NULLS FIRST"""


def publish_views(orders: DataFrame, name: str = "orders", view: str = "orders_enriched") -> None:
    """Register the order rows and their enriched view as session views by name."""
    orders.createOrReplaceTempView(name)
    orders.sparkSession.sql(
        f"CREATE OR REPLACE TEMP VIEW {view} AS {ENRICHED_VIEW_SQL.format(orders=name)}")


def sql_on_view(orders: DataFrame, sql: str = DEFAULT_VIEW_QUERY) -> DataFrame:
    """Publish `orders` and `orders_enriched`, then answer `sql` over them."""
    publish_views(orders)
    return orders.sparkSession.sql(sql)


def sql_on_view_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sql_on_view(order_feed(spark, tables_dir).select(*FEED_COLUMN_NAMES))


def create_if_missing(spark: SparkSession, table: str = "orders", view: str = "orders_enriched",
                      database: str = DATABASE) -> None:
    """Create the order table and the enriched view only when they do not exist; load nothing."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {qualified(table, database)} ({ORDER_TABLE_DDL}) USING parquet "
              f"LOCATION '{table_location(spark, table, database)}'")
    if not table_exists(spark, view, database):
        body = ENRICHED_VIEW_SQL.format(orders=qualified(table, database))
        spark.sql(f"CREATE VIEW IF NOT EXISTS {qualified(view, database)} AS {body}")


def sql_script_run(spark: SparkSession, table: str = "orders", view: str = "orders_enriched") -> DataFrame:
    """Ensure the table and view exist, answer the seven summaries over the view; (name, n_rows)."""
    create_if_missing(spark, table, view)
    enriched = spark.table(qualified(view))
    counts = []
    for name, build in SUMMARIES.items():  # a plain count would skip the measures
        seen = Observation()
        (build(enriched).observe(seen, F.count(F.lit(1)).alias("n"))
         .write.format("noop").mode("overwrite").save())
        counts.append((name, seen.get["n"]))
    return _counts(spark, counts)


# -- the stakeholder report -------------------------------------------------------

# The report's closing how-to section, one Markdown line per entry.
HOW_TO_LINES = [
    "## How to use this report",
    "1. Refresh: export the latest order extract and rerun the report job over it.",
    "2. KPIs: total orders count distinct order ids; revenue is after discount, net revenue also after shipping.",
    "3. Returns: a row counts as returned only when its returned flag is exactly Yes.",
    "4. Top products and return analysis rank products by name and category.",
    "5. Every table is also written as a CSV folder next to this report.",
]


def _table_lines(section: str, title: str, df: DataFrame, columns: list[str]) -> DataFrame:
    """One Markdown table as rows (section, position, line); position 0-2 are title and header."""
    spark = df.sparkSession
    header = spark.createDataFrame(
        [(section, 0, f"## {title}"), (section, 1, "| " + " | ".join(columns) + " |"),
         (section, 2, "|" + "---|" * len(columns))], "section string, position int, line string")
    cells = [F.replace(F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit("|"), F.lit("\\|")) for c in columns]
    body = df.select(F.lit(section).alias("section"), (F.col("position") + 2).cast("int").alias("position"),
                     F.concat(F.lit("| "), F.concat_ws(" | ", *cells), F.lit(" |")).alias("line"))
    return header.unionByName(body)


def stakeholder_report(orders: DataFrame) -> DataFrame:
    """The report as Markdown lines: (section, position, line), in section then position order.

    Sections: kpis, monthly, extremes, top_products, returns, how_to. Write it
    with `coalesce(1)` and a text sink to get one file; it has one line per
    month and product, not per order.
    """
    spark = orders.sparkSession
    enriched = orders_enriched(orders)
    kpis = S.kpis(enriched)
    monthly = S.monthly_trend(enriched)
    returns = S.product_returns(enriched)
    extremes = C.month_extremes(monthly).select(
        F.lit("extremes").alias("section"), F.lit(1).alias("position"),
        F.concat(F.lit("Best month: "), F.coalesce(F.col("best_month"), F.lit("n/a")),
                 F.lit(" | Weakest month: "), F.coalesce(F.col("worst_month"), F.lit("n/a"))).alias("line"))
    parts = [
        _table_lines("1_kpis", "Headline figures", R.report_kpis(kpis), ["metric", "value"]),
        _table_lines("2_monthly", "Monthly trend", R.report_monthly(monthly),
                     ["month", "orders", "gross_revenue", "net_revenue", "return_rate"]),
        extremes.withColumn("section", F.lit("3_extremes")),
        _table_lines("4_top_products", "Top products", R.report_top_products(S.top_products(enriched)),
                     ["product", "category", "units", "gross", "net"]),
        _table_lines("5_returns", "Return analysis", R.report_returns(returns),
                     ["product", "category", "orders", "returns", "return_rate"]),
        spark.createDataFrame([("6_how_to", i, line) for i, line in enumerate(HOW_TO_LINES)],
                              "section string, position int, line string"),
    ]
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    return report.orderBy("section", "position")


def stakeholder_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stakeholder_report(order_feed(spark, tables_dir))

"""Jobs over a folder of feed tables.

Each job takes a session and the folder holding `order_feed.parquet`,
`feed_extracts.parquet` and `csv_lines.parquet`, wires the readers to the
operators and returns a lazy DataFrame. These are the entry points a
scheduler or notebook calls; the operators themselves take DataFrames.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from ..operators import approx as A
from ..operators import breakdowns as B
from ..operators import charts as C
from ..operators import quality as Q
from ..operators import report_tables as R
from ..operators import summaries as S
from ..operators import upsert as U
from ..operators.enrich import orders_enriched
from ..operators.return_risk import ENCODED_COLUMNS, first_later_extract, return_risk_scores
from ..operators.reorders import frequent_pairs
from ..operators.stored_summaries import customer_overlap, monthly_customers, monthly_order_values, order_value_percentiles
from ..operators.timelines import kpis_at_month_ends, price_changes, trailing_days
from ..sources.tables import replace_table
from ..sources.feed import ORDER_COLUMN_NAMES, ORDER_COLUMNS, conform, csv_lines, extract_manifests, feed_extracts, order_feed, read_table


def schema_conform_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed's rows bound by name to the 15 typed order columns (extra columns follow)."""
    return conform(read_table(spark, tables_dir, "order_feed"), ORDER_COLUMNS)


def enriched_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order_feed row with its row amounts, return flag and month."""
    return orders_enriched(order_feed(spark, tables_dir))


def kpis_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.kpis(enriched_feed(spark, tables_dir))


def monthly_trend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.monthly_trend(enriched_feed(spark, tables_dir))


def by_category_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.by_category(enriched_feed(spark, tables_dir))


def by_region_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.by_region(enriched_feed(spark, tables_dir))


def by_segment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.by_segment(enriched_feed(spark, tables_dir))


def product_returns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.product_returns(enriched_feed(spark, tables_dir))


def top_products_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.top_products(enriched_feed(spark, tables_dir))


# -- chart datasets and the report's month extremes ---------------------------

def month_extremes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.month_extremes(monthly_trend_job(spark, tables_dir))


def monthly_series_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.monthly_series(monthly_trend_job(spark, tables_dir))


def category_mix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.category_mix(by_category_job(spark, tables_dir))


def region_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.region_totals(by_region_job(spark, tables_dir))


def return_watchlist_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.return_watchlist(product_returns_job(spark, tables_dir))


def segment_series_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.segment_series(by_segment_job(spark, tables_dir))


# -- report tables -------------------------------------------------------------

def report_kpis_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.report_kpis(kpis_job(spark, tables_dir))


def report_monthly_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.report_monthly(monthly_trend_job(spark, tables_dir))


def report_top_products_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.report_top_products(top_products_job(spark, tables_dir))


def report_returns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.report_returns(product_returns_job(spark, tables_dir))


# -- breakdowns ------------------------------------------------------------------

def monthly_by_category_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.monthly_by_category(enriched_feed(spark, tables_dir))


def monthly_by_region_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.monthly_by_region(enriched_feed(spark, tables_dir))


def monthly_by_segment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.monthly_by_segment(enriched_feed(spark, tables_dir))


def monthly_returns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.monthly_returns(enriched_feed(spark, tables_dir))


def category_rollup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.category_rollup(enriched_feed(spark, tables_dir))


def region_rollup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.region_rollup(enriched_feed(spark, tables_dir))


def customer_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.customer_summary(enriched_feed(spark, tables_dir))


def top_products_per_category_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.top_products_per_category(enriched_feed(spark, tables_dir))


def monthly_top_products_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.monthly_top_products(enriched_feed(spark, tables_dir))


def segment_category_returns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.segment_category_returns(enriched_feed(spark, tables_dir))


def customer_cohorts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.customer_cohorts(enriched_feed(spark, tables_dir))


# -- feed quality ------------------------------------------------------------------

def key_violations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.key_violations(order_feed(spark, tables_dir))


def extract_reconciliation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.extract_reconciliation(order_feed(spark, tables_dir), feed_extracts(spark, tables_dir))


def order_version_conflicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.order_version_conflicts(order_feed(spark, tables_dir))


def extract_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.extract_profile(order_feed(spark, tables_dir))


def late_arrivals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.late_arrivals(order_feed(spark, tables_dir), feed_extracts(spark, tables_dir))


def product_identity_conflicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.product_identity_conflicts(order_feed(spark, tables_dir))


def extract_timeliness_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.extract_timeliness(feed_extracts(spark, tables_dir))


def transfer_reconciliation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records sent against records received, per extract."""
    return Q.transfer_reconciliation(extract_manifests(spark, tables_dir), feed_extracts(spark, tables_dir),
                                     order_feed(spark, tables_dir), csv_lines(spark, tables_dir))


# -- current orders ----------------------------------------------------------------

# what revenue, return flags and months are computed from
AMOUNT_COLUMNS = ["date", "units", "unit_price", "discount", "shipping_cost", "returned"]


def current_orders(spark: SparkSession, tables_dir: str, columns: list[str] = ORDER_COLUMN_NAMES,
                   combine_first: bool = False) -> DataFrame:
    """The latest exported version of every order (computed, not stored), with the order `columns` named."""
    return U.order_upsert(order_feed(spark, tables_dir), feed_extracts(spark, tables_dir), columns, combine_first)


def current_kpis_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    current = current_orders(spark, tables_dir, ["customer_id", *AMOUNT_COLUMNS], combine_first=True)
    return S.kpis(orders_enriched(current), unique_orders=True)


def current_monthly_trend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.monthly_trend(orders_enriched(current_orders(spark, tables_dir, AMOUNT_COLUMNS)))


def monthly_restatements_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return U.monthly_restatements(order_feed(spark, tables_dir), feed_extracts(spark, tables_dir))


# -- approximate counts and return risk -------------------------------------------

def approx_kpis_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.approx_kpis(order_feed(spark, tables_dir))


def approx_customers_by_segment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.approx_customers_by_segment(order_feed(spark, tables_dir))


def approx_monthly_customers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.approx_monthly_customers(order_feed(spark, tables_dir))


def return_risk_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on current orders won by the earlier two thirds of the extracts, score those of the last third."""
    feed, extracts = order_feed(spark, tables_dir), feed_extracts(spark, tables_dir)
    current = U.latest_versions(U.with_export_time(feed, extracts), keep_export_time=True,
                                columns=[*ENCODED_COLUMNS, *AMOUNT_COLUMNS], combine_first=True)
    since = first_later_extract(feed, extracts)
    return return_risk_scores(current, since or (datetime.datetime.max, 0))


# -- figures along time, and stored summaries ------------------------------------------

def price_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return price_changes(current_orders(spark, tables_dir, ["product_id", "date", "unit_price"]))


def trailing_30_days_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trailing_days(enriched_feed(spark, tables_dir), 30)


def kpis_at_month_ends_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis_at_month_ends(order_feed(spark, tables_dir), feed_extracts(spark, tables_dir))


def order_value_percentiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store each month's order values as a sketch, then answer months and years from the stored table."""
    monthly = replace_table(monthly_order_values(enriched_feed(spark, tables_dir)), "monthly_order_values")
    return order_value_percentiles(monthly)


def customer_overlap_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store each month's customers as a sketch, then answer all pairs of months from the stored table."""
    return customer_overlap(replace_table(monthly_customers(order_feed(spark, tables_dir)), "monthly_customers"))


def frequent_pairs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return frequent_pairs(order_feed(spark, tables_dir))


# -- reference SQL (DuckDB) ------------------------------------------------------------

# The 15 typed order columns, then the feed's other columns.
SCHEMA_CONFORM_SQL = ("SELECT order_id, date, customer_id, customer_segment, product_id, product_name, "
                      "category, sub_category, region, city, units, unit_price, discount, shipping_cost, "
                      "returned, extract_id, line_no FROM order_feed")

"""Every query that has reference SQL agrees with DuckDB on the odd tables.

The odd tables carry NULLs in every column, repeated deliveries, repeated
keys and the dirty values of real extracts.
"""

from __future__ import annotations

import pytest

from row_checks import duck, rows_of, sql_rows
from ordersight.operators import breakdowns, charts, history, quality, reorders, report_tables, summaries, timelines, upsert
from ordersight.plans import jobs, storage_jobs
from ordersight.streaming.feeds import DAILY_REVENUE_SQL

CASES = {
    "orders_enriched": (jobs.enriched_feed, summaries.ORDERS_ENRICHED_SQL),
    "kpis": (jobs.kpis_job, summaries.KPIS_SQL),
    "monthly_trend": (jobs.monthly_trend_job, summaries.MONTHLY_TREND_SQL),
    "by_category": (jobs.by_category_job, summaries.BY_CATEGORY_SQL),
    "by_region": (jobs.by_region_job, summaries.BY_REGION_SQL),
    "by_segment": (jobs.by_segment_job, summaries.BY_SEGMENT_SQL),
    "product_returns": (jobs.product_returns_job, summaries.PRODUCT_RETURNS_SQL),
    "top_products": (jobs.top_products_job, summaries.TOP_PRODUCTS_SQL),
    "month_extremes": (jobs.month_extremes_job, charts.MONTH_EXTREMES_SQL),
    "monthly_series": (jobs.monthly_series_job, charts.MONTHLY_SERIES_SQL),
    "category_mix": (jobs.category_mix_job, charts.CATEGORY_MIX_SQL),
    "region_totals": (jobs.region_totals_job, charts.REGION_TOTALS_SQL),
    "return_watchlist": (jobs.return_watchlist_job, charts.RETURN_WATCHLIST_SQL),
    "segment_series": (jobs.segment_series_job, charts.SEGMENT_SERIES_SQL),
    "report_kpis": (jobs.report_kpis_job, report_tables.REPORT_KPIS_SQL),
    "report_monthly": (jobs.report_monthly_job, report_tables.REPORT_MONTHLY_SQL),
    "report_top_products": (jobs.report_top_products_job, report_tables.REPORT_TOP_PRODUCTS_SQL),
    "report_returns": (jobs.report_returns_job, report_tables.REPORT_RETURNS_SQL),
    "monthly_by_category": (jobs.monthly_by_category_job, breakdowns.MONTHLY_BY_CATEGORY_SQL),
    "monthly_by_region": (jobs.monthly_by_region_job, breakdowns.MONTHLY_BY_REGION_SQL),
    "monthly_by_segment": (jobs.monthly_by_segment_job, breakdowns.MONTHLY_BY_SEGMENT_SQL),
    "monthly_returns": (jobs.monthly_returns_job, breakdowns.MONTHLY_RETURNS_SQL),
    "category_rollup": (jobs.category_rollup_job, breakdowns.CATEGORY_ROLLUP_SQL),
    "region_rollup": (jobs.region_rollup_job, breakdowns.REGION_ROLLUP_SQL),
    "customer_summary": (jobs.customer_summary_job, breakdowns.CUSTOMER_SUMMARY_SQL),
    "top_products_per_category": (jobs.top_products_per_category_job, breakdowns.TOP_PRODUCTS_PER_CATEGORY_SQL),
    "key_violations": (jobs.key_violations_job, quality.KEY_VIOLATIONS_SQL),
    "extract_reconciliation": (jobs.extract_reconciliation_job, quality.EXTRACT_RECONCILIATION_SQL),
    "order_version_conflicts": (jobs.order_version_conflicts_job, quality.ORDER_VERSION_CONFLICTS_SQL),
    "extract_profile": (jobs.extract_profile_job, quality.EXTRACT_PROFILE_SQL),
    "late_arrivals": (jobs.late_arrivals_job, quality.LATE_ARRIVALS_SQL),
    "product_identity_conflicts": (jobs.product_identity_conflicts_job, quality.PRODUCT_IDENTITY_CONFLICTS_SQL),
    "order_upsert": (jobs.current_orders, upsert.ORDER_UPSERT_SQL),
    "current_kpis": (jobs.current_kpis_job, upsert.CURRENT_KPIS_SQL),
    "current_monthly_trend": (jobs.current_monthly_trend_job, upsert.CURRENT_MONTHLY_TREND_SQL),
    "monthly_restatements": (jobs.monthly_restatements_job, upsert.MONTHLY_RESTATEMENTS_SQL),
    "monthly_top_products": (jobs.monthly_top_products_job, breakdowns.MONTHLY_TOP_PRODUCTS_SQL),
    "segment_category_returns": (jobs.segment_category_returns_job, breakdowns.SEGMENT_CATEGORY_RETURNS_SQL),
    "customer_cohorts": (jobs.customer_cohorts_job, breakdowns.CUSTOMER_COHORTS_SQL),
    "transfer_reconciliation": (jobs.transfer_reconciliation_job, quality.TRANSFER_RECONCILIATION_SQL),
    "order_history": (storage_jobs.order_history_job, history.ORDER_HISTORY_SQL),
    "price_changes": (jobs.price_changes_job, timelines.PRICE_CHANGES_SQL),
    "trailing_30_days": (jobs.trailing_30_days_job, timelines.TRAILING_30_DAYS_SQL),
    "kpis_at_month_ends": (jobs.kpis_at_month_ends_job, timelines.KPIS_AT_MONTH_ENDS_SQL),
    "frequent_pairs": (jobs.frequent_pairs_job, reorders.FREQUENT_PAIRS_SQL),
    "drop_repeated_deliveries": (lambda s, d: quality.drop_repeated_deliveries(jobs.order_feed(s, d)),
                                 quality.DROP_REPEATED_DELIVERIES_SQL),
}


@pytest.fixture(scope="module")
def con(odd_dir):
    return duck(odd_dir)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, odd_dir, con, name):
    build, sql = CASES[name]
    df = build(spark, odd_dir)
    cur = con.execute(sql)
    assert [d[0] for d in cur.description] == df.columns
    assert rows_of(df) == sql_rows(con, sql)


def test_daily_revenue_sql_states_the_batch_result(spark, odd_dir, con):
    from pyspark.sql import functions as F
    from ordersight.functions import measures as M
    e = jobs.enriched_feed(spark, odd_dir).where(F.col("date").isNotNull())
    df = e.groupBy(F.col("date").alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"), M.revenue_total().alias("revenue"),
        M.net_revenue_total().alias("net_revenue"))
    assert rows_of(df) == sql_rows(con, DAILY_REVENUE_SQL)

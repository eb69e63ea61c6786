"""Plan shape: no Python in the summaries, pruned scans, pushed filters, top-k without a sort."""

from __future__ import annotations

import pytest

from ordersight.plans import jobs
from ordersight.sources.feed import order_feed
from pyspark.sql import functions as F


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [jobs.kpis_job, jobs.monthly_trend_job, jobs.by_category_job,
                                 jobs.by_region_job, jobs.by_segment_job, jobs.product_returns_job,
                                 jobs.top_products_job, jobs.customer_summary_job, jobs.current_kpis_job])
def test_summaries_stay_in_the_jvm(spark, tiny_dir, job):
    plan = plan_of(job(spark, tiny_dir))
    assert "PythonUDF" not in plan and "EvalPython" not in plan and "ArrowEvalPython" not in plan


def test_top_products_is_a_top_k(spark, tiny_dir):
    assert "TakeOrderedAndProject" in plan_of(jobs.top_products_job(spark, tiny_dir))


def test_top_products_per_category_limits_before_the_shuffle(spark, tiny_dir):
    assert "WindowGroupLimit" in plan_of(jobs.top_products_per_category_job(spark, tiny_dir))


def test_scans_read_only_needed_columns(spark, tiny_dir):
    plan = plan_of(jobs.monthly_trend_job(spark, tiny_dir))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "product_name" not in scan and "customer_segment" not in scan and "city" not in scan


def test_extract_filter_reaches_the_scan(spark, tiny_dir):
    df = order_feed(spark, tiny_dir).where(F.col("extract_id") == 42)
    scan = [line for line in plan_of(df).splitlines() if "FileScan parquet" in line][0]
    assert "PushedFilters: [IsNotNull(extract_id), EqualTo(extract_id,42)]" in scan


@pytest.mark.parametrize("job", [jobs.kpis_job, jobs.customer_summary_job, jobs.by_segment_job,
                                 jobs.current_kpis_job, jobs.key_violations_job])
def test_hot_keys_are_combined_before_the_shuffle(spark, tiny_dir, job):
    """A key holding a large share of rows must be reduced map-side: every
    exchange of order rows sits above a partial aggregate."""
    lines = plan_of(job(spark, tiny_dir)).splitlines()
    exchanges = [i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line]
    assert exchanges
    for i in exchanges:
        assert "Aggregate" in lines[i + 1], lines[i + 1]

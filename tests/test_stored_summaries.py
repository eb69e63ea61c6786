"""Answers from stored monthly sketches against exact values."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from ordersight.operators.stored_summaries import customer_overlap, monthly_customers
from ordersight.plans.jobs import customer_overlap_job, enriched_feed, order_value_percentiles_job


def test_percentiles_are_within_half_a_point_of_rank(spark, small_dir):
    months, years = {}, {}
    for r in enriched_feed(spark, small_dir).where("month IS NOT NULL AND revenue IS NOT NULL").select("month", "revenue").collect():
        months.setdefault(r.month, []).append(float(r.revenue))
        years.setdefault(r.month[:4], []).append(float(r.revenue))
    got = {r.period: r for r in order_value_percentiles_job(spark, small_dir).collect()}
    assert got.keys() == months.keys() | years.keys()
    for period, values in (months | years).items():
        row, v = got[period], np.array(values)
        assert row.n_rows == len(v) and row.p50 <= row.p90 <= row.p99
        for q, x in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert (v <= x).mean() >= q - 0.005 and (v >= x).mean() >= 1 - q - 0.005, (period, q)


def test_overlap_is_within_five_percent(spark, small_dir):
    sets = {r.month: set(r.ids) for r in enriched_feed(spark, small_dir).where("month IS NOT NULL AND customer_id IS NOT NULL")
            .groupBy("month").agg(F.collect_set("customer_id").alias("ids")).collect()}
    got = customer_overlap_job(spark, small_dir).collect()
    assert {(r.month, r.later_month) for r in got} == {(a, b) for a in sets for b in sets if a < b}
    for r in got:
        a, b = sets[r.month], sets[r.later_month]
        assert abs(r.customers_either - len(a | b)) <= 0.05 * len(a | b)
        assert 0 <= r.customers_both and abs(r.customers_both - len(a & b)) <= 0.05 * len(a | b)


def test_no_months_have_no_overlap(spark, small_dir):
    none = enriched_feed(spark, small_dir).where("false")
    assert customer_overlap(monthly_customers(none)).collect() == []

"""Approximate counts stay within 5% of exact ones; the return-risk model ranks and calibrates."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from ordersight.functions.money import month_of
from ordersight.operators import approx as A
from ordersight.operators import quality as Q
from ordersight.operators.upsert import latest_versions, with_export_time
from ordersight.plans.jobs import return_risk_scores_job
from ordersight.sources.feed import feed_extracts, order_feed


def within(approx, exact):
    return approx == 0 if exact == 0 else abs(approx - exact) <= 0.05 * exact


def test_approx_counts(spark, odd_dir):
    feed = order_feed(spark, odd_dir)
    a = A.approx_kpis(feed).first()
    assert within(a.total_orders_approx, feed.select(F.countDistinct("order_id")).first()[0])
    assert within(a.unique_customers_approx, feed.select(F.countDistinct("customer_id")).first()[0])
    exact = {r[0]: r[1] for r in feed.groupBy("customer_segment").agg(F.countDistinct("customer_id")).collect()}
    got = {r[0]: r[1] for r in A.approx_customers_by_segment(feed).collect()}
    assert set(got) == set(exact) and all(within(got[k], exact[k]) for k in exact)
    monthly = feed.withColumn("month", month_of(F.col("date")))
    exact = {r[0]: r[1] for r in monthly.groupBy("month").agg(F.countDistinct("customer_id")).collect()}
    got = {r[0]: r[1] for r in A.approx_monthly_customers(feed).collect()}
    assert set(got) == set(exact) and all(within(got[k], exact[k]) for k in exact)


def auc(pairs):
    """Rank-based area under the ROC curve, ties shared."""
    pairs = sorted(pairs)
    ranks, i = {}, 0
    while i < len(pairs):
        j = i
        while j < len(pairs) and pairs[j][0] == pairs[i][0]:
            j += 1
        for k in range(i, j):
            ranks[k] = (i + j + 1) / 2
        i = j
    pos = [ranks[k] for k, (_, y) in enumerate(pairs) if y == 1]
    n_pos, n_neg = len(pos), len(pairs) - len(pos)
    return (sum(pos) - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def test_return_risk_scores_the_last_third_of_the_extracts(spark, small_dir):
    feed, extracts = order_feed(spark, small_dir), feed_extracts(spark, small_dir)
    present = (feed.select("extract_id").distinct().join(extracts, "extract_id")
               .orderBy("exported_at", "extract_id").select("extract_id").collect())
    later = [r.extract_id for r in present][-math.ceil(len(present) / 3):]
    current = latest_versions(with_export_time(feed, extracts))
    labels = {r.order_id: r.y for r in current.where(F.col("extract_id").isin(later))
              .select("order_id", F.coalesce((F.col("returned") == "Yes").cast("int"), F.lit(0)).alias("y")).collect()}
    scores = {r.order_id: r.return_probability for r in return_risk_scores_job(spark, small_dir).collect()}
    assert scores.keys() == labels.keys() and len(scores) > 1000
    assert all(0.0 <= p <= 1.0 for p in scores.values())
    assert auc([(p, labels[k]) for k, p in scores.items()]) >= 0.60
    assert abs(sum(scores.values()) - sum(labels.values())) <= 0.05 * len(labels)
    assert scores == {r.order_id: r.return_probability for r in return_risk_scores_job(spark, small_dir).collect()}


def test_one_extract_gives_no_scores(spark, tmp_path, small_dir):
    extracts = feed_extracts(spark, small_dir)
    feed = order_feed(spark, small_dir)
    feed.where(F.col("extract_id") == feed.first().extract_id).write.parquet(f"{tmp_path}/order_feed.parquet")
    extracts.write.parquet(f"{tmp_path}/feed_extracts.parquet")
    assert return_risk_scores_job(spark, str(tmp_path)).collect() == []


def test_extract_timeliness(spark, small_dir):
    import duckdb
    got = {r.source: r for r in Q.extract_timeliness(feed_extracts(spark, small_dir)).collect()}
    want = duckdb.connect().execute(
        f"""SELECT source, count(*), count(*) FILTER (WHERE received_at > exported_at + INTERVAL 24 HOUR),
                   max(epoch_us(received_at) - epoch_us(exported_at)) / 60000000.0,
                   quantile_cont((epoch_us(received_at) - epoch_us(exported_at)) / 60000000.0, 0.5)
            FROM '{small_dir}/feed_extracts.parquet' GROUP BY source""").fetchall()
    assert set(got) == {w[0] for w in want}
    for source, n, late, longest, median in want:
        row = got[source]
        assert (row.n_extracts, row.late_files) == (n, late)
        assert abs(row.max_delay_minutes - longest) < 1e-6
        assert row.median_delay_minutes <= row.p95_delay_minutes <= row.max_delay_minutes
        assert float(row.late_share_pct) == round(100 * late / n + 1e-9, 2)

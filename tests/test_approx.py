"""Approximate queries stay within their stated error bounds."""

import os

from pyspark.sql import functions as F

from claimlake import runs
from claimlake.operators.quantiles import exact_percentile
from claimlake.plans import gold


def test_approx_threshold_within_rank_bounds(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    approx = {r.batch_id: r for r in runs.approx_high_cost_threshold(spark, data).collect()}
    totals = runs.Context(spark, data).totals()
    lo = {r.batch_id: r.percentile for r in exact_percentile(totals, "batch_id", "_paid", "0.89").collect()}
    hi = {r.batch_id: r.percentile for r in exact_percentile(totals, "batch_id", "_paid", "0.91").collect()}
    exact = {r.batch_id: r for r in gold.high_cost_threshold_report(None, totals=totals).collect()}
    assert set(approx) == set(exact)
    for b, r in approx.items():
        assert lo[b] <= r.approx_threshold <= hi[b]
        assert r.patient_count == exact[b].patient_count
        flagged = totals.where((F.col("batch_id") == b) & (F.col("_paid").cast("double") >= r.approx_threshold)).count()
        assert r.approx_high_cost_patient_count == flagged


def test_approx_unique_counts_within_five_percent(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    keys = ["batch_id", "service_year", "service_month"]
    approx = {tuple(r[k] for k in keys): r for r in runs.approx_monthly_unique_counts(spark, data).collect()}
    exact = {tuple(r[k] for k in keys): r for r in runs.monthly_cost_utilization(spark, data).collect()}
    assert set(approx) == set(exact)
    for k, r in approx.items():
        e = exact[k]
        assert r.claim_count == e.claim_count
        assert abs(r.approx_unique_patients - e.unique_patient_count) <= 0.05 * e.unique_patient_count
        assert abs(r.approx_unique_providers - e.unique_provider_count) <= 0.05 * e.unique_provider_count


def test_sample_query_exact_sizes(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    s = runs.sample_claims_exact(spark, data, rate=0.01, seed=3)
    kept = runs.dedup_claims_keep_first(spark, data)
    n = {r.batch_id: r["count"] for r in kept.groupBy("batch_id").count().collect()}
    got = {r.batch_id: r["count"] for r in s.groupBy("batch_id").count().collect()}
    assert got == {b: max(1, round(c * 0.01)) for b, c in n.items()}
    assert s.join(kept, ["batch_id", "claim_id"], "left_anti").count() == 0
    again = runs.sample_claims_exact(spark, data, rate=0.01, seed=3)
    assert s.exceptAll(again).count() == 0

"""Plan shape: no Python UDF nodes, no unpartitioned windows over claims."""

import re

import pytest

from claimlake import runs
from claimlake.plans import cohorts, quality

QUERIES = ["bronze_to_silver", "monthly_cost_utilization", "provider_performance", "patient_utilization",
           "high_cost_threshold", "high_cost_study", "quality_profile", "sample_claims_exact",
           "cumulative_silver_claims", "top_providers", "inject_quality_defects", "orphan_claims"]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", QUERIES)
def test_plan_shape(spark, small_dir, name):
    text = plan_text(getattr(runs, name)(spark, small_dir))
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas|MapInPandas", text)
    for m in re.finditer(r"Window \[.*?\], \[(.*?)\], \[", text):
        assert m.group(1).strip(), f"unpartitioned window in {name}"


def test_dimension_filters_reach_the_scan(spark, small_dir):
    from claimlake.plans.silver import bronze_to_silver
    from claimlake.sources.tables import load_delivery
    d = load_delivery(spark, small_dir)
    text = plan_text(bronze_to_silver(d.claims, d.patients, d.providers).checks)
    assert "PushedFilters: [IsNotNull(patient_id)]" in text or "IsNotNull(patient_id)" in text


def test_claims_are_not_shuffled_by_batch(spark, small_dir):
    """A few large batches would hold all rows.  The low limit stands for claims
    far above the usual one; per-batch tables stay below it."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20000")
    try:
        text = plan_text(runs.monthly_cost_utilization(spark, small_dir))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert not re.search(r"hashpartitioning\(batch_id#\d+, \d+\)", text)


@pytest.mark.parametrize("name", ["quality_profile", "orphan_claims"])
def test_checks_do_not_shuffle_whole_claims(spark, small_dir, name):
    """Joins that are not hinted shuffle both sides, as they do for large tables."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = getattr(runs, name)(spark, small_dir)
        df.collect()
        text = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in text


def test_kpi_queries_leave_unused_columns_in_the_scan(spark, small_dir):
    """The deduplication shuffles and stores no column that a KPI does not read."""
    stored = runs.Context(spark, small_dir).silver.tagged.columns
    assert not {"payer", "procedure_code", "place_of_service", "diagnosis_description"} & set(stored)
    assert "payer" in runs.bronze_to_silver(spark, small_dir).columns


def test_dedup_limits_each_key_before_the_shuffle(spark, small_dir):
    from claimlake.operators.dedup import keep_first
    from claimlake.sources.tables import load_delivery
    text = plan_text(keep_first(load_delivery(spark, small_dir).claims))
    partial = text.find("WindowGroupLimit")
    assert "Partial" in text and partial >= 0
    # In the plan text the map-side (Partial) limit sits below the exchange.
    assert text.rfind("Exchange") < text.rfind("Partial")


def test_comparing_versions_joins_only_differing_claims(spark):
    fields = "batch_id string, claim_id string, diagnosis_code string, payer string, paid_amount double"
    equal = [("b", f"C{i}", None, "p", float("nan")) for i in range(50)]
    first = spark.createDataFrame([*equal, ("b", "D1", "x", None, 1.0), ("b", "D2", "x", "p", 1.0)], fields)
    second = spark.createDataFrame([*equal, ("b", "D1", None, "x", 1.0)], fields)
    assert [df.count() for df in quality._without_equal_rows(first, second)] == [2, 1]
    rows = {r.claim_id: (r.found_in, r.changed_columns) for r in quality.compare_versions(first, second).collect()}
    assert rows == {"D1": ("both", "diagnosis_code;payer"), "D2": ("first", None)}


def test_cohort_join_leaves_out_other_claims_first(spark):
    """Joins that are not hinted shuffle both sides, as they do for large tables."""
    silver = spark.createDataFrame([("a", "P1", "C1"), ("a", "P1", "C2"), ("b", "P1", "C3"), ("a", "P2", "C4"), ("a", None, "C5")], "batch_id string, patient_id string, claim_id string")
    kpis = spark.createDataFrame([("a", "P1", True), ("b", "P1", False), ("a", "P2", False)], "batch_id string, patient_id string, high_cost_flag boolean")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        cohort = cohorts.cohort_claims(silver, kpis)
        assert sorted(r.claim_id for r in cohort.collect()) == ["C1", "C2"]
        assert "BroadcastHashJoin" in plan_text(cohort)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)

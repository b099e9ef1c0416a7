"""Every query with a fixed result, against its reference SQL in DuckDB."""

import pytest

from claimlake import runs
from claimlake.plans import reference_sql as sql
from tests.compare import diff, duck

CASES = {
    "monthly_cost_utilization": (runs.monthly_cost_utilization, sql.MONTHLY_COST_UTILIZATION_SQL),
    "provider_performance": (runs.provider_performance, sql.PROVIDER_PERFORMANCE_SQL),
    "diagnosis_cost_utilization": (runs.diagnosis_cost_utilization, sql.DIAGNOSIS_COST_UTILIZATION_SQL),
    "patient_utilization": (runs.patient_utilization, sql.PATIENT_UTILIZATION_SQL),
    "high_cost_threshold": (runs.high_cost_threshold, sql.HIGH_COST_THRESHOLD_SQL),
    "high_cost_study": (runs.high_cost_study, sql.HIGH_COST_STUDY_SQL),
    "high_cost_cohort_claims": (runs.high_cost_cohort_claims, sql.HIGH_COST_COHORT_CLAIMS_SQL),
    "high_cost_diagnosis_drivers": (runs.high_cost_diagnosis_drivers, sql.HIGH_COST_DIAGNOSIS_DRIVERS_SQL),
    "gold_verification": (runs.gold_verification, sql.GOLD_VERIFICATION_SQL),
    "late_claim_restatements": (runs.late_claim_restatements, sql.LATE_CLAIM_RESTATEMENTS_SQL),
    "layer_row_counts": (runs.layer_row_counts, sql.LAYER_ROW_COUNTS_SQL),
    "exact_duplicate_rows": (runs.exact_duplicate_rows_query, sql.EXACT_DUPLICATE_ROWS_SQL),
    "duplicate_claim_keys": (runs.duplicate_claim_keys, sql.DUPLICATE_CLAIM_KEYS_SQL),
    "quality_profile": (runs.quality_profile, sql.QUALITY_PROFILE_SQL),
    "reconcile_expected_issues": (runs.reconcile_expected_issues, sql.RECONCILE_EXPECTED_ISSUES_SQL),
    "quality_gate": (runs.quality_gate, sql.QUALITY_GATE_SQL),
    "quality_report": (runs.quality_report, sql.QUALITY_REPORT_SQL),
    "profile_raw_batches": (runs.profile_raw_batches, sql.PROFILE_RAW_BATCHES_SQL),
    "manifest_count_reconciliation": (runs.manifest_count_reconciliation, sql.MANIFEST_COUNT_RECONCILIATION_SQL),
    "orphan_claims": (runs.orphan_claims, sql.ORPHAN_CLAIMS_SQL),
    "reference_integrity_check": (runs.reference_integrity_check, sql.REFERENCE_INTEGRITY_CHECK_SQL),
    "duplicate_dimension_keys": (runs.duplicate_dimension_keys, sql.DUPLICATE_DIMENSION_KEYS_SQL),
    "executive_summary": (runs.executive_summary, sql.EXECUTIVE_SUMMARY_SQL),
    "state_summary": (runs.state_summary, sql.STATE_SUMMARY_SQL),
    "age_histogram": (runs.age_histogram, sql.AGE_HISTOGRAM_SQL),
    "distinct_specialties": (runs.distinct_specialties, sql.DISTINCT_SPECIALTIES_SQL),
    "monthly_claim_volume": (runs.monthly_claim_volume, sql.MONTHLY_CLAIM_VOLUME_SQL),
    "monthly_cost_trend": (runs.monthly_cost_trend, sql.MONTHLY_COST_TREND_SQL),
    "top_providers": (runs.top_providers, sql.TOP_PROVIDERS_SQL),
    "top_diagnoses": (runs.top_diagnoses, sql.TOP_DIAGNOSES_SQL),
    "highest_cost_diagnosis": (runs.highest_cost_diagnosis, sql.HIGHEST_COST_DIAGNOSIS_SQL),
    "top_high_cost_patients": (runs.top_high_cost_patients, sql.TOP_HIGH_COST_PATIENTS_SQL),
    "provider_table": (runs.provider_table, sql.PROVIDER_TABLE_SQL),
    "list_published_batches": (runs.list_published_batches, sql.LIST_PUBLISHED_BATCHES_SQL),
    "provider_concentration": (runs.provider_concentration, sql.PROVIDER_CONCENTRATION_SQL),
    "clean_claim_rows": (runs.clean_claim_rows, sql.CLEAN_CLAIM_ROWS_SQL),
    "cross_batch_resubmissions": (runs.cross_batch_resubmissions, sql.CROSS_BATCH_RESUBMISSIONS_SQL),
    "cumulative_silver_claims": (runs.cumulative_silver_claims, sql.CUMULATIVE_SILVER_CLAIMS_SQL),
    "cumulative_monthly_cost_utilization": (runs.cumulative_monthly_cost_utilization,
                                            sql.CUMULATIVE_MONTHLY_COST_UTILIZATION_SQL),
    "dedup_claims_keep_first": (runs.dedup_claims_keep_first, sql.DEDUP_CLAIMS_KEEP_FIRST_SQL),
    "dedup_claims_earliest": (runs.dedup_claims_earliest, sql.DEDUP_CLAIMS_EARLIEST_SQL),
    "coerce_and_normalize_claims": (runs.coerce_and_normalize_claims, sql.COERCE_AND_NORMALIZE_CLAIMS_SQL),
    "claim_rule_flags": (runs.claim_rule_flags, sql.CLAIM_RULE_FLAGS_SQL),
    "quarantine_claims": (runs.quarantine_claims, sql.QUARANTINE_CLAIMS_SQL),
    "quarantine_reason_counts": (runs.quarantine_reason_counts, sql.QUARANTINE_REASON_COUNTS_SQL),
    "impute_missing_diagnosis": (runs.impute_missing_diagnosis, sql.IMPUTE_MISSING_DIAGNOSIS_SQL),
    "silver_audit": (runs.silver_audit, sql.SILVER_AUDIT_SQL),
    "current_patients": (runs.current_patients, sql.CURRENT_PATIENTS_SQL),
    "current_providers": (runs.current_providers, sql.CURRENT_PROVIDERS_SQL),
    "patient_age_years": (runs.patient_age_years, sql.PATIENT_AGE_YEARS_SQL),
    "bronze_to_silver": (runs.bronze_to_silver, sql.BRONZE_TO_SILVER_SQL),
    "current_claims_store": (runs.current_claims_store, sql.CURRENT_CLAIMS_STORE_SQL),
    "inpatient_readmissions": (runs.inpatient_readmissions, sql.INPATIENT_READMISSIONS_SQL),
    "release_held_batches": (runs.release_held_batches, sql.RELEASE_HELD_BATCHES_SQL),
    "member_month_cost": (runs.member_month_cost, sql.MEMBER_MONTH_COST_SQL),
    "batch_drift": (runs.batch_drift, sql.BATCH_DRIFT_SQL),
    "provider_cost_index": (runs.provider_cost_index, sql.PROVIDER_COST_INDEX_SQL),
    "repeated_service_billing": (runs.repeated_service_billing, sql.REPEATED_SERVICE_BILLING_SQL),
    "compare_silver_versions": (runs.compare_silver_versions, sql.COMPARE_SILVER_VERSIONS_SQL),
    "shareable_claims": (lambda spark, folder: runs.shareable_claims(spark, folder).drop("patient_key"), sql.SHAREABLE_CLAIMS_SQL),
    "withdraw_failed_batches": (runs.withdraw_failed_batches, sql.WITHDRAW_FAILED_BATCHES_SQL),
    "unpaid_claims_estimate": (runs.unpaid_claims_estimate, sql.UNPAID_CLAIMS_ESTIMATE_SQL),
    "lenient_bronze_to_silver": (runs.lenient_bronze_to_silver, sql.LENIENT_BRONZE_TO_SILVER_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_small(spark, small_dir, name):
    fn, statement = CASES[name]
    assert diff(fn(spark, small_dir), duck(small_dir), statement) is None


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_odd(spark, odd_dir, name):
    fn, statement = CASES[name]
    assert diff(fn(spark, odd_dir), duck(odd_dir), statement) is None


def test_patient_keys_depend_on_the_secret(spark, small_dir):
    one, again, other = ({r.patient_key for r in runs.shareable_claims(spark, small_dir, secret).select("patient_key").distinct().collect()}
                         for secret in ("made-up secret", "made-up secret", "another one"))
    assert one == again and not one & other
    assert len(one) == runs.cumulative_silver_claims(spark, small_dir).select("patient_id").distinct().count()

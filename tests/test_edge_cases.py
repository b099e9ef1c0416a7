"""The twelve-claim edge delivery and its variations."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from claimlake.functions.dates import age_calendar, age_days365
from claimlake.operators.cleanse import coerce_and_normalize
from claimlake.operators.references import DuplicateKeyError, assert_unique
from claimlake.plans import cohorts, gold, quality
from claimlake.plans.silver import bronze_to_silver, lenient_silver
from tests.fixtures import claim, edge_claims, edge_patients, edge_providers, patient, provider, write_delivery

NOW = dt.datetime(2025, 1, 1)


@pytest.fixture
def edge(spark, tmp_root):
    return write_delivery(spark, tmp_root, edge_claims(), edge_patients(), edge_providers())


def by(df, *keys):
    return {tuple(r[k] for k in keys): r for r in df.collect()}


def test_profile_counts(edge):
    p = {r.quality_check: r.observed_count for r in quality.quality_profile(edge.claims, edge.patients, edge.providers).collect()}
    assert p == {"missing_diagnosis_code": 2, "negative_paid_amount": 2, "invalid_discharge_date": 2,
                 "duplicate_claim_rows": 1, "unknown_patient_id": 0, "unknown_provider_id": 0}


def test_silver_conserves_rows(edge):
    s = bronze_to_silver(edge.claims, edge.patients, edge.providers, NOW)
    a = s.audit.collect()[0]
    assert (a.input_claim_rows, a.duplicate_claim_rows_removed, a.invalid_claim_rows_quarantined,
            a.silver_claim_rows_published, a.missing_diagnosis_imputed) == (12, 2, 3, 7, 2)
    assert a.input_claim_rows == a.duplicate_claim_rows_removed + a.invalid_claim_rows_quarantined + a.silver_claim_rows_published
    rows = by(s.claims, "claim_id")
    assert rows[("C02",)].claim_type == "outpatient" and float(rows[("C02",)].paid_amount) == 600.0
    assert rows[("C01",)].length_of_stay_days == 3 and rows[("C09",)].length_of_stay_days == 0
    assert rows[("C03",)].diagnosis_code == "UNKNOWN" and rows[("C04",)].diagnosis_description == "Unknown diagnosis"
    assert rows[("C08",)].paid_amount is None
    q = by(s.quarantine, "claim_id")
    assert q[("C05",)].quarantine_reason == "negative_paid_amount"
    assert q[("C05",)].diagnosis_code is None
    assert q[("C06",)].quarantine_reason == "invalid_discharge_date"
    assert q[("C07",)].quarantine_reason == "negative_paid_amount;invalid_discharge_date"


def test_monthly_figures(edge):
    s = bronze_to_silver(edge.claims, edge.patients, edge.providers, NOW)
    m = by(gold.monthly_cost_utilization(s.claims), "service_year", "service_month")
    got = {k: (r.claim_count, r.total_billed_amount, r.total_paid_amount, r.paid_to_billed_ratio) for k, r in m.items()}
    assert got == {(2024, 1): (2, 11000.0, 7600.0, 0.6909), (2024, 2): (3, 9400.0, 6100.0, 0.6489),
                   (2024, 3): (1, 0.0, 0.0, None), (None, None): (1, 300.0, 200.0, 0.6667)}


def test_cohort(edge):
    s = bronze_to_silver(edge.claims, edge.patients, edge.providers, NOW)
    t = gold.high_cost_threshold_report(s.claims).collect()[0]
    assert (t.patient_count, t.high_cost_threshold, t.high_cost_patient_count) == (3, pytest.approx(7440.0), 1)
    pk = gold.patient_utilization(s.claims, edge.patients)
    assert [r.patient_id for r in pk.where("high_cost_flag").collect()] == ["PT1"]
    study = by(cohorts.high_cost_study(pk, NOW), "high_cost_flag")
    assert study[(True,)].share_of_total_paid_amount_pct == 56.12
    assert study[(True,)].total_paid_amount == 7800.0


def test_lenient_variant_keeps_null_paid_row(edge):
    published, quarantined = lenient_silver(edge.claims, NOW)
    ids = {r.claim_id for r in published.collect()}
    assert "C08" in ids and len(ids) == 7
    assert {r.quarantine_reason for r in quarantined.collect()} == {
        "negative_paid_amount", "invalid_discharge_date", "negative_paid_amount_and_invalid_discharge_date"}
    c03 = by(published, "claim_id")[("C03",)]
    assert (c03.diagnosis_code, c03.diagnosis_description) == ("UNKNOWN", "Diagnosis unavailable in source")
    assert by(published, "claim_id")[("C04",)].diagnosis_code == "  "


def test_unknown_reference_on_valid_claim_aborts_batch(spark, tmp_root):
    rows = [claim("C1", "PT1", "PR1", "professional", "2024-01-02"),
            claim("C2", "PT9", "PR1", "professional", "2024-01-03"),
            claim("C3", "PT1", None, "professional", "2024-01-04", batch="20240801_f000")]
    dl = write_delivery(spark, tmp_root, rows, [patient("PT1")], [provider("PR1")])
    s = bronze_to_silver(dl.claims, dl.patients, dl.providers, NOW)
    checks = by(s.checks, "batch_id")
    assert checks[("20240401_f000",)].unknown_patient_count == 1 and not checks[("20240401_f000",)].passed
    assert checks[("20240801_f000",)].unknown_provider_count == 1
    assert s.claims.count() == 0
    assert {r.silver_claim_rows_published for r in s.audit.collect()} == {0}


def test_unknown_reference_only_on_quarantined_claim(spark, tmp_root):
    rows = [claim("C1", "PT1", "PR1", "professional", "2024-01-02"),
            claim("C2", "PT9", "PR1", "professional", "2024-01-03", paid=-50.0)]
    dl = write_delivery(spark, tmp_root, rows, [patient("PT1")], [provider("PR1")])
    prof = {r.quality_check: r.observed_count for r in quality.quality_profile(dl.claims, dl.patients, dl.providers).collect()}
    assert prof["unknown_patient_id"] == 1
    s = bronze_to_silver(dl.claims, dl.patients, dl.providers, NOW)
    assert [r.claim_id for r in s.claims.collect()] == ["C1"]


def test_invalid_first_copy_wins(spark, tmp_root):
    rows = [claim("C1", "PT1", "PR1", "professional", "2024-01-02", paid=-50.0),
            claim("C1", "PT1", "PR1", "professional", "2024-01-02", paid=40.0)]
    dl = write_delivery(spark, tmp_root, rows, [patient("PT1")], [provider("PR1")])
    s = bronze_to_silver(dl.claims, dl.patients, dl.providers, NOW)
    assert s.claims.count() == 0 and s.quarantine.count() == 1


def test_gate_fails_when_expected_count_is_off(spark, tmp_root, edge):
    prof = quality.quality_profile(edge.claims, edge.patients, edge.providers)
    manifest = spark.createDataFrame(
        [("20240401_f000", 2, 2, 2, 1), ("20240801_f000", 0, 0, 0, 0)],
        "batch_id string, expected_missing_diagnosis_code long, expected_negative_paid_amount long, "
        "expected_invalid_discharge_date long, expected_duplicate_claim_rows long")
    gate = by(quality.quality_gate(prof, quality.reconcile_expected_issues(prof, manifest)), "batch_id")
    assert gate[("20240401_f000",)].quality_gate_passed
    off = manifest.withColumn("expected_duplicate_claim_rows", F.lit(2).cast("long"))
    gate = by(quality.quality_gate(prof, quality.reconcile_expected_issues(prof, off)), "batch_id")
    assert not gate[("20240401_f000",)].quality_gate_passed
    assert not gate[("20240401_f000",)].all_expected_match


def test_no_invalid_rows_gives_empty_quarantine_with_schema(spark, tmp_root):
    rows = [claim("C1", "PT1", "PR1", "professional", "2024-01-02")]
    dl = write_delivery(spark, tmp_root, rows, [patient("PT1")], [provider("PR1")])
    q = bronze_to_silver(dl.claims, dl.patients, dl.providers, NOW).quarantine
    assert q.count() == 0 and {"quarantine_reason", "quarantined_at_utc", "claim_id"} <= set(q.columns)


def test_equal_totals_flag_everyone(spark, tmp_root):
    rows = [claim(f"C{i}", f"PT{i}", "PR1", "professional", "2024-01-02", paid=10.0) for i in range(5)]
    dl = write_delivery(spark, tmp_root, rows, [patient(f"PT{i}") for i in range(5)], [provider("PR1")])
    s = bronze_to_silver(dl.claims, dl.patients, dl.providers, NOW)
    pk = gold.patient_utilization(s.claims, dl.patients)
    assert pk.where("high_cost_flag").count() == 5


def test_whitespace_and_nan(spark, tmp_root):
    rows = [claim("C1", "PT1", "PR1", "\tOUTPATIENT\n", "2024-01-02", billed=float("nan"), allowed=1.0),
            claim("C2", "PT1", "PR1", " Inpatient　", "2024-01-02", billed=1.015, status=" PAID ")]
    dl = write_delivery(spark, tmp_root, rows, [patient("PT1")], [provider("PR1")])
    out = by(coerce_and_normalize(dl.claims), "claim_id")
    assert out[("C1",)].claim_type == "outpatient" and out[("C1",)].billed_amount is None
    assert out[("C2",)].claim_type == "inpatient" and out[("C2",)].claim_status == "paid"
    assert str(out[("C2",)].billed_amount) == "1.02"


def test_age_rules(spark):
    df = spark.createDataFrame([(dt.date(1955, 6, 10),)], "dob date")
    r = df.select(age_days365("dob", "2025-06-01").alias("a"), age_calendar("dob", "2025-06-01").alias("b")).collect()[0]
    assert (r.a, r.b) == (70, 69)


def test_repeated_dimension_key_is_an_error(spark):
    df = spark.createDataFrame([("PR1",), ("PR1",)], "provider_id string")
    with pytest.raises(DuplicateKeyError):
        assert_unique(df, "provider_id", "providers")


def test_schema_check_and_extra_columns(spark, tmp_root):
    from claimlake.sources.schemas import SchemaError, check_schema
    from claimlake.sources.tables import read_claims
    rows = [claim("C1", "PT1", "PR1", "professional", "2024-01-02")]
    dl = write_delivery(spark, tmp_root, rows, [patient("PT1")], [provider("PR1")])
    with pytest.raises(SchemaError, match="missing"):
        check_schema(dl.claims.drop("paid_amount"), "claims")
    with pytest.raises(SchemaError, match="paid_amount is string"):
        check_schema(dl.claims.withColumn("paid_amount", F.col("paid_amount").cast("string")), "claims")
    extra_path = f"{tmp_root}/extra.parquet"
    dl.claims.drop("_source_file", "_source_row").withColumn("sender_note", F.lit("made-up note")) \
        .coalesce(1).write.parquet(extra_path)
    extra = read_claims(spark, extra_path)
    s = bronze_to_silver(extra, dl.patients, dl.providers, NOW)
    assert [r.sender_note for r in s.claims.collect()] == ["made-up note"]


def test_hot_keys_stay_correct(spark, tmp_root):
    # One claim id holds a third of all rows and one provider another third.
    rows = []
    for i in range(300):
        rows.append(claim(f"C{i:04d}", f"PT{i % 7}", "PR_HOT" if i % 3 == 0 else f"PR{i % 5}", "professional",
                          "2024-01-02", paid=float(i)))
    hot = [claim("CHOT", "PT1", "PR1", "professional", "2024-01-03", paid=1.0 + (i % 2)) for i in range(150)]
    rows = rows[:100] + hot + rows[100:]
    pats = [patient(f"PT{i}") for i in range(7)]
    provs = [provider("PR_HOT")] + [provider(f"PR{i}") for i in range(5)]
    dl = write_delivery(spark, tmp_root, rows, pats, provs)
    s = bronze_to_silver(dl.claims.repartition(7), dl.patients, dl.providers, NOW)
    got = by(s.claims, "claim_id")
    assert len(got) == 301 and float(got[("CHOT",)].paid_amount) == 1.0
    a = s.audit.collect()[0]
    assert (a.input_claim_rows, a.duplicate_claim_rows_removed) == (450, 149)
    perf = by(gold.provider_performance(s.claims, dl.providers), "provider_id")
    assert perf[("PR_HOT",)].claim_count == 100
    assert perf[("PR_HOT",)].total_paid_amount == float(sum(i for i in range(300) if i % 3 == 0))

"""Studies over the current claims, on small made-up tables with known results."""

import datetime as dt

import pytest

from claimlake.plans import quality, utilization
from claimlake.plans.silver import bronze_to_silver, held_claims
from claimlake.sources.schemas import PATIENTS, PROVIDERS
from tests.fixtures import claim, patient, provider, write_delivery

CURRENT = ("claim_id string, patient_id string, provider_id string, claim_type string, service_date date, admission_date date, "
           "discharge_date date, diagnosis_code string, procedure_code string, paid_amount double")


def d(text):
    return text and dt.date.fromisoformat(text)


def current(spark, rows):
    table = spark.createDataFrame([(f"C{i}", *r) for i, r in enumerate(rows)], CURRENT)
    return table.withColumn("paid_amount", table.paid_amount.cast("decimal(18,2)"))


def stay(patient_id, admission, discharge, paid=100.0, kind="inpatient"):
    return patient_id, "PR", kind, d(admission), d(admission), d(discharge), "I10", "1", paid


def test_overlapping_periods_are_one_stay(spark):
    rows = [
        stay("nested", "2024-01-01", "2024-01-20"), stay("nested", "2024-01-03", "2024-01-05"), stay("nested", "2024-01-10", "2024-01-12"),
        stay("transfer", "2024-01-01", "2024-01-05"), stay("transfer", "2024-01-05", "2024-01-09", None), stay("transfer", "2024-02-08", "2024-02-08"),
        stay("next day", "2024-01-01", "2024-01-05"), stay("next day", "2024-01-06", "2024-01-07"), stay("next day", "2024-02-07", "2024-02-08"),
        stay("left out", "2024-01-05", "2024-01-01"), stay("left out", "2024-01-05", None), stay("left out", "2024-01-01", "2024-01-02", kind="outpatient"),
        stay("twice", "2024-01-01", "2024-01-02"), stay("twice", "2024-01-01", "2024-01-02"),
    ]
    got = utilization.inpatient_readmissions(current(spark, rows).repartition(5)).collect()
    assert {tuple(r) for r in got} == {
        ("nested", d("2024-01-01"), d("2024-01-20"), 3, 300.0, None, False),
        ("transfer", d("2024-01-01"), d("2024-01-09"), 2, 100.0, 30, True),
        ("transfer", d("2024-02-08"), d("2024-02-08"), 1, 100.0, None, False),
        ("next day", d("2024-01-01"), d("2024-01-05"), 1, 100.0, 1, True),
        ("next day", d("2024-01-06"), d("2024-01-07"), 1, 100.0, 31, False),
        ("next day", d("2024-02-07"), d("2024-02-08"), 1, 100.0, None, False),
        ("twice", d("2024-01-01"), d("2024-01-02"), 2, 200.0, None, False)}
    assert len(got) == 7


def test_members_are_counted_from_the_month_they_join(spark):
    enrolled = {"PT1": "2019-05-31", "PT2": "2024-03-31", "PT3": "2024-04-01"}
    patients = spark.createDataFrame([(p, None, None, None, d(e), None, dt.datetime(2024, 1, 1), "b") for p, e in enrolled.items()], PATIENTS)
    services = [("PT1", "2024-01-15", 10.0), ("PT2", "2024-03-30", 5.0), ("PT2", "2024-03-31", 7.0), ("PT3", "2024-04-02", None), ("PT1", None, 99.0)]
    rows = [(p, "PR", "outpatient", d(day), None, None, "I10", "1", paid) for p, day, paid in services]
    got = utilization.member_month_cost(current(spark, rows), patients).collect()
    assert sorted(tuple(r) for r in got) == [(2024, 1, 1, 10.0, 0.0, 10.0), (2024, 2, 1, 0.0, 0.0, 0.0), (2024, 3, 2, 7.0, 5.0, 3.5), (2024, 4, 3, 0.0, 0.0, 0.0)]
    assert utilization.member_month_cost(current(spark, rows).limit(0), patients).count() == 0


def test_costly_cases_do_not_make_a_costly_provider(spark):
    case = lambda provider_id, code, paid: ("PT", provider_id, "inpatient", None, None, None, code, "1", paid)
    rows = [case("hard cases", "C50", 1000.0), case("easy cases", "J00", 10.0), case("dear", "J00", 30.0), case("dear", "C50", 2000.0), case("free", "Z00", 0.0), case("free", "J00", None)]
    providers = spark.createDataFrame([provider(p) for p in ("hard cases", "easy cases", "dear")], PROVIDERS)
    got = {r.provider_id: r for r in utilization.provider_cost_index(current(spark, rows), providers).collect()}
    assert {p: (r.claim_count, r.expected_paid_amount, r.cost_index) for p, r in got.items()} == {
        "hard cases": (1, 1500.0, pytest.approx(2 / 3)), "easy cases": (1, 20.0, 0.5), "dear": (2, 1520.0, pytest.approx(2030 / 1520)), "free": (1, 0.0, None)}


def test_repeated_services_leave_the_largest_payment_out(spark):
    bill = lambda patient_id, provider_id, day, code, paid: (patient_id, provider_id, "outpatient", d(day), None, None, "I10", code, paid)
    rows = [bill("PT1", "A", "2024-01-01", "1", 50.0), bill("PT1", "A", "2024-01-01", "1", 50.0), bill("PT1", "B", "2024-01-01", "1", None),
            bill("PT1", "A", "2024-01-01", "2", 9.0), bill("PT2", "A", None, "1", 9.0), bill("PT2", "A", None, "1", 9.0),
            bill("PT3", "A", "2024-01-01", "1", None), bill("PT3", "B", "2024-01-01", "1", None)]
    got = {tuple(r) for r in utilization.repeated_service_billing(current(spark, rows)).collect()}
    assert got == {("PT1", d("2024-01-01"), "1", 3, 2, 100.0, 50.0), ("PT3", d("2024-01-01"), "1", 2, 2, 0.0, 0.0)}


def test_drift_compares_with_the_feeds_previous_batch(spark):
    # Feed f sends b1 and b3, feed g b2; b4 has no manifest and b0 no claims.
    payers = {"b1": ["A", "B", None, " "], "b2": ["Z"], "b3": ["a ", "a", "b", "C"], "b4": ["A"]}
    claims = spark.createDataFrame([(b, p, "same") for b, found in payers.items() for p in found], "batch_id string, payer string, claim_type string")
    manifests = spark.createDataFrame([("b0", "f"), ("b1", "f"), ("b2", "g"), ("b3", "f")], "batch_id string, source_system string")
    got = {tuple(r) for r in quality.batch_drift(claims, manifests, ("payer", "claim_type")).collect()}
    assert got == {("b3", "payer", "b1", 0.5), ("b3", "claim_type", "b1", 0.0)}


def test_held_claims_are_released_one_by_one(spark, tmp_path):
    claims = [claim("C1", "PT1", "PR1", "professional", "2024-01-10"), claim("C2", "PT9", "PR1", "professional", "2024-01-10", code=None),
              claim("C3", None, None, "professional", "2024-01-10"), claim("C4", "PT9", "PR9", "professional", "2024-01-10", paid=-50.0)]

    def held(name, patients):
        delivery = write_delivery(spark, str(tmp_path / name), claims, patients, [provider("PR1")])
        s = bronze_to_silver(delivery.claims, delivery.patients, delivery.providers)
        found = held_claims(s.tagged, s.checks, delivery.patients, delivery.providers).collect()
        return {(r.claim_id, r.diagnosis_code, r.hold_reason, r.released) for r in found}

    both = "unknown_patient_id;unknown_provider_id"
    assert held("before", [patient("PT1")]) == {("C1", "I10", None, True), ("C2", "UNKNOWN", "unknown_patient_id", False), ("C3", "I10", both, False)}
    assert held("after", [patient("PT1"), patient("PT9")]) == {("C1", "I10", None, True), ("C2", "UNKNOWN", None, True), ("C3", "I10", both, False)}

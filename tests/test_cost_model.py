"""The model ranks later high-cost patients first, on batches that it hasn't seen."""

import datetime as dt
import random

from claimlake.plans.cost_model import high_cost_patient_model, labelled_patients

PATIENTS = ("batch_id string, patient_id string, claim_count bigint, total_paid_amount double, inpatient_claim_count bigint, "
            "risk_score double, age_years bigint, high_cost_flag boolean")


def made_up(spark, batches=5, n=200):
    """Patients whose cost follows their risk, with some noise, and a second feed of one batch."""
    rng, rows = random.Random(4), []
    for b in range(batches):
        for i in range(n):
            risk = i / n * 4
            high = risk + rng.gauss(0, 0.4) > 3.4
            rows.append((f"2024010{b}_f0", f"PT{i}", 3, 1000.0 * (1 + high), 0, None if i % 17 == 0 else risk, 70, high))
    rows.append(("20240101_f1", "PT0", 1, 0.0, 0, None, None, False))
    manifests = [(b, b[-2:], dt.datetime(2024, 1, 1)) for b in sorted({r[0] for r in rows})]
    return spark.createDataFrame(rows, PATIENTS), spark.createDataFrame(manifests, "batch_id string, source_system string, created_at_utc timestamp")


def test_scores_hold_on_a_later_batch(spark):
    patients, manifests = made_up(spark)
    rows = labelled_patients(patients, manifests).cache()
    high = {(r.batch_id, r.patient_id): r.high_cost_flag for r in patients.collect()}
    for r in rows.where("part <> 'score'").collect():
        later = r.batch_id.replace(r.batch_id[:8], str(int(r.batch_id[:8]) + 1))
        assert r.label == high[later, r.patient_id]
    model = high_cost_patient_model(rows)
    result = model.evaluation.first()
    assert (result.train_rows, result.test_rows) == (600, 200) and result.test_area_under_curve > 0.9
    scores = {(r.batch_id, r.patient_id): r.high_cost_probability for r in model.scores.collect()}
    assert len(scores) == 201 and all(0 <= p <= 1 for p in scores.values())
    assert scores["20240104_f0", "PT199"] > 0.5 > scores["20240104_f0", "PT20"]


def test_nothing_to_learn_from(spark):
    patients, manifests = made_up(spark, batches=1, n=5)
    model = high_cost_patient_model(labelled_patients(patients, manifests))
    assert {r.high_cost_probability for r in model.scores.collect()} == {None}
    assert model.evaluation.first().test_area_under_curve is None

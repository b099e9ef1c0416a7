"""Planted defects are found in the stored claims and handled by Silver."""

from claimlake import runs


def test_planted_defects_are_found_and_handled(spark, small_dir):
    planted = {r.batch_id: r for r in runs.inject_quality_defects(spark, small_dir, seed=7).collect()}
    handled = runs.planted_defects_run(spark, small_dir, seed=7)
    rows = {r.batch_id: r for r in handled.collect()}
    assert rows and set(rows) == set(planted)
    for batch, r in rows.items():
        p = planted[batch]
        assert r.defects_reconciled
        assert (r.input_claim_rows, r.duplicate_claim_rows_removed) == (p.output_rows, p.duplicate_claim_rows)
        bad = p.negative_paid_amount, p.invalid_discharge_date
        assert max(bad) <= r.invalid_claim_rows_quarantined <= sum(bad)
        assert p.missing_diagnosis_code - r.invalid_claim_rows_quarantined <= r.missing_diagnosis_imputed <= p.missing_diagnosis_code
        assert r.silver_claim_rows_published == r.input_claim_rows - r.duplicate_claim_rows_removed - r.invalid_claim_rows_quarantined
    again = runs.planted_defects_run(spark, small_dir, seed=7)
    assert handled.exceptAll(again).count() == 0

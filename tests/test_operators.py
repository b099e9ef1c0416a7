"""Operators against brute-force versions, exact round trips and invariants."""

import datetime as dt
import random
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimlake.functions.money import ratio_half_up
from claimlake.functions.text import strip_ws
from claimlake.operators.defects import inject_quality_defects
from claimlake.operators.dimensions import PATIENT_COLS, current_version, upsert_current
from claimlake.operators.key_filter import split_repeated
from claimlake.operators.quantiles import exact_percentile
from claimlake.operators.sampling import sample_exact
from claimlake.plans import history, quality
from claimlake.plans.silver import bronze_to_silver
from claimlake.sources.tables import load_delivery


def brute_percentile(values, p):
    v = sorted(values)
    n = len(v)
    num, den = Decimal(str(p)).as_integer_ratio()
    f = (n - 1) * num // den
    frac = ((n - 1) * num % den) / den
    return v[f] if n == 1 else v[f] + frac * (v[min(f + 1, n - 1)] - v[f])


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_exact_percentile_matches_brute_force(spark, seed):
    rng = random.Random(seed)
    rows = []
    for g, n in [("a", 1), ("b", 2), ("c", 11), ("d", 3000), ("e", 257)]:
        for i in range(n):
            # repeated values and ties around the percentile
            rows.append((g, float(rng.choice([0, 1, 1, 2, 5, 10, rng.randint(0, 10000)]) + rng.randint(0, 3) * 0.25)))
    df = spark.createDataFrame(rows, "g string, v double").repartition(7)
    got = {r.g: r.percentile for r in exact_percentile(df, "g", "v", "0.9").collect()}
    for g in "abcde":
        vals = [v for gg, v in rows if gg == g]
        assert got[g] == pytest.approx(brute_percentile(vals, 0.9), rel=1e-12, abs=1e-12)


def test_exact_percentile_with_a_coarse_sketch(spark):
    # accuracy 1 makes the sketch useless; the result must stay exact
    vals = [float(x) for x in np.random.default_rng(0).integers(0, 1000, 500)]
    df = spark.createDataFrame([("x", v) for v in vals], "g string, v double")
    got = exact_percentile(df, "g", "v", "0.9", accuracy=1).collect()[0].percentile
    assert got == pytest.approx(brute_percentile(vals, 0.9))


def test_exact_percentile_of_mostly_tied_values(spark):
    df = spark.createDataFrame([("a", 7.0)] * 950 + [("a", float(i)) for i in range(8, 58)], "g string, v double")
    r = exact_percentile(df, "g", "v", "0.95").first()
    assert (r.n, round(r.percentile, 6)) == (1000, 7.05)


def test_ratio_half_up_ties(spark):
    df = spark.createDataFrame([(Decimal("1.00"), Decimal("8.00")), (Decimal("-1.00"), Decimal("8.00")),
                                (Decimal("2.00"), Decimal("3.00")), (Decimal("1.00"), Decimal("0.00"))],
                               "n decimal(18,2), d decimal(18,2)")
    got = [r.r for r in df.select(ratio_half_up(F.col("n"), F.col("d"), 2).alias("r")).collect()]
    assert got == [0.13, -0.13, 0.67, None]


def test_strip_matches_python_strip(spark):
    samples = ["\t x \n", "　y ", "\x1cz\x1f", " a b ", "", None, "​q"]
    df = spark.createDataFrame([(s,) for s in samples], "s string")
    got = [r.t for r in df.select(strip_ws("s").alias("t")).collect()]
    assert got == [None if s is None else s.strip() for s in samples]


def test_sample_exact_size_repeatable_and_layout_free(spark):
    rows = [(f"b{b}", f"k{i}") for b, n in [(0, 1), (1, 150), (2, 2500), (3, 49)] for i in range(n)]
    df = spark.createDataFrame(rows, "batch_id string, claim_id string")
    a = sample_exact(df, 0.01, 7)
    b = sample_exact(df.repartition(13), 0.01, 7)
    sizes = {r.batch_id: r["count"] for r in a.groupBy("batch_id").count().collect()}
    expected = {f"b{b}": max(1, round(n * 0.01)) for b, n in [(0, 1), (1, 150), (2, 2500), (3, 49)]}
    assert sizes == expected
    assert sorted(a.collect()) == sorted(b.collect())
    assert a.subtract(df).count() == 0 and a.distinct().count() == a.count()
    assert sorted(sample_exact(df, 0.01, 8).collect()) != sorted(a.collect())
    everything = sample_exact(df, 2.0, 1)
    assert everything.count() == df.count()


def _silver_table(spark, small_dir, tmp_root):
    """Silver claims of the small folder, written once so later steps reuse it."""
    dl = load_delivery(spark, small_dir)
    path = f"{tmp_root}/silver"
    bronze_to_silver(dl.claims, dl.patients, dl.providers).claims.write.parquet(path)
    return dl, spark.read.parquet(path)


def test_injected_defects_are_reproduced_by_the_profile(spark, small_dir, tmp_root):
    dl, silver = _silver_table(spark, small_dir, tmp_root)
    planted, counts = inject_quality_defects(silver, seed=11)
    counts = {r.batch_id: r for r in counts.collect()}
    prof = quality.profile_wide(planted, dl.patients, dl.providers)
    for r in prof.collect():
        c = counts[r.batch_id]
        assert (r.missing_diagnosis_code, r.negative_paid_amount, r.invalid_discharge_date, r.duplicate_claim_rows) == (
            c.missing_diagnosis_code, c.negative_paid_amount, c.invalid_discharge_date, c.duplicate_claim_rows)
        assert c.output_rows == c.input_rows + c.duplicate_claim_rows
    sizes = {r.batch_id: r["count"] for r in planted.groupBy("batch_id").count().collect()}
    assert sizes == {b: c.output_rows for b, c in counts.items()}


def test_current_claims_merge_in_steps_equals_all_at_once(spark, small_dir, tmp_root):
    _, silver = _silver_table(spark, small_dir, tmp_root)
    batches = sorted(r.batch_id for r in silver.select("batch_id").distinct().collect())
    all_at_once = history.merge_current(None, silver)
    current = None
    for i, b in enumerate(batches):
        step = history.merge_current(current, silver.where(F.col("batch_id") == b))
        step.write.parquet(f"{tmp_root}/current_{i}")
        current = spark.read.parquet(f"{tmp_root}/current_{i}")
    assert current.exceptAll(all_at_once).count() == 0 and all_at_once.exceptAll(current).count() == 0
    # Re-merging an already merged batch changes nothing.
    again = history.merge_current(current, silver.where(F.col("batch_id") == batches[0]))
    assert again.exceptAll(all_at_once).count() == 0 and all_at_once.count() == again.count()


def test_patient_upsert_equals_recompute(spark, small_dir):
    dl = load_delivery(spark, small_dir)
    pats = dl.patients
    batches = sorted(r.batch_id for r in pats.select("batch_id").distinct().collect())
    full = current_version(pats, "patient_id", PATIENT_COLS, keep_ts=True)
    cur = current_version(pats.where(F.col("batch_id") == batches[0]), "patient_id", PATIENT_COLS, keep_ts=True)
    for b in batches[1:]:
        cur = upsert_current(cur, pats.where(F.col("batch_id") == b), "patient_id", PATIENT_COLS)
    cols = full.columns
    assert cur.select(*cols).exceptAll(full).count() == 0 and full.exceptAll(cur.select(*cols)).count() == 0


def test_results_survive_repartition(spark, small_dir):
    from claimlake.plans import gold
    dl = load_delivery(spark, small_dir)
    a = gold.monthly_cost_utilization(bronze_to_silver(dl.claims, dl.patients, dl.providers).claims)
    b = gold.monthly_cost_utilization(bronze_to_silver(dl.claims.repartition(5, "patient_id"), dl.patients,
                                                       dl.providers.repartition(3)).claims)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_exact_duplicate_rows_brute_force(spark):
    from claimlake.operators.duplicates import exact_duplicate_rows
    nan = float("nan")
    rows = [("b1", "x", 1.0), ("b1", "x", 1.0), ("b1", "x", 1.0),   # one row three times
            ("b1", None, 2.0), ("b1", "", 2.0),                      # NULL and empty text differ
            ("b1", "y", nan), ("b1", "y", nan),                      # NaN equals NaN
            ("b1", "z", 0.0), ("b1", "z", -0.0),                     # zero and negative zero group together
            ("b1", None, None), ("b2", None, None), ("b2", None, None),
            ("b2", "a", None), ("b2", None, 5.0)]
    df = spark.createDataFrame(rows, "batch_id string, s string, v double").repartition(3)
    got = {r.batch_id: (r.total_rows, r.duplicate_claim_rows) for r in exact_duplicate_rows(df).collect()}

    def norm(v):
        if isinstance(v, float):
            return "nan" if v != v else v + 0.0
        return v

    expected = {}
    for b in {r[0] for r in rows}:
        mine = [tuple(norm(x) for x in r) for r in rows if r[0] == b]
        expected[b] = (len(mine), len(mine) - len(set(mine)))
    assert got == expected


def test_keys_that_come_once_are_told_from_repeated_ones(spark):
    rows = [("b1", f"C{i}", i) for i in range(2000)] + [("b1", "C7", -1), ("b2", "C7", -2), ("b1", None, -3), ("b1", None, -4)]
    df = spark.createDataFrame(rows, "batch_id string, claim_id string, n int")
    once, repeated = (list(map(tuple, part.collect())) for part in split_repeated(df, ["batch_id", "claim_id"]))
    assert sorted(once + repeated, key=str) == sorted(rows, key=str)
    assert {7, -1, -3, -4} <= {n for *_, n in repeated} and len(repeated) < 20

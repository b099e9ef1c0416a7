"""Stage jobs: end-to-end run, reruns, refusal, export round trip, resume."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from claimlake.plans import gold, stages
from claimlake.plans.silver import bronze_to_silver
from claimlake.sources import lake
from claimlake.sources.schemas import BATCH_MANIFESTS
from claimlake.sources.tables import Delivery, load_delivery
from tests.fixtures import claim, patient, provider, write_delivery

NOW = dt.datetime(2025, 1, 1)


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def delivery(spark):
    import os
    return load_delivery(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="module")
def full_run(spark, delivery, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("lake"))
    status = {r.batch_id: (r.completed_stage, r.failed) for r in stages.run_batches(spark, delivery, root, NOW).collect()}
    return root, status


def test_end_to_end_status(full_run):
    _, status = full_run
    assert status["20231201_f000"] == ("bronze", True)
    assert {v for k, v in status.items() if k != "20231201_f000"} == {("gold", False)}


def test_layers_match_the_queries(spark, delivery, full_run):
    root, _ = full_run
    expected = bronze_to_silver(delivery.claims, delivery.patients, delivery.providers, NOW).claims
    written = stages.silver_claims(spark, root).select(*expected.columns)
    assert same(written, expected)
    monthly = stages.gold_table(spark, root, "monthly_cost_utilization").drop("gold_published_at_utc")
    assert same(monthly.select(*gold.monthly_cost_utilization(expected).columns), gold.monthly_cost_utilization(expected))


def test_rerun_doubles_nothing_and_refuses_on_request(spark, delivery, full_run):
    root, _ = full_run
    before = stages.silver_claims(spark, root).count()
    stages.run_batches(spark, delivery, root, NOW)
    assert stages.silver_claims(spark, root).count() == before
    published = lake.read_audit(spark, root, "silver").where("published")
    assert published.select("batch_id").distinct().count() == published.count()
    profiles = lake.read_audit(spark, root, "profile")
    assert profiles.select("batch_id").distinct().count() == profiles.count()
    with pytest.raises(lake.BatchExistsError):
        stages.land_raw(spark, delivery, root, NOW, refuse=True)


def test_csv_export_round_trip(spark, full_run, tmp_path):
    root, _ = full_run
    manifest = stages.export_gold_csv(spark, root, str(tmp_path), NOW)
    cols = {r.table_name: r.column_count for r in manifest.select("table_name", "column_count").distinct().collect()}
    assert cols == {"monthly_cost_utilization": 13, "provider_performance": 11, "diagnosis_cost_utilization": 8,
                    "patient_utilization": 13}
    for table in stages.GOLD_TABLES:
        g = stages.gold_table(spark, root, table)
        assert same(stages.read_export(spark, str(tmp_path), table).select(*g.columns), g), table


def test_resume_equals_full_run(spark, delivery, full_run, tmp_path):
    root, _ = full_run
    resumed = str(tmp_path / "resumed")
    stages.run_batches(spark, delivery, resumed, NOW, stop_after="silver")
    assert stages.gold_table(spark, resumed, "patient_utilization") is None
    stages.run_batches(spark, delivery, resumed, NOW)
    for t in stages.GOLD_TABLES:
        a = stages.gold_table(spark, resumed, t)
        b = stages.gold_table(spark, root, t)
        assert same(a, b), t


def test_batch_id_001_stays_a_string(spark, tmp_path):
    root = str(tmp_path)
    df = spark.createDataFrame([("001", 1)], "batch_id string, x int")
    lake.write_batches(df, root, "raw", "t", "r1")
    lake.write_audit(df.select("batch_id"), root, "raw", "r1")
    back = lake.read_committed(spark, root, "raw", "t", "raw")
    assert [r.batch_id for r in back.collect()] == ["001"]
    with pytest.raises(lake.BatchExistsError):
        lake.refuse_finished(["001"], lake.finished_batches(spark, root, "raw"), "raw")


def test_gate_failure_can_stop_batches(spark, delivery, tmp_path):
    status = {r.batch_id: r.completed_stage for r in
              stages.run_batches(spark, delivery, str(tmp_path), NOW, on_gate_failure="stop").collect()}
    gate = {r.batch_id: r.quality_gate_passed for r in lake.read_audit(spark, str(tmp_path), "profile").collect()}
    assert all((status[b] == "profile") != ok for b, ok in gate.items())


def test_late_patients_release_a_withheld_batch(spark, tmp_path):
    """A later batch that brings only patients is landed, and the claims that
    waited for them are published, once each."""
    claims = [claim("C1", "PT1", "PR1", "professional", "2024-01-10", description=' a "b"\nc ')]
    first = write_delivery(spark, str(tmp_path / "a"), claims, [patient("PT2")], [provider("PR1")])
    manifests = spark.createDataFrame([("20240401_f000", NOW, "f000", 1, 1, 1, 0, 0, 0, 0)], BATCH_MANIFESTS)
    first.manifests = manifests
    root = str(tmp_path / "lake")
    assert [tuple(r) for r in stages.run_batches(spark, first, root, NOW).collect()] == [("20240401_f000", "bronze", True)]
    late = spark.createDataFrame([patient("PT1", batch="20240501_f000")], first.patients.schema)
    second = Delivery(first.claims, first.patients.unionByName(late), first.providers, manifests)
    assert [tuple(r) for r in stages.run_batches(spark, second, root, NOW).collect()] == [("20240401_f000", "gold", False)]
    assert [r.claim_id for r in stages.silver_claims(spark, root).collect()] == ["C1"]
    patients = lake.read_committed(spark, root, "silver", "patients", "silver_dimensions")
    assert sorted(r.patient_id for r in patients.collect()) == ["PT1", "PT2"]
    audit = lake.read_audit(spark, root, "gold").first()
    assert (audit.input_silver_claim_rows, audit.patient_kpi_rows, audit.total_paid_amount) == (1, 1, 50.0)
    stages.export_gold_csv(spark, root, str(tmp_path / "csv"), NOW)
    diagnosis = stages.read_export(spark, str(tmp_path / "csv"), "diagnosis_cost_utilization").first()
    assert diagnosis.diagnosis_description == stages.gold_table(spark, root, "diagnosis_cost_utilization").first().diagnosis_description


def test_bronze_keeps_every_row_and_batches_read_back(spark, delivery, full_run):
    root, _ = full_run
    tables = {"claims": delivery.claims, "patients": delivery.patients, "providers": delivery.providers}
    delivered = {(r.batch_id, t): r["count"] for t, df in tables.items() for r in df.groupBy("batch_id").count().collect()}
    audit = lake.read_audit(spark, root, "bronze").collect()
    assert {(r.batch_id, r.table_name): (r.raw_rows, r.bronze_rows) for r in audit} == {k: (n, n) for k, n in delivered.items()}
    batch = min(b for b, t in delivered if t == "claims")
    one = lake.read_batch(spark, root, "bronze", "claims", "bronze", batch)
    assert same(one.select(delivery.claims.columns), delivery.claims.where(F.col("batch_id") == batch))
    with pytest.raises(FileNotFoundError):
        lake.read_batch(spark, root, "silver", "claims", "silver", "20231201_f000")


def test_catalog_tables_hold_the_committed_layers(spark, full_run):
    root, _ = full_run
    counts = {r.table_name: r.row_count for r in stages.publish_catalog(spark, root, "catalog_test", NOW).collect()}
    silver = stages.silver_claims(spark, root)
    assert counts["silver_claims"] == silver.count()
    assert same(lake.catalog_table(spark, "catalog_test", "silver_claims").select(silver.columns), silver)


def test_landing_again_fails_for_that_batch_only(spark, tmp_path):
    """Without manifests, every batch fails the quality gate."""
    root = str(tmp_path / "lake")
    old = claim("C1", "PT1", "PR1", "professional", "2024-01-10")
    first = write_delivery(spark, str(tmp_path / "a"), [old], [patient("PT1")], [provider("PR1")])
    stages.land_raw(spark, first, root, NOW)
    changed = claim("C1", "PT1", "PR1", "professional", "2024-01-10", paid=1.0)
    both = write_delivery(spark, str(tmp_path / "b"), [changed, claim("C2", "PT1", "PR1", "professional", "2024-01-10", batch="20240501_f000")], [patient("PT1")], [provider("PR1")])
    with pytest.raises(lake.BatchExistsError, match="20240401_f000"):
        stages.land_raw(spark, both, root, NOW, refuse=True)
    raw = lake.read_committed(spark, root, "raw", "claims", "raw")
    assert {(r.claim_id, r.paid_amount) for r in raw.collect()} == {("C1", 50.0), ("C2", 50.0)}
    stages.profile_raw(spark, root, NOW)
    assert {(r.batch_id, r.quality_gate_passed) for r in lake.read_audit(spark, root, "profile").collect()} == {("20240401_f000", False), ("20240501_f000", False)}


def test_rows_that_lie_by_batch_are_not_dealt_anew(spark, tmp_root):
    df = spark.range(0, 40, 1, 4).selectExpr("id", "cast(id div 10 as string) batch_id").unionByName(spark.range(0, 10, 1, 2).selectExpr("id", "'0' batch_id"))
    lake.write_batches(df, tmp_root, "bronze", "claims", "r1", by_batch=True)
    files = lambda b: [f for f in os.listdir(f"{tmp_root}/bronze/claims/batch_id={b}/run=r1") if f.endswith(".parquet")]
    assert len(files(0)) == 3 and len(files(1)) == 1
    assert spark.read.parquet(f"{tmp_root}/bronze/claims").count() == 50


def test_landing_moves_claims_only_if_many_batches_are_mixed(spark, tmp_path):
    def landed(name, batches):
        d = write_delivery(spark, str(tmp_path / name), [claim(f"C{i}", "PT1", "PR1", "professional", "2024-01-10", batch=f"b{i % batches:02}") for i in range(4 * batches)],
                           [patient("PT1")], [provider("PR1")])
        d.claims = d.claims.unionByName(d.claims)
        stages.land_raw(spark, d, str(tmp_path / name), NOW)
        raw = stages._raw(spark, str(tmp_path / name), "claims")
        assert raw.count() == 8 * batches and raw.select("batch_id").distinct().count() == batches
        return len([f for f in raw.inputFiles() if "/claims/batch_id=b00/" in f])

    assert landed("few", 2) == 2
    assert landed("mixed", lake.OPEN_BATCHES + 1) == 1

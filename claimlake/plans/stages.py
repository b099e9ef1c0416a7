"""The stage jobs: land Raw, profile, Bronze, Silver, Gold, export, catalog.

Each stage reads the committed batches of the layer before it, skips batches
it has already finished, writes new batches under a fresh run folder and
writes its audit records last, as the completion markers (see
``claimlake.sources.lake``).  Stages work on all pending batches at once, so
the work is one distributed job per stage rather than a loop over batches;
every batch is still decided on its own (a Silver abort affects only its
batch).
"""

from __future__ import annotations

import datetime as dt
import os
import time
import uuid
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.operators.cleanse import stamp, stamp_lineage
from claimlake.plans import cohorts, gold, quality
from claimlake.plans.silver import publish, quarantine, reference_check, silver_audit, tag_claims
from claimlake.sources import lake
from claimlake.sources.schemas import BATCH_MANIFESTS
from claimlake.sources.tables import ORDER_COLS, Delivery, ensure_file_order
from claimlake.sources.text import CSV_OPTIONS

DIM_TABLES = ("patients", "providers")
TABLES = ("claims", "patients", "providers")
#: What a delivery may hold, and the tables whose name in the lake differs.
LANDED = (*TABLES, "manifests")
NAMES = {"manifests": "batch_manifests"}
GOLD_TABLES = ("monthly_cost_utilization", "provider_performance", "diagnosis_cost_utilization",
               "patient_utilization")
STAGES = ("raw", "profile", "bronze", "silver", "gold")
LINEAGE_POLICY = "raw copy plus source_batch_id and bronze_loaded_at_utc"


def new_run_id(now: dt.datetime | None = None) -> str:
    """Sortable by wall-clock start time (not the run's logical ``now``),
    unique across concurrent runs."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


@dataclass
class StageResult:
    stage: str
    run_id: str
    done: list[str] = field(default_factory=list)
    skipped: list[str] = field(default_factory=list)
    failed: list[str] = field(default_factory=list)
    report: DataFrame | None = None


def _batch_ids(df: DataFrame) -> list[str]:
    """Distinct batch ids: a tiny result, one row per batch."""
    return sorted(r.batch_id for r in df.select("batch_id").distinct().collect())


def _pending(spark: SparkSession, df: DataFrame, root: str, stage: str, refuse: bool,
             only: list[str] | None = None, table: str | None = None) -> tuple[DataFrame, list[str], list[str]]:
    finished = lake.finished_batches(spark, root, stage, table)
    if only is not None:
        df = df.where(F.col("batch_id").isin(list(only)))
    requested = _batch_ids(df)
    if refuse:
        lake.refuse_finished(requested, finished, stage)
    todo = [b for b in requested if b not in finished]
    skipped = [b for b in requested if b in finished]
    return df.where(F.col("batch_id").isin(todo)), todo, skipped


def _counts(df: DataFrame, table: str, name: str = "row_count") -> DataFrame:
    return df.groupBy("batch_id").agg(F.count(F.lit(1)).alias(name)).withColumn("table_name", F.lit(table))


def _written(spark: SparkSession, root: str, layer: str, table: str, run_id: str) -> DataFrame:
    path = lake.layer_path(root, layer, table)
    return spark.read.option("basePath", path).parquet(path).where(F.col("run") == run_id).drop("run")


def _result(stage: str, run_id: str, pending: dict[str, tuple]) -> StageResult:
    """The batches done and skipped, over all tables."""
    done = sorted({b for _, todo, _ in pending.values() for b in todo})
    skipped = sorted({b for _, _, old in pending.values() for b in old} - set(done))
    return StageResult(stage, run_id, done=done, skipped=skipped)


def land_raw(spark: SparkSession, delivery: Delivery, root: str, now: dt.datetime,
             run_id: str | None = None, refuse: bool = False) -> StageResult:
    """Write every delivered batch not yet in Raw, once, and a landing manifest.

    Each table is landed for itself: a batch may bring only patients, or bring
    them after its claims.  A batch that Raw has already is left as it is and
    named as skipped; with ``refuse`` it is an error, raised once all others
    have landed.

    Claims keep their delivery order as two stored columns, so "first in
    file order" survives any later re-partitioning of the layer.
    """
    run_id = run_id or new_run_id(now)
    delivered = {t: getattr(delivery, t) for t in LANDED if getattr(delivery, t) is not None}
    pending = {t: _pending(spark, df, root, "raw", False, table=NAMES.get(t, t)) for t, df in delivered.items()}
    res = _result("raw", run_id, pending)
    if res.done:
        res.report = _land(spark, root, run_id, pending, now)
    if refuse:
        again = sorted({b for _, _, old in pending.values() for b in old})
        lake.refuse_finished(again, again, "raw")
    return res


def _land(spark: SparkSession, root: str, run_id: str, pending: dict[str, tuple], now: dt.datetime) -> DataFrame:
    for t, (df, todo, _) in pending.items():
        if todo:
            # Claims, the one large table, are moved only if many batches are mixed in them.
            lake.write_batches(df, root, "raw", NAMES.get(t, t), run_id, by_batch=t == "claims" and lake.lies_by_batch(df))
    report = reduce(DataFrame.unionByName, (
        _counts(_written(spark, root, "raw", NAMES.get(t, t), run_id), NAMES.get(t, t)) for t, (_, todo, _) in pending.items() if todo))
    report = stamp(report, "raw_landed_at_utc", now).select("batch_id", "table_name", "row_count", "raw_landed_at_utc")
    lake.write_audit(report, root, "raw", run_id)
    return report.where(F.col("table_name").isin(*TABLES))


def _raw(spark: SparkSession, root: str, table: str, stage: str = "raw") -> DataFrame | None:
    return lake.read_committed(spark, root, "raw", table, stage)


def profile_raw(spark: SparkSession, root: str, now: dt.datetime, run_id: str | None = None, again: bool = False) -> StageResult:
    """Profile the landed claims batches that have no profile yet, or whose last
    one failed the gate while tables have landed since.  Without a manifest a
    batch fails the gate.

    With ``again`` all are profiled anew; readers see each batch's newest
    document (``lake.latest_audit``).
    """
    run_id = run_id or new_run_id(now)
    claims = ensure_file_order(_raw(spark, root, "claims"))
    old = [] if again else _settled_profiles(spark, root)
    claims = claims.where(~F.col("batch_id").isin(old))
    todo = _batch_ids(claims)
    res = StageResult("profile", run_id, done=todo, skipped=old)
    if todo:
        patients, providers = _raw(spark, root, "patients"), _raw(spark, root, "providers")
        manifests = _raw(spark, root, "batch_manifests")
        if manifests is None:
            manifests = spark.createDataFrame([], BATCH_MANIFESTS)
        manifests = manifests.where(F.col("batch_id").isin(todo))
        res.report = stamp(quality.profile_batches(claims, patients, providers, manifests), "profiled_at_utc", now)
        lake.write_audit(res.report, root, "profile", run_id)
    return res


def _settled_profiles(spark: SparkSession, root: str) -> list[str]:
    """Batches whose profile passed, or can't have changed since: nothing landed after it."""
    profiles = lake.latest_audit(spark, root, "profile")
    if profiles is None:
        return []
    landed = lake.read_audit(spark, root, "raw").agg(F.max("run")).first()[0]
    settled = profiles.where(F.col("quality_gate_passed") | (F.col("run") >= landed))
    return sorted(r.batch_id for r in settled.select("batch_id").distinct().collect())


def to_bronze(spark: SparkSession, root: str, now: dt.datetime, run_id: str | None = None,
              refuse: bool = False, only: list[str] | None = None) -> StageResult:
    """Copy Raw batches to Bronze with lineage columns and audit the counts.

    Inputs are checked before anything is written, so a failed run can be
    retried; the audit goes last.
    """
    run_id = run_id or new_run_id(now)
    raw = {t: _raw(spark, root, t) for t in TABLES}
    missing = [t for t, df in raw.items() if df is None]
    if missing:
        raise FileNotFoundError(f"Raw tables missing: {missing}")
    pending = {t: _pending(spark, df, root, "bronze", refuse, only, t) for t, df in raw.items()}
    res = _result("bronze", run_id, pending)
    if not res.done:
        return res
    audits = []
    for t, (df, todo, _) in pending.items():
        if not todo:
            continue
        lake.write_batches(stamp_lineage(df, now), root, "bronze", t, run_id, by_batch=True)
        r, b = _counts(df, t, "raw_rows"), _counts(_written(spark, root, "bronze", t, run_id), t, "bronze_rows")
        audits.append(r.join(b, ["batch_id", "table_name"], "full_outer"))
    report = reduce(DataFrame.unionByName, audits)
    zero = F.lit(0).cast("bigint")
    report = report.select("batch_id", "table_name", F.coalesce("raw_rows", zero).alias("raw_rows"),
                           F.coalesce("bronze_rows", zero).alias("bronze_rows"))
    report = stamp(report, "bronze_loaded_at_utc", now).withColumn("lineage_policy", F.lit(LINEAGE_POLICY))
    lake.write_audit(report, root, "bronze", run_id)
    res.report = report
    return res


def _bronze(spark: SparkSession, root: str, table: str) -> DataFrame | None:
    return lake.read_committed(spark, root, "bronze", table, "bronze")


def checkpoint_table(spark: SparkSession, df: DataFrame, root: str, name: str, run_id: str) -> DataFrame:
    """Write an intermediate result to the shared lake folder and read it back.

    Cuts the lineage: later actions read the table instead of recomputing
    the shuffle, and an executor lost afterwards costs no recomputation.
    """
    path = staging_path(root, name, run_id)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def staging_path(root: str, name: str, run_id: str) -> str:
    return os.path.join(root, "_staging", name, f"run={run_id}")


def to_silver(spark: SparkSession, root: str, now: dt.datetime, run_id: str | None = None,
              refuse: bool = False, only: list[str] | None = None,
              dimensions: tuple[DataFrame, DataFrame] | None = None) -> StageResult:
    """Clean each pending Bronze claims batch into Silver.

    A batch whose unquarantined claims refer to an unknown patient or provider
    publishes nothing (its audit records the abort).  References
    are checked against every delivered patient and provider: the Bronze
    dimension tables, or ``dimensions`` (patients, providers) when given.
    """
    run_id = run_id or new_run_id(now)
    bronze_claims = _bronze(spark, root, "claims")
    if bronze_claims is None:
        raise FileNotFoundError("Bronze claims missing")
    patients, providers = dimensions or (_bronze(spark, root, "patients"), _bronze(spark, root, "providers"))
    claims, todo, skipped = _pending(spark, ensure_file_order(bronze_claims), root, "silver", refuse, only)
    res = StageResult("silver", run_id, done=[], skipped=skipped)
    if not todo:
        _silver_dimensions(spark, root, (patients, providers), now, run_id, [])
        return res
    tagged = checkpoint_table(spark, tag_claims(claims), root, "silver_tagged", run_id)
    # One row per batch: once stored, Spark knows its size and broadcasts it.
    checks = checkpoint_table(spark, reference_check(tagged, patients, providers), root, "silver_checks", run_id)
    status = {r.batch_id: r.passed for r in checks.select("batch_id", "passed").collect()}
    passed = [b for b, ok in status.items() if ok]
    res.done, res.failed = sorted(passed), sorted(b for b, ok in status.items() if not ok)
    if passed:
        silver = publish(tagged, checks).drop(*[c for c in ORDER_COLS])
        lake.write_batches(stamp(silver, "silver_processed_at_utc", now), root, "silver", "claims", run_id, by_batch=True)
        q = quarantine(tagged, now).where(F.col("batch_id").isin(passed)).drop(*ORDER_COLS)
        lake.write_batches(q, root, "silver", "quarantine_claims", run_id)
    audit = silver_audit(claims, tagged, checks).withColumn("published", F.col("batch_id").isin(passed))
    audit = stamp(audit, "silver_processed_at_utc", now)
    lake.write_audit(audit, root, "silver", run_id)
    _silver_dimensions(spark, root, (patients, providers), now, run_id, res.failed)
    for name in ("silver_tagged", "silver_checks"):
        lake.remove_own(spark, staging_path(root, name, run_id))
    res.report = lake.read_audit(spark, root, "silver").where(F.col("run") == run_id).drop("run")
    return res


def _silver_dimensions(spark: SparkSession, root: str, dimensions: tuple[DataFrame, DataFrame], now: dt.datetime,
                       run_id: str, withheld: list[str]) -> None:
    """Publish the patients and providers of batches not yet in Silver, but for
    those whose claims are withheld.  Batches without claims count too."""
    stage, reports = "silver_dimensions", []
    for t, dim in zip(DIM_TABLES, dimensions):
        dim, todo, _ = _pending(spark, dim.where(~F.col("batch_id").isin(withheld)), root, stage, False, table=t)
        if todo:
            lake.write_batches(stamp(dim, "silver_processed_at_utc", now), root, "silver", t, run_id)
            reports.append(_counts(_written(spark, root, "silver", t, run_id), t))
    if reports:
        lake.write_audit(reduce(DataFrame.unionByName, reports), root, stage, run_id)


def silver_claims(spark: SparkSession, root: str) -> DataFrame | None:
    return lake.read_committed(spark, root, "silver", "claims", "silver")


def to_gold(spark: SparkSession, root: str, now: dt.datetime, as_of: dt.date = gold.AS_OF,
            run_id: str | None = None, refuse: bool = False) -> StageResult:
    """Publish the four KPI tables and the two studies for pending batches."""
    run_id = run_id or new_run_id(now)
    s = silver_claims(spark, root)
    if s is None:
        return StageResult("gold", run_id)
    s, todo, skipped = _pending(spark, s, root, "gold", refuse)
    res = StageResult("gold", run_id, done=todo, skipped=skipped)
    if not todo:
        return res
    patients, providers = _bronze(spark, root, "patients"), _bronze(spark, root, "providers")
    pk, threshold = gold.patient_utilization_with_threshold(s, patients, as_of)
    pk = stamp(pk, "gold_published_at_utc", now)
    lake.write_batches(pk, root, "gold", "patient_utilization", run_id)
    pk = _written(spark, root, "gold", "patient_utilization", run_id)
    tables = {
        "monthly_cost_utilization": gold.monthly_cost_utilization(s),
        "provider_performance": gold.provider_performance(s, providers),
        "diagnosis_cost_utilization": gold.diagnosis_cost_utilization(s),
    }
    for name, df in tables.items():
        lake.write_batches(stamp(df, "gold_published_at_utc", now), root, "gold", name, run_id)
    kpis = pk.drop("gold_published_at_utc")
    lake.write_batches(cohorts.high_cost_study(kpis, now), root, "gold", "high_cost_study", run_id)
    lake.write_batches(cohorts.high_cost_diagnosis_drivers(cohorts.cohort_claims(s, kpis), now),
                       root, "gold", "high_cost_diagnosis_drivers", run_id)
    written = {t: _written(spark, root, "gold", t, run_id) for t in GOLD_TABLES}
    res.report = gold_audit(s, written, threshold)
    lake.write_audit(stamp(res.report, "gold_published_at_utc", now), root, "gold", run_id)
    return res


def gold_audit(silver: DataFrame, tables: dict[str, DataFrame], threshold: DataFrame) -> DataFrame:
    """Per batch: Silver input rows, Gold table sizes, paid total and threshold."""
    base = silver.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("input_silver_claim_rows"),
        F.round(F.coalesce(F.sum("paid_amount"), F.lit(0)), 2).cast("double").alias("total_paid_amount"))
    names = {"monthly_cost_utilization": "monthly_kpi_rows", "provider_performance": "provider_kpi_rows",
             "diagnosis_cost_utilization": "diagnosis_kpi_rows", "patient_utilization": "patient_kpi_rows"}
    out = base
    for t, col in names.items():
        out = out.join(tables[t].groupBy("batch_id").agg(F.count(F.lit(1)).alias(col)), "batch_id", "left")
    thr = threshold.select("batch_id", F.round(F.col("high_cost_threshold").cast("decimal(38,10)"), 2)
                           .cast("double").alias("high_cost_patient_threshold"))
    zero = F.lit(0).cast("bigint")
    return out.join(thr, "batch_id", "left").select(
        "batch_id", "input_silver_claim_rows", *[F.coalesce(F.col(c), zero).alias(c) for c in names.values()],
        "total_paid_amount", "high_cost_patient_threshold")


def gold_table(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    return lake.read_committed(spark, root, "gold", name, "gold")


def run_batches(spark: SparkSession, delivery: Delivery, root: str, now: dt.datetime,
                as_of: dt.date = gold.AS_OF, stop_after: str | None = None,
                on_gate_failure: str = "warn") -> DataFrame:
    """Raw, profile, Bronze, Silver and Gold in order for every batch.

    With ``on_gate_failure="warn"`` (the default) a failed quality gate is
    recorded but does not stop a batch; ``"stop"`` ends such batches after
    the profile.  A Silver abort always stops its batch.  Finished stages of
    a batch are skipped, so calling this again after a stop resumes where
    the last run ended.  ``stop_after`` ends the run after the named stage.
    """
    run_id = new_run_id(now)
    only = None
    for stage in STAGES:
        if stage == "raw":
            land_raw(spark, delivery, root, now, run_id)
        elif stage == "profile":
            profile_raw(spark, root, now, run_id)
            if on_gate_failure == "stop":
                report = lake.latest_audit(spark, root, "profile")
                only = [r.batch_id for r in report.where("quality_gate_passed").select("batch_id").collect()]
        elif stage == "bronze":
            to_bronze(spark, root, now, run_id, only=only)
        elif stage == "silver":
            to_silver(spark, root, now, run_id, only=only)
        else:
            to_gold(spark, root, now, as_of, run_id)
        if stage == stop_after:
            break
    return batch_status(spark, root, delivery.claims)


def batch_status(spark: SparkSession, root: str, claims: DataFrame) -> DataFrame:
    """Per batch of claims: the last finished stage and whether a later one failed."""
    status = claims.select("batch_id").distinct()
    for stage in STAGES:
        audit = lake.read_audit(spark, root, stage)
        if audit is None:
            done = status.select("batch_id").limit(0)
        elif stage == "silver":
            done = audit.groupBy("batch_id").agg(F.bool_or("published").alias("_ok")).where("_ok").select("batch_id")
            aborted = audit.groupBy("batch_id").agg(F.bool_or("published").alias("_ok")).where(~F.col("_ok"))
            status = status.join(aborted.select("batch_id", F.lit(True).alias("_aborted")), "batch_id", "left")
        else:
            done = audit.select("batch_id").distinct()
        status = status.join(done.withColumn(f"_{stage}", F.lit(True)), "batch_id", "left")
    stage_col = F.lit(None).cast("string")
    for stage in STAGES:
        stage_col = F.when(F.coalesce(F.col(f"_{stage}"), F.lit(False)), F.lit(stage)).otherwise(stage_col)
    failed = F.coalesce(F.col("_aborted"), F.lit(False)) if "_aborted" in status.columns else F.lit(False)
    return status.select("batch_id", stage_col.alias("completed_stage"), failed.alias("failed"))


def read_export(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    """A table of the newest finished CSV export, with the Gold table's types."""
    finished = spark.read.option("basePath", out_dir).json(os.path.join(out_dir, "export=*", "_manifest"))
    newest = finished.agg(F.max("export")).first()[0]
    source = finished.where((F.col("export") == newest) & (F.col("table_name") == table)).select("source_file", "csv_file").first()
    types = spark.read.parquet(source.source_file).drop("batch_id", "run").schema.add("batch_id", "string")
    return spark.read.options(**CSV_OPTIONS, multiLine=True).schema(types).csv(source.csv_file)


def export_gold_csv(spark: SparkSession, root: str, out_dir: str, now: dt.datetime,
                    export_id: str | None = None) -> DataFrame:
    """Export the four Gold tables as CSV with a header, plus a manifest.

    Each export goes to ``<out_dir>/export=<id>/``; the newest export
    replaces earlier ones for readers, and nothing earlier is deleted.
    Quotes inside values are doubled.
    """
    export_id = export_id or new_run_id(now)
    base = os.path.join(out_dir, f"export={export_id}")
    parts = []
    for t in GOLD_TABLES:
        df = gold_table(spark, root, t)
        if df is None:
            raise FileNotFoundError(f"Gold table missing: {t}")
        (df.write.mode("errorifexists").partitionBy("batch_id")
           .options(**CSV_OPTIONS).csv(os.path.join(base, t)))
        parts.append(df.groupBy("batch_id").agg(F.count(F.lit(1)).alias("row_count")).select(
            "batch_id", F.lit(t).alias("table_name"), "row_count",
            F.lit(len(df.columns) - 1).cast("int").alias("column_count")))
    manifest = parts[0]
    for p in parts[1:]:
        manifest = manifest.unionByName(p)
    doc = manifest.withColumns({
        "source_file": F.concat(F.lit(os.path.join(root, "gold") + "/"), F.col("table_name")),
        "csv_file": F.concat(F.lit(base + "/"), F.col("table_name")),
        "exported_at_utc": F.lit(now).cast("timestamp"),
        "purpose": F.lit("Gold KPI tables for reporting tools"),
    })
    doc.coalesce(1).write.mode("errorifexists").json(os.path.join(base, "_manifest"))
    return manifest


CATALOG_TABLES = {
    "bronze_claims": ("bronze", "claims", "bronze"),
    "bronze_patients": ("bronze", "patients", "bronze"),
    "bronze_providers": ("bronze", "providers", "bronze"),
    "silver_claims": ("silver", "claims", "silver"),
    "silver_patients": ("silver", "patients", "silver_dimensions"),
    "silver_providers": ("silver", "providers", "silver_dimensions"),
    "quarantine_claims": ("silver", "quarantine_claims", "silver"),
    **{f"gold_{t}": ("gold", t, "gold") for t in (*GOLD_TABLES, "high_cost_study", "high_cost_diagnosis_drivers")},
}


def publish_catalog(spark: SparkSession, root: str, database: str, now: dt.datetime,
                    version: str | None = None) -> DataFrame:
    """Publish committed layer tables and audits as named catalog tables.

    Each table is written as a new version folder and the catalog entry is
    re-pointed to it (an external table), so readers see a replaced table
    and older versions are never deleted.
    """
    version = version or new_run_id(now)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{os.path.join(root, '_catalog', '_database')}'")
    published = []
    sources = {name: lake.read_committed(spark, root, layer, table, stage)
               for name, (layer, table, stage) in CATALOG_TABLES.items()}
    for stage in ("raw", "bronze", "silver", "gold", "profile"):
        sources[f"audit_{stage}"] = lake.latest_audit(spark, root, stage) if stage == "profile" else lake.read_audit(spark, root, stage)
    for name, df in sources.items():
        if df is None:
            continue
        path = os.path.join(root, "_catalog", name, f"version={version}")
        df.write.mode("errorifexists").parquet(path)
        spark.sql(f"DROP TABLE IF EXISTS {database}.{name}")
        spark.sql(f"CREATE TABLE {database}.{name} USING parquet LOCATION '{path}'")
        published.append((name, path))
    counts = [spark.table(f"{database}.{n}").agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(n).alias("table_name"), F.lit(p).alias("location"), "row_count") for n, p in published]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out.withColumn("published_at_utc", F.lit(now).cast("timestamp"))

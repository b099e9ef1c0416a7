"""Runnable queries: each takes a SparkSession and the folder of delivered
tables (``claims``, ``patients``, ``providers``, ``batch_manifests`` as
Parquet) and returns the query's DataFrame.

These are the entry points a scheduler or notebook calls; the logic lives in
``claimlake.plans`` and ``claimlake.operators``.
"""

from __future__ import annotations

import datetime as dt
import secrets
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.functions.dates import age_calendar, age_days365
from claimlake.functions.money import sum_money
from claimlake.functions.rules import invalid_discharge, missing_diagnosis, negative_paid
from claimlake.operators import defects
from claimlake.operators.cleanse import coerce_and_normalize, stamp
from claimlake.operators.dedup import keep_earliest, keep_first
from claimlake.operators.dimensions import current_patients as _current_patients
from claimlake.operators.dimensions import current_providers as _current_providers
from claimlake.operators.duplicates import duplicate_keys, exact_duplicate_rows, repeated_dimension_keys
from claimlake.operators.quantiles import approx_percentile
from claimlake.operators.references import orphan_rows
from claimlake.operators.sampling import sample_exact
from claimlake.plans import cohorts, cost_model, current_store, gold, history, quality, reports, reserves, sharing, stages, utilization
from claimlake.plans.silver import bronze_to_silver as _bronze_to_silver
from claimlake.plans.silver import held_claims, impute_counts, lenient_silver, reference_check, tag_claims
from claimlake.session import checkpoint_dir, materialize, new_run_root
from claimlake.sources import lake
from claimlake.sources.tables import ORDER_COLS, Delivery, load_delivery, read_claims, read_table, strip_order
from claimlake.streaming import jobs

AS_OF = dt.date(2025, 1, 1)
NOW = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)

CLAIM_VIEW_COLS = ["claim_id", "batch_id", "patient_id", "provider_id", "claim_type", "service_date",
                   "diagnosis_code", "billed_amount", "paid_amount", "claim_status"]

#: What the KPI tables and reports read of a claim. Other columns are left out
#: before the deduplication, so that they are neither shuffled nor stored.
KPI_COLUMNS = ("batch_id", "claim_id", "patient_id", "provider_id", "claim_type", "claim_status", "service_date", "admission_date",
               "discharge_date", "diagnosis_code", "billed_amount", "allowed_amount", "paid_amount")
DIAGNOSIS_COLUMNS = (*KPI_COLUMNS, "diagnosis_description")
#: What decides whether a claim is valid and whom it refers to.
REFERENCE_COLUMNS = ("batch_id", "claim_id", "patient_id", "provider_id", "paid_amount", "service_date", "discharge_date")


class Context:
    """The delivered tables of one folder and the plans derived from them.

    Silver holds the claims' ``columns`` only; None stands for all.
    """

    def __init__(self, spark: SparkSession, data_dir: str, columns: Sequence[str] | None = KPI_COLUMNS,
                 now: dt.datetime = NOW, as_of: dt.date = AS_OF):
        # The feed's *_utc columns are UTC instants; dates taken from them
        # (such as a landing date) are UTC dates whatever the caller's zone.
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        self.spark = spark
        self.data_dir = data_dir
        self.columns = columns
        self.now = now
        self.as_of = as_of
        self.d: Delivery = load_delivery(spark, data_dir)
        self._silver = None
        self._totals = None

    @property
    def silver(self):
        if self._silver is None:
            checkpoint_dir(self.spark)
            claims = self.d.claims.select(*self.columns, *ORDER_COLS) if self.columns else self.d.claims
            self._silver = _bronze_to_silver(claims, self.d.patients, self.d.providers, self.now,
                                             materialize=True)
        return self._silver

    def current(self, *extra: str) -> DataFrame:
        """One row per claim, from its latest published batch, with ``extra`` columns."""
        return history.merge_current(None, self.silver.claims, cols=(*history.CURRENT_CLAIM_COLS, *extra))

    def monthly(self) -> DataFrame:
        return gold.monthly_cost_utilization(self.silver.claims)

    def provider(self) -> DataFrame:
        return gold.provider_performance(self.silver.claims, self.d.providers)

    def diagnosis(self) -> DataFrame:
        return gold.diagnosis_cost_utilization(self.silver.claims)

    def totals(self) -> DataFrame:
        """Per (batch, patient) totals, written once: the exact percentile
        reads them three times and the patient table once more."""
        if self._totals is None:
            self._totals = materialize(gold.patient_totals(self.silver.claims), "patient-totals")
        return self._totals

    def patient(self) -> DataFrame:
        return gold.patient_utilization(self.silver.claims, self.d.patients, self.as_of, totals=self.totals())

    def patient_and_threshold(self) -> tuple[DataFrame, DataFrame]:
        return gold.patient_utilization_with_threshold(self.silver.claims, self.d.patients, self.as_of,
                                                       totals=self.totals())

    def profile(self) -> DataFrame:
        return quality.quality_profile(self.d.claims, self.d.patients, self.d.providers)

    def tables(self) -> dict[str, DataFrame]:
        return {"claims": strip_order(self.d.claims), "patients": self.d.patients, "providers": self.d.providers}


def _save(spark: SparkSession, job: str, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Write a job's output tables under a new folder of the lake root and read them back."""
    root = new_run_root(spark, job)
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{root}/{name}")
    return {name: spark.read.parquet(f"{root}/{name}") for name in tables}


# Gold KPI tables ---------------------------------------------------------

def monthly_cost_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly cost and utilization per batch over published Silver claims."""
    return Context(spark, data_dir).monthly()


def provider_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return Context(spark, data_dir).provider()


def diagnosis_cost_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    return Context(spark, data_dir, DIAGNOSIS_COLUMNS).diagnosis()


def patient_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    return Context(spark, data_dir).patient()


def high_cost_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Context(spark, data_dir)
    return gold.high_cost_threshold_report(c.silver.claims, totals=c.totals())


def approx_high_cost_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch P90 of per-patient totals (rank error at most n / 10000)."""
    totals = Context(spark, data_dir).totals()
    thr = approx_percentile(totals, "batch_id", "_paid", 0.9, out="approx_threshold")
    flagged = totals.join(thr.select("batch_id", "approx_threshold"), "batch_id").groupBy("batch_id").agg(
        F.count_if(F.col("_paid").cast("double") >= F.col("approx_threshold")).alias("approx_high_cost_patient_count"))
    return thr.join(flagged, "batch_id").select(
        "batch_id", F.col("n").alias("patient_count"), "approx_threshold", "approx_high_cost_patient_count")


def approx_monthly_unique_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct patients and providers per month, from theta sketches.

    A sketch is exact up to some thousand values; above that its standard
    error is about 0.8%.
    """
    count = lambda c: F.theta_sketch_estimate(F.theta_sketch_agg(c, 14))
    return Context(spark, data_dir).silver.claims.groupBy("batch_id", "service_year", "service_month").agg(
        F.count(F.lit(1)).alias("claim_count"), count("patient_id").alias("approx_unique_patients"),
        count("provider_id").alias("approx_unique_providers"))


# Cohort studies ------------------------------------------------------------

def high_cost_study(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Context(spark, data_dir)
    return cohorts.high_cost_study(c.patient(), c.now)


def high_cost_cohort_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Context(spark, data_dir, DIAGNOSIS_COLUMNS)
    return cohorts.cohort_claims(c.silver.claims, c.patient()).select(
        "batch_id", "claim_id", "patient_id", "diagnosis_code", "diagnosis_description", "paid_amount", "claim_type")


def high_cost_diagnosis_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Context(spark, data_dir, DIAGNOSIS_COLUMNS)
    return cohorts.high_cost_diagnosis_drivers(cohorts.cohort_claims(c.silver.claims, c.patient()), c.now)


def gold_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Context(spark, data_dir, DIAGNOSIS_COLUMNS)
    patient, thr = c.patient_and_threshold()
    return cohorts.gold_verification(c.silver.claims, c.monthly(), c.provider(), c.diagnosis(), patient, thr)


# Quality -----------------------------------------------------------------

def quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return Context(spark, data_dir).profile()


def reconcile_expected_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Context(spark, data_dir)
    return quality.reconcile_expected_issues(c.profile(), c.d.manifests)


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Context(spark, data_dir)
    p = c.profile()
    return quality.quality_gate(p, quality.reconcile_expected_issues(p, c.d.manifests))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Context(spark, data_dir)
    p = c.profile()
    return quality.quality_report(p, quality.quality_gate(p, quality.reconcile_expected_issues(p, c.d.manifests)))


def profile_raw_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Defect counts and gate per batch, stored as one document per batch."""
    c, root = _stage_context(spark, data_dir, "profile")
    profile = quality.profile_batches(c.d.claims, c.d.patients, c.d.providers, c.d.manifests)
    lake.write_audit(stamp(profile, "profiled_at_utc", c.now), root, "profile", stages.new_run_id())
    return lake.latest_audit(spark, root, "profile").select(*profile.columns)


def batch_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each batch's make-up departs from its feed's previous batch."""
    d = Context(spark, data_dir).d
    return quality.batch_drift(d.claims, d.manifests)


def manifest_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Context(spark, data_dir)
    return quality.manifest_count_reconciliation(c.tables(), c.d.manifests)


def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.layer_row_counts(Context(spark, data_dir).tables())


def exact_duplicate_rows_query(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Context(spark, data_dir)
    return exact_duplicate_rows(c.d.claims).select("batch_id", "total_rows", "duplicate_claim_rows")


def duplicate_claim_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_keys(Context(spark, data_dir).d.claims)


def duplicate_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Context(spark, data_dir)
    return repeated_dimension_keys(c.d.patients, "patient_id", "patients").unionByName(
        repeated_dimension_keys(c.d.providers, "provider_id", "providers"))


def orphan_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Context(spark, data_dir)
    return orphan_rows(c.d.claims, c.d.patients, c.d.providers)


def reference_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Context(spark, data_dir)
    tagged = materialize(tag_claims(c.d.claims.select(*REFERENCE_COLUMNS, *ORDER_COLS)), "referring-claims")
    return reference_check(tagged, c.d.patients, c.d.providers).select(
        "batch_id", "unknown_patient_count", "unknown_provider_count", "passed")


# Silver steps --------------------------------------------------------------

def dedup_claims_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    return keep_first(Context(spark, data_dir).d.claims).select(*CLAIM_VIEW_COLS)


def dedup_claims_earliest(spark: SparkSession, data_dir: str) -> DataFrame:
    return keep_earliest(Context(spark, data_dir).d.claims).select(*CLAIM_VIEW_COLS, "ingestion_timestamp_utc")


def coerce_and_normalize_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return coerce_and_normalize(Context(spark, data_dir).d.claims).select(
        "claim_id", "batch_id", "claim_type", "claim_status", "billed_amount", "allowed_amount", "paid_amount")


def claim_rule_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Context(spark, data_dir).d.claims
    return c.select(
        "claim_id", "batch_id",
        negative_paid().flag().alias("negative_paid"),
        invalid_discharge().flag().alias("invalid_discharge"),
        missing_diagnosis().flag().alias("missing_diagnosis_null"),
        missing_diagnosis(blank=True).flag().alias("missing_diagnosis_blank"),
    )


def quarantine_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return Context(spark, data_dir).silver.quarantine.select(
        "batch_id", "claim_id", "paid_amount", "service_date", "discharge_date", "diagnosis_code",
        "quarantine_reason", "quarantined_at_utc")


def quarantine_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    q = Context(spark, data_dir).silver.quarantine
    return q.groupBy("batch_id", "quarantine_reason").agg(
        F.count(F.lit(1)).alias("claim_count"), sum_money("paid_amount").cast("double").alias("total_paid_amount"))


def impute_missing_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    return impute_counts(Context(spark, data_dir).silver.tagged)


def bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published Silver claims of every batch that passed its reference check.

    Writes them with the quarantined claims, the audit, and the patients and
    providers of the batches that were not withheld.
    """
    c = Context(spark, data_dir, columns=None)
    s = c.silver
    held = s.checks.where("not passed").select("batch_id")
    dims = {t: stamp(df.join(held, "batch_id", "left_anti"), "silver_processed_at_utc", c.now) for t, df in (("patients", c.d.patients), ("providers", c.d.providers))}
    published = s.quarantine.join(held, "batch_id", "left_anti")
    return _save(spark, "silver", {"claims": s.claims, "quarantine_claims": published, "audit": s.audit, **dims})["claims"]


def release_held_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The claims of withheld batches: those whose references resolve are released
    into a table of their own, the others are quarantined with the reason.

    Both tables are made anew from all deliveries so far. So a claim is released
    once its patient or provider has arrived, and a batch leaves both tables
    when Silver publishes it.
    """
    c = Context(spark, data_dir)
    held = materialize(held_claims(c.silver.tagged, c.silver.checks, c.d.patients, c.d.providers).select(
        "batch_id", "claim_id", "patient_id", "provider_id", "claim_type", "service_date", "diagnosis_code", "paid_amount",
        "claim_status", "hold_reason", "released"), "held-claims")
    saved = _save(spark, "held", {"released_claims": held.where("released"), "quarantine_claims": held.where("not released")})
    return saved["released_claims"].unionByName(saved["quarantine_claims"])


def silver_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return Context(spark, data_dir).silver.audit


def lenient_bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver by the lenient rules: earliest-landed copies, no abort."""
    c = Context(spark, data_dir)
    published, quarantined = lenient_silver(c.d.claims, c.now)
    return _save(spark, "lenient-silver", {"claims": published, "quarantine_claims": quarantined})["claims"]


def compare_silver_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the strict and the lenient Silver differ, claim by claim.

    Writes both tables' claim counts and paid totals per batch as well.
    """
    c = Context(spark, data_dir, columns=None)
    strict, lenient = c.silver.claims, materialize(lenient_silver(c.d.claims, c.now)[0], "lenient-claims")
    return _save(spark, "silver-versions", {
        "differences": quality.compare_versions(strict, lenient), "totals": quality.version_totals(strict, lenient)})["differences"]


# Dimensions ----------------------------------------------------------------

def current_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    return _current_patients(Context(spark, data_dir).d.patients)


def current_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _current_providers(Context(spark, data_dir).d.providers)


def patient_age_years(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Context(spark, data_dir)
    cur = _current_patients(c.d.patients)
    return cur.select("patient_id", "date_of_birth",
                      age_days365("date_of_birth", c.as_of).alias("age_days365"),
                      age_calendar("date_of_birth", c.as_of).alias("age_calendar"))


# Reports -------------------------------------------------------------------

def executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Context(spark, data_dir)
    return reports.executive_summary(c.monthly(), c.patient(), c.provider())


def state_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.state_summary(Context(spark, data_dir).patient())


def age_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.age_histogram(Context(spark, data_dir).patient())


def distinct_specialties(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.distinct_specialties(Context(spark, data_dir).provider())


def monthly_claim_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_claim_volume(Context(spark, data_dir).monthly())


def monthly_cost_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_cost_trend(Context(spark, data_dir).monthly())


def top_providers(spark: SparkSession, data_dir: str, specialty: str = reports.ALL) -> DataFrame:
    return reports.top_providers(Context(spark, data_dir).provider(), specialty)


def top_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_diagnoses(Context(spark, data_dir, DIAGNOSIS_COLUMNS).diagnosis())


def highest_cost_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.highest_cost_diagnosis(Context(spark, data_dir, DIAGNOSIS_COLUMNS).diagnosis())


def top_high_cost_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_high_cost_patients(Context(spark, data_dir).patient())


def provider_table(spark: SparkSession, data_dir: str, specialty: str = reports.ALL) -> DataFrame:
    return reports.provider_table(Context(spark, data_dir).provider(), specialty)


def provider_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each batch's paid total its largest providers hold."""
    return reports.provider_concentration(Context(spark, data_dir).provider())


def list_published_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.list_published_batches(Context(spark, data_dir).silver.claims)


# Sampling and defect planting ----------------------------------------------

def sample_claims_exact(spark: SparkSession, data_dir: str, rate: float = 0.01, seed: int = 42) -> DataFrame:
    kept = keep_first(Context(spark, data_dir).d.claims)
    return sample_exact(kept, rate, seed).select("batch_id", "claim_id")


def clean_claim_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return defects.clean_claim_rows(Context(spark, data_dir).d.claims)


def _plant_defects(c: Context, seed: int) -> tuple[str, DataFrame]:
    """Store claims with planted defects, and their counts as a manifest, as a
    delivery of its own. Returns its folder and the counts."""
    claims, counts = defects.inject_quality_defects(c.silver.claims, seed)
    counts = defects.check_enough_clean(materialize(counts, "planted-counts"))
    root = new_run_root(c.spark, "planted")
    defects.as_delivered(claims).write.parquet(f"{root}/claims.parquet")
    defects.stamp_expected(counts, c.now).write.parquet(f"{root}/batch_manifests.parquet")
    return root, counts


def inject_quality_defects(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Planted defect counts per batch over published Silver claims.

    Writes the claims with the defects, and the counts as expected figures of a
    manifest.
    """
    return _plant_defects(Context(spark, data_dir, columns=None), seed)[1]


def planted_defects_run(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Plant defects, then profile the stored claims and clean them into Silver as
    if newly delivered: per batch, whether every defect was found, and how it
    was handled."""
    c = Context(spark, data_dir, columns=None)
    root, _ = _plant_defects(c, seed)
    claims, manifests = read_claims(spark, f"{root}/claims.parquet"), read_table(spark, f"{root}/batch_manifests.parquet", "batch_manifests")
    profile = quality.quality_profile(claims, c.d.patients, c.d.providers)
    found = quality.reconcile_expected_issues(profile, manifests).groupBy("batch_id").agg(F.bool_and("matches_expected").alias("defects_reconciled"))
    silver = _bronze_to_silver(claims, c.d.patients, c.d.providers, c.now, materialize=True)
    saved = _save(spark, "planted-silver", {"claims": silver.claims, "quarantine_claims": silver.quarantine, "audit": silver.audit})
    return saved["audit"].join(found, "batch_id").select(
        "batch_id", "input_claim_rows", "defects_reconciled", "duplicate_claim_rows_removed", "invalid_claim_rows_quarantined",
        "missing_diagnosis_imputed", "silver_claim_rows_published")


# History across batches ----------------------------------------------------

def cumulative_silver_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current claims table after merging every published batch into it."""
    silver, root = Context(spark, data_dir).silver.claims.select(*history.CURRENT_CLAIM_COLS), new_run_root(spark, "current")
    batches = [r.batch_id for r in silver.select("batch_id").distinct().collect()]
    if not current_store.merge_batches(spark, root, silver, batches, stages.new_run_id()):
        return history.merge_current(None, silver)
    return current_store.read_version(spark, root).select(*history.CURRENT_CLAIM_COLS)


def current_claims_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log of a stored current claims table that takes one batch after another.

    The run stops when the second batch is merged but not logged, and starts
    again from what is stored.
    """
    silver, root = Context(spark, data_dir).silver.claims.select(*history.CURRENT_CLAIM_COLS), new_run_root(spark, "current")
    silver.write.partitionBy("batch_id").parquet(f"{root}/silver")
    silver = spark.read.schema(silver.schema).parquet(f"{root}/silver").select(*silver.columns)
    batches = sorted(r.batch_id for r in silver.select("batch_id").distinct().collect())
    for b in batches[:1]:
        current_store.merge_batches(spark, root, silver, [b], stages.new_run_id())
    for b in batches[1:2]:
        current_store.write_version(spark, root, silver.where(F.col("batch_id") == b), stages.new_run_id())
    for b in batches:
        current_store.merge_batches(spark, root, silver, [b], stages.new_run_id())
    return current_store.merge_log(spark, root)


def withdraw_failed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take back published batches that failed the quality gate: the claims whose
    current row this changes, with the row that takes its place.

    Rewrites the stored current claims, restates the stored monthly costs and logs
    the withdrawn batches.
    """
    c, root = Context(spark, data_dir), new_run_root(spark, "withdraw")
    silver = materialize(c.silver.claims.select(*history.CURRENT_CLAIM_COLS, "service_year", "service_month"), "published-claims")
    batches = [r.batch_id for r in silver.select("batch_id").distinct().collect()]
    current_store.merge_batches(spark, root, silver, batches, stages.new_run_id())
    jobs.restate_months(spark, root)
    failed = [r.batch_id for r in quality_gate(spark, data_dir).where("not quality_gate_passed").select("batch_id").collect()]
    version = current_store.withdraw_batches(spark, root, silver, failed, stages.new_run_id())
    jobs.restate_months(spark, root)
    before, now = current_store.changed_buckets(spark, root, version.number - 1) if version else (None, None)
    row = lambda df, name: (silver.limit(0) if df is None else df).select("claim_id", F.col("batch_id").alias(f"{name}_batch_id"), F.col("paid_amount").alias(f"{name}_paid_amount"))
    return row(before, "withdrawn").where(F.col("withdrawn_batch_id").isin(failed)).join(row(now, "restored"), "claim_id", "left")


def cumulative_monthly_cost_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = history.merge_current(None, Context(spark, data_dir).silver.claims,
                                cols=(*history.CURRENT_CLAIM_COLS, "allowed_amount", "service_year", "service_month"))
    return gold.monthly_cost_utilization(cur, by_batch=False)


def cross_batch_resubmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.cross_batch_resubmissions(Context(spark, data_dir).d.claims)


def late_claim_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Context(spark, data_dir)
    return history.late_claim_restatements(c.silver.claims, c.d.manifests)


# Studies over the current claims ---------------------------------------------

def inpatient_readmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hospital stays, and which patients were admitted again within 30 days."""
    return utilization.inpatient_readmissions(Context(spark, data_dir).current("admission_date", "discharge_date"))


def member_month_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid per covered member and month, payments before coverage shown apart."""
    c = Context(spark, data_dir)
    return utilization.member_month_cost(materialize(c.current(), "current-claims"), c.d.patients)


def provider_cost_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each provider was paid against the average cost of its mix of claims."""
    c = Context(spark, data_dir)
    return utilization.provider_cost_index(materialize(c.current(), "current-claims"), c.d.providers)


def repeated_service_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Services billed under two or more claim ids, and the amount at stake."""
    return utilization.repeated_service_billing(Context(spark, data_dir, (*KPI_COLUMNS, "procedure_code")).current("procedure_code"))


def unpaid_claims_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is still to be paid for the services of each published batch's period."""
    c = Context(spark, data_dir)
    return reserves.unpaid_claims_estimate(c.silver.claims, c.d.manifests)


def shareable_claims(spark: SparkSession, data_dir: str, secret: str | None = None) -> DataFrame:
    """The current claims without what points to a person, stored for sharing.

    Patient keys depend on ``secret`` or, without it, on the session's setting
    ``claimlake.share.secret``. Without either they are new in every run.
    """
    c = Context(spark, data_dir)
    secret = secret or spark.conf.get("claimlake.share.secret", None) or secrets.token_hex(32)
    shared = sharing.shareable_claims(materialize(c.current(), "current-claims"), c.d.patients, secret, c.as_of)
    return _save(spark, "share", {"claims": shared})["claims"]


def high_cost_patient_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each patient of a feed's latest batch is to be high-cost in the next.

    Writes the scores and how well the model did on the batch before.
    """
    c = Context(spark, data_dir)
    model = cost_model.high_cost_patient_model(materialize(cost_model.labelled_patients(c.patient(), c.d.manifests), "labelled-patients"))
    return _save(spark, "cost-model", {"scores": model.scores, "evaluation": model.evaluation})["scores"]


# Stage jobs: each call runs in a fresh folder under the lake root ----------

def _stage_context(spark: SparkSession, data_dir: str, name: str):
    return Context(spark, data_dir), new_run_root(spark, name)


def land_raw_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    c, root = _stage_context(spark, data_dir, "land")
    return stages.land_raw(spark, c.d, root, c.now).report


def raw_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return bronze_audit(spark, data_dir).drop("lineage_policy")


def bronze_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    c, root = _stage_context(spark, data_dir, "bronze")
    stages.land_raw(spark, c.d, root, c.now)
    return stages.to_bronze(spark, root, c.now).report


def silver_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    c, root = _stage_context(spark, data_dir, "gold")
    stages.run_batches(spark, c.d, root, c.now, c.as_of)
    audit = stages.lake.read_audit(spark, root, "gold")
    return audit.select("batch_id", "input_silver_claim_rows", "monthly_kpi_rows", "provider_kpi_rows",
                        "diagnosis_kpi_rows", "patient_kpi_rows", "total_paid_amount", "high_cost_patient_threshold")


def run_batches_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    c, root = _stage_context(spark, data_dir, "e2e")
    return stages.run_batches(spark, c.d, root, c.now, c.as_of)


def resume_stopped_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """A run stopped after Bronze, then resumed: per batch, where it stopped and ended."""
    c, root = _stage_context(spark, data_dir, "resume")
    first = stages.run_batches(spark, c.d, root, c.now, c.as_of, stop_after="bronze")
    stopped = {r.batch_id: r.completed_stage for r in first.collect()}
    final = stages.run_batches(spark, c.d, root, c.now, c.as_of)
    rows = spark.createDataFrame(list(stopped.items()), "batch_id string, stopped_at string")
    return final.join(rows, "batch_id", "left")


def export_gold_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    c, root = _stage_context(spark, data_dir, "export")
    stages.run_batches(spark, c.d, root, c.now, c.as_of)
    return stages.export_gold_csv(spark, root, f"{root}/exports", c.now)


def publish_catalog_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    c, root = _stage_context(spark, data_dir, "catalog")
    stages.run_batches(spark, c.d, root, c.now, c.as_of)
    return stages.publish_catalog(spark, root, "claims_lake", c.now)


# Streaming -----------------------------------------------------------------

#: Into how many arrivals the batches of a stream are dealt, at most. Each crosses a stop and restart.
ARRIVALS = 6


def _arrivals(batches: list[str]) -> list[list[str]]:
    """The batches in landing order, dealt evenly: one to an arrival while they are few."""
    n = min(len(batches), ARRIVALS)
    return [batches[len(batches) * i // n:len(batches) * (i + 1) // n] for i in range(n)]


def _land_together(spark, c: Context, root: str, batches: list[str]) -> None:
    part = lambda df: df.where(F.col("batch_id").isin(batches))
    stages.land_raw(spark, Delivery(part(c.d.claims), part(c.d.patients), part(c.d.providers), manifests=part(c.d.manifests)), root, c.now)


def _stream_through(spark, data_dir: str, name: str, monthly: bool) -> tuple[Context, str]:
    """Land the batches in landing order, in a few arrivals; after each the
    streams start from their checkpoints, process what arrived and stop, so
    every arrival crosses a stop and restart."""
    c, root = _stage_context(spark, data_dir, name)
    batches = sorted(r.batch_id for r in c.d.claims.select("batch_id").distinct().collect())
    ck_silver, ck_month = f"{root}/_streams/silver", f"{root}/_streams/monthly"
    for arrived in _arrivals(batches):
        _land_together(spark, c, root, arrived)
        jobs.start_silver_stream(spark, root, ck_silver, c.now, c.d.patients, c.d.providers).awaitTermination()
        if monthly:
            jobs.start_monthly_stream(spark, root, ck_month).awaitTermination()
    return c, root


def streaming_claims_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    _, root = _stream_through(spark, data_dir, "stream-silver", monthly=False)
    return stages.silver_claims(spark, root).select(
        "batch_id", "claim_id", "patient_id", "provider_id", "claim_type", "service_date", "diagnosis_code",
        "paid_amount", "length_of_stay_days")


def streaming_monthly_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    _, root = _stream_through(spark, data_dir, "stream-monthly", monthly=True)
    return jobs.monthly_totals(spark, root)

"""Gold KPI tables over published Silver claims.

Core measures per group: distinct claims, exact paid total (0 when none),
mean of non-NULL paid, and inpatient claims.  Claim status is not filtered.
Silver is unique per (batch_id, claim_id), so within a batch-scoped group the
distinct claim count is a plain count, which saves one distinct-aggregate
expansion.  Aggregation always runs before the dimension joins.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlake.functions.dates import age_days365
from claimlake.functions.money import mean_of, ratio_half_up, sum_money
from claimlake.operators.dimensions import current_patients, current_providers
from claimlake.operators.quantiles import exact_percentile

AS_OF = dt.date(2025, 1, 1)
HIGH_COST_P = "0.9"


def _inpatient() -> Column:
    return F.count_if(F.col("claim_type") == "inpatient").alias("inpatient_claim_count")


def _core(claims_unique: bool = True) -> list[Column]:
    n = F.count("claim_id") if claims_unique else F.count_distinct("claim_id")
    return [
        n.alias("claim_count"),
        sum_money("paid_amount").alias("_paid"),
        F.count("paid_amount").alias("_paid_n"),
        _inpatient(),
    ]


def _money_out(total: str = "_paid", count: str = "_paid_n") -> list[Column]:
    return [
        F.col(total).cast("double").alias("total_paid_amount"),
        mean_of(F.col(total), F.col(count)).alias("average_paid_amount"),
    ]


def monthly_cost_utilization(silver: DataFrame, by_batch: bool = True) -> DataFrame:
    keys = ["batch_id", "service_year", "service_month"] if by_batch else ["service_year", "service_month"]
    g = silver.groupBy(*keys).agg(
        *_core(),
        F.count_distinct("patient_id").alias("unique_patient_count"),
        F.count_distinct("provider_id").alias("unique_provider_count"),
        sum_money("billed_amount").alias("_billed"),
        sum_money("allowed_amount").alias("_allowed"),
        F.sum("length_of_stay_days").alias("_los"),
        F.count("length_of_stay_days").alias("_los_n"),
    )
    return g.select(
        *keys,
        "claim_count", "unique_patient_count", "unique_provider_count",
        F.col("_billed").cast("double").alias("total_billed_amount"),
        F.col("_allowed").cast("double").alias("total_allowed_amount"),
        *_money_out(),
        "inpatient_claim_count",
        mean_of(F.col("_los"), F.col("_los_n")).alias("average_length_of_stay_days"),
        ratio_half_up(F.col("_paid"), F.col("_billed"), 4).alias("paid_to_billed_ratio"),
    )


def provider_performance(silver: DataFrame, providers: DataFrame) -> DataFrame:
    g = silver.where(F.col("provider_id").isNotNull()).groupBy("batch_id", "provider_id").agg(
        *_core(), F.count_distinct("patient_id").alias("unique_patient_count"),
    )
    dim = current_providers(providers).select("provider_id", "provider_name", "specialty", "state")
    return g.join(dim, "provider_id", "left").select(
        "batch_id", "provider_id", "claim_count", "unique_patient_count", *_money_out(),
        "inpatient_claim_count", "provider_name", "specialty", "state",
        ratio_half_up(F.col("_paid"), F.col("claim_count"), 2).alias("paid_amount_per_claim"),
    )


def diagnosis_cost_utilization(silver: DataFrame) -> DataFrame:
    keys = ["batch_id", "diagnosis_code", "diagnosis_description"]
    g = silver.groupBy(*keys).agg(*_core(), F.count_distinct("patient_id").alias("unique_patient_count"))
    return g.select(*keys, "claim_count", "unique_patient_count", *_money_out(), "inpatient_claim_count")


def patient_totals(silver: DataFrame) -> DataFrame:
    """One row per (batch_id, patient_id) with a claim, with the core measures."""
    return silver.where(F.col("patient_id").isNotNull()).groupBy("batch_id", "patient_id").agg(
        *_core(), F.max("service_date").alias("latest_service_date"),
    )


def high_cost_threshold(totals: DataFrame, p: str = HIGH_COST_P) -> DataFrame:
    """Per batch: patient count and the exact interpolated percentile of totals."""
    t = exact_percentile(totals, "batch_id", "_paid", p, out="high_cost_threshold")
    return t.withColumnRenamed("n", "patient_count")


def flag_high_cost(totals: DataFrame, threshold: DataFrame) -> DataFrame:
    """Flag totals at or above the batch's unrounded threshold (ties flagged)."""
    return totals.join(threshold.select("batch_id", "high_cost_threshold"), "batch_id").withColumn(
        "high_cost_flag", F.col("_paid").cast("double") >= F.col("high_cost_threshold")
    )


def _threshold_report(thr: DataFrame, flagged: DataFrame) -> DataFrame:
    counts = flagged.groupBy("batch_id").agg(F.count_if("high_cost_flag").alias("high_cost_patient_count"))
    return thr.join(counts, "batch_id").select(
        "batch_id", F.col("patient_count").cast("bigint"), "high_cost_threshold", "high_cost_patient_count")


def high_cost_threshold_report(silver: DataFrame, p: str = HIGH_COST_P, totals: DataFrame | None = None) -> DataFrame:
    """Per batch: patients, exact threshold and flagged patients.

    ``totals`` may be given as already computed ``patient_totals``; the
    percentile reads them three times.
    """
    totals = patient_totals(silver) if totals is None else totals
    thr = high_cost_threshold(totals, p)
    return _threshold_report(thr, flag_high_cost(totals, thr))


def patient_utilization(silver: DataFrame, patients: DataFrame, as_of: dt.date = AS_OF,
                        p: str = HIGH_COST_P, totals: DataFrame | None = None) -> DataFrame:
    return patient_utilization_with_threshold(silver, patients, as_of, p, totals)[0]


def patient_utilization_with_threshold(silver: DataFrame, patients: DataFrame, as_of: dt.date = AS_OF,
                                       p: str = HIGH_COST_P, totals: DataFrame | None = None
                                       ) -> tuple[DataFrame, DataFrame]:
    """Patient KPIs and the per-batch threshold report, sharing one set of
    patient totals and one percentile computation."""
    totals = patient_totals(silver) if totals is None else totals
    thr = high_cost_threshold(totals, p)
    flagged = flag_high_cost(totals, thr)
    return _patient_kpis(flagged, patients, as_of), _threshold_report(thr, flagged)


def _patient_kpis(flagged: DataFrame, patients: DataFrame, as_of: dt.date) -> DataFrame:
    dim = current_patients(patients).select("patient_id", "date_of_birth", "gender", "state", "risk_score")
    return flagged.join(dim, "patient_id", "left").select(
        "batch_id", "patient_id", "claim_count", *_money_out(), "inpatient_claim_count",
        "latest_service_date", "date_of_birth", "gender", "state", "risk_score",
        age_days365("date_of_birth", as_of).alias("age_years"), "high_cost_flag",
    )

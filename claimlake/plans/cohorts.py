"""High-cost cohort studies over patient utilization and Silver claims."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.functions.money import ratio_half_up, sum_money
from claimlake.operators.cleanse import stamp
from claimlake.operators.key_filter import mark_possible
from claimlake.session import materialize

NOW = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
HIGH_COST_DEFINITION = "P90 — top 10% by total paid amount"


def high_cost_study(patient_kpis: DataFrame, now: dt.datetime = NOW) -> DataFrame:
    """High-cost against other patients per batch, with each group's share of paid."""
    paid = F.col("total_paid_amount").cast("decimal(18,2)")
    g = patient_kpis.groupBy("batch_id", "high_cost_flag").agg(
        F.count(F.lit(1)).alias("patient_count"),
        sum_money(paid).alias("_paid"),
        F.sum("claim_count").alias("_claims"),
        F.sum("inpatient_claim_count").alias("_inpatient"),
        F.sum(F.col("risk_score").cast("decimal(18,2)")).alias("_risk"),
        F.count("risk_score").alias("_risk_n"),
    ).withColumn("_paid2", F.round(F.col("_paid"), 2))
    batch_total = g.groupBy("batch_id").agg(F.sum("_paid2").alias("_batch_paid"))
    out = g.join(batch_total, "batch_id").select(
        "batch_id", "high_cost_flag", "patient_count",
        F.col("_paid2").cast("double").alias("total_paid_amount"),
        ratio_half_up(F.col("_paid"), F.col("patient_count"), 2).alias("average_paid_amount"),
        ratio_half_up(F.col("_claims"), F.col("patient_count"), 2).alias("average_claim_count"),
        ratio_half_up(F.col("_inpatient"), F.col("patient_count"), 2).alias("average_inpatient_claim_count"),
        ratio_half_up(F.col("_risk"), F.col("_risk_n"), 2).alias("average_risk_score"),
        ratio_half_up(F.col("_paid2") * 100, F.col("_batch_paid"), 2).alias("share_of_total_paid_amount_pct"),
    )
    return stamp(out, "study_published_at_utc", now)


def cohort_claims(silver: DataFrame, patient_kpis: DataFrame) -> DataFrame:
    """Silver claims of patients flagged high-cost in the same batch (semi join).

    Claims that surely belong to other patients are left out where they are read,
    so that only the cohort's own claims and a few others are shuffled.
    """
    keys = ["batch_id", "patient_id"]
    flagged = materialize(patient_kpis.where("high_cost_flag").select(*keys), "high-cost-patients")
    rows = mark_possible(silver, F.xxhash64(*keys), flagged.select(F.xxhash64(*keys)), "_flagged").where("_flagged").drop("_flagged")
    return rows.join(flagged, keys, "left_semi")


def high_cost_diagnosis_drivers(cohort: DataFrame, now: dt.datetime = NOW) -> DataFrame:
    keys = ["batch_id", "diagnosis_code", "diagnosis_description"]
    g = cohort.groupBy(*keys).agg(
        F.count("claim_id").alias("claim_count"),
        F.count_distinct("patient_id").alias("high_cost_patient_count"),
        sum_money("paid_amount").alias("_paid"),
        F.count("paid_amount").alias("_paid_n"),
        F.count_if(F.col("claim_type") == "inpatient").alias("inpatient_claim_count"),
    )
    out = g.select(
        *keys, "claim_count", "high_cost_patient_count",
        F.round(F.col("_paid"), 2).cast("double").alias("total_paid_amount"),
        ratio_half_up(F.col("_paid"), F.col("_paid_n"), 2).alias("average_paid_amount"),
        "inpatient_claim_count",
    )
    return stamp(out, "study_published_at_utc", now)


def gold_verification(silver: DataFrame, monthly: DataFrame, provider: DataFrame, diagnosis: DataFrame,
                      patient: DataFrame, threshold: DataFrame) -> DataFrame:
    """Per batch: Silver and the four Gold tables agree on claims and paid."""
    def total(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("batch_id").agg(sum_money(F.col("total_paid_amount").cast("decimal(18,2)")).alias(name))

    s = silver.groupBy("batch_id").agg(F.count(F.lit(1)).alias("silver_claim_count"),
                                       sum_money("paid_amount").alias("_silver"))
    j = (s.join(total(monthly, "_m"), "batch_id", "left").join(total(provider, "_p"), "batch_id", "left")
         .join(total(diagnosis, "_d"), "batch_id", "left").join(total(patient, "_u"), "batch_id", "left")
         .join(threshold, "batch_id", "left"))
    agree = F.lit(True)
    for c in ("_m", "_p", "_d", "_u"):
        agree = agree & F.coalesce(F.col(c) == F.col("_silver"), F.lit(False))
    return j.select(
        "batch_id", F.col("silver_claim_count").cast("bigint"),
        F.round(F.col("_m"), 2).cast("double").alias("total_paid_amount"),
        F.lit(HIGH_COST_DEFINITION).alias("high_cost_definition"),
        F.round(F.col("high_cost_threshold").cast("decimal(38,10)"), 2).cast("double").alias("high_cost_threshold"),
        F.col("high_cost_patient_count").cast("bigint"),
        agree.alias("totals_agree"),
    )

"""Views across batches: the current claims table, restatements, re-sends.

New data arrives as independent batches.  These plans merge them: a later
delivery of a claim replaces the earlier one, late claims restate months
already reported, and re-sent claims show how status and payment settled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlake.functions.money import nan_to_null
from claimlake.functions.text import normalize_lower
from claimlake.operators.dedup import keep_first, keep_first_by

CURRENT_CLAIM_COLS = ("claim_id", "batch_id", "patient_id", "provider_id", "claim_type", "service_date",
                      "diagnosis_code", "billed_amount", "paid_amount", "claim_status", "length_of_stay_days")


def merge_current(current: DataFrame | None, silver: DataFrame, cols=CURRENT_CLAIM_COLS) -> DataFrame:
    """Upsert Silver claims into the current table by claim_id.

    The row from the greatest batch_id wins (batch ids of one feed sort by
    landing order).  Claims absent from the new rows keep their version, so
    nothing is deleted, and merging batches one at a time gives the same
    table as merging them all at once.
    """
    rows = silver.select(*cols)
    if current is not None:
        rows = current.select(*cols).unionByName(rows)
    return keep_first_by(rows, ["claim_id"], [F.desc("batch_id")])


def late_claim_restatements(silver: DataFrame, manifests: DataFrame) -> DataFrame:
    """Per landing batch and service month: claims older than the previous landing."""
    m = manifests.select("batch_id", "source_system", "created_at_utc")
    w = Window.partitionBy("source_system").orderBy(F.unix_micros("created_at_utc")) \
        .rangeBetween(Window.unboundedPreceding, -1)
    prev = m.withColumn("_prev", F.max("created_at_utc").over(w)).where(F.col("_prev").isNotNull())
    prev = prev.select("batch_id", F.to_date("_prev").alias("_prev_date"))
    late = silver.join(prev, "batch_id").where(F.col("service_date") < F.col("_prev_date"))
    return late.groupBy("batch_id", "service_year", "service_month").agg(
        F.count(F.lit(1)).alias("late_claim_count"),
        F.sum("paid_amount").cast("double").alias("late_paid_amount"),
    )


def cross_batch_resubmissions(claims: DataFrame) -> DataFrame:
    """Claims kept in two or more batches, with first and last delivery values."""
    kept = keep_first(claims).select(
        "claim_id", "batch_id", normalize_lower("claim_status").alias("_status"),
        nan_to_null("paid_amount").alias("_paid"))
    # Kept rows are unique per (batch_id, claim_id): counting rows counts batches.
    g = kept.groupBy("claim_id").agg(
        F.count(F.lit(1)).alias("batch_count"),
        F.min("batch_id").alias("first_batch_id"),
        F.max("batch_id").alias("last_batch_id"),
        F.min_by(F.struct("_status", "_paid"), "batch_id").alias("_first"),
        F.max_by(F.struct("_status", "_paid"), "batch_id").alias("_last"),
    )
    return g.where(F.col("batch_count") >= 2).select(
        "claim_id", "batch_count", "first_batch_id", "last_batch_id",
        F.col("_first._status").alias("first_status"), F.col("_last._status").alias("last_status"),
        F.col("_first._paid").alias("first_paid_amount"), F.col("_last._paid").alias("last_paid_amount"),
    )

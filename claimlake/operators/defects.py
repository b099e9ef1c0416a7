"""Planting known numbers of defects into clean claims.

For testing quality rules at scale on any existing claims table: each defect
set is an exact-size, seeded sample per batch, so the planted counts are
known in advance and a quality profile of the result must reproduce them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlake.functions.rules import invalid_discharge, missing_diagnosis, negative_paid
from claimlake.operators.cleanse import DERIVED
from claimlake.operators.sampling import exact_size, sample_by_sizes
from claimlake.session import materialize
from claimlake.sources.schemas import CLAIMS

MISSING_RATE = 0.015
NEGATIVE_RATE = 0.01
INVALID_RATE = 0.005
DUPLICATE_RATE = 0.01
NEGATIVE_PAID = -50.00


class TooFewCleanRows(ValueError):
    """A batch has fewer clean rows than duplicates to plant."""


def clean_claim_rows(claims: DataFrame) -> DataFrame:
    """(batch_id, claim_id) of claims outside every defect set.

    The claim_id occurs once in the batch's rows, its code is present, paid is
    not negative and discharge is not before service.  One partial aggregate
    per key: a heavily repeated claim never reaches one task whole.
    """
    bad = missing_diagnosis().flag() | negative_paid().flag() | invalid_discharge().flag()
    g = claims.groupBy("batch_id", "claim_id").agg(F.count(F.lit(1)).alias("_n"), F.max(bad).alias("_bad"))
    return g.where((F.col("_n") == 1) & ~F.col("_bad")).select("batch_id", "claim_id")


def inject_quality_defects(claims: DataFrame, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """Return (defect-planted claims, planted counts per batch).

    ``claims`` must be unique per (batch_id, claim_id), e.g. Silver claims.  Rows
    are drawn from a stored table of their keys.  The drawn keys, a few in a
    hundred, are stored too, and meet the claims in one join.
    """
    dated = (F.col("claim_type") == "inpatient") & F.col("service_date").isNotNull()
    keys = materialize(claims.select("batch_id", "claim_id", F.coalesce(dated, F.lit(False)).alias("_dated")), "claim-keys")
    n = materialize(keys.groupBy("batch_id").agg(F.count(F.lit(1)).alias("_n"), F.count_if("_dated").alias("_i")), "batch-sizes")

    def size(rate: float) -> Column:
        return exact_size(F.col("_n"), rate)

    def draw(rows: DataFrame, k: Column, step: int, defect: str) -> DataFrame:
        drawn = sample_by_sizes(rows, n.select("batch_id", k.alias("_k")), "batch_id", "claim_id", seed + step)
        return drawn.select("batch_id", "claim_id", F.lit(defect).alias("_defect"))

    defects = materialize(
        draw(keys, size(MISSING_RATE), 1, "missing").unionByName(draw(keys, size(NEGATIVE_RATE), 2, "negative"))
        .unionByName(draw(keys.where("_dated"), F.least(F.col("_i"), size(INVALID_RATE)), 3, "invalid"))
        .groupBy("batch_id", "claim_id").agg(F.collect_set("_defect").alias("_defects")), "planted-defects")
    clean = keys.join(defects, ["batch_id", "claim_id"], "left_anti")
    copies = draw(clean, size(DUPLICATE_RATE), 4, "copied").select("batch_id", "claim_id", F.array("_defect").alias("_defects"))
    marks = materialize(defects.unionByName(copies), "planted-marks")

    marked = claims.join(marks, ["batch_id", "claim_id"], "left")
    has = lambda defect: F.coalesce(F.array_contains("_defects", defect), F.lit(False))
    paid_type = dict(claims.dtypes)["paid_amount"]
    planted = marked.withColumns({
        "diagnosis_code": F.when(~has("missing"), F.col("diagnosis_code")),
        "diagnosis_description": F.when(~has("missing"), F.col("diagnosis_description")),
        "paid_amount": F.when(has("negative"), F.lit(NEGATIVE_PAID).cast(paid_type)).otherwise(F.col("paid_amount")),
        "discharge_date": F.when(has("invalid"), F.date_sub("service_date", 1)).otherwise(F.col("discharge_date")),
        "_copy": F.explode(F.when(has("copied"), F.array(F.lit(1), F.lit(2))).otherwise(F.array(F.lit(1)))),
    })
    counts = n.join(defects.groupBy("batch_id").agg(F.count(F.lit(1)).alias("_marked")), "batch_id", "left").select(
        "batch_id",
        F.col("_n").cast("bigint").alias("input_rows"),
        size(MISSING_RATE).alias("missing_diagnosis_code"),
        size(NEGATIVE_RATE).alias("negative_paid_amount"),
        F.least(F.col("_i"), size(INVALID_RATE)).cast("bigint").alias("invalid_discharge_date"),
        size(DUPLICATE_RATE).alias("duplicate_claim_rows"),
        (F.col("_n") + size(DUPLICATE_RATE)).cast("bigint").alias("output_rows"),
        (F.col("_n") - F.coalesce("_marked", F.lit(0))).alias("_clean"),
    )
    return planted.select(*claims.columns), counts


def as_delivered(claims: DataFrame) -> DataFrame:
    """Silver claims in the form that senders deliver: amounts in dollars, nothing derived."""
    amounts = {f.name: F.col(f.name).cast(f.dataType) for f in CLAIMS.fields if f.dataType.typeName() == "double"}
    return claims.withColumns(amounts).drop(*DERIVED)


def check_enough_clean(counts: DataFrame) -> DataFrame:
    """Raise TooFewCleanRows when a batch cannot supply its duplicates."""
    short = counts.where(F.col("_clean") < F.col("duplicate_claim_rows")).select("batch_id").limit(5).collect()
    if short:
        raise TooFewCleanRows(f"too few clean rows for duplicates in batches {[r.batch_id for r in short]}")
    return counts.drop("_clean")


def stamp_expected(counts: DataFrame, now: dt.datetime) -> DataFrame:
    """The planted counts as the manifest of a delivery that brings only claims."""
    none = F.lit(0).cast("bigint")
    return counts.select(
        "batch_id", F.lit(now).cast("timestamp").alias("created_at_utc"), F.lit("planted defects").alias("source_system"),
        none.alias("patients_rows"), none.alias("providers_rows"),
        F.col("output_rows").alias("claims_rows_including_duplicates"),
        F.col("missing_diagnosis_code").alias("expected_missing_diagnosis_code"),
        F.col("negative_paid_amount").alias("expected_negative_paid_amount"),
        F.col("invalid_discharge_date").alias("expected_invalid_discharge_date"),
        F.col("duplicate_claim_rows").alias("expected_duplicate_claim_rows"),
    )

"""Foreign-key checks between claims and the dimension tables.

Counts of unresolved references are taken on claims pre-aggregated to one
row per (batch, key): the map-side partial aggregate collapses a hot patient
or provider before the shuffle, and the anti join then only sees distinct
keys.  NULL keys never match and so count as unresolved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.operators.key_filter import mark_possible


def known_ids(dim: DataFrame, key: str) -> DataFrame:
    """Distinct non-NULL ids of a dimension, across all its batches."""
    return dim.select(key).where(F.col(key).isNotNull()).distinct()


def unknown_counts(rows: DataFrame, key: str, dim: DataFrame, out: str, by: str = "batch_id") -> DataFrame:
    """Per ``by``: rows whose ``key`` is NULL or absent from ``dim``."""
    per_key = rows.groupBy(by, key).agg(F.count(F.lit(1)).alias("_n"))
    orphan = per_key.join(known_ids(dim, key), on=key, how="left_anti")
    return orphan.groupBy(by).agg(F.sum("_n").cast("bigint").alias(out))


def reference_counts(
    rows: DataFrame, patients: DataFrame, providers: DataFrame, batches: DataFrame, by: str = "batch_id"
) -> DataFrame:
    """One row per batch in ``batches`` with unknown patient and provider counts."""
    p = unknown_counts(rows, "patient_id", patients, "unknown_patient_count", by)
    v = unknown_counts(rows, "provider_id", providers, "unknown_provider_count", by)
    return (
        batches.join(p, by, "left").join(v, by, "left")
        .withColumns({
            "unknown_patient_count": F.coalesce("unknown_patient_count", F.lit(0).cast("bigint")),
            "unknown_provider_count": F.coalesce("unknown_provider_count", F.lit(0).cast("bigint")),
        })
    )


def unknown_keys(rows: DataFrame, key: str, dim: DataFrame) -> DataFrame:
    """Distinct non-NULL values of ``key`` in ``rows`` that ``dim`` lacks."""
    return rows.select(key).where(F.col(key).isNotNull()).distinct().join(known_ids(dim, key), key, "left_anti")


def orphan_rows(claims: DataFrame, patients: DataFrame, providers: DataFrame) -> DataFrame:
    """Every claims row with an unresolved patient or provider, with flags.

    The unresolved key sets are found on distinct keys first.  Rows that surely
    have none of them are left out where they are read, so that a provider with
    very many claims doesn't bring them all to one task of the join.
    """
    bad_p = unknown_keys(claims, "patient_id", patients)
    bad_v = unknown_keys(claims, "provider_id", providers)
    rows = claims.select("claim_id", "batch_id", "patient_id", "provider_id")
    rows = mark_possible(rows, F.xxhash64("patient_id"), bad_p.select(F.xxhash64("patient_id")), "_maybe_p")
    rows = mark_possible(rows, F.xxhash64("provider_id"), bad_v.select(F.xxhash64("provider_id")), "_maybe_v")
    rows = rows.where("_maybe_p OR _maybe_v OR patient_id IS NULL OR provider_id IS NULL")
    bad_p, bad_v = bad_p.withColumn("_bad_p", F.lit(True)), bad_v.withColumn("_bad_v", F.lit(True))
    flagged = (
        rows.join(bad_p, "patient_id", "left").join(bad_v, "provider_id", "left")
        .withColumns({
            "unknown_patient": F.col("patient_id").isNull() | F.coalesce("_bad_p", F.lit(False)),
            "unknown_provider": F.col("provider_id").isNull() | F.coalesce("_bad_v", F.lit(False)),
        })
    )
    return flagged.where("unknown_patient OR unknown_provider").select(
        "claim_id", "batch_id", "patient_id", "provider_id", "unknown_patient", "unknown_provider"
    )


class DuplicateKeyError(ValueError):
    """An enrichment key repeats in a dimension that must be one-to-one."""


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).count().where(F.col("count") > 1)


def assert_unique(df: DataFrame, key: str, name: str) -> None:
    """Raise DuplicateKeyError when ``key`` repeats in ``df``; one small action."""
    bad = repeated_keys(df, key).limit(5).collect()
    if bad:
        raise DuplicateKeyError(f"{name}: {key} repeats, e.g. {[r[key] for r in bad]}")

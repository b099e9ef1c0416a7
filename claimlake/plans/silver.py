"""Bronze to Silver: deduplicate, normalize, quarantine, impute, derive, check.

Each row is tagged once (kept or duplicate, failed rules, imputed) and every
output - published claims, quarantine, reference check and audit - is a
filter or a small aggregate of that one tagged frame, so Spark can reuse its
shuffle instead of recomputing the deduplication for each output.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.functions.rules import missing_diagnosis, negative_paid, invalid_discharge
from claimlake.operators import cleanse
from claimlake.operators.cleanse import DERIVED
from claimlake.operators.dedup import keep_earliest, keep_first
from claimlake.operators.key_filter import split_repeated
from claimlake.operators.references import reference_counts, unknown_keys
from claimlake.session import materialize as _materialize
from claimlake.sources.tables import ORDER_COLS


@dataclass
class Silver:
    tagged: DataFrame      # kept rows, normalized, flagged, not yet imputed
    checks: DataFrame      # per batch: unknown reference counts and passed
    claims: DataFrame      # published Silver claims
    quarantine: DataFrame  # quarantined kept rows with reasons
    audit: DataFrame       # per batch conservation counts


def _base_cols(df: DataFrame) -> list[str]:
    skip = set(ORDER_COLS) | {cleanse.QUARANTINED, cleanse.REASON, cleanse.IMPUTED}
    return [c for c in df.columns if c not in skip]


def _one_per_claim(claims: DataFrame, keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """One row per batch and claim, chosen by ``keep``.  Claims that come once,
    usually nearly all, stay where they are read instead of being shuffled."""
    once, repeated = split_repeated(claims, ["batch_id", "claim_id"])
    return once.unionByName(keep(repeated))


def tag_claims(claims: DataFrame) -> DataFrame:
    """Kept rows (first per batch and claim in file order), tagged.

    Rules read the delivered values; amounts are then coerced to cents and
    claim type and status normalized.
    """
    kept = _one_per_claim(claims, keep_first)
    flagged = cleanse.tag_quarantine(kept)
    return cleanse.coerce_and_normalize(flagged)


def reference_check(tagged: DataFrame, patients: DataFrame, providers: DataFrame) -> DataFrame:
    """Per batch of ``tagged``: unresolved references among unquarantined rows."""
    batches = tagged.select("batch_id").distinct()
    valid = tagged.where(~F.col(cleanse.QUARANTINED))
    counts = reference_counts(valid, patients, providers, batches)
    return counts.withColumn(
        "passed", (F.col("unknown_patient_count") == 0) & (F.col("unknown_provider_count") == 0)
    )


def publish(tagged: DataFrame, checks: DataFrame) -> DataFrame:
    """Unquarantined rows of batches that passed, imputed and derived."""
    return _cleaned(tagged, checks.where("passed"))


def _cleaned(tagged: DataFrame, batches: DataFrame) -> DataFrame:
    """Unquarantined rows of the given batches, imputed and derived."""
    rows = tagged.where(~F.col(cleanse.QUARANTINED)).join(batches.select("batch_id"), "batch_id", "left_semi")
    out = cleanse.derive_stay(cleanse.derive_period(cleanse.impute_diagnosis(rows)))
    cols = [c for c in _base_cols(tagged) if c not in DERIVED]
    return out.select(*cols, *DERIVED)


def held_claims(tagged: DataFrame, checks: DataFrame, patients: DataFrame, providers: DataFrame) -> DataFrame:
    """The claims of batches that failed their reference check, cleaned like
    published ones, each with what holds it back.

    ``hold_reason`` names the references that are NULL or unknown to every
    delivery; it is NULL, and ``released`` true, where both resolve.
    """
    rows = _cleaned(tagged, checks.where("not passed"))
    unknown = {"unknown_patient_id": ("patient_id", patients), "unknown_provider_id": ("provider_id", providers)}
    for reason, (key, dim) in unknown.items():
        rows = rows.join(unknown_keys(rows, key, dim).withColumn(reason, F.lit(True)), key, "left")
        rows = rows.withColumn(reason, F.when(F.col(key).isNull() | F.col(reason), F.lit(reason)))
    reasons = F.concat_ws(";", *unknown)
    return rows.withColumn("hold_reason", F.when(reasons != "", reasons)).withColumn("released", F.col("hold_reason").isNull()).drop(*unknown)


def quarantine(tagged: DataFrame, now: dt.datetime) -> DataFrame:
    rows = tagged.where(F.col(cleanse.QUARANTINED))
    rows = cleanse.stamp(rows, "quarantined_at_utc", now)
    return rows.select(*_base_cols(tagged), cleanse.REASON, "quarantined_at_utc")


def silver_audit(claims: DataFrame, tagged: DataFrame, checks: DataFrame) -> DataFrame:
    """Per batch of claims: input = removed + quarantined + unquarantined kept."""
    raw = claims.groupBy("batch_id").agg(F.count(F.lit(1)).alias("input_claim_rows"))
    q = F.col(cleanse.QUARANTINED)
    kept = tagged.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("_kept"),
        F.count_if(q).alias("invalid_claim_rows_quarantined"),
        F.count_if(~q & missing_diagnosis(blank=True).flag()).alias("missing_diagnosis_imputed"),
    )
    j = raw.join(kept, "batch_id", "left").join(checks, "batch_id", "left")
    zero = F.lit(0).cast("bigint")
    valid = F.coalesce(F.col("_kept"), zero) - F.coalesce(F.col("invalid_claim_rows_quarantined"), zero)
    return j.select(
        "batch_id",
        F.col("input_claim_rows").cast("bigint"),
        (F.col("input_claim_rows") - F.coalesce(F.col("_kept"), zero)).cast("bigint").alias("duplicate_claim_rows_removed"),
        F.coalesce("invalid_claim_rows_quarantined", zero).cast("bigint").alias("invalid_claim_rows_quarantined"),
        F.coalesce("missing_diagnosis_imputed", zero).cast("bigint").alias("missing_diagnosis_imputed"),
        F.when(F.coalesce(F.col("passed"), F.lit(True)), valid).otherwise(zero).cast("bigint").alias("silver_claim_rows_published"),
        F.coalesce("unknown_patient_count", zero).alias("unknown_patient_count"),
        F.coalesce("unknown_provider_count", zero).alias("unknown_provider_count"),
    )


def bronze_to_silver(claims: DataFrame, patients: DataFrame, providers: DataFrame,
                     now: dt.datetime | None = None, materialize: bool = False) -> Silver:
    """The Silver outputs of a set of claims batches, each batch on its own.

    With ``materialize`` the tagged frame is first written as a table in the
    session's checkpoint folder: every output then reads it instead of each
    recomputing the deduplication shuffle (their column needs differ, so
    Spark cannot share that shuffle by itself).
    """
    now = now or dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    tagged = tag_claims(claims)
    if materialize:
        tagged = _materialize(tagged, "silver-tagged")
    checks = reference_check(tagged, patients, providers)
    if materialize:  # one row per batch: once stored, Spark knows its size and broadcasts it
        checks = _materialize(checks, "silver-checks")
    return Silver(
        tagged=tagged,
        checks=checks,
        claims=publish(tagged, checks),
        quarantine=quarantine(tagged, now),
        audit=silver_audit(claims, tagged, checks),
    )


def impute_counts(tagged: DataFrame) -> DataFrame:
    """Per batch: valid (kept, unquarantined) rows and how many are imputed."""
    valid = tagged.where(~F.col(cleanse.QUARANTINED))
    return valid.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("valid_rows"),
        F.count_if(missing_diagnosis(blank=True).flag()).alias("imputed_rows"),
    )


def lenient_silver(claims: DataFrame, now: dt.datetime | None = None) -> tuple[DataFrame, DataFrame]:
    """A lenient Silver variant: (published, quarantined).

    Earliest-landed copy per claim, no text normalization, amounts kept as
    delivered doubles, NULL diagnosis columns filled one by one, stay for any
    claim with both dates, reasons joined by ``_and_``, and no abort on
    unknown references.  Useful to compare with the strict Silver.
    """
    now = now or dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    kept = _one_per_claim(claims, keep_earliest)
    rules = [negative_paid(), invalid_discharge()]
    tagged = cleanse.tag_quarantine(kept, rules, sep="_and_")
    base = _base_cols(tagged)
    valid = tagged.where(~F.col(cleanse.QUARANTINED))
    valid = cleanse.fill_missing_diagnosis(valid)
    valid = cleanse.derive_stay(cleanse.derive_period(valid), inpatient_only=False)
    published = valid.select(*[c for c in base if c not in DERIVED], *DERIVED)
    q = cleanse.stamp(tagged.where(F.col(cleanse.QUARANTINED)), "quarantined_at_utc", now)
    return published, q.select(*base, cleanse.REASON, "quarantined_at_utc")

"""Current version of each dimension member across its deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PATIENT_COLS = ("patient_id", "date_of_birth", "gender", "state", "enrollment_start_date", "risk_score", "batch_id")
PROVIDER_COLS = ("provider_id", "provider_name", "specialty", "state", "synthetic_npi", "batch_id")


def current_version(df: DataFrame, key: str, cols, ts: str = "ingestion_timestamp_utc",
                    keep_ts: bool = False) -> DataFrame:
    """One row per ``key``: the latest ``ts``, then the greatest batch_id.

    A single aggregate: ``max_by`` keeps the winning row and partial
    aggregation combines map-side, so repeated deliveries of one member are
    merged before the shuffle.  ``versions`` counts distinct delivering
    batches.  With ``keep_ts`` the winning timestamp is kept, which an
    incremental upsert needs.
    """
    value_cols = [c for c in cols if c != key]
    if keep_ts and ts not in value_cols:
        value_cols.append(ts)
    agg = df.groupBy(key).agg(
        F.max_by(F.struct(*value_cols), F.struct(F.col(ts), F.col("batch_id"))).alias("_cur"),
        F.count_distinct("batch_id").alias("versions"),
    )
    return agg.select(key, *[F.col(f"_cur.{c}").alias(c) for c in value_cols], "versions")


def current_patients(patients: DataFrame) -> DataFrame:
    return current_version(patients, "patient_id", PATIENT_COLS)


def current_providers(providers: DataFrame) -> DataFrame:
    return current_version(providers, "provider_id", PROVIDER_COLS)


def upsert_current(current: DataFrame, delivery: DataFrame, key: str, cols,
                   ts: str = "ingestion_timestamp_utc") -> DataFrame:
    """Apply one later delivery batch to a current table kept with ``keep_ts``.

    The delivered row wins when it is newer (then greater batch_id);
    ``versions`` grows by one for members delivered by a batch other than
    their current one.  Applying batches one by one in landing order gives
    the same table as recomputing from all rows.
    """
    value_cols = [c for c in cols if c != key]
    if ts not in value_cols:
        value_cols.append(ts)
    new = current_version(delivery, key, cols, ts, keep_ts=True).alias("n")
    old = current.alias("o")
    j = old.join(new, key, "full_outer")
    newer = F.col(f"n.{ts}").isNotNull() & (
        F.col(f"o.{ts}").isNull()
        | (F.struct(F.col(f"n.{ts}"), F.col("n.batch_id")) > F.struct(F.col(f"o.{ts}"), F.col("o.batch_id"))))
    added = F.when(F.col("n.batch_id").isNotNull() & ~F.col("n.batch_id").eqNullSafe(F.col("o.batch_id")),
                   F.col("n.versions")).otherwise(F.lit(0))
    return j.select(
        key,
        *[F.when(newer, F.col(f"n.{c}")).otherwise(F.col(f"o.{c}")).alias(c) for c in value_cols],
        (F.coalesce(F.col("o.versions"), F.lit(0)) + added).cast("bigint").alias("versions"),
    )

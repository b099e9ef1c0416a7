"""Duplicate counting: whole-row copies, repeated keys, dimension versions.

Each count groups on the compared columns first, so a group of copies
collapses in the map-side partial aggregate before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.operators.key_filter import mark_possible
from claimlake.sources.tables import ORDER_COLS


def _data_cols(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in ORDER_COLS]


def _row_hash(df: DataFrame, cols: list[str]) -> F.Column:
    """64-bit hash of whole rows, equal for rows that grouping treats as equal.

    NaN is hashed as one value and -0.0 as 0.0, as grouping compares them.
    NULLs are skipped by the hash; that only adds collisions, which the
    exact second phase resolves.
    """
    types = dict(df.dtypes)
    parts = []
    for c in cols:
        if types[c] in ("double", "float"):
            parts.append(F.when(F.isnan(c), F.lit(float("nan"))).otherwise(F.col(c) + F.lit(0.0)))
        else:
            parts.append(F.col(c))
        parts.append(F.col(c).isNull())
    return F.xxhash64(*parts)


def exact_duplicate_rows(claims: DataFrame, by: str = "batch_id") -> DataFrame:
    """Per batch: rows, and rows minus distinct whole rows (NULL = NULL, NaN = NaN).

    Two phases keep the shuffle small.  First only (batch, row hash) is
    counted: a row whose hash is unique in its batch cannot be a copy.  Then
    just the rows whose hash may repeat are grouped on all their columns, which
    makes the count exact even when different rows share a hash.
    """
    cols = _data_cols(claims)
    row_hash = _row_hash(claims, cols)
    per_hash = claims.groupBy(by, row_hash.alias("_h")).agg(F.count(F.lit(1)).alias("_n"))
    totals = per_hash.groupBy(by).agg(F.sum("_n").cast("bigint").alias("total_rows"))
    repeated = per_hash.where(F.col("_n") > 1).select("_h")
    candidates = mark_possible(claims.select(*cols), row_hash, repeated, "_repeated").where("_repeated")
    whole = candidates.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    surplus = whole.groupBy(by).agg(F.sum(F.col("_n") - 1).cast("bigint").alias("duplicate_claim_rows"))
    return totals.join(surplus, by, "left").select(
        by, "total_rows", F.coalesce("duplicate_claim_rows", F.lit(0).cast("bigint")).alias("duplicate_claim_rows"))


def duplicate_keys(claims: DataFrame, key: str = "claim_id", by: str = "batch_id") -> DataFrame:
    """Per batch: surplus rows repeating a key and the number of repeated keys."""
    g = claims.groupBy(by, key).agg(F.count(F.lit(1)).alias("_n"))
    return g.groupBy(by).agg(
        F.sum(F.col("_n") - 1).cast("bigint").alias("duplicate_key_rows"),
        F.count_if(F.col("_n") > 1).alias("repeated_claim_ids"),
    )


def repeated_dimension_keys(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Ids in more than one row, with rows, distinct versions and batches."""
    versions = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    g = versions.groupBy(key).agg(
        F.sum("_n").cast("bigint").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_versions"),
        F.count_distinct("batch_id").alias("batch_count"),
    )
    return g.where(F.col("row_count") > 1).select(
        F.lit(table_name).alias("table_name"), F.col(key).alias("id"), "row_count", "distinct_versions", "batch_count")

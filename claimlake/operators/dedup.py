"""First-row-per-key deduplication.

Both variants are a ``row_number() == 1`` filter over a window partitioned by
the key.  Spark plans that as a map-side partial ``WindowGroupLimit`` before
the shuffle, so a claim repeated millions of times is cut to one row per map
task before it moves: a hot key never lands whole in one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlake.sources.tables import ORDER_COLS

_RN = "_first_rank"


def keep_first_by(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row per ``keys`` under ``order``.

    The window is partitioned by a 64-bit hash of the keys, then the keys
    themselves: the groups are the same, but the sort compares the hash
    first, so string keys with long shared prefixes are rarely compared.
    """
    w = Window.partitionBy(F.xxhash64(*keys), *keys).orderBy(*order)
    return df.withColumn(_RN, F.row_number().over(w)).where(F.col(_RN) == 1).drop(_RN)


def keep_first(
    df: DataFrame,
    keys: Sequence[str] = ("batch_id", "claim_id"),
    order: Sequence[str] = ORDER_COLS,
) -> DataFrame:
    """Keep the row earliest in file order per key; values are unchanged.

    The first copy wins even when it is invalid and a later one is valid:
    this runs before validation.
    """
    return keep_first_by(df, keys, [F.col(c).asc() for c in order])


def keep_earliest(
    df: DataFrame,
    keys: Sequence[str] = ("batch_id", "claim_id"),
    ts: str = "ingestion_timestamp_utc",
    order: Sequence[str] = ORDER_COLS,
) -> DataFrame:
    """Keep the earliest-landed row per key, NULL times last, ties by file order."""
    return keep_first_by(df, keys, [F.col(ts).asc_nulls_last(), *[F.col(c).asc() for c in order]])

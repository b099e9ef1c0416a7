"""Repeatable samples of an exact size per group, without one big sort.

Each row gets a 64-bit hash of (seed, key); a group's sample is its k rows
with the lowest (hash, key).  Ranking a whole group in one task would not
scale, so the hash space is cut into 65,536 buckets: per-bucket counts (a
small aggregate) locate the bucket where the running count reaches k; every
row below it is taken, and only that one bucket is ranked exactly.  The
choice depends on the key and seed alone, never on partitioning or files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_BITS = 16


def exact_size(n: Column, rate: float) -> Column:
    """max(1, round(n * rate)) with half-to-even rounding."""
    return F.greatest(F.lit(1).cast("bigint"), F.bround(n.cast("double") * F.lit(float(rate)), 0).cast("bigint"))


def sample_by_sizes(df: DataFrame, sizes: DataFrame, by: str, key: str, seed: int) -> DataFrame:
    """Rows of ``df`` chosen per ``by`` group, ``sizes._k`` of them (all if fewer)."""
    h = F.xxhash64(F.lit(int(seed)), F.col(key))
    rows = df.withColumns({"_h": h, "_bucket": F.shiftrightunsigned(h, 64 - BUCKET_BITS)})
    counts = rows.groupBy(by, "_bucket").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0)
    cum = counts.withColumn("_cum", F.sum("_c").over(w)).join(sizes.select(by, "_k"), by)
    cum = cum.withColumn("_before", F.col("_cum") - F.col("_c"))
    # The bucket in which the k-th row falls, and how many rows it must give.
    cut = cum.where((F.col("_before") < F.col("_k")) & (F.col("_cum") >= F.col("_k"))).select(
        by, F.col("_bucket").alias("_cut"), (F.col("_k") - F.col("_before")).alias("_need"))
    full = sizes.join(cut, by, "left")
    tagged = rows.join(full.select(by, "_k", "_cut", "_need"), by).where(F.col("_k") > 0)
    below = tagged.where(F.col("_cut").isNull() | (F.col("_bucket") < F.col("_cut")))
    edge = tagged.where(F.col("_bucket") == F.col("_cut"))
    wr = Window.partitionBy(by).orderBy("_h", key)
    edge = edge.withColumn("_r", F.row_number().over(wr)).where(F.col("_r") <= F.col("_need")).drop("_r")
    keep = df.columns
    return below.select(*keep).unionByName(edge.select(*keep))


def sample_exact(df: DataFrame, rate: float = 0.01, seed: int = 0, by: str = "batch_id",
                 key: str = "claim_id") -> DataFrame:
    """Exactly max(1, round(n * rate)) rows per group (all when that exceeds n).

    ``key`` must be unique within a group.
    """
    sizes = df.groupBy(by).agg(exact_size(F.count(F.lit(1)), rate).alias("_k"))
    return sample_by_sizes(df, sizes, by, key, seed)

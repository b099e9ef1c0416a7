"""Exact, linearly interpolated percentiles per group, without one big task.

Spark's exact ``percentile`` keeps every distinct value of a group in one
buffer.  Here equal values are counted first, so ties cost one row.  Then
``percentile_approx`` brackets the wanted rank with a small range, widened by
one value on each side; values below it are only counted, and just the
distinct values inside it are put in order.  The bracket's margin exceeds the
sketch's error bound, so it always holds the rank.

For p and n values v[0..n-1] ascending: h = p * (n - 1) computed exactly,
f = floor(h), result = v[f] + (h - f) * (v[f+1] - v[f]); with n = 1, v[0].
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlake.session import materialize

ACCURACY = 10000
MARGIN = Decimal("0.0005")


def exact_percentile(df: DataFrame, group: str, value: str, p: Decimal | str = "0.9",
                     out: str = "percentile", accuracy: int = ACCURACY) -> DataFrame:
    """One row per group: ``n`` and the exact interpolated ``out`` percentile."""
    p = Decimal(str(p))
    margin = max(MARGIN, Decimal(2) / accuracy)
    lo_q = float(max(Decimal(0), p - margin))
    hi_q = float(min(Decimal(1), p + margin))
    vals = df.select(group, F.col(value).cast("double").alias("_v"))
    counts = materialize(vals.groupBy(group, "_v").agg(F.count(F.lit(1)).alias("_c")), "value-counts")
    pos = F.lit(p) * (F.col("_n") - 1)
    stats = materialize(vals.groupBy(group).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx("_v", [lo_q, hi_q], accuracy).alias("_b"),
        F.min("_v").alias("_min"), F.max("_v").alias("_max"),
    ).select(
        group, "_n", (F.col("_b")[0] if lo_q > 0 else F.col("_min")).alias("_lo"),
        (F.col("_b")[1] if hi_q < 1 else F.col("_max")).alias("_hi"),
        F.floor(pos).cast("bigint").alias("_f"),
        (pos - F.floor(pos)).cast("double").alias("_frac"),
    ), "percentile-ranks")
    v, c = F.col("_v"), F.col("_c")
    around = counts.join(stats, group).groupBy(group).agg(
        F.coalesce(F.max(F.when(v < F.col("_lo"), v)), F.min("_lo")).alias("_from"),
        F.coalesce(F.min(F.when(v > F.col("_hi"), v)), F.max("_hi")).alias("_to"))
    near = counts.join(materialize(around, "percentile-range"), group).where(v <= F.col("_to")).withColumn(
        "_in", v >= F.col("_from")).groupBy(group, F.when(F.col("_in"), v).alias("_v")).agg(F.sum(c).alias("_c"))
    # Values below the range have become one NULL, which comes first.
    upto = F.sum("_c").over(Window.partitionBy(group).orderBy(F.col("_v").asc_nulls_first()))
    ranked = near.withColumn("_upto", upto).join(stats.select(group, "_n", "_f"), group)
    # The order statistics f and f + 1 (f itself when n = 1).
    picked = ranked.groupBy(group).agg(
        F.min(F.when(F.col("_upto") > F.col("_f"), v)).alias("_vf"),
        F.min(F.when(F.col("_upto") > F.least(F.col("_f") + 1, F.col("_n") - 1), v)).alias("_vf1"))
    return stats.join(picked, group).select(
        group,
        F.col("_n").alias("n"),
        (F.col("_vf") + F.col("_frac") * (F.coalesce("_vf1", "_vf") - F.col("_vf"))).alias(out),
    )


def approx_percentile(df: DataFrame, group: str, value: str, p: float = 0.9,
                      out: str = "approx_percentile", accuracy: int = ACCURACY) -> DataFrame:
    """One row per group: ``n`` and a sketch percentile with rank error <= n / accuracy."""
    return df.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(F.col(value).cast("double"), p, accuracy).alias(out),
    )

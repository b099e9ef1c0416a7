"""Leaving out rows that surely lack a listed key, without a shuffle of the rows.

The hashes of the listed keys set bits in a table of fixed size, which every
task gets whole. A row whose bit is not set has none of the keys. A set bit can
also come from another key, so what stays must still be compared exactly.
However many keys are listed, the table doesn't grow; more rows stay then.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows of the table, with 64 bits each.
WORDS = 1 << 20


def _word() -> Column:
    return F.expr(f"pmod(shiftrightunsigned(_hash, 6), {WORDS})")


def _bit() -> Column:
    return F.expr("shiftleft(1L, cast(_hash & 63 as int))")


def mark_possible(df: DataFrame, hashed: Column, listed: DataFrame, out: str) -> DataFrame:
    """Add the boolean ``out``: false where ``hashed`` surely isn't among the
    hashes in the only column of ``listed``."""
    bits = listed.toDF("_hash").groupBy(_word().alias("_word")).agg(F.bit_or(_bit()).alias("_bits"))
    rows = df.withColumn("_hash", hashed).withColumn("_word", _word()).join(F.broadcast(bits), "_word", "left")
    return rows.withColumn(out, F.coalesce(F.col("_bits").bitwiseAND(_bit()) != 0, F.lit(False))).select(*df.columns, out)


def split_repeated(df: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """The rows of ``df`` in two parts: rows whose keys occur once, and the
    others, among which a few may occur once too."""
    hashed = F.xxhash64(*keys)
    repeated = df.groupBy(hashed.alias("_hash")).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_hash")
    marked = mark_possible(df, hashed, repeated, "_repeated")
    return marked.where(~F.col("_repeated")).drop("_repeated"), marked.where("_repeated").drop("_repeated")

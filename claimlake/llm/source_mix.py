"""Mix sources of documents to target weights, in whole documents.

Documents are counted by exact length. Each source's budget is filled first in
proportion to these counts; a bounded-knapsack search over lengths fits the
rest. Then as many documents of each length are drawn, in a seeded order.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlake.llm.tables import written

WORD = r"[^\x20\x09-\x0D]+"
#: The largest rest of a budget that the knapsack search fits.
FIT = 20_000
#: Documents of one source and length that are put in order together, on average.
ORDERED = 4096


def source_targets(sizes: DataFrame, share: float, most: float) -> DataFrame:
    """Words to take from each source: columns source, source_size, weight, target.

    ``sizes`` has source, source_size and weight. All targets add up to
    ``share`` of all sizes, split by weight. None exceeds ``most`` times its
    source's size; what is cut off goes to the others by weight. With the
    sources in order of size by weight, the capped ones come first, so running
    sums find them at once.
    """
    cap = F.col("source_size") * F.lit(float(most))
    ratio = F.try_divide(cap, "weight")
    order = Window.orderBy(ratio.asc_nulls_last(), "source")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    total = F.sum("source_size").over(everything) * F.lit(float(share))
    spare = total - F.coalesce(F.sum(cap).over(before), F.lit(0.0))
    rate = F.try_divide(spare, F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    free = sizes.withColumn("rate", F.when(rate * F.col("weight") < cap, rate))
    level = F.min_by("rate", F.when(F.col("rate").isNotNull(), ratio)).over(everything)
    return free.withColumn("level", level).select(
        "source", "source_size", "weight", F.least(cap, F.coalesce(F.col("level") * F.col("weight"), cap)).alias("target"))


def fit_budget(sizes: list[int], counts: list[int], budget: int) -> list[int]:
    """How many documents of each size to take so that the sizes add up to
    ``budget``, or to the nearest sum below that the search finds.

    First a proportional share of every size but for one document, so that
    there is something to choose, then one more of each, longest first and over
    again, until at most FIT words are open or only longer documents are left; these are fitted exactly, by the set of sums
    that the documents left over can reach.
    """
    total = sum(s * c for s, c in zip(sizes, counts))
    if budget <= 0 or total <= 0:
        return [0] * len(sizes)
    taken = [max(0, min(c, c * budget // total) - 1) for c in counts]
    open_ = budget - sum(s * t for s, t in zip(sizes, taken))
    longest = sorted(range(len(sizes)), key=lambda i: -sizes[i])
    before = None
    while open_ > FIT and open_ != before:
        before = open_
        for i in longest:
            if open_ > FIT and 0 < sizes[i] <= open_ and taken[i] < counts[i]:
                taken[i] += 1
                open_ -= sizes[i]
    reach, steps, mask = 1, [], (1 << open_ + 1) - 1
    for i in longest:
        left, part = min(counts[i] - taken[i], open_ // sizes[i] if sizes[i] else 0), 1
        while left > 0 and not reach >> open_ & 1:
            n = min(part, left)
            further = reach | reach << n * sizes[i] & mask
            if further != reach:
                steps.append((reach, i, n))
            reach, left, part = further, left - n, part * 2
    at = reach.bit_length() - 1
    for before, i, n in reversed(steps):
        if not before >> at & 1:
            taken[i] += n
            at -= n * sizes[i]
    return taken


def mix_sources(docs: DataFrame, weights: DataFrame, share: float = 1.5, most: int = 2, seed: int = 1) -> DataFrame:
    """How often the mix takes each document.

    ``docs`` needs doc_id, source and text, ``weights`` one row per source
    with its weight. Returns a row per document: doc_id, source, size (words of
    the text; NULL: 0), source_size, target and copies, from 0 to ``most``.
    Every source gives all its documents as often as the target allows, and
    some once more, so that the words taken meet the target. A NULL source is
    a source like any other. Reruns draw the same documents.
    """
    sized = written(docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")))
    lengths = written(sized.groupBy("source", "size").agg(F.count("*").alias("n")))
    totals = lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    named = weights.select(F.col("source").alias("name"), F.col("weight").cast("double").alias("weight"))
    targets = written(source_targets(totals.join(named, F.col("source").eqNullSafe(F.col("name")), "left").drop("name").fillna(0.0, "weight"), share, most))
    open_ = lengths.join(targets.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))).drop("name", "weight")

    def draw(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("size")
        size, target = int(rows["source_size"].iloc[0]), round(rows["target"].iloc[0])
        rows["passes"] = passes = min(target // size, most) if size else 0
        rows["more"] = fit_budget(rows["size"].tolist(), rows["n"].tolist(), target - passes * size if passes < most else 0)
        return rows

    plan = written(open_.groupBy("source").applyInPandas(
        draw, "source string, size long, n long, source_size long, target double, passes long, more long"))
    same = F.col("source").eqNullSafe(F.col("a")) & (F.col("size") == F.col("b"))
    order = F.xxhash64("doc_id", F.lit(seed))
    placed = sized.join(plan.withColumnsRenamed({"source": "a", "size": "b"}), same).drop("a", "b").withColumn("order", order).withColumn(
        "part", F.pmod("order", 1 + F.floor(F.col("n") / ORDERED)))
    placed = written(placed)
    parts = placed.groupBy("source", "size", "part").agg(F.count("*").alias("rows"))
    parts = parts.select(F.col("source").alias("a"), F.col("size").alias("b"), F.col("part").alias("c"), F.coalesce(F.sum("rows").over(
        Window.partitionBy("source", "size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    rank = F.row_number().over(Window.partitionBy("source", "size", "part").orderBy("order", "doc_id"))
    return placed.withColumn("rank", rank).join(written(parts), same & (F.col("part") == F.col("c"))).select(
        "doc_id", "source", "size", "source_size", "target",
        (F.col("passes") + (F.col("before") + F.col("rank") <= F.col("more")).cast("long")).alias("copies"))

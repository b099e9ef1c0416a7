"""Fingerprints of documents from closed syncmers.

A k-mer here is a run of three words. It is a closed syncmer if the smallest
word hash in it stands at one of its edges. Whether a run is chosen depends on
its own words alone, so a passage gives the same anchors wherever it stands,
and an edit changes only the anchors that it touches. A text's fingerprint
is made of its anchors with the smallest hashes, each with its place. Two texts
share an anchor if the hashes are equal and the places fit those around them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Anchors in a fingerprint. The likeness of two errs by about 0.06.
ANCHORS = 64
#: An anchor is one number: the run's hash above, its place below.
HASH_BITS, PLACE_BITS = 0x7FFFFFFF00000000, 0xFFFFFFFF
#: Characters that count as words of their own: those of scripts written without
#: blanks (none comes before U+0E00, which is quicker to see), and those of very long words.
SINGLE = r"[\u0E00-\x{10FFFF}&&[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]]"
LONG_WORD = r"(?:^|[\x20\x09-\x0D])[^\x20\x09-\x0D]{41}"
#: A character where a long word begins, or right after the one found before.
IN_LONG_WORD = r"(?:(?!^)\G|(?=[^\x20\x09-\x0D]{41}))[^\x20\x09-\x0D]"
#: Ranges of ids with about equally many rows, the most parts that each is cut
#: into, and the rows that a part should have.
RANGES, MOST_PARTS, PART_ROWS = 256, 256, 4096


def _once(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed a single time."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def anchors(text: Column) -> Column:
    """The closed syncmers of a text: array of numbers with the run's hash in the
    upper half (``hash_of``) and the place of its middle word in the lower
    (``place_of``). The text's two ends count as words. A text with a word has
    at least one."""
    spaced = F.when(text.rlike(f"{SINGLE}|{LONG_WORD}"), F.regexp_replace(F.regexp_replace(text, IN_LONG_WORD, "$0 "), SINGLE, " $0 ")).otherwise(text)
    words = F.concat(F.array(F.lit("")), F.split(spaced, r"[\x20\x09-\x0D]+"), F.array(F.lit("")))

    def choose(h: Column) -> Column:
        def at(i: Column) -> Column:
            a, b, c = F.get(h, i - 1), F.get(h, i), F.get(h, i + 1)
            return F.when((b >= F.least(a, c)) | (F.size(h) == 3), F.xxhash64(a, b, c).bitwiseAND(F.lit(HASH_BITS)).bitwiseOR(i.cast("long")))

        return F.filter(F.transform(F.sequence(F.lit(1), F.size(h) - 2), at), lambda x: x.isNotNull())

    return F.when(F.trim(text) == "", F.array().cast("array<bigint>")).otherwise(_once(F.transform(words, lambda w: F.xxhash64(w)), choose))


def hash_of(anchor: Column) -> Column:
    return F.shiftright(anchor, 32)


def place_of(anchor: Column) -> Column:
    return anchor.bitwiseAND(F.lit(PLACE_BITS))


def fingerprint(text: Column) -> Column:
    """The anchors with the smallest distinct hashes of a text, in order, each at
    its first place; none if the text has no words."""
    return _once(F.sort_array(anchors(text)), lambda s: F.slice(
        F.filter(s, lambda x, i: (i == 0) | (x.bitwiseXOR(F.get(s, i - 1)) > PLACE_BITS)), 1, ANCHORS))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of anchors that two texts have in common, 0 to 1.

    Looks at the smallest hashes of both together. An anchor found in both
    counts if it is about as far from the shared anchor before or after it in
    one text as in the other (to an eighth); the texts' start counts as shared.
    So words in another order don't make texts alike, but passages that moved
    do. Two texts without anchors are alike; one without is unlike any other.
    """
    def compare(x: Column) -> Column:
        least = F.slice(F.sort_array(F.array_union(x["a_hashes"], x["b_hashes"])), 1, ANCHORS)
        return _once(least, lambda u: F.size(_once(_shared(x, F.element_at(u, -1)), _in_place)) / F.size(u))

    both = F.struct(a.alias("a"), b.alias("b"), F.transform(a, hash_of).alias("a_hashes"), F.transform(b, hash_of).alias("b_hashes"))
    return F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0).when((F.size(a) == 0) | (F.size(b) == 0), 0.0).otherwise(_once(both, compare))


def _shared(x: Column, last: Column) -> Column:
    """The places in both texts of each shared anchor with a hash up to ``last``, in order."""
    def pair(y: Column) -> Column:
        at = F.array_position(x["b_hashes"], hash_of(y)).cast("int")
        return F.when((hash_of(y) <= last) & (at > 0), F.struct(place_of(y).alias("one"), place_of(F.get(x["b"], at - 1)).alias("other")))

    return F.sort_array(F.filter(F.transform(x["a"], pair), lambda y: y.isNotNull()))


def _in_place(shared: Column) -> Column:
    """Those shared anchors that fit the one before (or the start) or after them."""
    def fits(x: Column, one: Column, other: Column) -> Column:
        gap = x["one"] - one
        return F.abs(gap - (x["other"] - other)) * 8 <= F.abs(gap)

    def keep(x: Column, i: Column) -> Column:
        before, after = F.get(shared, i - 1), F.get(shared, i + 1)
        return fits(x, F.coalesce(before["one"], F.lit(0)), F.coalesce(before["other"], F.lit(0))) | F.coalesce(fits(x, after["one"], after["other"]), F.lit(False))

    return F.filter(shared, keep)


def as_text(prints: Column) -> Column:
    """A fingerprint as hexadecimal digits, sixteen for each anchor: its hash and its place."""
    return F.array_join(F.transform(prints, lambda x: F.lpad(F.lower(F.hex(x)), 16, "0")), "")


def pair_with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Give each row the ``columns`` of the next one by descending doc_id, as
    ``next_...``; after the last comes the first. ``docs`` needs unique ids.

    Rows are sorted within parts of the range of ids. The top row of each part
    also goes to the part before it, so that no task sees all rows. There are
    at most 65,792 parts, so their top ids, of 16 bytes each, are broadcast.
    """
    steps = [i / RANGES for i in range(RANGES + 1)]
    edges, n = docs.select(F.percentile_approx("doc_id", steps, 10_000), F.count("*")).first()
    edges = sorted(set(edges or [0]))
    parts = min(1 + n // (RANGES * PART_ROWS), MOST_PARTS)
    bounds = F.array(*map(F.lit, edges))
    at = F.greatest(F.size(F.filter(bounds, lambda e: e <= F.col("doc_id"))), F.lit(1))
    low, high = F.get(bounds, at - 1), F.coalesce(F.get(bounds, at), F.lit(edges[-1] + 1))
    inside = F.floor((F.col("doc_id").cast("double") - low) * parts / (high.cast("double") - low))
    part = at * parts + F.least(F.greatest(inside, F.lit(0)), F.lit(parts - 1))
    placed = docs.withColumn("part", part.cast("long"))
    tops = placed.groupBy("part").agg(F.max("doc_id").alias("doc_id"))
    up = Window.orderBy("part")
    tops = tops.select("doc_id", F.coalesce(F.lead("part").over(up), F.min("part").over(Window.partitionBy())).alias("target"))
    both = placed.join(F.broadcast(tops), "doc_id", "left").withColumn("copies", F.explode(F.when(
        F.col("target").isNull(), F.array(F.struct("part", F.lit(False).alias("guest")))).otherwise(F.array(
            F.struct("part", F.lit(False).alias("guest")), F.struct(F.col("target").alias("part"), F.lit(True).alias("guest"))))))
    order = Window.partitionBy("copies.part").orderBy("copies.guest", F.desc("doc_id"))
    return both.select("*", *(F.lead(c).over(order).alias(f"next_{c}") for c in columns)).where("not copies.guest").drop("part", "target", "copies")

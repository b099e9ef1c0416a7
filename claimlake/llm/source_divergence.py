"""How the wording of each source departs from that of the others in its language.

Terms are counted per language and source. The shares of the terms that
several documents hold are then compared by a chi-square distance, in whole
numbers, so that results do not depend on the order of summing.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlake.llm.tables import written

#: Lower-cases A to Z and blanks all other ASCII characters but a to z. Bytes of other characters stay.
LOWER = bytes(c | 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32 for c in range(256))
#: Shares are counted in billionths.
UNIT = 1_000_000_000
#: Different terms that a worker counts before it hands its counts on.
HELD = 300_000
#: Terms that are compared together, on average.
BLOCK = 4096


def count_terms(docs: DataFrame) -> DataFrame:
    """Occurrences of every term by language and source, and documents that hold it.

    Returns lang, source, term, n and n_docs. A term is a run of letters a to z
    and non-ASCII characters, where only A to Z are lower-cased. Each pair of
    lang and source also has a row with a NULL term and zeros, even if its
    texts have no terms. NULL values count as ''.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def table(found: dict) -> pa.RecordBatch:
            rows = [(lang, source, None, 0, 0) for lang, source in found]
            rows += [(*group, term.decode(), n, held[term]) for group, (counts, held) in found.items() for term, n in counts.items()]
            kinds = pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64()
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["lang", "source", "term", "n", "n_docs"])

        found, size = defaultdict(lambda: (Counter(), Counter())), 0
        for batch in batches:
            for text, lang, source in zip(batch.column("text"), batch.column("lang").to_pylist(), batch.column("source").to_pylist()):
                terms = Counter((text.as_py() or "").encode().translate(LOWER).split())
                counts, held = found[lang or "", source or ""]
                size -= len(held)
                counts.update(terms)
                held.update(terms.keys())
                size += len(held)
                if size >= HELD:
                    yield table(found)
                    found.clear()
                    size = 0
        if found:
            yield table(found)

    counted = docs.select("text", "lang", "source").mapInArrow(run, "lang string, source string, term string, n long, n_docs long")
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))


def _share(n: str, total: str) -> Column:
    """Share of a term, one occurrence added to every kept term, in billionths."""
    wide = lambda c: F.col(c).cast("decimal(20,0)")
    return F.call_function("div", (wide(n) + 1) * F.lit(UNIT), wide(total) + wide("n_kept")) + 1


def _distance(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def _compare(terms: pd.DataFrame, sources: pd.DataFrame) -> pd.DataFrame:
    """Distances between all sources of a language over one block of its terms."""
    sources = sources.reset_index(drop=True)
    place = pd.Series(sources.index, sources["source"])
    rows, names = pd.factorize(terms["term"])
    p = np.tile(sources["unseen"].to_numpy(np.int64), (len(names), 1))
    p[rows, place[terms["source"]].to_numpy(np.int64)] = terms["p"].to_numpy(np.int64)
    found = []
    for i, source in enumerate(sources["source"]):
        value = ((p[:, i:i + 1] - p) ** 2 // p).sum(axis=0)
        others = np.arange(len(sources)) != i
        found.append(pd.DataFrame({"lang": sources["lang"][0], "source": source, "item": sources["source"][others], "value": value[others]}))
    return pd.concat(found)


def source_divergence(docs: DataFrame, least_docs: int = 3, top: int = 200) -> DataFrame:
    """Compare the sources of each language, and list the terms that mark them.

    ``docs`` needs text, lang and source; NULL counts as ''. Terms in at least
    ``least_docs`` documents of a language are kept for it. Returns lang, source,
    part, item, value and rank. In part ``pair``, item is every other source of
    the language and value their distance over all kept terms, 0 without any.
    In part ``term``, item is a kept term that the source uses more than the
    language does, and value its share of that distance, for the ``top`` terms.
    Ties are ranked by item.
    """
    counted = written(count_terms(docs))
    language = Window.partitionBy("lang", "term")
    kept = written(counted.where("term is not null").withColumns({
        "lang_docs": F.sum("n_docs").over(language), "lang_n": F.sum("n").over(language)}).where(F.col("lang_docs") >= least_docs).drop("n_docs", "lang_docs"))
    languages = kept.groupBy("lang", "term").agg(F.first("lang_n").alias("lang_n")).groupBy("lang").agg(
        F.count("*").alias("n_kept"), F.sum("lang_n").alias("lang_total"))
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = written(counted.where("term is null").select("lang", "source").join(totals, ["lang", "source"], "left").join(languages, "lang", "left")
                     .fillna(0).withColumn("blocks", 1 + F.floor(F.col("n_kept") / BLOCK)))
    shares = kept.join(groups, ["lang", "source"]).withColumns({"p": _share("n", "total"), "q": _share("lang_n", "lang_total")})

    blocks = groups.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    unseen = blocks.withColumn("zero", F.lit(0)).select("lang", "block", "source", F.when(F.col("n_kept") > 0, _share("zero", "total")).otherwise(1).alias("unseen"))
    dealt = shares.select("lang", F.pmod(F.xxhash64("term"), "blocks").alias("block"), "source", "term", "p")
    pairs = dealt.groupBy("lang", "block").cogroup(unseen.groupBy("lang", "block")).applyInPandas(
        _compare, "lang string, source string, item string, value long")
    pairs = pairs.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")).withColumn("part", F.lit("pair"))

    marks = shares.where("p > q").select("lang", "source", F.col("term").alias("item"), _distance(F.col("p"), F.col("q")).alias("value"), F.lit("term").alias("part"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).unionByName(marks.withColumn("rank", rank).where(F.col("rank") <= top)).select(
        "lang", "source", "part", "item", "value", "rank")

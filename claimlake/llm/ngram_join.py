"""Join of near-equal documents by the Jaccard similarity of their word n-grams.

Equal texts are joined by a digest. Different texts become candidates when a
band of MinHash values agrees. Candidates are compared value by value, a few
more at a time: once the posterior probability that the pair reaches the
threshold falls below a tolerance, the pair is dropped. What is left is
verified on the full n-gram sets.

In a large group of near copies every pair may be a link. Pairs are therefore
never written out: texts are compared in blocks of limited size, and a block
gives each text its number of links and one text that it is connected to.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.llm.components import connected_components
from claimlake.llm.hashing import chunks, mix, shingle_hashes
from claimlake.llm.tables import written

#: A pair at the threshold of 0.8 agrees in no band once in 300,000 times.
BANDS, BAND_ROWS = 24, 4
#: MinHash values compared before each decision.
STEP = 16
#: Texts in a block whose MinHash values are compared; texts and n-grams in one
#: whose n-gram sets are.
SIGNED_BLOCK, TEXT_BLOCK, GRAM_BLOCK = 1024, 512, 150_000


def join_near_duplicates(docs: DataFrame, threshold: float = 0.8, words: int = 5, tolerance: float = 1e-5) -> DataFrame:
    """The near-duplicate class and number of links of every document.

    ``docs`` needs doc_id and text; other columns are ignored. Two documents
    are linked if the Jaccard similarity of their sets of ``words``-word
    n-grams is at least ``threshold``. Returns one row per input row: doc_id,
    class_id (the smallest doc_id among all that links lead to, also over
    others), n_links (documents linked to it directly).

    Texts that are NULL or hold no word have no links. A text shorter than an
    n-gram is compared as one n-gram. Repeated rows link to each other. Rows
    without doc_id take part, but are named by no class_id.
    """
    docs = docs.select("doc_id", "text", F.unhex(F.md5("text")).alias("key"))
    signed = written(docs.mapInArrow(_signer(words), "doc_id long, key binary, signature binary, bands array<long>"))
    texts = written(signed.where("key is not null").groupBy("key").agg(
        F.count("*").alias("copies"), F.first("signature").alias("signature"), F.first("bands").alias("bands")))
    candidates = connected_components(_candidates(texts, threshold, tolerance))
    links = written(_verify(docs, candidates, texts, threshold, words))
    component = connected_components(links.select(F.col("key").alias("a"), F.col("root").alias("b")))
    near = links.groupBy("key").agg(F.sum("near").alias("near"))
    classes = written(texts.select("key", "copies").join(near, "key", "left").join(component.withColumnRenamed("node", "key"), "key", "left").select(
        "key", F.coalesce("component", "key").alias("component"), (F.col("copies") - 1 + F.coalesce("near", F.lit(0))).alias("n_links")))
    placed = written(signed.select("doc_id", "key").join(classes, "key", "left"))
    names = placed.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("class_id"))
    return placed.join(written(names), "component", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))


def _signer(words: int):
    """MinHash values of each text, the lowest byte of each, and its band keys.

    The highest byte of a minimum over many n-grams is nearly always 0.
    """
    count = BANDS * BAND_ROWS
    rng = np.random.default_rng(7)
    times = rng.integers(0, 2**32, count, dtype=np.uint32) | np.uint32(1)
    plus = rng.integers(0, 2**32, count, dtype=np.uint32)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for i, j in chunks(texts):
                hashes, starts = shingle_hashes(texts[i:j], words)
                full = np.flatnonzero(np.diff(starts))
                mins = np.zeros((len(full), count), np.uint32)
                small = (hashes >> np.uint64(32)).astype(np.uint32)
                for k in range(count if len(full) else 0):
                    mins[:, k] = np.minimum.reduceat((small ^ plus[k]) * times[k], starts[full])
                keys = np.repeat(np.arange(BANDS, dtype=np.uint64)[None], len(full), 0)
                for r in range(BAND_ROWS):
                    keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + mins[:, r::BAND_ROWS])
                signatures, bands, digests = [None] * (j - i), [None] * (j - i), [None] * (j - i)
                own = batch.column("key")[i:j].to_pylist()
                for row, n in enumerate(full):
                    signatures[n], bands[n], digests[n] = (mins[row] & 255).astype(np.uint8).tobytes(), keys[row].view(np.int64), own[n]
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id")[i:j].cast(pa.int64()), pa.array(digests, pa.binary()), pa.array(signatures, pa.binary()),
                    pa.array(bands, pa.list_(pa.int64()))], ["doc_id", "key", "signature", "bands"])

    return sign


def least_matches(compared: int, threshold: float, tolerance: float) -> int:
    """The fewest of ``compared`` equal values with which a pair goes on.

    The prior similarity is uniform; two unequal values share their one kept
    byte once in 256 times.
    """
    s = (np.arange(20_000) + 0.5) / 20_000
    equal = s + (1 - s) / 256
    for k in range(compared + 1):
        log = k * np.log(equal) + (compared - k) * np.log(1 - equal)
        weight = np.exp(log - log.max())
        if weight[s >= threshold].sum() >= tolerance * weight.sum():
            return k
    return compared


def _pieces(members: DataFrame, group: str, blocks) -> DataFrame:
    """Deal each group's rows into ``blocks`` blocks by key, and repeat them so
    that every two blocks meet in one piece. Adds piece, side (the row's block)
    and crossed (whether the piece holds two blocks)."""
    members = members.withColumn("blocks", F.ceil(blocks).cast("int")).withColumn("side", F.pmod(F.xxhash64("key"), "blocks").cast("int"))
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    low, high = F.least("side", "other"), F.greatest("side", "other")
    return members.withColumns({"piece": F.xxhash64(group, low, high), "crossed": low != high}).drop(group, "blocks", "other")


def _by_piece(work):
    """Run ``work`` on tables of whole pieces, from rows sorted by piece."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = pa.concat_tables([held, rows]).combine_chunks() if held else rows
            piece = rows["piece"].to_numpy()
            cut = int(np.searchsorted(piece, piece[-1])) if len(piece) else 0  # the last piece may go on in the next batch
            if cut:
                yield work(rows.slice(0, cut).combine_chunks())
            held = rows.slice(cut)
        if held:
            yield work(held.combine_chunks())

    return run


def unite(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Connect the pairs (a, b); ``parent`` gives each item's smallest connected item."""
    while len(a):
        ra, rb = parent[a], parent[b]
        apart = ra != rb
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(parent, np.maximum(ra, rb), np.minimum(ra, rb))
        while (parent[parent] != parent).any():
            parent[:] = parent[parent]


def _candidates(texts: DataFrame, threshold: float, tolerance: float) -> DataFrame:
    """Links (a, b) that connect all texts which share a band and pass the
    posterior test, directly or over others."""
    banded = texts.select("key", F.explode("bands").alias("band"))
    shared = written(banded.groupBy("band").agg(F.count("*").alias("n")).where("n > 1"))
    members = banded.join(shared, "band").join(texts.select("key", "signature"), "key")
    members = _pieces(members, "band", F.col("n") / SIGNED_BLOCK).select("piece", "key", "signature", "side", "crossed")
    bounds = [(m, least_matches(m, threshold, tolerance)) for m in range(STEP, BANDS * BAND_ROWS + 1, STEP)]

    def connect(rows: pa.Table) -> pa.RecordBatch:
        piece, side, crossed = (rows[c].to_numpy() for c in ("piece", "side", "crossed"))
        signatures = np.frombuffer(b"".join(rows["signature"].to_pylist()), np.uint8).reshape(len(piece), -1)
        parent = np.arange(len(piece))
        for apart in range(1, len(piece)):
            i = np.flatnonzero(piece[apart:] == piece[:-apart])
            if not len(i):
                break
            i = i[(~crossed[i] | (side[i] != side[i + apart])) & (parent[i] != parent[i + apart])]
            equal = np.zeros(len(i), np.int64)
            for compared, least in bounds:
                part = slice(compared - STEP, compared)
                equal += (signatures[i, part] == signatures[i + apart, part]).sum(1)
                i, equal = i[equal >= least], equal[equal >= least]
            unite(parent, i, i + apart)
        a = np.flatnonzero(parent != np.arange(len(parent)))
        keys = rows["key"].combine_chunks()
        return pa.RecordBatch.from_arrays([keys.take(pa.array(a)), keys.take(pa.array(parent[a]))], ["a", "b"])

    return members.repartition("piece").sortWithinPartitions("piece").mapInArrow(_by_piece(connect), "a binary, b binary")


def _verify(docs: DataFrame, candidates: DataFrame, texts: DataFrame, threshold: float, words: int) -> DataFrame:
    """Compare the n-gram sets of all texts in each candidate component.

    Returns rows of key, near (documents linked to it in one piece) and root
    (a text that it is connected to there).
    """
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            some = batch.column("text").to_pylist()
            for i, j in chunks(some):
                hashes, starts = shingle_hashes(some[i:j], words)
                own = [np.unique(hashes[a:b]).view(np.int64) for a, b in zip(starts[:-1], starts[1:])]
                yield pa.RecordBatch.from_arrays([batch.column("key")[i:j], pa.array(own, pa.list_(pa.int64()))], ["key", "grams"])

    # Any share of the documents may be wanted, so they are always joined by a shuffle.
    wanted = docs.select("key", "text").join(candidates.select(F.col("node").alias("key")).hint("merge"), "key", "left_semi")
    grams = written(wanted.groupBy("key").agg(F.first("text").alias("text")).mapInArrow(sets, "key binary, grams array<long>"))
    members = written(candidates.withColumnRenamed("node", "key").join(grams.select("key", F.size("grams").alias("size")), "key").join(
        texts.select("key", "copies"), "key"))
    blocks = written(members.groupBy("component").agg(F.greatest(F.count("*") / TEXT_BLOCK, F.sum("size") / GRAM_BLOCK).alias("need")))
    pieces = _pieces(members.join(blocks, "component"), "component", F.col("need")).join(grams, "key").select(
        "piece", "key", "copies", "grams", "side", "crossed")

    def compare(rows: pa.Table) -> pa.RecordBatch:
        piece, side, crossed, copies = (rows[c].to_numpy() for c in ("piece", "side", "crossed", "copies"))
        lists = rows["grams"].combine_chunks()
        offsets, values = lists.offsets.to_numpy(), lists.values.to_numpy()
        near, parent = np.zeros(len(piece), np.int64), np.arange(len(piece))
        edges = np.flatnonzero(np.concatenate([[True], piece[1:] != piece[:-1], [True]]))
        for a, b in zip(edges[:-1], edges[1:]):
            linked = similar(values[offsets[a]:offsets[b]], np.diff(offsets[a:b + 1]), threshold)
            if crossed[a]:
                linked &= side[a:b, None] != side[None, a:b]
            near[a:b] = linked @ copies[a:b]
            i, j = np.nonzero(np.triu(linked))
            unite(parent, a + i, a + j)
        found = np.flatnonzero(near)
        keys = rows["key"].combine_chunks()
        return pa.RecordBatch.from_arrays(
            [keys.take(pa.array(found)), pa.array(near[found]), keys.take(pa.array(parent[found]))], ["key", "near", "root"])

    return pieces.repartition("piece").sortWithinPartitions("piece").mapInArrow(_by_piece(compare), "key binary, near long, root binary")


def similar(grams: np.ndarray, sizes: np.ndarray, threshold: float) -> np.ndarray:
    """Which sets reach the threshold with which others, as a square of booleans.

    ``grams`` holds the sets one after the other. Shared members are counted by
    a product of matrices, some thousand members at a time.
    """
    n, width = len(sizes), 4096
    row = np.repeat(np.arange(n), sizes)
    _, member, count = np.unique(grams, return_inverse=True, return_counts=True)
    row, member = row[count[member] > 1], member[count[member] > 1]
    order = np.argsort(member, kind="stable")
    row, member = row[order], np.unique(member[order], return_inverse=True)[1]
    both = np.zeros((n, n), np.float32)
    last = int(member[-1]) + 1 if len(member) else 0
    for low in range(0, last, width):
        a, b = np.searchsorted(member, (low, low + width))
        part = np.zeros((n, min(width, last - low)), np.float32)
        part[row[a:b], member[a:b] - low] = 1
        both += part @ part.T
    out = both >= threshold * (sizes[:, None] + sizes[None] - both) - 1e-6
    np.fill_diagonal(out, False)
    return out

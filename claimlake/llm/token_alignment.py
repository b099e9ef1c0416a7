"""Align the tokens that two tokenizers make of the same text.

Both tokenizers' tokens end at certain bytes. Where ends coincide, the tokens
up to there form a group that covers the same bytes on both sides. Tokens whose
bytes overlap are linked; how many documents link two ids tells which tokens of
one vocabulary stand for which of the other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlake.llm.byte_bpe import ByteBpe
from claimlake.llm.hashing import chunks
from claimlake.llm.tables import written

#: Links whose documents are scored together; a longer document is scored alone.
BLOCK = 2_000_000
#: One in so many ends is searched first; the others are searched from there on.
STRIDE = 4

ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, groups string, links array<int>, block long"


def gallop(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """How many values of ``long`` lie below each value of ``short``. Both ascend,
    and the last value of ``long`` is not below any of ``short``.

    Every value starts from the place of an earlier one, doubles its step until
    it has gone too far, and halves the last step to find the place. All values
    take their steps at once.
    """
    low = np.repeat(gallop(short[::STRIDE], long), STRIDE)[:len(short)] if len(short) > 1 else np.zeros(len(short), np.int64)
    last, step, high = len(long) - 1, 1, low.copy()
    ahead = np.arange(len(short))
    while len(ahead):
        ahead = ahead[long[high[ahead]] < short[ahead]]
        low[ahead] = high[ahead] + 1
        high[ahead] = np.minimum(high[ahead] + step, last)
        step *= 2
    while (open_ := low < high).any():
        middle = (low + high) >> 1
        below = long[middle] < short
        low, high = np.where(open_ & below, middle + 1, low), np.where(open_ & ~below, middle, high)
    return low


def align_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Groups and links of two lists of token ends with the same last end.

    Returns how many tokens of each list lie before the end of every group, and
    the places of every two tokens that overlap.
    """
    if len(a) > len(b):
        b_cuts, a_cuts, b_links, a_links = align_ends(b, a)
        return a_cuts, b_cuts, a_links, b_links
    place = gallop(a, b)
    common = b[place] == a
    first = np.concatenate([[0], place + common])[:-1]
    counts = place - first + 1
    a_links = np.repeat(np.arange(len(a)), counts)
    b_links = np.arange(len(a_links)) + np.repeat(first - np.cumsum(counts) + counts, counts)
    return np.flatnonzero(common) + 1, place[common] + 1, a_links, b_links


def piece_bytes(model: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """The bytes that each piece of a model stands for."""
    return [bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
            for i in range(model.get_piece_size())]


def write_groups(a: np.ndarray, b: np.ndarray, a_cuts: np.ndarray, b_cuts: np.ndarray, names: np.ndarray) -> np.ndarray:
    """Both sides' ids in groups, each with the sign behind it: ``1,2|3;4|5,6;``.

    ``names`` holds, for the ids of A and then of B, the name with a comma and
    the name with the sign that ends a side.
    """
    a_places = np.arange(len(a)) + np.repeat(np.concatenate([[0], b_cuts])[:-1], np.diff(a_cuts, prepend=0))
    b_places = np.arange(len(b)) + np.repeat(a_cuts, np.diff(b_cuts, prepend=0))
    codes = np.empty(len(a) + len(b), np.int64)
    codes[a_places] = a * 2
    codes[b_places] = (b + (1 << 16)) * 2
    codes[a_places[a_cuts - 1]] += 1
    codes[b_places[b_cuts - 1]] += 1
    return names[codes]


def align_texts(docs: DataFrame, ranks_path: str, pieces_path: str) -> DataFrame:
    """Align the tokens of every whole text by two vocabularies.

    ``ranks_path`` is a byte-level rank file (A), which reads the text behind a
    blank, and ``pieces_path`` a sentence piece model (B), which adds that blank
    itself. Returns a row per document: doc_id; n_a, n_b and n_groups; groups, the
    ids that cover the same bytes, such as ``1,2|3;4|5,6`` for A's ids 1 and 2 with
    B's id 3, then 4 with 5 and 6; links (A's id times 65,536 plus B's, as a signed
    number, for every two tokens that overlap); and block, a number shared by
    documents that are scored together. All but doc_id and block are 0 or empty
    for texts that are NULL or empty, or that B can't give back byte for byte. A
    always can.
    """
    with open(ranks_path, "rb") as f:
        ranks = f.read()
    with open(pieces_path, "rb") as f:
        pieces = f.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, model = ByteBpe(ranks), sentencepiece.SentencePieceProcessor(model_proto=pieces)
        b_tokens = piece_bytes(model)
        if max(len(bpe.tokens), len(b_tokens)) > 1 << 16:
            raise ValueError("a vocabulary has more than 65,536 ids")
        a_lengths, b_lengths = (np.array(list(map(len, t)), np.int64) for t in (bpe.tokens, b_tokens))
        names = np.array([f"{i}{sign}" for end in "|;" for i in range(1 << 16) for sign in ("," + end)], object)
        block, held = TaskContext.get().partitionId() << 33, 0
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for i, j in chunks(texts):
                a_ids, b_ids = [], []
                for text, ids in zip(texts[i:j], model.encode([t or "" for t in texts[i:j]], num_threads=1)):
                    whole = text and b"".join(map(b_tokens.__getitem__, ids)) == f" {text}".encode()
                    a_ids.append(bpe.encode(f" {text}") if whole else [])
                    b_ids.append(ids if whole else [])
                a, b = (np.concatenate(ids).astype(np.int32) for ids in (a_ids, b_ids))
                # Both sides of a document have as many bytes, so no group or link reaches into the next one.
                a_cuts, b_cuts, a_links, b_links = align_ends(np.cumsum(a_lengths[a]), np.cumsum(b_lengths[b]))
                n_a, n_b = (np.array(list(map(len, ids)), np.int64) for ids in (a_ids, b_ids))
                groups = np.searchsorted(a_cuts, np.cumsum(n_a), "right")
                ends = np.concatenate([[0], np.searchsorted(a_links, np.cumsum(n_a))])
                written_ids, at = write_groups(a, b, a_cuts, b_cuts, names), np.concatenate([[0], np.cumsum(n_a + n_b)])
                blocks = []
                for n in np.diff(ends):
                    if held and held + n > BLOCK:
                        block, held = block + 1, 0
                    held += n
                    blocks.append(block)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id")[i:j].cast(pa.int64()), pa.array(n_a), pa.array(n_b), pa.array(np.diff(groups, prepend=0)),
                    pa.array(["".join(written_ids[s:e].tolist())[:-1] for s, e in zip(at, at[1:])], pa.string()),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(a[a_links] << 16 | b[b_links], pa.int32())),
                    pa.array(blocks, pa.int64())], ["doc_id", "n_a", "n_b", "n_groups", "groups", "links", "block"])

    return docs.select("doc_id", "text").mapInArrow(run, ALIGNED)


def score_links(aligned: DataFrame) -> DataFrame:
    """How common each document's links are in all documents.

    ``aligned`` is a stored table with links and block from ``align_texts`` and any
    other columns, which are returned with n_links, n_best and count_sum in their
    place. The count of a link is the number of documents that hold its two ids
    linked. n_best are the links with the highest count of their A id, ties
    included; count_sum adds up the counts of all links.

    Documents meet the counts by block, and a block asks once for each pair of
    ids, so that no document's links are shuffled one by one.
    """
    held = written(aligned.select("block", F.explode(F.array_distinct("links")).alias("pair")).groupBy("block", "pair").agg(F.count("*").alias("n")))
    counts = held.groupBy("pair").agg(F.sum("n").alias("n"))
    a_id = Window.partitionBy(F.shiftrightunsigned("pair", 16))
    counts = counts.withColumn("best", F.col("n") == F.max("n").over(a_id))
    asked = held.select("block", "pair").join(counts, "pair")
    others = [c for c in aligned.columns if c not in ("links", "block")]

    def score(docs: pa.Table, known: pa.Table) -> pa.Table:
        links = docs.column("links").combine_chunks()
        ends = np.cumsum([0, *links.value_lengths().to_numpy(zero_copy_only=False)])
        pairs, n, best = (known.column(c).to_numpy() for c in ("pair", "n", "best"))
        order = np.argsort(pairs)
        place = order[np.searchsorted(pairs, links.flatten().to_numpy(), sorter=order)]
        n_sum, n_best = (np.concatenate([[0], np.cumsum(x[place], dtype=np.int64)]) for x in (n, best))
        found = {"n_links": np.diff(ends), "n_best": np.diff(n_best[ends]), "count_sum": np.diff(n_sum[ends])}
        return pa.table({c: docs.column(c) for c in others} | {c: pa.array(v, pa.int64()) for c, v in found.items()})

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in aligned.schema if f.name in others]
    return aligned.groupBy("block").cogroup(asked.groupBy("block")).applyInArrow(
        score, ", ".join([*fields, "n_links long", "n_best long", "count_sum long"]))

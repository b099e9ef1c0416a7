"""A hashed linear quality scorer, trained on labels that heuristics produce."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.llm.hashing import SPACE, chunks, mix, shingle_hashes, word_hashes
from claimlake.llm.quality_rules import measure_texts
from claimlake.llm.tables import written
from claimlake.llm.weak_labels import fit_rules, measure_votes

BUCKETS = 2048
#: Steps in which the share of sampled documents is set, far more than documents.
DRAWS = 10**15

#: Letters count by case and digits as one, so that a text's form is learnt, not its words.
FORM = np.arange(256, dtype=np.uint64)
FORM[ord("a"):ord("z") + 1] = FORM[128:] = ord("a")
FORM[ord("A"):ord("Z") + 1] = ord("A")
FORM[ord("0"):ord("9") + 1] = ord("0")
FORM[SPACE] = ord(" ")


def labellers() -> dict:
    """Overlapping heuristics; several see the same fault from different sides."""
    c = F.col
    return measure_votes({
        "symbols_per_word": (c("n_symbols"), c("n_words"), 0.05, 0.2),
        "symbols_per_char": (c("n_symbols"), c("word_chars"), 0.01, 0.05),
        "shouting": (c("n_capital_words") + c("n_double_marks"), c("n_words"), 0.2, 0.7),
        "capitals": (c("n_capital_words"), c("n_words"), 0.2, 0.5),
        "phrases": (c("n_spare_windows"), c("n_words"), 0.3, 0.6),
        "stutter": (c("n_doubled_words"), c("n_words"), 0.05, 0.3),
        "any_repeat": (c("n_spare_windows") + c("n_doubled_words"), c("n_words"), 0.3, 0.7),
    })


def _features(texts: list[str | None]) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Two streams of hashed features (buckets, and where each text's start):
    three characters' form, and whether a word repeats the one before it and a word pair has occurred before."""
    raw = [(t or "").encode("utf-8", "replace") for t in texts]
    form = FORM[np.frombuffer(b"\n".join(raw) + b"\n\n\n", np.uint8)]
    grams = mix(form[:-2] | form[1:-1] << np.uint64(8) | form[2:] << np.uint64(16)) % np.uint64(BUCKETS - 4)
    words, starts = word_hashes(texts)
    pairs, pair_starts = shingle_hashes(texts, 2)
    owner = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(pair_starts))
    again = np.ones(len(pairs), bool)
    again[np.unique(mix(pairs + owner), return_index=True)[1]] = False
    same = np.concatenate([[False], words[1:] == words[:-1]])[:len(words)]
    flags = np.full(len(pairs), BUCKETS - 4, np.int64) + again
    stutter = np.full(len(words), BUCKETS - 2, np.int64) + same
    begins = np.concatenate([[0], np.cumsum([len(b) + 1 for b in raw])])
    return [grams.astype(np.int64), flags, stutter], [begins, pair_starts, starts]


def vectors(texts: list[str | None]) -> np.ndarray:
    """One row per text: the share of each bucket in its stream."""
    out = np.zeros((len(texts), BUCKETS), np.float32)
    for buckets, starts in zip(*_features(texts)):
        for i, (a, b) in enumerate(zip(starts[:-1], starts[1:])):
            if b > a:
                out[i] += np.bincount(buckets[a:b], minlength=BUCKETS) / np.float32(b - a)
    return out


def scores(texts: list[str | None], weights: np.ndarray, bias: float) -> np.ndarray:
    """``vectors(texts) @ weights + bias``, without building the vectors."""
    out = np.full(len(texts), bias)
    for buckets, starts in zip(*_features(texts)):
        sums = np.concatenate([[0.0], np.cumsum(weights[buckets])])
        out += (sums[starts[1:]] - sums[starts[:-1]]) / np.maximum(np.diff(starts), 1)
    return out


def train(x: np.ndarray, p: np.ndarray, rounds: int = 300, rate: float = 0.05, decay: float = 1e-3) -> tuple[np.ndarray, float]:
    """Logistic regression on probabilities ``p`` as labels, by Adam steps."""
    scale = x.std(0) + 1e-3 if len(x) else np.ones(x.shape[1])
    centre = x.mean(0) if len(x) else np.zeros(x.shape[1])
    z = ((x - centre) / scale).astype(np.float32)
    w, first, second = (np.zeros(x.shape[1] + 1) for _ in range(3))
    w[-1] = 1.0
    for step in range(1, rounds + 1 if len(x) else 1):
        off = 1 / (1 + np.exp(-(z @ w[:-1] + w[-1]))) - p
        slope = np.append(off @ z / len(z) + decay * w[:-1], off.mean())
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        w -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    weights = w[:-1] / scale
    return weights, float(w[-1] - weights @ centre)


def classify_quality(docs: DataFrame, sample: int = 3000, least: float = 0.5) -> DataFrame:
    """Score the quality of every document: doc_id, p_good, good.

    Heuristic labellers vote on all documents; their accuracies are estimated
    over all of them. The linear scorer is fitted on about ``sample``
    documents, drawn by a hash of the text, and then scores every whole text;
    ``good`` means at least ``least``. NULL counts as an empty text, and equal
    texts get equal scores. Only the sample's vectors reach the driver.
    """
    docs = docs.select("doc_id", "text")
    votes = labellers()
    voted = written(measure_texts(docs).withColumns(votes).select("doc_id", *votes))
    rules = fit_rules(voted, list(votes))
    share = min(1.0, sample / max(voted.count(), 1))
    drawn = docs.where((F.pmod(F.xxhash64("text", "doc_id"), F.lit(DRAWS)) < share * DRAWS) & F.col("doc_id").isNotNull())

    def vectorise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for i, j in chunks(texts):
                rows = [v.tobytes() for v in vectors(texts[i:j])]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[i:j].cast(pa.int64()), pa.array(rows, pa.binary())], ["doc_id", "vector"])

    known = drawn.mapInArrow(vectorise, "doc_id long, vector binary").join(
        voted.select("doc_id", rules.probability().alias("p")), "doc_id").orderBy("doc_id").select("vector", "p").collect()
    weights, bias = train(np.frombuffer(b"".join(r.vector for r in known), np.float32).reshape(-1, BUCKETS), np.array([r.p for r in known]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for i, j in chunks(texts):
                p = 1 / (1 + np.exp(-np.clip(scores(texts[i:j], weights, bias), -500, 500)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[i:j].cast(pa.int64()), pa.array(p), pa.array(p >= least)], ["doc_id", "p_good", "good"])

    return docs.mapInArrow(score, "doc_id long, p_good double, good boolean")

"""Near-duplicate join and connected components against brute force."""

import itertools
import random

import numpy as np
import pyarrow as pa

from claimlake.llm.components import connected_components
from claimlake.llm.ngram_join import _signer, join_near_duplicates, least_matches, similar
from tests.llm.texts import ODD, docs, sentence


def expected(texts):
    """Links and classes by comparing every pair of word 5-gram sets."""
    sets = []
    for t in texts:
        w = (t or "").encode().split()
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    near = {i: {j for j, b in enumerate(sets) if i != j and a and b and 5 * len(a & b) >= 4 * len(a | b)} for i, a in enumerate(sets)}
    classes = {}
    for i in near:
        todo = [i] if i not in classes else []
        while todo:
            x = todo.pop()
            if x not in classes:
                classes[x] = i
                todo += near[x]
    return {i: (classes[i], len(near[i])) for i in near}


def test_equals_brute_force_with_odd_rows(spark):
    rng = random.Random(1)
    texts = [*ODD, "word", "word"]
    for k in range(6):
        words = sentence(k, 60 + 20 * k).split()
        for edits in (0, 0, 1, 2, 4, 9):
            copy = list(words)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = "edit"
            texts.append(" ".join(copy))
    got = {r.doc_id: (r.class_id, r.n_links) for r in join_near_duplicates(docs(spark, texts)).collect()}
    assert got == expected(texts)


def test_large_group_of_near_copies_is_linked_in_full(spark):
    words = sentence(9, 300).split()
    texts = [" ".join([*words[:i % 290], f"edit{i}", *words[i % 290:]]) for i in range(1100)]
    got = join_near_duplicates(docs(spark, texts)).collect()
    assert {(r.class_id, r.n_links) for r in got} == {(0, 1099)}


def test_empty_table_and_missing_ids(spark):
    assert join_near_duplicates(docs(spark, [])).count() == 0
    rows = join_near_duplicates(docs(spark, [(None, sentence(1)), (5, sentence(1)), (3, None)])).collect()
    assert sorted((r.doc_id or -1, r.class_id, r.n_links) for r in rows) == [(-1, 5, 1), (3, 3, 0), (5, 5, 1)]


def test_similar_counts_shared_members():
    sets = [np.unique(np.random.default_rng(i).integers(0, 40, 60)) for i in range(5)] * 2
    got = similar(np.concatenate(sets), np.array([len(s) for s in sets]), 0.7)
    for i, j in itertools.product(range(10), repeat=2):
        a, b = set(sets[i]), set(sets[j])
        assert got[i, j] == (i != j and len(a & b) / len(a | b) >= 0.7)


def test_posterior_bound_keeps_pairs_at_the_threshold():
    assert 0 < least_matches(96, 0.8, 1e-5) < 0.8 * 96


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 120)] + [(7, 7)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 120)}}


def test_kept_bytes_of_unlike_texts_differ():
    batch = pa.RecordBatch.from_pydict({"doc_id": [1, 2], "key": [b"a", b"b"], "text": [sentence(1, 2000), sentence(2, 2000)]})
    a, b = next(_signer(5)(iter([batch]))).column("signature").to_pylist()
    assert sum(x == y for x, y in zip(a, b)) < len(a) / 20

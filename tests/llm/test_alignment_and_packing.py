"""Alignment, packing and source comparison against plain versions of each."""

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from claimlake.llm import jobs
from claimlake.llm.packing import Packer, cut_document, pack_documents
from claimlake.llm.source_divergence import source_divergence
from claimlake.llm.token_alignment import align_ends, gallop
from tests.llm.texts import ODD, docs, sentence

TEXTS = [*ODD, "plain words and plain words", "plain words  again\n\nand   again", "naïve café ▁ 1234 don't", " leading", sentence(1, 3000),
         "<|endoftext|> is text", "plain words and plain words"]


@pytest.fixture(scope="module")
def tokenizer():
    t = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    t.encode_special_tokens = True
    return t


def store(spark, root, rows):
    """A documents table with further columns, two named like the operators' own."""
    rows.withColumns({"links": F.lit("x"), "p": F.lit(0), "sequence_id": F.lit(None)}).repartition(3).write.parquet(os.path.join(root, "documents.parquet"))
    return root


@settings(max_examples=300, deadline=None)
@given(st.sets(st.integers(1, 300), min_size=1), st.sets(st.integers(1, 300), min_size=1))
def test_ends_align_like_every_pair_compared(a, b):
    last = max(a | b)
    a, b = (np.array(sorted(x | {last})) for x in (a, b))
    assert gallop(a, b).tolist() == np.searchsorted(b, a).tolist()
    a_cuts, b_cuts, a_links, b_links = align_ends(a, b)
    both = [x for x in a.tolist() if x in b]
    assert a[a_cuts - 1].tolist() == both == b[b_cuts - 1].tolist()
    starts = [np.concatenate([[0], x[:-1]]) for x in (a, b)]
    overlap = {(i, j) for i in range(len(a)) for j in range(len(b)) if starts[0][i] < b[j] and starts[1][j] < a[i]}
    assert set(zip(a_links.tolist(), b_links.tolist())) == overlap and len(a_links) == len(overlap)


def byte_letters():
    """The characters that stand for bytes in a byte-level vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(rest)}


def test_alignment_of_a_table(spark, tokenizer, tmp_path):
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    letters, expected, links = byte_letters(), {}, {}
    for i, text in enumerate(TEXTS):
        expected[i], links[i] = (0, 0, 0, ""), []
        a = tokenizer.encode(" " + (text or ""), add_special_tokens=False).ids
        b = model.encode(text or "")
        a_bytes = [bytes(letters[c] for c in tokenizer.id_to_token(x)) for x in a]
        names = map(model.id_to_piece, b)
        b_bytes = [bytes([int(n[3:5], 16)]) if re.fullmatch("<0x..>", n) else n.replace("▁", " ").encode() for n in names]
        if not text or b"".join(a_bytes) != f" {text}".encode() or b"".join(b_bytes) != f" {text}".encode():
            continue
        spans = [[(int(e - len(x)), int(e)) for x, e in zip(side, np.cumsum(list(map(len, side))))] for side in (a_bytes, b_bytes)]
        ends = sorted({e for _, e in spans[0]} & {e for _, e in spans[1]})
        groups, start = [], 0
        for end in ends:
            groups.append("|".join(",".join(str(x) for x, (s, e) in zip(ids, side) if start < e <= end) for ids, side in zip((a, b), spans)))
            start = end
        expected[i] = len(a), len(b), len(ends), ";".join(groups)
        if len(text) < 5000:  # every pair compared
            links[i] = [(x, y) for x, (s, e) in zip(a, spans[0]) for y, (t, f) in zip(b, spans[1]) if s < f and t < e]
        else:
            links[i] = [(a[x], b[y]) for x, y in zip(*align_ends(*(np.array([e for _, e in side]) for side in spans))[2:])]
    counts = Counter(pair for found in links.values() for pair in set(found))
    best = defaultdict(int)
    for (x, _), n in counts.items():
        best[x] = max(best[x], n)
    got = {r.doc_id: r for r in jobs.aligned_tokens(spark, store(spark, str(tmp_path), docs(spark, TEXTS))).collect()}
    assert set(got) == set(expected)
    for i, (n_a, n_b, n_groups, text) in expected.items():
        digest = hashlib.sha256(text.encode()).hexdigest() if text else ""
        numbers = len(links[i]), sum(counts[p] == best[p[0]] for p in links[i]), sum(counts[p] for p in links[i])
        assert tuple(got[i])[1:] == (n_a, n_b, n_groups, *numbers, digest), i


def test_every_token_is_packed_once(spark, tokenizer, tmp_path):
    texts = [*TEXTS, *(sentence(i, 40 * i) for i in range(60))]
    rows = jobs.packed_sequences(spark, store(spark, str(tmp_path), docs(spark, texts))).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        at = 0
        for r in sorted(pieces[i], key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            assert r.ids_crc32 == zlib.crc32(np.array(ids[at:at + r.length], "<u4").tobytes())
            at += r.length
        assert at == len(ids)
    padding = 0
    for found in sequences.values():
        found.sort(key=lambda r: r.offset)
        assert [r.offset for r in found] == np.cumsum([0, *(r.length for r in found)])[:-1].tolist()
        size = sum(r.length for r in found)
        assert size <= 2048
        padding += 0 if size & size - 1 == 0 else 2048 - size
    assert padding < 0.02 * 2048 * len(sequences)


def test_classes_fill_sequences_with_equal_numbers():
    for n in range(1, 5000):
        pieces = cut_document(n, 2048, 0.02)
        assert sum(length for length, _ in pieces) == n
        assert all(0.975 * 2048 <= length * count <= 2048 for length, count in pieces)
    packer = Packer(2048, 0.02)
    full = [s for i in range(100) for s in packer.add(i, np.ones(500 + i % 3, np.uint32))]
    assert full and all(len({cut_document(len(ids), 2048, 0.02)[0][1] for _, _, ids, _ in s}) == 1 for s in full)
    assert len(packer.open) < 10


def test_packing_no_documents(spark):
    assert pack_documents(docs(spark, []), os.path.join(os.environ["TOKENIZER_DIR"], jobs.BYTE_FILE), 1).count() == 0


def plain_divergence(rows, least=3, top=200):
    """The same comparison by loops over all terms and sources."""
    counts, held, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        terms = ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t) for t in terms]
        counts[lang or "", source or ""].update(terms)
        held[lang or ""].update(set(terms))
        groups[lang or ""].add(source or "")
    out = set()
    for lang, sources in groups.items():
        kept = [t for t, n in held[lang].items() if n >= least]
        def shares(found):
            total = sum(found[t] for t in kept)
            return {t: 1 + 10**9 * (found[t] + 1) // (total + len(kept)) for t in kept}
        q = shares(sum((counts[lang, s] for s in sources), Counter()))
        p = {s: shares(counts[lang, s]) for s in sources}
        for s in sources:
            pair = [(t, sum((p[s][w] - p[t][w]) ** 2 // p[t][w] for w in kept)) for t in sources if t != s]
            term = [(w, (p[s][w] - q[w]) ** 2 // q[w]) for w in kept if counts[lang, s][w] and p[s][w] > q[w]]
            for part, items in (("pair", pair), ("term", term)):
                items.sort(key=lambda x: (-x[1], x[0].encode()))
                out |= {(lang, s, part, item, v, i) for i, (item, v) in enumerate(items, 1) if part == "pair" or i <= top}
    return out


def test_divergence_equals_loops(spark):
    words = sentence(9, 60).split()
    rows = [(" ".join(words[(i * k) % 60] for k in range(1, 30)), "en", f"s{i % 4}") for i in range(60)]
    rows += [(t, None, s) for t in ODD for s in (None, "a")] + [("Élan ÉLAN élan-A a\x7fb ~b", "fr", s) for s in ("a", "a", "b", "c")]
    rows += [("", "de", "only"), (None, "de", "other"), ("a b c", "xx", "one"), *[("A term", "yy", "one")] * 4]
    table = spark.createDataFrame([(*r, 0) for r in rows], "text string, lang string, source string, term int")
    assert {tuple(r) for r in source_divergence(table).collect()} == plain_divergence(rows)
    assert source_divergence(table.limit(0)).count() == 0

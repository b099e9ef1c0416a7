"""Tokens against the tokenizer on the whole text; fingerprints of edited texts."""

import os
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from claimlake.llm.byte_bpe import ByteBpe, encode_texts
from claimlake.llm.fingerprints import ANCHORS, anchors, fingerprint, likeness, pair_with_next
from tests.llm.texts import ODD, docs, sentence


@pytest.fixture(scope="module")
def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def test_joined_parts_equal_the_whole(rank_file):
    with open(rank_file, "rb") as f:
        small = ByteBpe(f.read(), leaf=3)

    @settings(max_examples=300, deadline=None)
    @given(st.text(st.sampled_from("ab' s1\n\t!é中  \U0001f600"), max_size=40))
    def check(text):
        ids = small.encode(text)
        assert ids.tolist() == small.model.encode_ordinary(text)
        assert small.decode(ids) == text.encode()

    check()


def test_table_of_odd_and_long_texts(spark, rank_file):
    texts = [*ODD, sentence(3, 20_000), "<|endoftext|>"]
    with open(rank_file, "rb") as f:
        model = ByteBpe(f.read()).model
    for r in encode_texts(docs(spark, texts), rank_file).collect():
        assert r.ids == model.encode_ordinary(texts[r.doc_id] or "")
        assert bytes(r.decoded) == (texts[r.doc_id] or "").encode()


def test_anchors_depend_on_nearby_words_only(spark):
    passage = sentence(5, 50)
    table = docs(spark, [passage, f"{sentence(6, 20)} {passage} {sentence(7, 30)}"])
    one, two = ({divmod(a, 2**32) for a in r[0]} for r in table.orderBy("doc_id").select(anchors(F.col("text"))).collect())
    inner = {(h, w) for h, w in one if 1 < w < 50}
    assert inner and {(h, w + 20) for h, w in inner} <= two


def test_likeness_of_equal_edited_and_other_texts(spark):
    a = sentence(1, 900)
    pairs = [(a, a), (a, a[:len(a) * 2 // 3] + sentence(2, 300)), (a, sentence(3, 900)), ("", " "), ("", a)]
    table = spark.createDataFrame(pairs, "a string, b string").withColumn("l", likeness(fingerprint(F.col("a")), fingerprint(F.col("b"))))
    same, edited, other, empty, one_empty = (r.l for r in table.collect())
    assert (same, other, empty, one_empty) == (1.0, 0.0, 1.0, 0.0)
    assert 0.3 < edited < 0.7


def test_likeness_by_plain_counting(spark):
    rng = random.Random(4)
    passages = [sentence(i, 6) for i in range(150)]
    some, moved = passages[:], passages[50:] + passages[:50]
    rng.shuffle(some)
    whole = " ".join(passages)
    pairs = [(whole, " ".join(some)), (whole, " ".join(moved)), (whole, f"{sentence(200, 40)} {whole}"), (whole, whole.replace(" ", " x ", 30)),
             (whole, f"{whole} {whole}"), ("a b c", "a b c d"), ("a b c", "d"), (whole, passages[70])]
    table = spark.createDataFrame([(i, *p) for i, p in enumerate(pairs)], "i int, a string, b string").select(
        "i", fingerprint(F.col("a")).alias("a"), fingerprint(F.col("b")).alias("b"))
    got = {}
    for r in table.select("*", likeness(F.col("a"), F.col("b")).alias("l"), likeness(F.col("b"), F.col("b")).alias("same")).collect():
        a, b = (dict(divmod(x, 2**32) for x in prints) for prints in (r.a, r.b))
        least = sorted(a.keys() | b.keys())[:ANCHORS]
        shared = sorted((a[h], b[h]) for h in least if h in a and h in b)
        near = lambda x, y: abs((x[0] - y[0]) - (x[1] - y[1])) * 8 <= abs(x[0] - y[0])
        fit = [x for x, before, after in zip(shared, [(0, 0), *shared], [*shared[1:], None]) if near(x, before) or after and near(x, after)]
        assert (r.l, r.same) == (len(fit) / len(least), 1.0)
        got[r.i] = r.l, len(shared) / len(least)
    assert got[0][0] < 0.5 * got[0][1]  # the same passages in another order
    assert all(got[i][0] > 0.8 for i in (1, 2, 3, 4))


def test_every_character_of_a_long_word_counts(spark):
    table = docs(spark, [f"a {'xyz' * 20} b c", "中ab " + "d" * 40, "e" * 41])
    assert [len(r[0]) > 20 for r in table.orderBy("doc_id").select(anchors(F.col("text"))).collect()] == [True, False, True]


def test_likeness_without_blanks_and_of_single_words(spark):
    # Made-up runs of Chinese and Thai characters and of letters, without meaning.
    def run(seed, first, count, n=900):
        return "".join(chr(first + x) for x in random.Random(seed).choices(range(count), k=n))

    scripts = [(0x4E00, 3000), (0x0E01, 40), (0x61, 26)]
    pairs = [(run(1, *s), run(1, *s)[:600] + run(2, *s, 300)) for s in scripts] + [(run(1, *s), run(3, *s)) for s in scripts]
    words = [(f"a{i}", f"b{i}") for i in range(50)]
    table = spark.createDataFrame([(i, *p) for i, p in enumerate(pairs + words)], "i int, a string, b string")
    got = {r.i: r.l for r in table.select("i", likeness(fingerprint(F.col("a")), fingerprint(F.col("b"))).alias("l")).collect()}
    assert all(0.3 < got[i] < 0.75 for i in range(3)) and all(got[i] < 0.2 for i in range(3, 6))
    assert not any(got[i] for i in range(6, 56))


def test_next_row_by_descending_id(spark):
    ids = [i * i for i in range(3000)] + [-5, 10**15]
    table = spark.createDataFrame([(i, str(i)) for i in ids], "doc_id long, text string")
    order = sorted(ids, reverse=True)
    got = {r.doc_id: r.next_text for r in pair_with_next(table, ["text"]).collect()}
    assert got == {i: str(j) for i, j in zip(order, order[1:] + order[:1])}
    assert pair_with_next(table.limit(0), ["text"]).count() == 0


def test_very_long_runs_of_white_space(rank_file):
    with open(rank_file, "rb") as f:
        bpe = ByteBpe(f.read())
    for blank in " ", "\t", "\n":
        # As long as the tokenizer can take, then longer.
        text = f"a{blank * 70_000}b c"
        assert bpe.encode(text).tolist() == bpe.model.encode_ordinary(text)
        text = f"word{blank * 2_000_000}word"
        assert bpe.decode(bpe.encode(text)) == text.encode()

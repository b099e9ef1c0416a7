"""Rules and scorer on made-up good and garbled texts, and on labelled documents."""

import os
import re
from collections import Counter

import pytest

from claimlake.llm.quality_classifier import classify_quality
from claimlake.llm.quality_rules import MEASURES, judge_by_rules, measure, measure_texts
from tests.llm.texts import ODD, docs, sentence


def test_measures_by_plain_counting():
    for text in [*ODD, "a b c a b c a b c", "x\nx\n\n \ny\nx", "a b a b a", sentence(1) + "\n" + sentence(1)]:
        t = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", t)
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
        lines = [x for x in t.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert measure(text)[:5] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", t)), len(lines) - len(set(lines)), len(repeated))


@pytest.fixture(scope="module")
def labelled(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    return spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet")


@pytest.mark.parametrize("judge", [classify_quality, lambda d: judge_by_rules(measure_texts(d).cache())], ids=["scorer", "rules"])
def test_agrees_with_labels_it_has_not_seen(labelled, judge):
    documents, labels = labelled
    got = {(r.quality, r.good): r["count"] for r in judge(documents).join(labels, "doc_id").groupBy("quality", "good").count().collect()}
    assert got.get((1, False), 0) <= 0.005 * got[1, True]
    assert got.get((0, True), 0) <= 0.1 * got[0, False]


def test_odd_rows_and_empty_table(spark):
    table = docs(spark, [*ODD, (None, sentence(1)), (0, None)])
    assert classify_quality(table).count() == len(ODD) + 2
    assert judge_by_rules(measure_texts(table)).where("good is null").count() == 0
    assert classify_quality(table.limit(0)).count() == judge_by_rules(measure_texts(table.limit(0))).count() == 0
    assert measure_texts(table).columns == ["doc_id", *MEASURES]

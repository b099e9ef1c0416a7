"""Quality rules that vote, weighted by their estimated accuracies."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from operator import eq

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.llm.weak_labels import fit_rules, measure_votes

WHITE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capital_words", "n_double_marks", "n_doubled_words", "n_spare_windows"]


def measure(text: str | None) -> tuple[int, ...]:
    """The counts named in MEASURES, over the whole text (NULL: empty).

    Words are runs of anything but ``WHITE``. A repeated word stands in a
    window of three words that occurs at least twice in the text; a spare
    window occurred before.
    """
    text = text or ""
    words = text.encode("utf-8", "replace").split()
    windows = list(zip(words, words[1:], words[2:]))
    seen = Counter(windows)
    repeated = 0
    if len(seen) < len(windows):
        covered = 0  # words before this place are counted
        for i, window in enumerate(windows):
            if seen[window] > 1:
                repeated += i + 3 - max(i, covered)
                covered = i + 3
    lines = [x for x in text.split("\n") if x.strip(WHITE)]
    return (len(words), len(text) - sum(map(text.count, WHITE)), sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), repeated,
            len(lines), sum(map(bytes.isupper, words)), text.count("!!") + text.count("??"), sum(map(eq, words, words[1:])), len(windows) - len(seen))


def measure_texts(docs: DataFrame) -> DataFrame:
    """doc_id and the MEASURES of every row of ``docs`` (doc_id, text)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = list(zip(*(measure(x.as_py()) for x in batch.column("text")))) or [[]] * len(MEASURES)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), *(pa.array(x, pa.int64()) for x in columns)], ["doc_id", *MEASURES])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, " + ", ".join(f"{x} long" for x in MEASURES))


def rule_votes() -> dict:
    c = F.col
    return measure_votes({
        "symbols": (c("n_symbols"), c("n_words"), 0.05, 0.2),
        "symbol_share": (c("n_symbols"), c("word_chars"), 0.01, 0.05),
        "capitals": (c("n_capital_words"), c("n_words"), 0.2, 0.5),
        "marks": (c("n_double_marks"), c("n_words"), 0.02, 0.1),
        "repeats": (c("n_spare_windows"), c("n_words"), 0.3, 0.6),
        "doubled": (c("n_doubled_words"), c("n_words"), 0.05, 0.3),
        "lines": (c("n_dup_lines"), c("n_lines"), 0.1, 0.5),
        "long_words": (c("word_chars"), c("n_words"), 12.0, 25.0),
    })


def judge_by_rules(measures: DataFrame, least: float = 0.5) -> DataFrame:
    """Add ``p_good`` and ``good`` to a table with the MEASURES columns.

    Every rule votes or abstains, its accuracy is estimated over all rows, and
    a row is good if its posterior probability is at least ``least``. A text
    without words gets no votes from most rules, so the prior decides: good.
    The table is read twice, so pass one that is stored.
    """
    votes = rule_votes()
    voted = measures.withColumns(votes)
    weights = fit_rules(voted, list(votes))
    return voted.withColumn("p_good", weights.probability()).withColumn("good", F.col("p_good") >= least).drop(*votes)

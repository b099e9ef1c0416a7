"""Made-up texts for the tests."""

import random

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(seed: int, words: int = 80) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdeoutnrs", k=rng.randint(2, 8))) for _ in range(words))


def docs(spark, texts, source="s"):
    """A documents table; a text that is not a pair gets its place as doc_id."""
    rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
    return spark.createDataFrame([(i, t, "en", source, len(t or "")) for i, t in rows], DOCS)


#: NULL, empty, blank, a single word, one very long word, signs and other scripts.
ODD = [None, "", " \n\t ", "word", "x" * 50_000, "?!# $ %", "né ü 中文字 \U0001f600", "a\x1fb c"]

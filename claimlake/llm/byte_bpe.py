"""Byte-level BPE encoding and decoding of texts of any length.

A text is halved until the parts are short, each part is encoded on its own,
and neighbours are joined from the bottom up. Joining encodes again only a
window around the seam. The window grows until both its ends stand where the
split pattern always splits, whatever surrounds them, so that no token outside
it can change. Decoding joins the tokens' bytes along the same tree.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame

from claimlake.llm.hashing import chunks

#: How the rank files' texts are split before merging: contractions, then runs
#: of letters, digits or signs with one leading blank, then white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters that are encoded in one piece.
LEAF = 16_384
#: The longest text that the tokenizer splits itself: it fails on very long white space.
SPLIT_AT_ONCE = 65_536


class ByteBpe:
    """Encoder and decoder for the contents of a rank file: one base64 token
    and its id per line."""

    def __init__(self, ranks: bytes, leaf: int = LEAF):
        self.ranks = found = {base64.b64decode(t): int(i) for t, i in map(bytes.split, ranks.splitlines()) if t}
        self.leaf = max(leaf, 1)
        self.model = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=found, special_tokens={})
        self.tokens = [b""] * (max(found.values(), default=-1) + 1)
        for token, i in found.items():
            self.tokens[i] = token

    def encode(self, text: str) -> np.ndarray:
        return self._encode(text, 0, len(text))

    def _encode(self, text: str, start: int, end: int) -> np.ndarray:
        if end - start <= self.leaf:
            return np.array(self.model.encode_ordinary(text[start:end]), np.int32)
        seam = (start + end) // 2
        return self._join(text, start, seam, end, self._encode(text, start, seam), self._encode(text, seam, end))

    def _join(self, text: str, start: int, seam: int, end: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        # White space never stands in one piece with a letter or digit before it,
        # and splitting goes on from there without looking back.
        a, b = seam, seam
        while a > start and not (text[a] in " \n" and text[a - 1].isalnum()):
            a -= 1
        while b < end and not (text[b] in " \n" and text[b - 1].isalnum()):
            b += 1
        keep = len(left) - self._count(left[::-1], text[a:seam])
        skip = self._count(right, text[seam:b])
        return np.concatenate([left[:keep], self._encode_window(text[a:b]), right[skip:]])

    def _encode_window(self, text: str) -> np.ndarray:
        if len(text) <= SPLIT_AT_ONCE:
            return np.array(self.model.encode_ordinary(text), np.int32)
        return np.concatenate([np.array(self._merge.encode_ordinary(m[0]), np.int32) for m in regex.finditer(SPLIT, text)])

    @cached_property
    def _merge(self) -> tiktoken.Encoding:
        """The same merges for a text that is one piece, whatever it holds."""
        return tiktoken.Encoding("piece", pat_str="(?s:.+)", mergeable_ranks=self.ranks, special_tokens={})

    def _count(self, ids: np.ndarray, text: str) -> int:
        """How many of the first ids make up ``text``, known to end with a token."""
        size, n = len(text.encode()), 0
        while size > 0:
            size -= len(self.tokens[ids[n]])
            n += 1
        return n

    def decode(self, ids: np.ndarray) -> bytes:
        if len(ids) <= self.leaf:
            return b"".join(map(self.tokens.__getitem__, ids.tolist()))
        half = len(ids) // 2
        return self.decode(ids[:half]) + self.decode(ids[half:])


def encode_texts(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Token ids of every whole text and the bytes they decode to.

    ``ranks_path`` is a rank file on the machine that plans the job. Returns
    doc_id, ids (array of int) and decoded (binary) for each row; NULL counts
    as an empty text, which has no ids. Special tokens' names are plain text.
    """
    with open(ranks_path, "rb") as f:
        ranks = f.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe(ranks)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for i, j in chunks(texts):
                ids = [bpe.encode(t or "") for t in texts[i:j]]
                starts = np.cumsum([0, *map(len, ids)])
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id")[i:j].cast(pa.int64()),
                    pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(np.concatenate(ids), pa.int32())),
                    pa.array(map(bpe.decode, ids), pa.binary())], ["doc_id", "ids", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>, decoded binary")

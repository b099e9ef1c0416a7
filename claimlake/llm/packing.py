"""Pack documents into training sequences of equal length, by harmonic classes.

A class takes the pieces of which the same number, and no more, fits into a
sequence: halves, thirds, quarters and so on. Its sequences are filled by that
number of pieces, so that every task packs its own documents as they come,
holds one open sequence a class, and shuffles nothing.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from claimlake.llm.byte_bpe import ByteBpe

PACKED = "doc_id long, start long, tokens binary, doc_tokens long, sequence_id long, offset long"
#: Pieces that are handed on together.
ROWS = 2048


@lru_cache(100_000)
def cut_document(tokens: int, capacity: int, waste: float) -> list[tuple[int, int]]:
    """Lengths of a document's pieces, each with the number that fills a sequence.

    A rest stays whole if as many of its length as fit leave at most the share
    ``waste`` of a sequence empty. Otherwise the longest piece is cut off that
    fills a sequence in equal parts.
    """
    pieces = []
    while tokens:
        length = min(tokens, capacity)
        count = capacity // length
        if count * length < (1 - waste) * capacity:
            count += 1
            length = capacity // count
        pieces.append((length, count))
        tokens -= length
    return pieces


class Packer:
    """Fills sequences with pieces (doc_id, start, token ids, tokens of the document)."""

    def __init__(self, capacity: int, waste: float):
        self.capacity, self.waste = capacity, waste
        self.open: dict[int, list[tuple]] = defaultdict(list)

    def add(self, doc_id: int | None, ids: np.ndarray) -> Iterator[list[tuple]]:
        """Take a document and hand out the sequences that it fills."""
        start = 0
        for length, count in cut_document(len(ids), self.capacity, self.waste):
            self.open[count].append((doc_id, start, ids[start:start + length], len(ids)))
            start += length
            if len(self.open[count]) == count:
                yield self.open.pop(count)

    def close(self) -> Iterator[list[tuple]]:
        """The pieces of unfilled sequences, longest first, cut where a sequence
        is full. The last ones are as long as the largest power of two that can
        be filled, so that they need no padding."""
        rest = [piece for count in sorted(self.open, reverse=True) for piece in self.open[count]]
        left = sum(len(ids) for _, _, ids, _ in rest)
        while left:
            room = size = min(self.capacity, 1 << left.bit_length() - 1)
            sequence = []
            while room:
                doc_id, start, ids, total = rest.pop()
                if len(ids) > room:
                    rest.append((doc_id, start + room, ids[room:], total))
                sequence.append((doc_id, start, ids[:room], total))
                room -= len(sequence[-1][2])
            left -= size
            yield sequence


def pack_documents(docs: DataFrame, ranks_path: str, end_id: int, capacity: int = 2048, waste: float = 0.02) -> DataFrame:
    """Token ids of all documents in sequences of at most ``capacity`` tokens.

    ``docs`` needs doc_id and text; a NULL text counts as empty. A document is
    its text's ids by the rank file ``ranks_path``, then ``end_id``. Returns a row
    per piece: doc_id, start (the document's ids before it), tokens
    (little-endian unsigned 32-bit ids), doc_tokens, sequence_id and offset (the
    sequence's ids before it). Every id lies in exactly one piece. At most the
    share ``waste`` of a sequence is padding. Repeated rows are packed each.
    """
    with open(ranks_path, "rb") as f:
        ranks = f.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, packer = ByteBpe(ranks), Packer(capacity, waste)

        def sequences() -> Iterator[list[tuple]]:
            for batch in batches:
                for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                    yield from packer.add(doc_id, np.append(bpe.encode(text.as_py() or ""), end_id).astype("<u4"))
            yield from packer.close()

        def table(rows: list[tuple]) -> pa.RecordBatch:
            kinds = pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                              ["doc_id", "start", "tokens", "doc_tokens", "sequence_id", "offset"])

        rows = []
        for sequence_id, sequence in enumerate(sequences(), TaskContext.get().partitionId() << 33):
            offset = 0
            for doc_id, start, ids, total in sequence:
                rows.append((doc_id, start, ids.tobytes(), total, sequence_id, offset))
                offset += len(ids)
            if len(rows) >= ROWS:
                yield table(rows)
                rows = []
        if rows:
            yield table(rows)

    return docs.select("doc_id", "text").mapInArrow(run, PACKED)

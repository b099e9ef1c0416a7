"""Word and shingle hashes of many texts at once, computed with numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: White space that ends a word: blank and the five controls from tab to carriage return.
SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_RNG = np.random.default_rng(20)
_BYTE = _RNG.integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_UNBASE = pow(_BASE, -1, 2**64)
_SLICE = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _slices(data: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Parts of about a megabyte that end at white space, with their offsets."""
    at = 0
    while at < len(data):
        end = min(at + _SLICE, len(data))
        while end < len(data) and not SPACE[data[end]]:
            gap = np.flatnonzero(SPACE[data[end:end + _SLICE]])
            end = end + int(gap[0]) if len(gap) else min(end + _SLICE, len(data))
        yield at, data[at:end]
        at = end


def word_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of the texts, and where each text's words
    start (one entry more than there are texts).

    A word's hash is a polynomial in its bytes, so all words of a slice come
    from one running sum. NULL counts as an empty text.
    """
    raw = [(t or "").encode("utf-8", "replace") for t in texts]
    begins = np.concatenate([[0], np.cumsum([len(b) + 1 for b in raw])])
    data = np.frombuffer(b"\n".join(raw) + b"\n", np.uint8)
    hashes, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for at, part in _slices(data):
        inner = np.concatenate([[False], ~SPACE[part], [False]])
        edges = np.flatnonzero(inner[1:] != inner[:-1])
        start, end = edges[::2], edges[1::2]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTE[part] * _powers(_BASE, len(part)), out=sums[1:])
        hashes.append(mix((sums[end] - sums[start]) * _powers(_UNBASE, len(part) + 1)[start]))
        places.append(start + at)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(places), begins)


def shingle_hashes(texts: list[str | None], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words, and where each text's runs start.

    A text of fewer words has one shingle made of all of them; a text without
    words has none. Repeated shingles are repeated here.
    """
    words, starts = word_hashes(texts)
    counts = np.diff(starts)
    left = np.repeat(starts[1:], counts) - np.arange(len(words))  # words from here to the text's end
    total = np.zeros(len(words), np.uint64)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    for k in range(size):
        total = total * np.uint64(_BASE) + np.where(left > k, padded[k:k + len(words)], np.uint64(0))
    whole = (left >= size) | (left == np.repeat(counts, counts))
    n = np.where(counts == 0, 0, np.maximum(counts - size + 1, 1))
    return mix(total[whole]), np.concatenate([[0], np.cumsum(n)])


def chunks(texts: list[str | None], chars: int = 1_000_000) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts holding about ``chars`` characters each."""
    at = size = 0
    for i, t in enumerate(texts):
        size += len(t or "")
        if size >= chars:
            yield at, i + 1
            at, size = i + 1, 0
    if at < len(texts):
        yield at, len(texts)

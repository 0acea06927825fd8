"""Hash the words of whole Arrow text columns with array operations instead of a loop over words.

A word is a run of bytes other than the six ASCII white-space bytes
(space, tab, line feed, vertical tab, form feed, carriage return).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
_BASE = 0x5851F42D4C957F2D
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the finaliser of the SplitMix64 generator)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _byte_values() -> np.ndarray:
    """A random 64-bit value per byte; A-Z share the values of a-z."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return values


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


class WordHasher:
    """64-bit hashes of lower-cased words; equal words get equal hashes in every process."""

    def __init__(self) -> None:
        self._values = _byte_values()
        self._space = np.zeros(256, dtype=bool)
        self._space[list(b" \t\n\v\f\r")] = True
        self._up = self._down = np.ones(0, dtype=np.uint64)

    def _grow(self, n: int) -> None:
        if len(self._up) < n:
            self._up, self._down = _powers(_BASE, n), _powers(_BASE_INVERSE, n)

    def chunks(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (index of the first text, word hashes, words per text) for about a megabyte at a time.

        A null text has no words. A text is never divided between chunks.
        """
        if isinstance(texts, pa.ChunkedArray):
            texts = texts.combine_chunks()
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        if not len(texts):
            return
        offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
        first = 0
        while first < len(texts):
            end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, side="right")) - 1)
            yield first, *self._hash(data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first])
            first = end

    def _hash(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        n = len(data)
        if not n:
            return np.zeros(0, dtype=np.uint64), np.zeros(len(offsets) - 1, dtype=np.int64)
        self._grow(n)
        edge = np.zeros(n + 1, dtype=bool)  # a text starts here
        edge[offsets] = True
        space = self._space[data]
        before = edge[:-1].copy()
        before[1:] |= space[:-1]
        after = edge[1:].copy()
        after[:-1] |= space[1:]
        starts, ends = np.flatnonzero(~space & before), np.flatnonzero(~space & after)
        total = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(self._values[data] * self._up[:n], out=total[1:])
        hashes = mix((total[ends + 1] - total[starts]) * self._down[starts])
        return hashes, np.diff(np.searchsorted(starts, offsets))

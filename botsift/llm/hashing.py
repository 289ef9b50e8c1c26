"""Words of whole Arrow text columns and their rolling hashes, vectorised over many documents.

A word is a maximal run of bytes other than space and the control characters
tab to carriage return.  These separators are ASCII, so words can be cut from
UTF-8 bytes directly.  Hashes are 64-bit polynomials with an odd base: the hash
of any range is the difference of two running sums times an inverse power, so
every window of every document costs a few array operations and no Python loop.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)
# Bytes that end a word: space and the control characters from tab to carriage return.
SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
# The same and all ASCII punctuation, for words without their commas and quotes.
SPACES_AND_MARKS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
# Bytes of text handled at once; bounds the working arrays of a task.
SLICE_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter the bits of unsigned 64-bit integers (one to one)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Words(NamedTuple):
    """The words of several documents, in order."""

    hashes: np.ndarray  # one 64-bit hash per word
    first: np.ndarray   # index of each document's first word; one more entry at the end
    start: np.ndarray   # byte offset of each word in data
    end: np.ndarray
    data: np.ndarray    # bytes of all texts

    def text(self, word: int) -> str:
        return self.data[self.start[word]:self.end[word]].tobytes().decode("utf-8", "replace")

    def joined(self, at: np.ndarray, mark: bytes) -> str:
        """The words at ``at``, each followed by ``mark``."""
        start, size = self.start[at], (self.end - self.start)[at]
        before = np.cumsum(size) - size
        letters = np.arange(size.sum())
        out = np.tile(np.frombuffer(mark, np.uint8), len(at))
        source = self.data[letters + np.repeat(start - before, size)]
        return np.insert(out, np.repeat(np.arange(len(at)) * len(mark), size), source).tobytes().decode("utf-8", "replace")


def text_slices(texts: pa.ChunkedArray | pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive runs of documents of at most ``max_bytes`` (or one longer document); NULL becomes empty."""
    at = 0
    for chunk in texts.chunks if isinstance(texts, pa.ChunkedArray) else [texts]:
        chunk = pc.fill_null(chunk, "").cast(pa.large_string())
        ends = np.cumsum(pc.binary_length(chunk).to_numpy(zero_copy_only=False))
        lo = 0
        while lo < len(chunk):
            base = ends[lo - 1] if lo else 0
            hi = max(lo + 1, int(np.searchsorted(ends, base + max_bytes, side="right")))
            yield at + lo, chunk.slice(lo, hi - lo)
            lo = hi
        at += len(chunk)


class RollingHash:
    """Hashes words and windows of words; keeps the powers it needs for reuse within a task."""

    def __init__(self) -> None:
        self._power = self._inverse = np.ones(1, np.uint64)
        self._bytes = mix(np.arange(1, 257, dtype=np.uint64))

    def _grow(self, n: int) -> None:
        if len(self._power) < n:
            size = max(n, 1 << 16)
            for name, base in (("_power", BASE), ("_inverse", INVERSE)):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))

    def ranges(self, values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of ``values[start:end]`` for each pair, equal wherever the range stands."""
        self._grow(len(values) + 1)
        total = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self._power[:len(values)], out=total[1:])
        return mix((total[end] - total[start]) * self._inverse[start])

    def of_bytes(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of the bytes from each ``start`` to its ``end``."""
        return self.ranges(self._bytes[data], start, end)

    def words(self, texts: pa.Array, lower: bool = False, separators: np.ndarray = SPACES,
              part_stops: bool = False) -> Words:
        """Split texts (a large_string array without NULLs) into words; ``lower`` folds A-Z only.

        ``part_stops`` makes a full stop or comma that ends a word after a letter (A to Z) a word of its own.
        """
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        raw = texts.buffers()[2]
        data = np.frombuffer(raw, np.uint8)[offsets[0]:offsets[-1]] if raw is not None else np.zeros(0, np.uint8)
        offsets = offsets - offsets[0]
        if lower:
            data = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
        solid = np.zeros(len(data) + 2, bool)
        solid[1:-1] = ~separators[data]
        cut = np.zeros(len(data) + 1, bool)
        cut[offsets] = True
        if part_stops:
            letter = ((data | 32) >= 97) & ((data | 32) <= 122)
            stop = np.flatnonzero((data[1:] == 46) | (data[1:] == 44)) + 1
            cut[stop[letter[stop - 1] & (~solid[stop + 2] | cut[stop + 1])]] = True
        start = np.flatnonzero(solid[1:] & (~solid[:-1] | cut))
        end = np.flatnonzero(solid[:-1] & (~solid[1:] | cut))
        first = np.searchsorted(start, offsets)
        return Words(self.of_bytes(data, start, end), first, start, end, data)

    def windows(self, words: Words, width: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Every window of ``width`` words within one document: its first word's index and its hash."""
        n = np.diff(words.first)
        inside = np.arange(len(words.hashes)) + width <= np.repeat(words.first[1:], n)
        at = np.flatnonzero(inside)
        values = mix(words.hashes ^ np.uint64(seed)) if seed else words.hashes
        return at, self.ranges(values, at, at + width)

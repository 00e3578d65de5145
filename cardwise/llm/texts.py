"""Texts of Arrow batches as flat byte arrays, and word shingles hashed from them.

Python tasks receive documents as Arrow string columns. Working on their bytes with numpy,
a bounded slice of documents at a time, keeps memory flat however long a batch is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 18

_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64-bit values, one to one."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_1
    values = (values ^ (values >> np.uint64(27))) * _MIX_2
    return values ^ (values >> np.uint64(31))


def byte_codes(lower: bool) -> np.ndarray:
    """A random 64-bit code for every byte; A-Z share the codes of a-z if ``lower``."""
    codes = mix64(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    if lower:
        codes[65:91] = codes[97:123]
    return codes


def slices(column: pa.Array, limit: int = SLICE_BYTES, most_rows: int | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """UTF-8 bytes and row offsets of successive rows, about ``limit`` bytes and at most ``most_rows`` rows at a time.

    Nulls count as empty texts. A row is never split, so a longer one comes alone.
    """
    if column.null_count:
        column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    everything = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + limit, "right")) - 1)
        stop = min(stop, row + (most_rows or stop))
        yield everything[ends[row] : ends[stop]], ends[row : stop + 1] - ends[row]
        row = stop


def is_space(data: np.ndarray) -> np.ndarray:
    """Which bytes are ASCII white space: blank, tab, line feed, vertical tab, form feed, return."""
    return (data == 32) | ((data >= 9) & (data <= 13))


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the number of the first word of every row.

    Words are runs of bytes other than ASCII white space; they end with their row.
    """
    solid = np.zeros(len(data) + 1, bool)
    np.logical_not(is_space(data), out=solid[:-1])
    before = np.zeros(len(data) + 1, bool)
    before[1:] = solid[:-1]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(solid & (~before | edge))
    ends = np.flatnonzero(before & (~solid | edge))
    return starts, ends, np.searchsorted(starts, offsets)


class SpanHasher:
    """Hashes many spans of a byte array at once through running sums of a polynomial."""

    def __init__(self, lower: bool):
        self._codes = byte_codes(lower)
        self._powers = self._inverses = np.ones(1, np.uint64)

    def __call__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        if len(self._powers) <= len(data):
            room = max(len(data) + 1, SLICE_BYTES + 1)
            steps = np.full(room, _BASE, np.uint64), np.full(room, _BASE_INVERSE, np.uint64)
            steps[0][0] = steps[1][0] = 1
            self._powers, self._inverses = (np.multiply.accumulate(s) for s in steps)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self._codes[data] * self._powers[: len(data)], out=sums[1:])
        return mix64((sums[ends] - sums[starts]) * self._inverses[starts])


class Shingler:
    """The set of hashed word shingles of every text.

    ``words`` successive words make a shingle; a text with fewer words is one shingle, and a
    text without words has none. A-Z count as a-z.
    """

    def __init__(self, words: int = 5):
        self._words = words
        self._hash = SpanHasher(lower=True)
        self._weights = mix64(np.arange(1, words + 1, dtype=np.uint64)) | np.uint64(1)

    def __call__(self, column: pa.Array) -> Iterator[np.ndarray]:
        """Sorted distinct 64-bit shingle hashes of each row."""
        for data, offsets in slices(column):
            starts, ends, first = word_spans(data, offsets)
            hashes = self._hash(data, starts, ends)
            sums = np.zeros(len(hashes), np.uint64)
            left = np.repeat(first[1:], np.diff(first)) - np.arange(len(hashes))
            for k, weight in enumerate(self._weights):
                sums[: len(hashes) - k] += np.where(left[: len(hashes) - k] > k, hashes[k:], np.uint64(0)) * weight
            sums = mix64(sums)
            for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
                found = np.sort(sums[a : max(a + 1, b - self._words + 1)] if b > a else sums[:0])
                yield found[np.concatenate(([True], found[1:] != found[:-1]))] if len(found) else found

"""Vectorised tokens and hashes over Arrow text columns.

A column of texts is one byte buffer with offsets.  Words are found by a
256-entry table over that buffer, so no Python object is made per word.  All
token classes used here are ASCII classes, which UTF-8 keeps apart from the
bytes of other characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

STEP = 1 << 20  # elements hashed at a time, which bounds the temporary arrays


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """A table that is true for the bytes of the given inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


NOT_SPACE = ~byte_class((0x09, 0x0D), (0x20, 0x20))
ALPHANUMERIC = byte_class((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and the offsets between them; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


@dataclass
class Words:
    """The words of a column: ``start``/``end`` bytes, and the first word of each text."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text(self) -> np.ndarray:
        """The index of the text each word is in."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        return range_hashes(self.data, self.start, self.end)


def find_words(data: np.ndarray, offsets: np.ndarray, members: np.ndarray) -> Words:
    """Maximal runs of ``members`` bytes that stay inside one text."""
    inside = members[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    start = np.flatnonzero(begins)
    return Words(data, start, np.flatnonzero(ends) + 1, np.searchsorted(start, offsets))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BASE = 0x9E3779B97F4A7C17
BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


_POWERS: dict[tuple[int, bool], np.ndarray] = {}


def _powers(size: int, inverse: bool) -> np.ndarray:
    """Powers of the base or of its inverse; the usual size is kept for the task."""
    kept = _POWERS.get((size, inverse))
    if kept is None:
        kept = np.full(size, pow(BASE, -1, 1 << 64) if inverse else BASE, np.uint64)
        kept[0] = 1
        np.cumprod(kept, out=kept)
        if size == STEP + 1:
            _POWERS[size, inverse] = kept
    return kept


def range_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each slice ``values[start:end]``.

    ``values`` are bytes or 64-bit hashes; ``start`` and ``end`` must not
    decrease.  Equal slices hash alike wherever they stand, because sums of
    powers are taken over the whole array once and shifted back.
    """
    out = np.empty(len(start), np.uint64)
    i = 0
    while i < len(start):
        low = start[i]
        j = max(i + 1, int(np.searchsorted(end, low + STEP, "right")))
        part = values[low:end[j - 1]]
        if part.dtype == np.uint8:
            part = BYTE_VALUES[part]
        size = STEP + 1 if len(part) <= STEP else len(part) + 1
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * _powers(size, False)[:len(part)], out=sums[1:])
        a, b = start[i:j] - low, end[i:j] - low
        out[i:j] = mixed((sums[b] - sums[a]) * _powers(size, True)[a] + (b - a).astype(np.uint64))
        i = j
    return out


def windows(words: Words, size: int) -> np.ndarray:
    """Indexes of the words at which ``size`` words of one text start."""
    index = np.arange(len(words.start))
    return index[index + size <= np.repeat(words.first[1:], words.counts)]


def covered(starts: np.ndarray, size: int, total: int) -> np.ndarray:
    """Which of ``total`` elements lie in a window of ``size`` at ``starts``."""
    change = np.bincount(starts, minlength=total + 1) - np.bincount(starts + size, minlength=total + 1)[:total + 1]
    return np.cumsum(change[:total]) > 0


def select_bytes(data: np.ndarray, offsets: np.ndarray, keep: np.ndarray) -> pa.LargeBinaryArray:
    """The texts with only the bytes marked in ``keep``."""
    sums = np.zeros(len(data) + 1, np.int64)
    np.cumsum(keep, out=sums[1:])
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(sums[offsets]), pa.py_buffer(data[keep])])


def join_words(words: Words, offsets: np.ndarray, keep: np.ndarray) -> pa.Array:
    """Per text, its words marked in ``keep`` joined by one space."""
    data, at = words.data.copy(), np.flatnonzero(keep)
    text = words.text[at]
    joined = np.zeros(len(at), np.int64)  # 1 where another kept word of the text follows
    joined[:-1] = text[1:] == text[:-1]
    start, end = words.start[at], words.end[at]
    data[end[joined > 0]] = 0x20
    change = np.zeros(len(data) + 2, np.int8)
    change[start] += 1
    change[end + joined] -= 1
    inside = np.cumsum(change[:len(data)], dtype=np.int8) > 0
    return select_bytes(data, offsets, inside).cast(pa.large_string()).cast(pa.string())


def slices(batches: Iterator[pa.RecordBatch], column: str, size: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with about ``size`` bytes of text each."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy(zero_copy_only=False)
        part = np.cumsum(lengths, dtype=np.int64) // size
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows] if batch.num_rows else [0]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)

"""Arrow text columns as flat byte and word arrays, with rolling hashes over both.

A batch of texts is one UTF-8 buffer plus offsets, so a whole batch is split into words and
hashed with a handful of numpy passes. Words are runs of bytes other than space and the control
characters 0x09-0x0D; those separators are single bytes in UTF-8, so the words are the same as
over code points. Hashes are 64 bits wide.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20260201)).integers(1, 1 << 63, 256, np.uint64)

_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True


class Words(NamedTuple):
    """Words of a batch: byte ranges in the batch's buffer, and the first word of each text."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and the n + 1 offsets of its texts; a null text is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    if len(column) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[ends[0] : ends[-1]], ends - ends[0]


def pieces(batches: Iterable[pa.RecordBatch], text_col: str, size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about `size` bytes of text, so that what is computed from one stays small.

    A text is never cut: one that is longer than `size` makes a batch alone.
    """
    for batch in batches:
        ends = text_bytes(batch[text_col])[1]
        at = 0
        while at < len(batch):
            to = max(at + 1, int(np.searchsorted(ends, ends[at] + size, "right")) - 1)
            yield batch.slice(at, to - at)
            at = to


def find_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Every word of every text; no word crosses from one text into the next."""
    if len(data) == 0:
        none = np.zeros(0, np.int64)
        return Words(none, none, np.zeros(len(offsets), np.int64))
    inside = ~_SEPARATOR[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    starts[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    start = np.flatnonzero(starts)
    return Words(start, np.flatnonzero(ends) + 1, np.searchsorted(start, offsets))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of MurmurHash3)."""
    values = values ^ (values >> np.uint64(33))
    values *= np.uint64(0xFF51AFD7ED558CCD)
    values ^= values >> np.uint64(33)
    values *= np.uint64(0xC4CEB9FE1A85EC53)
    values ^= values >> np.uint64(33)
    return values


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def rolling(values: np.ndarray, length: int) -> np.ndarray:
    """Rabin-Karp hash of every run of `length` consecutive values, modulo 2**64."""
    n = len(values) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(_BASE_INVERSE, len(values)), out=sums[1:])
    return mix((sums[length:] - sums[:n]) * _powers(_BASE, n))


def word_hashes(data: np.ndarray, words: Words) -> np.ndarray:
    """A hash of each word's bytes."""
    if len(words.start) == 0:
        return np.zeros(0, np.uint64)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _powers(_BASE_INVERSE, len(data)), out=sums[1:])
    return mix((sums[words.end] - sums[words.start]) * _powers(_BASE, len(data))[words.start])


def as_binary(values: np.ndarray, first: np.ndarray) -> pa.Array:
    """A binary array whose i-th item holds the bytes of values[first[i] : first[i + 1]]."""
    values = np.ascontiguousarray(values)
    ends = (first * values.itemsize).astype(np.int64)
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(first) - 1, [None, pa.py_buffer(ends), pa.py_buffer(values)]
    ).cast(pa.binary())


def byte_values(data: np.ndarray) -> np.ndarray:
    """A random 64-bit value for each byte, for `rolling`."""
    return _BYTE_VALUES[data]


def window_starts(first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Where windows of `length` items start within each text, and each one's text number."""
    n = np.maximum(np.diff(first) - length + 1, 0)
    text = np.repeat(np.arange(len(n)), n)
    before = np.cumsum(n) - n
    return np.arange(len(text)) - before[text] + first[:-1][text], text

"""Texts as packed bytes: word spans and hashes of spans, computed for many texts at once.

Spark hands text columns to Python as Arrow arrays, whose bytes lie back to back. The
functions here read those bytes with numpy, a slice of whole texts at a time, so that no
Python string is made and memory stays bounded by the slice and the longest text.

Spans are hashed as polynomials over 64-bit words: after one running sum over a slice, the
hash of any span takes three operations, whatever its length.
"""

from __future__ import annotations

import ctypes
import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19

_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_LONG_WORD = 512

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
NOT_SPACE = ~WHITE_SPACE
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))

# Powers for usual slices are kept; those for one very long text are made anew each time.
_KEPT_POWERS = SLICE_BYTES + (SLICE_BYTES >> 1)


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    pair = []
    for factor in (_BASE, _INVERSE):
        values = np.full(size, factor, np.uint64)
        values[0] = 1
        pair.append(np.cumprod(values, dtype=np.uint64))
    return pair[0], pair[1]


_usual_powers = lru_cache(maxsize=1)(_powers)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first `n` powers of the hash base and of its inverse."""
    up, down = _usual_powers(_KEPT_POWERS) if n <= _KEPT_POWERS else _powers(n)
    return up[:n], down[:n]


class SpanHashes:
    """Hashes of any span of a sequence of 64-bit values; equal spans have equal hashes."""

    def __init__(self, values: np.ndarray):
        up, self._down = powers(len(values) + 1)
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * up[:-1], out=self._sums[1:])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self._sums[ends] - self._sums[starts]) * self._down[starts]

    def every(self, length: int) -> np.ndarray:
        """The hash of each span of `length` values, by start."""
        n = len(self._sums) - length
        return (self._sums[length:] - self._sums[:n]) * self._down[:n] if n > 0 else np.zeros(0, np.uint64)


def release_memory() -> None:
    """Give freed memory back to the system; a worker process lives on after its task and would keep it."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.pythonapi, "malloc_trim", None)  # glibc has it
    if trim:
        trim(0)


def as_one(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """A text column as one array with 64-bit offsets; null texts become empty."""
    column = column.cast(pa.large_string()).fill_null("")
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def slices(column: pa.Array | pa.ChunkedArray, most: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Whole texts in slices of about `most` bytes: (first row, bytes, offsets of each text)."""
    column = as_one(column)
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks)
    n = len(column)
    if not n:
        return
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64)[column.offset : column.offset + n + 1]
    all_bytes = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most, "right")) - 1)
        stop = min(stop, n)
        yield row, all_bytes[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row]
        row = stop


def word_spans(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every maximal run of `in_word` bytes, and where each text's words begin.

    The third array has one more entry than there are texts: words[k]:words[k + 1] are the
    words of text k.
    """
    n = len(data)
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = in_word[data]
    cut = np.zeros(n + 1, bool)
    cut[offsets] = True
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | cut[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | cut[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, in memory bounded by a slice.

    Polynomials modulo 2**64 give some long regular strings the same hash, so words over
    _LONG_WORD bytes are hashed as a whole instead.
    """
    hashes = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        first = starts[at]
        stop = int(np.searchsorted(ends, first + SLICE_BYTES, "right"))
        if stop > at:
            spans = SpanHashes(BYTE_VALUES[data[first : ends[stop - 1]]]).spans(starts[at:stop] - first, ends[at:stop] - first)
            hashes[at:stop] = mix(spans)
        at = max(stop, at + 1)
    for i in np.flatnonzero(ends - starts > _LONG_WORD).tolist():
        digest = hashlib.blake2b(data[starts[i] : ends[i]].tobytes(), digest_size=8).digest()
        hashes[i] = int.from_bytes(digest, "little")
    return hashes


def joined(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words of each text joined by one space: the bytes, and each text's size."""
    sizes = ends - starts
    take = np.zeros(len(data) + 1, np.int8)
    take[starts] += 1
    take[ends] -= 1
    # Every word but a text's last is followed by a space; one byte of room is made for it.
    bytes_ = data[np.cumsum(take[:-1], dtype=np.int8) > 0]
    last = np.zeros(len(starts), bool)
    full = np.diff(texts) > 0
    last[texts[1:][full] - 1] = True
    at = np.cumsum(sizes)[~last]
    total = np.concatenate(([0], np.cumsum(sizes + ~last)))
    return np.insert(bytes_, at, 0x20), np.diff(total[texts])


def ragged(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """starts[0], starts[0]+1, ... (counts[0] of them), then the same for each next entry."""
    total = int(counts.sum())
    if not total:
        return np.zeros(0, np.int64)
    before = np.cumsum(counts) - counts
    return np.arange(total, dtype=np.int64) + np.repeat(starts - before, counts)


def distinct(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of the first row of each distinct key, in key order, and each row's key number."""
    order = np.lexsort(keys[::-1]) if len(keys) > 1 else np.argsort(keys[0], kind="stable")
    new = np.zeros(len(order), bool)
    new[:1] = True
    for k in keys:
        ordered = k[order]
        new[1:] |= ordered[1:] != ordered[:-1]
    number = np.empty(len(order), np.int64)
    number[order] = np.cumsum(new) - 1
    return order[new], number

"""Whole-column text scanning over Arrow buffers.

A string column in Arrow is one run of UTF-8 bytes plus row offsets, so numpy can find
and hash the words of many documents at once, without making a Python string per word.
All functions take whole texts; callers bound memory by cutting a column into
:func:`slices` of whole rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Odd, so that it has an inverse modulo 2**64 and word hashes do not depend on position.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

#: Words are runs of ASCII letters, digits and anything outside ASCII.
_IS_WORD = np.zeros(256, dtype=bool)
_IS_WORD[ord("0") : ord("9") + 1] = True
_IS_WORD[ord("a") : ord("z") + 1] = True
_IS_WORD[ord("A") : ord("Z") + 1] = True
_IS_WORD[128:] = True


def utf8_column(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and its row offsets (one more than rows); NULL counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def slices(offsets: np.ndarray, max_bytes: int = 4 << 20, max_rows: int | None = None) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``max_bytes`` of text and at most ``max_rows`` rows; a longer text has a range of its own."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1
        last = min(max(last, first + 1), rows, first + (max_rows or rows))
        yield first, last
        first = last


class Words(NamedTuple):
    """Words of a range of rows: their row, byte range and hash, in text order."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def powers(base: int, count: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below ``count``."""
    out = np.full(count, base, np.uint64)
    if count:
        out[0] = 1
    return np.multiply.accumulate(out)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    x = values ^ (values >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def find_runs(data: np.ndarray, offsets: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of bytes for which the 256 values of ``wanted`` hold, within rows."""
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[:-1] = wanted[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    ends = ~inside
    ends[1:] &= inside[:-1]
    ends[0] = False
    # A text may end and the next begin without a separator between them.
    cut = offsets[1:-1]
    cut = cut[(cut > 0) & (cut < len(data))]
    joined = cut[inside[cut] & inside[cut - 1]]
    begins[joined] = True
    ends[joined] = True
    return np.flatnonzero(begins), np.flatnonzero(ends)


def find_words(data: np.ndarray, offsets: np.ndarray, wanted: np.ndarray = _IS_WORD) -> Words:
    """Words of the rows with ASCII letters compared in lower case.

    ``wanted`` says which bytes belong to words. A word's hash depends on its lower-cased bytes
    only. Different words share a hash with a chance of about 2**-64 each; callers that need
    certainty compare the bytes.
    """
    start, end = find_runs(data, offsets, wanted)
    row = np.searchsorted(offsets, start, "right") - 1
    return Words(row, start, end, hash_ranges(data, start, end)[0])


def hash_ranges(data: np.ndarray, start: np.ndarray, *ends: np.ndarray) -> list[np.ndarray]:
    """Hashes of the lower-cased bytes from each ``start`` to the end in each of ``ends``."""
    weighted = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_LOWER[data].astype(np.uint64) + np.uint64(1)) * powers(_BASE, len(data)), out=weighted[1:])
    scale = powers(_INVERSE, len(data) + 1)[start]
    return [mix((weighted[end] - weighted[start]) * scale) for end in ends]


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words within a row, and the rows they belong to.

    A row with fewer words, but not none, has one shingle of all its words.
    """
    n = len(words.hash)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    factors = powers(_BASE, size)
    first = np.flatnonzero(np.r_[True, words.row[1:] != words.row[:-1]])
    count = np.diff(np.r_[first, n])
    rolled = np.zeros(n, np.uint64)
    for k in range(size):
        rolled[: n - k] += words.hash[k:] * factors[k]
    last = np.repeat(first + count, count)
    full = np.arange(n) + size <= last
    short = first[count < size]
    for at, length in zip(short.tolist(), count[count < size].tolist(), strict=True):
        rolled[at] = (words.hash[at : at + length] * factors[:length]).sum(dtype=np.uint64) + np.uint64(length)
    full[short] = True
    return mix(rolled[full]), words.row[full]

"""Vectorised text helpers for Arrow batches: byte buffers, word hashes and word shingles.

A text column is handled as one byte buffer with offsets, so hashing words costs a few
array passes per batch and no Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (in place)."""
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


#: Tab, line feed, vertical tab, form feed, carriage return and space part words.
SEPARATORS = np.zeros(256, dtype=bool)
SEPARATORS[[0x20, *range(0x09, 0x0E)]] = True

_BYTE_VALUES = _mix(np.arange(1, 257, dtype=np.uint64))
_BYTE_VALUES[SEPARATORS] = 0
_LOWER_VALUES = _BYTE_VALUES.copy()
_LOWER_VALUES[ord("A"):ord("Z") + 1] = _BYTE_VALUES[ord("a"):ord("z") + 1]
_POSITION_FACTORS = _mix(np.arange(1001, 1101, dtype=np.uint64)) | np.uint64(1)

_powers = np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse (modulo 2**64) for n positions."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, CHUNK_BYTES)
        tables = []
        for base in (_BASE, _BASE_INVERSE):
            table = np.full(size, base, dtype=np.uint64)
            table[0] = 1
            tables.append(np.cumprod(table, dtype=np.uint64))
        _powers = tables[0], tables[1]
    return _powers[0][:n], _powers[1]


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offsets of its rows; a null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if isinstance(column, pa.ChunkedArray):
        column = column.chunk(0) if column.num_chunks else pa.array([], column.type)
    if column.null_count:
        column = pc.fill_null(column, "" if pa.types.is_string(column.type) or
                              pa.types.is_large_string(column.type) else b"")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if len(column) == 0 or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    ends = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    ends = ends.astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[ends[0]:ends[-1]], ends - ends[0]


def whole_row_chunks(offsets: np.ndarray, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``size`` bytes each; a longer row is a range of its own."""
    row, rows = 0, len(offsets) - 1
    while row < rows:
        end = int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1
        end = min(max(end, row + 1), rows)
        yield row, end
        row = end


def word_hashes(data: np.ndarray, offsets: np.ndarray, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of every row, and the offsets of the rows' words.

    Words are runs of bytes other than ASCII white space; ``lower`` ignores the case of A-Z.
    """
    n = len(data)
    if n == 0:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = ~SEPARATORS[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    row_starts = offsets[:-1][offsets[:-1] < offsets[1:]]
    first[row_starts] = inside[row_starts]
    starts = np.flatnonzero(first)
    bounds = np.searchsorted(starts, offsets)
    if len(starts) == 0:
        return np.zeros(0, np.uint64), bounds
    powers, inverse = _power_tables(n)
    sums = np.add.reduceat((_LOWER_VALUES if lower else _BYTE_VALUES)[data] * powers, starts)
    return _mix(sums * inverse[starts]), bounds


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``k`` words of each row, and the rows' offsets; repeats stay.

    A row with fewer than ``k`` words, but at least one, has its whole sequence as one shingle.
    """
    counts = np.diff(bounds)
    n = len(words)
    if n == 0:
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    total = np.zeros(n, dtype=np.uint64)
    last = np.repeat(bounds[1:], counts)
    place = np.arange(n)
    short = np.repeat(counts < k, counts)
    for j in range(k):
        reach = max(n - j, 0)  # all rows together may have fewer than k words
        part = words[j:] * _POSITION_FACTORS[j]
        if j and short.any():
            part[place[:reach] + j >= last[:reach]] = 0
        total[:reach] += part
    if short.any():
        total[short] += _POSITION_FACTORS[k + 1] * np.repeat(counts, counts)[short].astype(np.uint64)
    keep = (place + k <= last) | (short & (place == np.repeat(bounds[:-1], counts)))
    sizes = np.where(counts >= k, counts - k + 1, np.minimum(counts, 1))
    return _mix(total[keep]), np.concatenate([[0], np.cumsum(sizes)])


def shingle_sets(column: pa.Array, k: int, lower: bool = True) -> Iterator[np.ndarray]:
    """For every row of a text column, its distinct shingle hashes in ascending order."""
    data, offsets = text_bytes(column)
    for first, end in whole_row_chunks(offsets):
        base = offsets[first]
        words, bounds = word_hashes(data[base:offsets[end]], offsets[first:end + 1] - base, lower)
        hashes, rows = shingle_hashes(words, bounds, k)
        for a, b in zip(rows[:-1].tolist(), rows[1:].tolist()):
            part = np.sort(hashes[a:b])
            if b - a > 1:
                part = part[np.concatenate([[True], part[1:] != part[:-1]])]
            yield part

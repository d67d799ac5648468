"""Words and shingles of many texts at once, as numpy arrays over their UTF-8 bytes.

A word is a run of bytes other than space and the control characters 9 to 13.
Words are identified by a 64-bit hash, so tasks can count, sort and compare
millions of them without making a Python object for each.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2 << 20
CHUNK_ROWS = 4096
# Shingles of one chunk are sorted as (row, hash) in one integer: 12 bits for
# the row, 52 for the hash.
HASH_BITS = 52

_BYTE = np.arange(256, dtype=np.uint8)
IS_SPACE = ((_BYTE >= 9) & (_BYTE <= 13)) | (_BYTE == 32)
_PLAIN = np.where(IS_SPACE, 0, _BYTE.astype(np.uint64) + 1).astype(np.uint64)
_LOWER = _PLAIN.copy()
_LOWER[65:91] += 32


class Words(NamedTuple):
    """Words in text order: their row, first byte, end byte and hash."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every bit depends on every other."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def position_weights(n: int) -> np.ndarray:
    """Odd pseudo-random weights for the first ``n`` positions of a sequence."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def hash_runs(data: np.ndarray, start: np.ndarray, end: np.ndarray, values: np.ndarray) -> np.ndarray:
    """A 64-bit hash for each byte run ``data[start:end]``; runs are in order and disjoint.

    ``values`` maps a byte to its value; bytes between runs must map to 0 or
    lie outside every run's neighbourhood (they are masked by position).
    """
    out = np.empty(len(start), np.uint64)
    if not len(start):
        return out
    weights = position_weights(int((end - start).max()))
    # Whole runs are taken until they span 4 MB, which bounds the scratch memory.
    i = 0
    while i < len(start):
        j = max(i + 1, int(np.searchsorted(end, start[i] + (4 << 20))))
        length = end[i:j] - start[i:j]
        first = np.cumsum(length) - length
        inside = np.arange(int(length.sum())) - np.repeat(first, length)
        at = inside + np.repeat(start[i:j], length)
        # All places are in range; "clip" only spares the check.
        value = values.take(data.take(at, mode="clip"), mode="clip")
        value *= weights.take(inside, mode="clip")
        out[i:j] = np.add.reduceat(value, first)
        i = j
    return mix(out)


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the n + 1 offsets of its rows; null reads as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def chunks(batches: Iterator[pa.RecordBatch], text: str = "text", size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slice batches so that each holds about ``size`` text bytes or a single longer text."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(lengths, dtype=np.int64)
        i = 0
        while i < batch.num_rows:
            before = ends[i - 1] if i else 0
            j = min(i + CHUNK_ROWS, max(i + 1, int(np.searchsorted(ends, before + size, "right"))))
            yield batch.slice(i, j - i)
            i = j


def words(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> Words:
    """All words of the rows, lower-casing A-Z in their hashes on request."""
    solid = np.zeros(len(data) + 2, bool)
    solid[1:-1] = ~IS_SPACE.take(data, mode="clip")
    begins = solid[1:-1] & ~solid[:-2]
    ends = solid[1:-1] & ~solid[2:]
    inner = offsets[1:-1]
    inner = inner[(inner > 0) & (inner < len(data))]
    begins[inner] = solid[1:-1][inner]
    ends[inner - 1] = solid[1:-1][inner - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    row = np.searchsorted(offsets, start, "right") - 1
    return Words(row, start, end, hash_runs(data, start, end, _LOWER if lower else _PLAIN))


def shingles(found: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of each run of ``width`` words; a row with fewer words gives one run of them all."""
    row, h = found.row, found.hash
    n = len(h)
    weights = position_weights(width)
    if n == 0:
        return row, h
    total = np.zeros(n, np.uint64)
    count = np.zeros(n, np.uint64)
    for j in range(min(width, n)):
        same = np.zeros(n, bool)
        same[: n - j] = row[j:] == row[: n - j]
        total[same] += h[j:][same[: n - j]] * weights[j]
        count += same
    first = np.ones(n, bool)
    first[1:] = row[1:] != row[:-1]
    keep = (count == width) | first
    return row[keep], mix(total[keep] + count[keep])


def distinct_sets(row: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (row, hash) pairs in sorted order, hashes cut to HASH_BITS; rows must be below 4096."""
    key = np.sort((row.astype(np.uint64) << np.uint64(HASH_BITS)) | (h >> np.uint64(64 - HASH_BITS)))
    if len(key):
        key = key[np.concatenate(([True], key[1:] != key[:-1]))]
    return (key >> np.uint64(HASH_BITS)).astype(np.int64), key & np.uint64((1 << HASH_BITS) - 1)

"""Hashes of word shingles over whole text columns, computed on Arrow buffers.

A word is a run of bytes other than space and ``\\t\\n\\v\\f\\r``; ``A-Z`` count as
lower case.  A text with fewer words than a shingle has one shingle, its whole
word sequence; a null or blank text has none.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are hashed at a time; one longer text is a slice of its own.
SLICE_BYTES = 1 << 18

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
_STEP = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: A code for each byte value, and one that takes ``A-Z`` for lower case.
EXACT_BYTES = mix((np.arange(256, dtype=np.uint64) + np.uint64(1)) * np.uint64(_STEP))
_BYTE = EXACT_BYTES.copy()
_BYTE[ord("A") : ord("Z") + 1] = _BYTE[ord("a") : ord("z") + 1]


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number modulo 2**64, and of its inverse."""
    tables = []
    for base in (_STEP, pow(_STEP, -1, 1 << 64)):
        table = np.full(n, base, np.uint64)
        table[0] = 1
        tables.append(np.multiply.accumulate(table))
    return tables[0], tables[1]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and the bounds of its rows; a null is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, bounds, data = column.buffers()
    bounds = np.frombuffer(bounds, np.int64, len(column) + 1, column.offset * 8)
    return np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8), bounds


def row_slices(bounds: np.ndarray, most_rows: int | None = None) -> Iterator[tuple[int, int]]:
    """Consecutive row ranges of at most ``SLICE_BYTES`` bytes, or of one longer row."""
    row, rows = 0, len(bounds) - 1
    while row < rows:
        end = int(np.searchsorted(bounds, bounds[row] + SLICE_BYTES, side="right")) - 1
        end = min(max(end, row + 1), rows, row + (most_rows or rows))
        yield row, end
        row = end


def run_hashes(data: np.ndarray, bounds: np.ndarray, breaks: np.ndarray, codes: np.ndarray = _BYTE) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each run of bytes between ``breaks`` and row ends, and where the runs start.

    ``bounds`` start at 0; ``breaks`` tells for each byte value if it parts runs.
    """
    solid = ~breaks[data]
    starts = solid.copy()
    starts[1:] &= ~solid[:-1]
    first = bounds[:-1][bounds[:-1] < bounds[1:]]
    starts[first] = solid[first]
    at = np.flatnonzero(starts)
    if not len(at):
        return np.empty(0, np.uint64), at
    size = 1 << max(18, int(len(data) - 1).bit_length())
    power, inverse = _powers(size)
    codes = np.where(breaks, np.uint64(0), codes)
    sums = np.add.reduceat(codes[data] * power[: len(data)], at)
    return mix(sums * inverse[at]), at


def word_hashes(data: np.ndarray, bounds: np.ndarray, space: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray]:
    """A hash per word, and each row's bounds in that array."""
    hashes, at = run_hashes(data, bounds, space)
    return hashes, np.searchsorted(at, bounds)


def shingle_hashes(data: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every row's shingles in text order, and each row's bounds in them."""
    words, ends = word_hashes(data, bounds)
    counts = np.diff(ends)
    sizes = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    out_bounds = np.concatenate([[0], np.cumsum(sizes)])
    at = np.arange(out_bounds[-1]) + np.repeat(ends[:-1] - out_bounds[:-1], sizes)
    used = np.repeat(np.minimum(counts, width), sizes)
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    total = used.astype(np.uint64)
    for k in range(width):
        total = total * np.uint64(_STEP) + np.where(k < used, padded[at + k], np.uint64(0))
    return mix(total), out_bounds


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each row of a text column."""
    data, bounds = text_bytes(column)
    for a, b in row_slices(bounds):
        hashes, ends = shingle_hashes(data[bounds[a] : bounds[b]], bounds[a : b + 1] - bounds[a], width)
        for i in range(b - a):
            yield np.unique(hashes[ends[i] : ends[i + 1]])

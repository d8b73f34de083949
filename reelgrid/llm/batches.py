"""Vectorised splitting and hashing of text inside Arrow batches.

Python stages of this package receive Arrow batches from ``mapInArrow`` and
work on the UTF-8 bytes of whole runs of documents at once.  Null texts count
as empty.  Hashes are 64-bit and depend only on the hashed bytes, so they are
the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

# Text handled at once, in bytes; a longer single document is handled whole.
CHUNK_BYTES = 1024 * 1024
# The same for steps that hash each word or piece, which takes up to 70 times the text's size for a moment.
HASHED_BYTES = 256 * 1024

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (a bijection)."""
    v = values ^ (values >> np.uint64(30))
    v = v * np.uint64(0xBF58476D1CE4E5B9)
    v ^= v >> np.uint64(27)
    v *= np.uint64(0x94D049BB133111EB)
    return v ^ (v >> np.uint64(31))


_CODE = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
_CODE_LOWER = _CODE[_LOWER]


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, for positions below `size`."""
    out = []
    for base in (_BASE, _BASE_INVERSE):
        steps = np.full(size, base, dtype=np.uint64)
        steps[0] = 1
        out.append(np.cumprod(steps, dtype=np.uint64))
    return out[0], out[1]


class Hasher:
    """Hashes of byte ranges of one buffer, each in constant time."""

    def __init__(self, data: np.ndarray, lower: bool = False):
        size = next((most + 1 for most in (HASHED_BYTES, CHUNK_BYTES) if len(data) <= most), 1 << len(data).bit_length())
        powers, self._inverse = _powers(size)
        self._prefix = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum((_CODE_LOWER if lower else _CODE)[data] * powers[:len(data)],
                  dtype=np.uint64, out=self._prefix[1:])

    def ranges(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._prefix[ends] - self._prefix[starts]) * self._inverse[starts])


def text_runs(column: pa.Array, limit: int = CHUNK_BYTES,
              most_rows: int | None = None) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of rows with about `limit` bytes, and at most `most_rows` rows: first row, end row, bytes, row offsets."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    rows = len(column)
    if not rows:
        return
    at = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + rows + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    low = 0
    while low < rows:
        high = min(rows, low + (most_rows or rows), max(low + 1, int(np.searchsorted(at, at[low] + limit, "right")) - 1))
        yield low, high, raw[at[low]:at[high]], at[low:high + 1] - at[low]
        low = high
    pa.default_memory_pool().release_unused()  # several workers share an executor's memory


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words (runs without ASCII white space): start and end byte, and the row of each.

    Also usable for counting: ``np.bincount(row, minlength=rows)``.
    """
    inside = np.zeros(len(data) + 2, dtype=bool)
    np.logical_not(_SPACE[data], out=inside[1:-1])
    first = inside[1:-1] & ~inside[:-2]
    last = inside[1:-1] & ~inside[2:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    first[cuts] = inside[1:-1][cuts]
    last[cuts - 1] = inside[1:-1][cuts - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


def shingles(hashes: np.ndarray, row: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first word's index of every `size`-word window that stays within a row."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(count, dtype=np.uint64)
    for k in range(size):
        total = total * _BASE + hashes[k:k + count]
    at = np.flatnonzero(row[:count] == row[size - 1:])
    return mix(total[at]), at

"""Splitting text into the pieces within which byte-level BPE merges.

The split follows the published pattern of byte-level BPE vocabularies
(``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``),
stated here as rules on runs of equal character classes so that it can be
applied to megabytes of text at once.  :class:`PieceCache` then encodes each
distinct piece once per worker and assembles the token ids of whole batches.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pandas as pd
import regex

from .batches import Hasher

LETTER, NUMBER, OTHER, SPACE = 0, 1, 2, 3
# Distinct pieces remembered by a worker before it starts afresh, about 150 bytes each.
CACHE_PIECES = 200_000
# Code points classified at once; divides their number.
CLASS_BLOCK = 0x1000


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """The character class of every code point.

    Built a block at a time: a string object for each code point would take 80 MB in every worker at once.
    """
    out = np.full(0x110000, OTHER, dtype=np.uint8)
    for low in range(0, 0x110000, CLASS_BLOCK):
        block = np.arange(low, low + CLASS_BLOCK, dtype="<u4").tobytes().decode("utf-32-le", "surrogatepass")
        for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\p{White_Space}+")):
            for found in regex.finditer(pattern, block):
                out[low + found.start():low + found.end()] = kind
    return out


def piece_starts(data: np.ndarray, offsets: np.ndarray, special: bytes = b"") -> np.ndarray:
    """Byte positions where pieces start; pieces never cross rows.

    Each occurrence of `special` is a piece of its own, cut out before the rest is split.
    """
    if not len(data):
        return np.zeros(0, np.int64)
    raw = data.tobytes()
    points = np.frombuffer(raw.decode("utf-8").encode("utf-32-le"), dtype=np.uint32)
    at = np.flatnonzero((data & 0xC0) != 0x80)
    size = len(points)
    kind = _classes()[points]
    cut = np.zeros(size + 3, dtype=bool)  # where a row or a special piece begins or ends
    cut[np.searchsorted(at, offsets)] = True
    cut[size:] = True
    inner = []
    found = raw.find(special) if special else -1
    while found >= 0:
        row = np.searchsorted(offsets, found, "right")
        if found + len(special) <= offsets[row]:
            low = int(np.searchsorted(at, found))
            cut[[low, low + len(special)]] = True
            inner.append(low)
            found = raw.find(special, found + len(special))
        else:
            found = raw.find(special, found + 1)
    start = cut.copy()
    start[1:size] |= kind[1:] != kind[:-1]
    # The last of several white-space characters before a word stands alone, or joins it if it is a blank.
    final = np.flatnonzero((kind[:-1] == SPACE) & (kind[1:] != SPACE) & ~cut[1:size])
    start[final] = True
    start[final[points[final] == 0x20] + 1] = False
    # An apostrophe that starts a piece takes a contraction's letters with it.
    quote = np.flatnonzero((points == 0x27) & start[:size] & ~cut[1:size + 1])
    if len(quote):
        padded = np.concatenate([points, np.zeros(2, np.uint32)])
        one, two = padded[quote + 1], padded[quote + 2]
        single = np.isin(one, [ord(c) for c in "stmd"])
        double = ~cut[quote + 2] & (((one == ord("r")) & (two == ord("e"))) | ((one == ord("v")) & (two == ord("e")))
                                    | ((one == ord("l")) & (two == ord("l"))))
        start[quote[single | double] + 1] = False
        start[quote[single] + 2] = True
        start[quote[double] + 3] = True
    for low in inner:
        start[low + 1:low + len(special)] = False
    return at[np.flatnonzero(start[:size])]


class PieceCache:
    """Token ids of text, from an encoder of single pieces that runs once per distinct piece.

    `split(data, offsets, special)` gives the byte positions where pieces start, those of rows with text among them.
    """

    def __init__(self, encode: Callable[[list[bytes]], list[list[int]]], special: bytes = b"",
                 capacity: int = CACHE_PIECES, split: Callable[..., np.ndarray] = piece_starts):
        self._encode, self._special, self._capacity, self._split = encode, special, capacity, split
        self._clear()

    def _clear(self) -> None:
        self._index: dict[int, int] = {}
        self._bounds = np.zeros(1024, dtype=np.int64)
        self._ids = np.zeros(4096, dtype=np.uint32)

    def _add(self, keys: list[int], pieces: list[bytes]) -> None:
        encoded = self._encode(pieces)
        known = len(self._index)
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
        end = self._bounds[known] + lengths.cumsum()
        while known + len(keys) + 1 > len(self._bounds):
            self._bounds = np.concatenate([self._bounds, np.zeros_like(self._bounds)])
        while end[-1] > len(self._ids):
            self._ids = np.concatenate([self._ids, np.zeros_like(self._ids)])
        self._ids[self._bounds[known]:end[-1]] = [i for ids in encoded for i in ids]
        self._bounds[known + 1:known + 1 + len(keys)] = end
        self._index.update(zip(keys, range(known, known + len(keys))))

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all rows one after another, and the offsets of the rows in them."""
        starts = self._split(data, offsets, self._special)
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        ends = np.append(starts[1:], len(data))
        codes, distinct = pd.factorize(Hasher(data).ranges(starts, ends))
        if len(self._index) > self._capacity:
            self._clear()
        keys = distinct.tolist()
        known = self._index
        missing = [i for i, key in enumerate(keys) if key not in known]
        if missing:
            first = np.full(len(keys), -1, dtype=np.int64)
            first[codes[::-1]] = np.arange(len(codes))[::-1]
            raw = data.tobytes()
            spots = first[missing]
            self._add([keys[i] for i in missing],
                      [raw[a:b] for a, b in zip(starts[spots].tolist(), ends[spots].tolist())])
        index = np.fromiter(map(self._index.__getitem__, keys), np.int64, len(keys))[codes]
        low = self._bounds[index]
        size = self._bounds[index + 1] - low
        end = size.cumsum()
        ids = self._ids[np.repeat(low - (end - size), size) + np.arange(end[-1])]
        return ids, np.concatenate([[0], end])[np.searchsorted(starts, offsets)]

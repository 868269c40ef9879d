"""A minimal perfect hash: n known keys get the numbers 0 to n - 1."""

from __future__ import annotations

import numpy as np

from reelframe.llm.texthash import mix


class PerfectHash:
    """Numbers for distinct 64-bit keys, from bit arrays instead of a table of keys.

    Each level hashes the keys that are left into twice as many places.  A key
    alone in its place keeps it, and its number counts the kept places before
    it; the others go on to the next level.  The keys are stored by number, so
    that ``lookup`` can tell a foreign key.
    """

    def __init__(self, keys: np.ndarray):
        left = np.unique(keys.astype(np.uint64))
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        self.keys = np.zeros(len(left), np.uint64)
        placed = 0
        while len(left):
            place = self._places(left, len(self.levels), 2 * len(left))
            single = np.bincount(place, minlength=2 * len(left)) == 1
            number = placed + np.cumsum(single) - single
            self.levels.append((single, number.astype(np.int32)))
            here = single[place]
            self.keys[number[place[here]]] = left[here]
            placed += int(here.sum())
            left = left[~here]

    @staticmethod
    def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        seed = np.uint64((level + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
        return (mix(keys + seed) % np.uint64(size)).astype(np.int64)

    def __len__(self) -> int:
        return len(self.keys)

    def lookup(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; a key that the hash was not built from raises KeyError."""
        keys = keys.astype(np.uint64)
        out = np.full(len(keys), -1, np.int64)
        left = np.arange(len(keys))
        for level, (single, number) in enumerate(self.levels):
            place = self._places(keys[left], level, len(single))
            here = single[place]
            out[left[here]] = number[place[here]]
            left = left[~here]
        if len(left) or (self.keys[out] != keys).any():
            raise KeyError("a key that the hash was not built from")
        return out

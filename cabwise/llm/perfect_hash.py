"""A minimal perfect hash: numbers a known set of keys from 0 without gaps, in about four bits a key."""

from __future__ import annotations

import numpy as np

from cabwise.llm.words import MULTIPLIER, mixed


class PerfectHash:
    """Each level is a row of bits that the keys left over are thrown at; a key that hits a bit alone keeps it.

    A key's number is the count of set bits before its own. Keys outside the set get any number, or one past the end,
    so callers compare the key stored under the number.
    """

    def __init__(self, sizes: list[int], bits: np.ndarray):
        self.sizes, self.bits = sizes, bits
        self.before = np.append(0, np.cumsum(np.bitwise_count(bits), dtype=np.int64))

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        """The function for distinct ``keys``."""
        sizes, levels = [], []
        while len(keys):
            size = (len(keys) * 3 // 2 | 63) + 1
            slots = cls._slots(keys, len(sizes), size)
            alone = np.bincount(slots, minlength=size) == 1
            levels.append(np.packbits(alone, bitorder="little").view("<u8"))
            sizes.append(size)
            keys = keys[~alone[slots]]
        return cls(sizes, np.concatenate(levels) if levels else np.empty(0, "<u8"))

    @staticmethod
    def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        seed = np.uint64(MULTIPLIER * (level + 1) % 2**64)
        return (mixed(keys.astype(np.uint64) ^ seed) % np.uint64(size)).astype(np.int64)

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; a key that no level holds gets the size of the set."""
        found = np.full(len(keys), self.before[-1])
        left, first = np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            slots = first + self._slots(keys[left], level, size)
            words, places = self.bits[slots >> 6], (slots & 63).astype(np.uint64)
            hit = (words >> places & np.uint64(1)).astype(bool)
            lower = words & ((np.uint64(1) << places) - np.uint64(1))
            found[left[hit]] = (self.before[slots >> 6] + np.bitwise_count(lower))[hit]
            left, first = left[~hit], first + size
        return found

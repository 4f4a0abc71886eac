"""A compressed full-text index over sequences of numbers, searched for many patterns at once."""

from __future__ import annotations

import numpy as np


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in sorted order; each pass doubles the length by which they are told apart."""
    _, rank = np.unique(text, return_inverse=True)
    rank, length = rank.astype(np.int64), 1
    while True:
        after = np.zeros(len(text), np.int64)
        after[:-length] = rank[length:] + 1
        key = rank * (len(text) + 1) + after
        order = np.argsort(key, kind="stable")
        new = np.concatenate(([0], np.cumsum(np.diff(key[order]) != 0)))
        rank[order] = new
        length *= 2
        if new[-1] == len(text) - 1 or length >= len(text):
            return order


class WaveletMatrix:
    """Counts how often a number occurs before a place, with one bit vector for each bit of the numbers."""

    def __init__(self, values: np.ndarray, bits: int):
        self.bits, self.zeros, self.words, self.before = bits, [], [], []
        for bit in reversed(range(bits)):
            ones = (values >> bit & 1).astype(bool)
            packed = np.packbits(ones, bitorder="little")
            words = np.zeros(len(values) // 64 + 1, np.uint64)
            words.view(np.uint8)[: len(packed)] = packed
            self.words.append(words)
            self.before.append(np.concatenate(([0], np.cumsum(np.bitwise_count(words), dtype=np.int64)[:-1])))
            self.zeros.append(int(len(values) - ones.sum()))
            values = np.concatenate((values[~ones], values[ones]))

    def descend(self, values: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Place in the last level of the first ``places`` entries equal to ``values``."""
        for level, bit in enumerate(reversed(range(self.bits))):
            word = places >> 6
            below = (np.uint64(1) << (places & 63).astype(np.uint64)) - np.uint64(1)
            ones = self.before[level][word] + np.bitwise_count(self.words[level][word] & below)
            places = np.where(values >> bit & 1, self.zeros[level] + ones, places - ones)
        return places


class FMIndex:
    """Burrows-Wheeler transform of ``text`` in a wavelet matrix, with the suffix order.

    ``text`` holds numbers from 0 and ends with 0, which no pattern contains.
    """

    def __init__(self, text: np.ndarray):
        self.order = suffix_order(text)
        size = int(text.max()) + 1
        self.first = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=size))))
        self.matrix = WaveletMatrix(text[self.order - 1], max(1, size.bit_length()))
        symbols = np.arange(size)
        self.origin = self.matrix.descend(symbols, np.zeros(size, np.int64))

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each row of ``patterns``: the range of suffixes, in sorted order, that begin with it.

        A pattern that is left with one suffix or none is not followed further; its range is returned as it is then.
        """
        last = patterns[:, -1]
        low, high = self.first[last], self.first[last + 1]
        active = np.flatnonzero(high - low > 1)
        for symbol in patterns.T[-2::-1]:
            symbol = symbol[active]
            shift = self.first[symbol] - self.origin[symbol]
            ends = self.matrix.descend(np.tile(symbol, 2), np.concatenate((low[active], high[active])))
            low[active], high[active] = shift + ends[: len(active)], shift + ends[len(active) :]
            active = active[high[active] - low[active] > 1]
        return low, high

"""Finds benchmark items in documents through SimHash fingerprints of item-sized windows.

An item and a window that are alike have fingerprints a few bits apart. Fingerprints are cut into blocks, and each item
is filed under every value that a block can take with its share of the allowed errors, so a window that looks up its own
blocks meets every item within :data:`RADIUS` bits. What it meets is confirmed on the exact weights of the shingles.
"""

from __future__ import annotations

import string
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabwise.llm.words import window_hashes, word_hashes

BITS = 64
BLOCKS = 8
ERRORS = 2
#: Windows at the similarity limit differ in about 10 bits, with a deviation of 3.
RADIUS = BLOCKS * (ERRORS + 1) - 1
_PUNCTUATION = bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation))
#: Every change of up to ERRORS bits to a block.
_CHANGES = [sum(1 << b for b in bits) for n in range(ERRORS + 1) for bits in combinations(range(BITS // BLOCKS), n)]


def shingles(text: str | None, size: int) -> np.ndarray:
    """Hashes of the runs of ``size`` words, in order, without case and ASCII punctuation."""
    plain = (text or "").lower().encode("utf-8", "surrogatepass").translate(_PUNCTUATION)
    return window_hashes(word_hashes(plain), size)


def fingerprints(hashes: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """SimHash of each window of ``length`` shingles: per bit, what most of its shingles have."""
    rows = hashes[starts[:, None] + np.arange(length)]
    bits = np.unpackbits(rows.view(np.uint8).reshape(len(starts), length, 8), axis=2, bitorder="little")
    major = 2 * bits.sum(1, dtype=np.int64) > length
    return np.packbits(major, axis=1, bitorder="little").view(np.uint64)[:, 0]


def similarity(one: Counter, other: Counter) -> float:
    """Weighted Jaccard: a shingle weighs as often as it occurs."""
    common = sum((one & other).values())
    return common / (sum(one.values()) + sum(other.values()) - common)


class ItemIndex:
    """A block of benchmark items: their shingles, fingerprints and the buckets of each fingerprint block."""

    def __init__(self, items: list[tuple[int, str]], size: int):
        self.ids, self.weights, self.prints = [], [], []
        places: dict[int, set[tuple[int, int]]] = defaultdict(set)
        self.buckets: dict[tuple[int, int], list[int]] = defaultdict(list)
        for item_id, text in items:
            hashes = shingles(text, size)
            if not len(hashes):
                continue
            print_ = fingerprints(hashes, np.zeros(1, np.int64), len(hashes))[0]
            for block in range(BLOCKS):
                value = int(print_) >> block * (BITS // BLOCKS) & (1 << BITS // BLOCKS) - 1
                for change in _CHANGES:
                    self.buckets[block, value ^ change].append(len(self.ids))
            for at, value in enumerate(hashes.tolist()):
                places[value].add((len(hashes), at))
            self.ids.append(item_id)
            self.weights.append(Counter(hashes.tolist()))
            self.prints.append(print_)
        self.prints = np.array(self.prints, np.uint64)
        self.places = dict(places)
        # One flag for each value of the low 22 bits: most shingles of a corpus are in no item.
        self.flags = np.zeros(1 << 22, bool)
        self.flags[np.fromiter(places, np.uint64, len(places)) & np.uint64((1 << 22) - 1)] = True

    def find(self, hashes: np.ndarray, least: float) -> dict[int, tuple[float, int]]:
        """Each item found in a document, with the similarity and first shingle of its best window."""
        hits = np.flatnonzero(self.flags[hashes & np.uint64((1 << 22) - 1)])
        # A window like an item shares shingles with it: look only at windows that line up with one.
        windows = defaultdict(set)
        for hit in hits.tolist():
            for length, at in self.places.get(int(hashes[hit]), ()):
                windows[min(length, len(hashes))].add(max(0, min(hit - at, len(hashes) - length)))
        found: dict[int, tuple[float, int]] = {}
        for length, starts in windows.items():
            order = np.array(sorted(starts), np.int64)
            for start, print_ in zip(order.tolist(), fingerprints(hashes, order, length), strict=True):
                met = set()
                for block in range(BLOCKS):
                    value = int(print_) >> block * (BITS // BLOCKS) & (1 << BITS // BLOCKS) - 1
                    met.update(self.buckets.get((block, value), ()))
                near = np.fromiter(met, np.int64, len(met))
                near = near[np.bitwise_count(self.prints[near] ^ print_) <= RADIUS]
                weights = Counter(hashes[start : start + length].tolist()) if len(near) else None
                for item in near.tolist():
                    alike = similarity(self.weights[item], weights)
                    best, at = found.get(item, (0.0, 0))
                    if alike >= least and (alike, -start) > (best, -at):
                        found[item] = (alike, start)
        return found


def find_benchmark_items(
    docs: DataFrame, items: DataFrame, size: int = 5, least: float = 0.8, items_at_once: int = 20_000
) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``. A document holds an item if a window
    of as many ``size``-word shingles as the item has reaches a weighted similarity of ``least`` with it. Returns
    ``doc_id, item_id, similarity, start``: the best window and the number of words before it. Texts of fewer than
    ``size`` words, empty and null ones hold nothing and are not found. The benchmark is sent to the tasks in blocks of
    ``items_at_once``; each block meets all documents. Repeated items and documents give repeated pairs.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    schema = "doc_id long, item_id long, similarity double, start long"
    result, block = None, []

    def pairs(index: ItemIndex) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            known = shared.value
            for batch in batches:
                rows = []
                for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                    found = known.find(shingles(text, size), least)
                    rows += [(doc_id, known.ids[item], alike, at) for item, (alike, at) in found.items()]
                yield pd.DataFrame(rows, columns=["doc_id", "item_id", "similarity", "start"])

        return docs.mapInPandas(run, schema)

    rows = items.where("text is not null").select(F.col("item_id").cast("long"), "text").toLocalIterator()
    for row in rows:
        block.append(tuple(row))
        if len(block) == items_at_once:
            result = pairs(ItemIndex(block, size)) if result is None else result.union(pairs(ItemIndex(block, size)))
            block = []
    if block or result is None:
        last = pairs(ItemIndex(block, size))
        result = last if result is None else result.union(last)
    return result

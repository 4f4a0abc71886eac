"""Packs tokenized documents into training sequences of a fixed length, leaving as little room as possible.

What matters for packing is only how many pieces there are of each length, and there are at most as many lengths as a
sequence has tokens. A grouping genetic algorithm therefore works on *bins with multiplicities*: a solution says how
often each combination of lengths is used. Its size is bounded however large the corpus is. Islands evolve solutions in
parallel Spark tasks and exchange their best ones; the best of all is then laid out over the pieces.
"""

from __future__ import annotations

import base64
import json
import os
import random
import zlib
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabwise.llm.saved import saved

#: How the vocabulary's texts are cut before pairs are merged.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT, END_OF_TEXT_ID = "<|endoftext|>", 50256

#: A bin: its lengths, largest first. A solution: how often each bin is used.
Bin = tuple[int, ...]
Solution = dict[Bin, int]


def tokenizer(ranks: str):
    """The function from a text to its token ids, for a vocabulary given as lines of token and rank."""
    import tiktoken

    merges = {base64.b64decode(token): int(rank) for token, rank in map(str.split, ranks.splitlines())}
    special = {END_OF_TEXT: END_OF_TEXT_ID}
    encoding = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=merges, special_tokens=special)
    return lambda text: encoding.encode_to_numpy(text, allowed_special="all")


def _pieces(ranks: str, capacity: int, end_id: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = tokenizer(ranks)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = np.append(encode(text or ""), end_id).astype("<u4")
                count = len(ids)
                start, piece = 0, 0
                while start < count:
                    # The first piece takes what the full ones after it leave.
                    length = (count - start - 1) % capacity + 1
                    crc = zlib.crc32(ids[start : start + length])
                    rows.append((doc_id, piece, start, length, crc))
                    start, piece = start + length, piece + 1
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    return run


def best_fit(counts: dict[int, int], capacity: int, order: list[int] | None = None) -> Solution:
    """Puts each length, largest first unless ``order`` says otherwise, into the fullest bin that has room."""
    open_: dict[int, Solution] = {capacity: {}}
    rooms: list[int] = []
    for length in order or sorted(counts, reverse=True):
        left = counts.get(length, 0)
        while left:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                each = min(left, capacity // length)
                bin_, uses, room = (length,) * each, left // each, capacity - each * length
            else:
                bins = open_[rooms[at]]
                old, there = bins.popitem()
                uses, each, room = min(left, there), 1, rooms[at] - length
                if there > uses:
                    bins[old] = there - uses
                elif not bins:
                    del open_[rooms[at]], rooms[at]
                bin_ = tuple(sorted((*old, length), reverse=True))
            if room not in open_ or (room not in rooms and room != capacity):
                open_.setdefault(room, {})
                insort(rooms, room)
            open_[room][bin_] = open_[room].get(bin_, 0) + uses
            left -= uses * each
    return {bin_: uses for bins in open_.values() for bin_, uses in bins.items()}


def fitness(solution: Solution, capacity: int) -> tuple[int, float]:
    """Fewer bins are better; among equals, one full and one poor bin are better than two middling ones."""
    return -sum(solution.values()), sum(uses * (sum(b) / capacity) ** 2 for b, uses in solution.items())


def crossover(one: Solution, other: Solution, counts: dict[int, int], capacity: int, rng: random.Random) -> Solution:
    """Injects well-filled bins of ``other`` into ``one``; what then lacks pieces is dissolved and best-fitted."""
    full = [b for b in other if sum(b) >= capacity - rng.choice((0, 1, 4))]
    injected = rng.sample(full, rng.randint(len(full) // 4, len(full))) if full else []
    left, child = Counter(counts), Counter()
    kept = sorted(one, key=lambda b: (-sum(b), rng.random()))
    for source, bins in ((other, injected), (one, [b for b in kept if sum(b) >= capacity - 8])):
        for bin_ in bins:
            need = Counter(bin_)
            uses = min(source[bin_], *(left[length] // n for length, n in need.items()))
            if uses:
                child[bin_] += uses
                for length, n in need.items():
                    left[length] -= uses * n
    for bin_, uses in best_fit({k: n for k, n in left.items() if n}, capacity).items():
        child[bin_] += uses
    return dict(child)


def evolve(population: list[Solution], counts: dict[int, int], capacity: int, seed: int, steps: int) -> list[Solution]:
    """One island's turn: each child replaces the worst member if it is better. Best first."""
    rng = random.Random(seed)
    while len(population) < 4:
        order = sorted(counts, key=lambda length: -length * rng.uniform(0.8, 1.25))
        population.append(best_fit(counts, capacity, order))
    rank = lambda solution: fitness(solution, capacity)
    for _ in range(steps):
        one, other = rng.sample(population, 2)
        population.append(crossover(one, other, counts, capacity, rng))
        population.sort(key=rank, reverse=True)
        population.pop()
    return population


def packed_bins(
    pieces: DataFrame, capacity: int, islands: int = 4, migrations: int = 2, steps: int = 8
) -> Solution:
    """The best solution found for the lengths in ``pieces``."""
    rows = pieces.groupBy("length").count().collect()
    counts = {row["length"]: row["count"] for row in rows if row["length"] < capacity}
    full = {(capacity,): row["count"] for row in rows if row["length"] == capacity}
    best = best_fit(counts, capacity)
    elites = [best]
    for turn in range(migrations):
        if -sum(n * length for length, n in counts.items()) // capacity == -sum(best.values()):
            break  # no solution has fewer bins

        def island(batches: Iterator[pd.DataFrame], turn=turn, elites=elites) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for seed in batch["id"]:
                    found = evolve(list(elites), counts, capacity, int(seed) + islands * turn, steps)[0]
                    yield pd.DataFrame({"solution": [json.dumps(list(found.items()))]})

        found = pieces.sparkSession.range(0, islands, 1, islands).mapInPandas(island, "solution string").collect()
        elites += [{tuple(b): n for b, n in json.loads(row["solution"])} for row in found]
        elites = sorted(elites, key=lambda s: fitness(s, capacity), reverse=True)[:3]
        best = elites[0]
    return best | full


def _laid_out(solution: Solution):
    """Where the n-th piece of each length goes: runs of pieces that fill the same place of successive bins."""
    used, rows, first = Counter(), [], 0
    for bin_, uses in solution.items():
        offset = 0
        for length in bin_:
            rows.append((length, used[length], first, offset))
            used[length] += uses
            offset += length
        first += uses
    lengths, starts, firsts, offsets = (np.array(x, np.int64) for x in zip(*sorted(rows), strict=True))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        begins = (lengths << 44) + starts
        for batch in batches:
            nth = batch.pop("nth").to_numpy()
            at = np.searchsorted(begins, (batch["length"].to_numpy() << 44) + nth, "right") - 1
            yield batch.assign(sequence_id=firsts[at] + nth - starts[at], offset=offsets[at])

    return run


def pack_documents(
    docs: DataFrame, tokenizer_dir: str | None = None, capacity: int = 1024, end_id: int = 2
) -> DataFrame:
    """Tokenizes ``docs`` (``doc_id``, ``text``), ends each with ``end_id`` and packs all into few sequences.

    ``tokenizer_dir`` holds ``byte_bpe_50k.tiktoken``; it defaults to the environment variable ``TOKENIZER_DIR``.
    Only documents longer than ``capacity`` are cut: into full pieces after a first one with the rest. Returns for
    each piece ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``. A null or empty text is the end
    token alone. Repeated rows are packed each on their own. An empty table gives an empty result.
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")) as file:
        ranks = file.read()
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    pieces = saved(docs.mapInPandas(_pieces(ranks, capacity, end_id), schema), "pieces")
    solution = packed_bins(pieces, capacity)
    if not solution:
        return pieces.selectExpr("*", "0L as sequence_id", "0L as offset")

    # Pieces of one length are numbered in small groups, since one length may hold most of them.
    groups = max(1, pieces.count() // 50_000)
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy("length", "part").agg(F.count("*").alias("n")).select(
        "length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")
    )
    within = Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32")
    numbered = dealt.withColumn("nth", F.row_number().over(within) - 1).join(sizes, ["length", "part"])
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    return numbered.select(*columns, (F.col("nth") + F.col("before")).alias("nth")).mapInPandas(
        _laid_out(solution), schema + ", sequence_id long, offset long"
    )

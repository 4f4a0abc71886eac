"""Scores documents by how much better a model of good text predicts them than a model of all text.

Both models are bigram models of the same form over the words of the corpus, so a document's difference in cross-entropy
tells its closeness to the target text and not its difficulty.

Every word and every pair of words has its own count, however many there are. Documents are dealt into blocks; a block sends
each of its words and pairs once to the shard that counts it, and gets the counts over the whole corpus back. So no task
holds more than one block or shard, and a very common word costs one entry a block.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabwise.llm.words import ascii_lower, window_hashes, word_hashes

#: Context of a text's first word.
START = np.uint64(0x5851F42D4C957F2D)
#: Counts of each word or pair: in all text and in the target text, then how often a text ends with it in either.
COUNTS = 4


class Block(NamedTuple):
    """The words and pairs of some texts."""

    #: Sorted hashes of all different words and pairs.
    keys: np.ndarray
    #: Places in ``keys`` of the texts' words in turn, each text after a ``START``.
    chain: np.ndarray
    #: Places in ``keys`` of each word's pair with what stands before it.
    pairs: np.ndarray
    #: Which entries of ``chain`` are words, and which text each of them is in.
    words: np.ndarray
    texts: np.ndarray
    #: The last entry of each text in ``chain``.
    last: np.ndarray


def read_block(texts: list[str | None]) -> Block:
    """Hashes the texts of a block; the order of the texts does not change ``keys``."""
    chains = [np.append(START, word_hashes(ascii_lower(text or ""))) for text in texts]
    lengths = np.array([len(chain) for chain in chains], np.int64)
    chain = np.concatenate([np.empty(0, np.uint64), *chains])
    inside = np.ones(len(chain), bool)
    inside[np.cumsum(lengths) - lengths] = False
    words = np.flatnonzero(inside)
    pairs = window_hashes(chain, 2)[words - 1]
    keys, places = np.unique(np.concatenate((chain, pairs)), return_inverse=True)
    which = np.repeat(np.arange(len(texts)), lengths)[words]
    return Block(keys, places[: len(chain)], places[len(chain) :], words, which, np.cumsum(lengths) - 1)


def _packed(counts: np.ndarray) -> bytes:
    """Counts are mostly small: bytes of equal weight lie together, so that the upper ones take no room."""
    planes = np.ascontiguousarray(counts.astype(np.int64).reshape(-1, 1).view(np.uint8).T)
    return pa.compress(planes, codec="zstd", asbytes=True)


def _unpacked(packed: bytes, size: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(packed, 8 * COUNTS * size, codec="zstd"), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view(np.int64).reshape(COUNTS, size)


def _count(block: Block, chosen: np.ndarray) -> list[np.ndarray]:
    """How often each key stands in the chosen texts, and how many of them end with it."""
    size = len(block.keys)
    words = block.chain[np.repeat(chosen, np.diff(block.last, prepend=-1))]
    pairs = block.pairs[chosen[block.texts]]
    return [
        np.bincount(words, minlength=size) + np.bincount(pairs, minlength=size),
        np.bincount(block.chain[block.last[chosen]], minlength=size),
    ]


def _block_counts(shards: int):
    """Counts the words and pairs of a block, cut into ``shards`` equal ranges of hashes."""
    edges = np.array([(i << 64) // shards for i in range(1, shards)], np.uint64)

    def run(rows: pa.Table) -> pa.Table:
        docs, marks = rows.filter(pc.invert(rows["good"])), rows.filter(rows["good"])
        block = read_block(docs["text"].to_pylist())
        target = pc.is_in(docs["doc_id"], marks["doc_id"]).to_numpy()
        counts = np.stack([*_count(block, np.ones(len(target), bool)), *_count(block, target)])
        cuts = [0, *np.searchsorted(block.keys, edges).tolist(), len(block.keys)]
        parts = [(i, a, b) for i, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)) if a < b]
        return pa.table({
            "shard": pa.array([i for i, _, _ in parts], pa.int64()),
            "block": pa.array([rows["block"][0].as_py()] * len(parts), pa.int64()),
            "keys": pa.array([block.keys[a:b].tobytes() for _, a, b in parts], pa.binary()),
            "counts": pa.array([_packed(counts[:, a:b]) for _, a, b in parts], pa.binary()),
        })

    return run


def _corpus_counts(rows: pa.Table) -> pa.Table:
    """Adds up a shard's counts over all blocks, and gives each block those of its own words and pairs."""
    keys = [np.frombuffer(own, np.uint64) for own in rows["keys"].to_pylist()]
    sizes = [len(own) for own in keys]
    counts = np.concatenate([_unpacked(own, n) for own, n in zip(rows["counts"].to_pylist(), sizes, strict=True)], 1)
    different, places = np.unique(np.concatenate(keys), return_inverse=True)
    # Sums of whole numbers are exact in floating point up to 2^53.
    sums = np.stack([np.bincount(places, own, len(different)) for own in counts]).astype(np.int64)
    ends = np.cumsum(sizes).tolist()
    return pa.table({
        "block": rows["block"], "shard": rows["shard"], "size": pa.array(sizes, pa.int64()),
        "counts": pa.array([_packed(sums[:, places[end - n : end]]) for n, end in zip(sizes, ends, strict=True)], pa.binary()),
    })


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The different words of each batch, and the number of words of each document."""
    for batch in batches:
        words = [word_hashes(ascii_lower(text or "")) for text in batch["text"].to_pylist()]
        different = np.unique(np.concatenate([np.empty(0, np.uint64), *words])).view(np.int64)
        for ids, sizes, is_word in ((pa.array(different), np.zeros(len(different), np.int64), True),
                                    (batch["doc_id"], np.array([len(own) for own in words], np.int64), False)):
            yield pa.record_batch({"id": ids, "n": pa.array(sizes), "is_word": pa.array(np.full(len(sizes), is_word))})


def _in_own_text(block: Block, places: np.ndarray) -> np.ndarray:
    """For each word's entry in ``places``, how often its text has the same entry."""
    _, which, times = np.unique(block.texts * len(block.keys) + places, return_inverse=True, return_counts=True)
    return times[which]


def _score(vocabulary: int, totals: tuple[int, int], mix: float):
    """Losses of a block's documents, from the counts of its words and pairs over the whole corpus."""

    def run(rows: pa.Table, counted: pa.Table) -> pa.Table:
        docs = rows.filter(pc.invert(rows["good"]))
        block = read_block(docs["text"].to_pylist())
        parts = counted.sort_by("shard")
        parts = zip(parts["counts"].to_pylist(), parts["size"].to_pylist(), strict=True)
        counts = np.concatenate([np.empty((COUNTS, 0), np.int64), *(_unpacked(*part) for part in parts)], 1)
        n_tokens = np.bincount(block.texts, minlength=len(docs))
        word, before, losses = block.chain[block.words], block.chain[block.words - 1], []
        in_target = pc.is_in(docs["doc_id"], rows.filter(rows["good"])["doc_id"]).to_numpy()
        own = [_in_own_text(block, places) for places in (word, before, block.pairs, np.zeros_like(word))]
        for (all_, ends), total, counted_in in ((counts[:2], totals[0], True), (counts[2:], totals[1], in_target[block.texts])):
            own_word, own_before, own_pair, own_size = (part * counted_in for part in own)
            chance = mix * (all_[block.pairs] - own_pair) / np.maximum((all_ - ends)[before] - own_before, 1)
            chance += (1 - mix) * (all_[word] - own_word + 1) / (total - own_size + vocabulary)
            loss = np.bincount(block.texts, -np.log(chance), len(docs)) / np.maximum(n_tokens, 1)
            losses.append(pa.array(loss, mask=n_tokens == 0))
        return pa.table({
            "doc_id": docs["doc_id"], "n_tokens": pa.array(n_tokens, pa.int64()),
            "target_loss": losses[1], "background_loss": losses[0],
        })

    return run


def cross_entropy_difference(docs: DataFrame, good: DataFrame, mix: float = 0.6, block_words: int = 1_250_000) -> DataFrame:
    """Per-token losses of each document under both models, and their difference.

    ``docs`` has ``doc_id`` and ``text``; ``good`` has the ``doc_id`` of documents that form the target text. All of
    ``docs`` is counted for the background and all good documents for the target. Both models give a word the chance
    ``mix * pair / before + (1 - mix) * (word + 1) / (all + vocabulary)``: the counts of the word with the one before
    it, of the one before it with any word after it, of the word, of all words, and of the corpus's different words.
    A document's own text is taken out of both models before it is scored, so it gains nothing from being good or long.
    ``block_words`` is the mean number of words in a block of documents.

    Returns ``doc_id, n_tokens, target_loss, background_loss, score``: natural-log losses a token, and the first
    less the second (lower is closer to the target). A text without words has null losses and score. Without good
    documents the target model is uniform. Repeated rows are scored each, and each knows the others.
    """
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    docs, good = docs.select(doc_id, "text"), good.select(doc_id).where("doc_id is not null")
    seen = docs.mapInArrow(_sizes, "id long, n long, is_word boolean").withColumn("good", F.lit(False))
    marks = good.select(F.col("doc_id").alias("id"), F.lit(0).cast("long"), F.lit(False), F.lit(True))
    seen = seen.union(marks).groupBy("is_word", "id").agg(F.sum("n").alias("n"), F.max("good").alias("good"))
    vocabulary, *totals = seen.agg(
        F.count_if("is_word"), F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum(F.when(F.col("good"), F.col("n"))), F.lit(0))
    ).first()

    blocks = 1 + totals[0] // block_words
    rows = docs.withColumn("good", F.lit(False)).union(good.select("doc_id", F.lit(None).cast("string"), F.lit(True)))
    # Documents without an id are never good, so their texts can deal them out.
    dealt = F.pmod(F.xxhash64(F.coalesce("doc_id", F.xxhash64("text"))), F.lit(blocks))
    rows = rows.withColumn("block", dealt.cast("long")).groupBy("block")
    counted = rows.applyInArrow(_block_counts(blocks), "shard long, block long, keys binary, counts binary")
    counted = counted.groupBy("shard").applyInArrow(_corpus_counts, "block long, shard long, size long, counts binary")
    scored = rows.cogroup(counted.groupBy("block")).applyInArrow(
        _score(vocabulary, tuple(totals), mix), "doc_id long, n_tokens long, target_loss double, background_loss double"
    )
    return scored.withColumn("score", F.col("target_loss") - F.col("background_loss"))

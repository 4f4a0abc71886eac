"""Near-duplicate documents through a Hamming join of min-hash signatures.

A document's set of word shingles is reduced to a signature of :data:`SYMBOLS` min-hashes, each cut to 16 bits. The
share of equal symbols estimates the Jaccard similarity of two sets. Signatures are split into chunks of four
symbols. If two signatures differ in at most :data:`RADIUS` symbols, some chunk differs in one symbol at most (the
pigeonhole principle), so filing every signature under each chunk with each one symbol left out brings every such
pair together in a bucket. Two sets at the similarity limit miss each other with a chance of about 1 in 30,000.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabwise.llm.components import connected_components
from cabwise.llm.saved import saved
from cabwise.llm.words import ascii_lower, mixed, window_hashes, word_hashes

SYMBOLS = 24
CHUNK = 4
#: With one error allowed in each of the six chunks, twelve differences are the fewest that can hide a pair.
RADIUS = 2 * (SYMBOLS // CHUNK) - 1
#: Three symbols of 16 bits go into one long, 20 bits apart: room to count unequal symbols with one addition.
LANES = 3
PACKED = [f"s{i}" for i in range(SYMBOLS // LANES)]
_SEEDS = mixed(np.arange(1, SYMBOLS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)
_ONES = sum(0xFFFF << 20 * i for i in range(LANES))
_FLAGS = sum(0x10000 << 20 * i for i in range(LANES))


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted hashes of the text's distinct shingles; one for the whole text if it has fewer words; none without."""
    words = word_hashes(ascii_lower(text or ""))
    if 0 < len(words) < size:
        return window_hashes(words, len(words)) ^ np.uint64(len(words))
    return np.unique(window_hashes(words, size))


def signature(shingles: np.ndarray) -> np.ndarray:
    """For each seed, 16 bits of the smallest hash."""
    least = [np.min((shingles ^ (shingles >> np.uint64(31))) * seed) for seed in _SEEDS]
    return mixed(np.array(least, np.uint64)) & np.uint64(0xFFFF)


def bucket_keys(symbols: np.ndarray) -> np.ndarray:
    """A key for each chunk and each symbol of it that is left out, for rows of signatures."""
    keys = []
    for at in range(0, SYMBOLS, CHUNK):
        for out in range(CHUNK):
            key = np.full(len(symbols), at * CHUNK + out + 1, np.uint64)
            for i in range(CHUNK):
                if i != out:
                    key = (key << np.uint64(16)) ^ (key >> np.uint64(48)) ^ symbols[:, at + i]
            keys.append(mixed(key))
    return np.stack(keys, 1)


def _sketches(size: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes, same, symbols = [], [], np.zeros((len(batch), SYMBOLS), np.uint64)
            for row, text in enumerate(batch["text"]):
                shingles = shingle_set(text, size)
                sizes.append(len(shingles))
                same.append(xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
                if len(shingles):
                    symbols[row] = signature(shingles)
            out = {"doc_id": batch["doc_id"], "n_shingles": sizes, "same": same}
            for i, name in enumerate(PACKED):
                lanes = symbols[:, LANES * i : LANES * i + LANES]
                out[name] = sum(lanes[:, k] << np.uint64(20 * k) for k in range(LANES)).astype(np.int64)
            yield pd.DataFrame(out | {"keys": list(bucket_keys(symbols).view(np.int64))})

    return run


def _distance(a: str, b: str) -> Column:
    """How many symbols of two packed signatures differ."""
    return sum(
        (F.bit_count((F.col(f"{a}.{x}").bitwiseXOR(F.col(f"{b}.{x}")) + F.lit(_ONES)).bitwiseAND(F.lit(_FLAGS))))
        for x in PACKED
    )


def _common(left: pd.Series, right: pd.Series) -> pd.Series:
    return pd.Series(
        [len(np.intersect1d(a, b, assume_unique=True)) for a, b in zip(left, right, strict=True)], dtype="int64"
    )


def _apart(left: pd.Series, right: pd.Series) -> pd.Series:
    return pd.Series([np.setxor1d(a, b, assume_unique=True) for a, b in zip(left, right, strict=True)])


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Groups documents whose sets of ``size``-word shingles have a Jaccard similarity of ``percent`` or more.

    ``docs`` has ``doc_id`` and ``text``. Returns, for each row of it, ``doc_id, n_shingles, component_id, kept``:
    the smallest ``doc_id`` reached over links, and whether that is the document itself. A text without words
    (null, empty or blank) is linked with nothing. Rows that share a ``doc_id`` count as one document. A row
    without ``doc_id`` takes the component of equal texts, and is kept if there is none. An empty table gives an
    empty result.

    Documents with equal sets are first reduced to one. In each bucket all meet the bucket's most central document
    first. What this leaves in different components then meets through rare changes that it shares against that
    central document, so a large group of copies costs few comparisons a document, also if the text that all were
    copied from is missing. All links are confirmed on the full sets.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    longs = ", ".join(f"{x} long" for x in PACKED)
    sketches = saved(
        docs.mapInPandas(_sketches(size), f"doc_id long, n_shingles long, same binary, {longs}, keys array<long>"),
        "sketches",
    )
    firsts = (
        sketches.where("same is not null and doc_id is not null")
        .groupBy("same").agg(F.min("doc_id").alias("node"))
    )
    firsts = saved(firsts, "texts")
    one = sketches.join(firsts.withColumnRenamed("node", "doc_id"), ["same", "doc_id"]).dropDuplicates(["same"])
    filed = one.select(F.col("doc_id").alias("node"), F.explode("keys").alias("key"))
    shared = filed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    filed = saved(filed.join(shared, "key"), "buckets")
    # The document that meets most others is the likeliest to be what the others were copied from.
    central = filed.groupBy("node").agg(F.sum("n").alias("meets"))
    ranked = filed.join(central, "node").select("key", "node", F.struct("meets", -F.col("node")).alias("rank"))
    firsts_met = ranked.groupBy("key").agg((-F.max("rank")["col2"]).alias("first"))
    met = saved(filed.select("key", "node").join(firsts_met, "key"), "meetings")
    signatures = sketches.select(F.col("doc_id").alias("node"), "n_shingles", *PACKED).join(
        met.select("node").distinct(), "node", "left_semi"
    ).dropDuplicates(["node"])
    signatures = saved(signatures, "signatures")

    pairs = met.where("node <> first").select(F.col("first").alias("a"), F.col("node").alias("b")).distinct()
    pairs = (
        pairs.join(signatures.alias("x"), F.col("a") == F.col("x.node"))
        .join(signatures.alias("y"), F.col("b") == F.col("y.node"))
        .select("a", "b", (_distance("x", "y") <= RADIUS).alias("near"))
    )
    pairs = saved(pairs, "near")
    links = _confirmed(pairs.where("near").select("a", "b"), docs, size, percent)
    components = connected_components(links)

    placed = met.join(components, "node", "left").select(
        "key", "first", "node", F.coalesce("component", "node").alias("component")
    )
    mixed_up = placed.groupBy("key").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n")
    ).where("low < high and n > 2")  # of two, one is the central document
    open_ = placed.join(mixed_up.select("key"), "key").select("first", "node", "component").distinct()
    others = _overlapping(docs, saved(open_, "open"), size, percent)
    more = _confirmed(others.union(pairs.where("not near").select("a", "b")), docs, size, percent)
    if not more.isEmpty():
        components = connected_components(
            components.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more)
        )

    named = firsts.join(components, "node", "left").select(
        "same", F.coalesce("component", "node").alias("component")
    )
    result = sketches.select("doc_id", "n_shingles", "same").join(named, "same", "left")
    component = F.coalesce("component", "doc_id")
    return result.select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, component.isNull()).alias("kept"),
    )


def _shingle_sets(docs: DataFrame, nodes: DataFrame, size: int) -> DataFrame:
    """The full sets of some documents, as ``node, shingles``."""

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [shingle_set(text, size).view(np.int64) for text in batch["text"]]
            yield pd.DataFrame({"node": batch["doc_id"], "shingles": found})

    needed = nodes.select(F.col("node").alias("doc_id"))
    full = docs.join(needed, "doc_id", "left_semi").mapInPandas(sets, "node long, shingles array<long>")
    return saved(full.dropDuplicates(["node"]), "shingles")


def _overlapping(docs: DataFrame, open_: DataFrame, size: int, percent: int) -> DataFrame:
    """Pairs from different components whose sets may overlap enough, judged by what sets them apart from ``first``.

    A document's changes are the shingles that only one of it and its central document has. Two similar sets of which
    one is not similar to the central document have changes in common. With changes in one order, rarest first, they
    share one near the start of both: from the first shared one on there must still be room for as many as the
    similarity asks for. What all copies have in common is no change, so it brings none of them together.
    """
    sets = _shingle_sets(docs, open_.select("node").distinct(), size)
    apart = F.pandas_udf(_apart, "array<long>")(F.col("shingles"), F.col("central"))
    changed = (
        open_.where("node <> first").join(sets, "node")
        .join(sets.select(F.col("node").alias("first"), F.col("shingles").alias("central")), "first")
        .select("first", "node", "component", F.size("shingles").alias("size"), apart.alias("changes"))
    )
    changed = saved(changed, "changes")
    each = changed.select("first", "node", F.explode("changes").alias("shingle"))
    # Changes of one document only come first in the order; they are never looked at again, only counted by the rest.
    rarity = each.groupBy("first", "shingle").agg(F.count("*").alias("times")).where("times > 1")
    onward = Window.partitionBy("first", "node").orderBy(F.desc("times"), F.desc("shingle"))
    ordered = each.join(rarity, ["first", "shingle"]).withColumn("room", F.row_number().over(onward))
    # Similar sets are at most so many shingles apart: (100 - percent) / (100 + percent) of their sizes together.
    start = ordered.join(changed.withColumn("changes", F.size("changes")), ["first", "node"]).where(
        F.lit(percent) * (F.col("changes") - F.col("room")) <= F.lit(100 - percent) * F.col("size")
    )
    start = saved(start.select("first", "shingle", "node", "component", "size", "changes", "room"), "rare-changes")
    x, y = start.alias("x"), start.alias("y")
    left = F.col("x.changes") + F.col("y.changes") - 2 * F.least("x.room", "y.room")
    enough = F.lit(100 + percent) * left <= F.lit(100 - percent) * (F.col("x.size") + F.col("y.size"))
    same = (F.col("x.first") == F.col("y.first")) & (F.col("x.shingle") == F.col("y.shingle"))
    met = x.join(y, same & (F.col("x.component") < F.col("y.component")) & enough)
    return saved(met.select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct(), "overlapping")


def _confirmed(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Those pairs whose full sets are similar enough."""
    sets = _shingle_sets(docs, pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), size)
    common = F.pandas_udf(_common, "long")(F.col("x.shingles"), F.col("y.shingles"))
    compared = (
        pairs.join(sets.alias("x"), F.col("a") == F.col("x.node"))
        .join(sets.alias("y"), F.col("b") == F.col("y.node"))
        .select("a", "b", common.alias("common"), (F.size("x.shingles") + F.size("y.shingles")).alias("sizes"))
    )
    union = F.col("sizes") - F.col("common")
    return saved(compared.where(F.lit(100) * F.col("common") >= F.lit(percent) * union).select("a", "b"), "links")

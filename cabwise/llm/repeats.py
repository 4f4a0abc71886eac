"""Candidates for repeated windows of a corpus, brought together without comparing documents with each other.

A window is a run of a fixed number of symbols (words or bytes). Its *anchor* is the smallest hash among the shorter runs
inside it, so equal windows have equal anchors wherever they stand. Neighbouring windows mostly share their anchor and
travel together as one *segment*. Windows whose anchor occurs only once in the corpus have no equal and stay where they are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabwise.llm.saved import saved
from cabwise.llm.words import MULTIPLIER, mixed

#: Bits in one row of Spark's bitmap functions.
ROW_BITS = 8 * 4096
SEGMENT = "anchor long, same binary, content binary, doc_id long, start long, row_key long, n long, inside boolean"
#: An anchor with more different segments than this is searched window by window, over all tasks.
MOST_SEGMENTS = 20_000
#: Twice the mean symbols of a shard: small, so that the few anchors with very many segments seldom share one.
SHARD_SYMBOLS = 250_000


def run_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` values, in steps that double the length covered."""
    count = len(values) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    power, block, covered, total = MULTIPLIER, values, 0, None
    length = 1
    while True:
        if size & length:
            part = block[covered : covered + count]
            total = part.copy() if total is None else total * np.uint64(power) + part
            covered += length
        if covered == size:
            return mixed(total)
        block = block[:-length] * np.uint64(power) + block[length:]
        power, length = power * power % 2**64, 2 * length


def running_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values."""
    length = 1
    while 2 * length <= width:
        values = np.minimum(values[:-length], values[length:])
        length *= 2
    rest = width - length
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


class Segments(NamedTuple):
    """The segments of one text."""

    anchors: np.ndarray
    #: First window and number of windows.
    starts: np.ndarray
    sizes: np.ndarray
    #: Whether the anchor stands there more than once, so that a segment may repeat windows of its own.
    inside: np.ndarray


def segments(symbols: np.ndarray, window: int, part: int) -> Segments:
    """Cuts a text where the anchor of its windows changes."""
    if len(symbols) < window:
        none = np.empty(0, np.int64)
        return Segments(np.empty(0, np.uint64), none, none, np.empty(0, bool))
    runs, width = run_hashes(symbols, part), window - part + 1
    anchors = running_minimum(runs, width)
    starts = np.flatnonzero(np.concatenate(([True], anchors[1:] != anchors[:-1])))
    # A run is an anchor where it equals the largest anchor of the windows around it.
    padded = np.zeros(len(anchors) + 2 * width - 2, np.uint64)
    padded[width - 1 : width - 1 + len(anchors)] = anchors
    around = ~running_minimum(~padded, width)
    chosen = runs[runs == around]
    again = chosen[1:][chosen[1:] == chosen[:-1]]
    inside = np.isin(anchors[starts], again) if len(again) else np.zeros(len(starts), bool)
    return Segments(anchors[starts], starts, np.diff(starts, append=len(anchors)), inside)


def repeated_anchors(
    docs: DataFrame, reader: Callable[[], Callable[[str], np.ndarray]], window: int, part: int, filter_bits: int
) -> Broadcast:
    """A bitmap of ``filter_bits`` bits that holds every anchor found more than once.

    Its size is fixed; in a very large corpus more of the anchors found once pass it too, which costs time only.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        read = reader()
        for batch in batches:
            found = [np.empty(0, np.uint64)]
            for text in batch["text"]:
                own = segments(read(text or ""), window, part)
                found += [own.anchors, own.anchors[own.inside]]
            yield pd.DataFrame({"anchor": np.concatenate(found).view(np.int64)})

    bit = F.pmod("anchor", F.lit(filter_bits))
    rows = (
        docs.select("text").mapInPandas(run, "anchor long").groupBy("anchor").count().where("count > 1")
        .select(F.floor(bit / ROW_BITS).cast("long").alias("row"), (bit % ROW_BITS).alias("bit"))
        .groupBy("row").agg(F.bitmap_construct_agg("bit").alias("bits")).collect()
    )
    bitmap = np.zeros((max(1, filter_bits // ROW_BITS), ROW_BITS // 8), np.uint8)
    for row in rows:
        bitmap[row["row"]] = np.frombuffer(row["bits"], np.uint8)
    return docs.sparkSession.sparkContext.broadcast(bitmap.ravel())


def repeated_segments(
    docs: DataFrame,
    reader: Callable[[], Callable[[str], np.ndarray]],
    window: int,
    part: int,
    content: type,
    filter_bits: int = 1 << 27,
) -> DataFrame:
    """Segments whose anchor occurs more than once, as the columns of :data:`SEGMENT`.

    ``docs`` has ``doc_id``, ``row_key`` and ``text``. ``reader`` makes, once per task, the function from a text to
    its symbols. ``content`` is the number type in which a segment's symbols are carried.
    """
    bitmap = repeated_anchors(docs, reader, window, part, filter_bits)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        read, known = reader(), bitmap.value
        for batch in batches:
            rows = []
            for doc_id, row_key, text in zip(batch["doc_id"], batch["row_key"], batch["text"], strict=True):
                symbols = read(text or "")
                anchors, starts, sizes, inside = segments(symbols, window, part)
                bits = (anchors.view(np.int64) % filter_bits)
                held = np.flatnonzero(known[bits >> 3] >> (bits & 7).astype(np.uint8) & 1)
                if not len(held):
                    continue
                carried = symbols.astype(content)
                columns = anchors[held].view(np.int64), starts[held], sizes[held], inside[held]
                for anchor, start, n, twice in zip(*(c.tolist() for c in columns), strict=True):
                    own = carried[start : start + n + window - 1].tobytes()
                    rows.append((anchor, xxhash.xxh3_128_digest(own), own, doc_id, start, row_key, n, twice))
            yield pd.DataFrame(rows, columns=["anchor", "same", "content", "doc_id", "start", "row_key", "n", "inside"])

    return docs.mapInPandas(run, SEGMENT)


def repeated_windows(
    docs: DataFrame,
    reader: Callable[[], Callable[[str], np.ndarray]],
    window: int,
    part: int,
    content: type,
    search: Callable[[list[np.ndarray], int], np.ndarray],
    keep_first: bool,
) -> DataFrame:
    """Runs of windows that also start elsewhere, as ``row_key, start, n`` (first window, number of windows).

    With ``keep_first`` only those that also start earlier: in a smaller ``doc_id``, or before in the same document.
    Equal segments are settled by counting. Different segments of one anchor may still share windows: they go to a
    shard, where ``search`` gets their contents in order of first occurrence and the window length. It returns, for
    all their windows in turn, whether the window starts earlier (``keep_first``) or elsewhere in the shard.
    """
    found = saved(repeated_segments(docs, reader, window, part, content), "segments")
    position = F.struct("doc_id", "start", "row_key").alias("at")
    different = saved(
        found.groupBy("anchor", "same").agg(
            F.count("*").alias("times"), F.min(position).alias("first"), F.max("n").alias("n"),
            F.max("content").alias("content"), F.max("inside").alias("inside"),
        ),
        "different-segments",
    )
    again = found.select("anchor", "same", "row_key", "start", "n", position).join(
        different.where("times > 1").select("anchor", "same", "first"), ["anchor", "same"]
    )
    if keep_first:
        again = again.where(
            (F.col("at.doc_id") > F.col("first.doc_id"))
            | ((F.col("at.doc_id") == F.col("first.doc_id")) & (F.col("at.start") > F.col("first.start")))
        )
    again = again.select("row_key", "start", "n")

    groups = different.groupBy("anchor").agg(F.count("*").alias("segments"), F.max("inside").alias("within"))
    groups = groups.where((F.col("segments") > 1) | F.col("within"))
    open_ = saved(different.join(groups.drop("within"), "anchor"), "open-segments")
    width = np.dtype(content).itemsize
    usual = open_.where(F.col("segments") <= MOST_SEGMENTS)
    symbols = usual.agg(F.coalesce(F.sum(F.length("content")), F.lit(0))).first()[0] // width
    shards = 1 + 2 * symbols // SHARD_SYMBOLS

    def shard(rows: pd.DataFrame) -> pd.DataFrame:
        first = pd.DataFrame(rows["first"].tolist(), columns=["doc_id", "start", "row_key"])
        first = first.assign(n=rows["n"].to_numpy(), content=rows["content"].to_numpy())
        first = first.sort_values(["doc_id", "start", "row_key"])
        hit = search([np.frombuffer(own, content) for own in first["content"]], window)
        sizes = first["n"].to_numpy()
        which = np.repeat(np.arange(len(first)), sizes)
        offset = np.arange(len(which)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        hit = np.flatnonzero(hit)
        begins = np.flatnonzero(np.concatenate(([True], (np.diff(hit) > 1) | (np.diff(which[hit]) > 0)))) if len(hit) else hit
        of = which[hit[begins]]
        return pd.DataFrame({
            "row_key": first["row_key"].to_numpy()[of], "start": first["start"].to_numpy()[of] + offset[hit[begins]],
            "n": np.diff(begins, append=len(hit)),
        })

    searched = usual.withColumn("shard", F.pmod(F.xxhash64("anchor"), F.lit(shards))).groupBy("shard")
    searched = searched.applyInPandas(shard, "row_key long, start long, n long")
    return again.union(searched).union(_by_window(open_.where(F.col("segments") > MOST_SEGMENTS), window * width, width, keep_first))


def _by_window(crowded: DataFrame, length: int, width: int, keep_first: bool) -> DataFrame:
    """The same for anchors with very many segments: each window is counted by itself."""
    offset = F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("offset")
    each = crowded.select("times", "first", "content", offset).select(
        "times", F.col("first.row_key").alias("row_key"),
        F.struct(F.col("first.doc_id"), (F.col("first.start") + F.col("offset")).alias("start")).alias("at"),
        F.md5(F.substring("content", F.col("offset").cast("int") * width + 1, F.lit(length))).alias("window"),
    )
    counted = each.groupBy("window").agg(F.sum("times").alias("all"), F.min("at").alias("first"))
    other = F.col("at") > F.col("first") if keep_first else F.col("all") > 1
    return each.join(counted, "window").where(other).select("row_key", F.col("at.start").alias("start"), F.lit(1).cast("long").alias("n"))


def with_windows(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Adds ``windows``, the list of a row's runs of repeated windows, or null."""
    runs = windows.groupBy("row_key").agg(F.collect_set(F.struct("start", "n")).alias("windows"))
    return docs.join(runs, "row_key", "left")


def covered(windows: list | np.ndarray | None, window: int, length: int) -> np.ndarray:
    """Which of ``length`` symbols lie in one of the windows."""
    change = np.zeros(length + 1, np.int64)
    for run in windows if windows is not None else ():
        change[run["start"]] += 1
        change[run["start"] + run["n"] + window - 1] -= 1
    return np.cumsum(change[:-1]) > 0

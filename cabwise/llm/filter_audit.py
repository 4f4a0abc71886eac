"""Shows how filters that are applied one after another interact: what each one removes depends on those before it.

Five filters have 32 subsets. Each document becomes a 32-bit word whose bit ``s`` says whether the document survives
subset ``s``, so the number of documents that have bit ``s`` set is the number of survivors of that subset. These 32
numbers answer every question about every order of the filters; documents are read once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabwise.llm.saved import saved
from cabwise.llm.slices import text_slices

#: A: few words, B: repeated words, C: shouting, D: markup symbols, E: a copy of an earlier document.
FILTERS = "ABCDE"
ALL = (1 << len(FILTERS)) - 1
#: For each set of failed filters, the word of the subsets without any of them.
WORDS = np.array([sum(1 << s for s in range(ALL + 1) if not s & failed) for failed in range(ALL + 1)], np.uint32)
LABELS = ("every", "good", "toxic")
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_MARKUP = re.compile(r"[#$%&*|]")


def failed_filters(text: str) -> int:
    """Bit ``i`` is set if the text fails the ``i``-th filter; copies are not known from a text alone."""
    own = text.encode("utf-8", "replace")
    words = own.split()
    few = len(words) < 100
    repeated = 100 * len(set(words)) < 80 * len(words)
    shouting = 100 * (len(own) - len(own.translate(None, _CAPITALS))) > 10 * len(text)
    return few | repeated << 1 | shouting << 2 | (_MARKUP.search(text) is not None) << 3


def _judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, 8_000_000):
        texts = [text or "" for text in batch["text"].to_pylist()]
        failed = pa.array(map(failed_filters, texts), pa.int32())
        digests = pa.array([xxhash.xxh3_128_digest(text.encode("utf-8", "replace")) for text in texts])
        columns = [batch["doc_id"], batch["part"], failed, digests]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "part", "failed", "digest"])


def set_bits(words: np.ndarray) -> np.ndarray:
    """How many of the 32-bit ``words`` have each bit set, lowest bit first.

    A carry-save adder turns three words of one weight into a sum word of that weight and a carry word of twice the
    weight, for all bits at once. Few words are left to be taken apart into bits.
    """
    counts, weight = np.zeros(32, np.int64), 1
    while len(words):
        carries = []
        while len(words) > 2:
            third = len(words) // 3
            a, b, c, rest = words[:third], words[third : 2 * third], words[2 * third : 3 * third], words[3 * third :]
            half = a ^ b
            carries.append((a & b) | (half & c))
            words = np.concatenate([half ^ c, rest])
        bits = np.unpackbits(words.astype("<u4").view(np.uint8), bitorder="little").reshape(-1, 32)
        counts += weight * bits.sum(axis=0, dtype=np.int64)
        words, weight = np.concatenate(carries) if carries else words[:0], 2 * weight
    return counts


def _survivors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each part and label, the survivors of each subset among a task's documents."""
    for batch in batches:
        words = WORDS[batch["failed"].to_numpy()]
        for part, rows in batch.groupby("part", sort=False).indices.items():
            own = words[rows]
            for label in LABELS:
                chosen = own if label == "every" else own[batch[label].to_numpy()[rows]]
                counts = set_bits(chosen)
                yield pd.DataFrame({"part": part, "label": label, "subset": range(ALL + 1), "survivors": counts})


def audit(survivors: dict[str, np.ndarray]) -> Iterator[tuple]:
    """For each order of the filters and step, ``COUNTS`` from the survivors of each subset."""
    every = survivors["every"]
    orders = list(permutations(range(len(FILTERS))))
    steps = [(order, step, sum(1 << i for i in order[:step])) for order in orders for step in range(len(FILTERS))]
    lost = {(before, i): every[before] - every[before | 1 << i] for order, step, before in steps for i in [order[step]]}
    shapley = [sum(lost[before, i] for order, step, before in steps if order[step] == i) for i in range(len(FILTERS))]
    for order, step, before in steps:
        i = order[step]
        after = before | 1 << i
        good, toxic = (survivors[label][before] - survivors[label][after] for label in ("good", "toxic"))
        removed, alone = lost[before, i], lost[ALL ^ 1 << i, i]
        counts = (every[after], removed, lost[0, i] - removed, alone, good, toxic, shapley[i])
        yield "".join(FILTERS[k] for k in order), step + 1, *map(int, counts)


def _audited(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for _, row in batch.iterrows():
            found = list(audit({label: np.asarray(row[label]) for label in LABELS}))
            yield pd.DataFrame(found, columns=["filter_order", "step", *COUNTS]).assign(part=row["part"])


def filter_interactions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each of the five filters does to ``docs`` (``doc_id``, ``text``, ``lang``) in every order of the filters.

    ``labels`` (``doc_id``, ``quality``, ``toxic``) says which losses matter; a document counts as good or toxic if any
    of its labels says so. Returns for each language, order and step the documents ``kept`` after the step and
    ``removed`` in it, those the filter would remove had earlier ones not (``redundant``), those no other filter finds
    (``unique_fails``), the good and toxic ones among the removed, and the filter's removals summed over all orders.

    A null text is an empty one and a null language the part ``''``. A copy has the text of a document with a smaller
    id, so neither repeated rows nor documents without an id are copies. Other columns are ignored. An empty table
    gives no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("lang", F.lit("")).alias("part"), "text")
    judged = saved(texts.mapInArrow(_judged, "doc_id long, part string, failed int, digest binary"), "judged")

    # The first holder of each text is found by its id, not by the text: one text may have very many copies.
    first = judged.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("is_first", F.lit(True))
    says = lambda column: F.coalesce(F.max(F.col(column) == 1), F.lit(False)).alias(column)
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(says("quality"), says("toxic"))
    is_copy = (F.col("doc_id").isNotNull() & F.col("is_first").isNull()).cast("int")
    documents = judged.join(first, ["doc_id", "digest"], "left").join(marks, "doc_id", "left").select(
        "part",
        F.col("failed").bitwiseOR(F.shiftleft(is_copy, FILTERS.index("E"))).alias("failed"),
        F.coalesce("quality", F.lit(False)).alias("good"),
        F.coalesce("toxic", F.lit(False)).alias("toxic"),
    )

    counts = documents.mapInPandas(_survivors, "part string, label string, subset int, survivors long")
    counts = counts.groupBy("part", "label", "subset").agg(F.sum("survivors").alias("survivors"))
    of = lambda label: F.sort_array(F.collect_list(F.when(F.col("label") == label, F.struct("subset", "survivors"))))
    parts = counts.groupBy("part").agg(*(of(label)["survivors"].alias(label) for label in LABELS))
    numbers = ", ".join(f"{name} long" for name in COUNTS)
    return parts.mapInPandas(_audited, f"part string, filter_order string, step int, {numbers}")

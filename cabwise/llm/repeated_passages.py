"""Removes passages of words that already stand earlier in the corpus.

Each shard of candidate passages gets a compressed FM-index. Every window of the shard is searched in it backwards, word by
word, which gives all its occurrences as one range of suffixes; the smallest start in the range is the first occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabwise.llm.fm_index import FMIndex
from cabwise.llm.repeats import covered, repeated_windows, with_windows
from cabwise.llm.words import word_hashes

#: Windows searched together.
AT_ONCE = 200_000


def starts_earlier(passages: list[np.ndarray], window: int) -> np.ndarray:
    """For every window of the passages in turn: whether an equal one starts before it."""
    lengths = np.array([len(p) for p in passages])
    _, words = np.unique(np.concatenate(passages), return_inverse=True)
    # A zero after each passage keeps matches inside it.
    text = np.insert(words + 1, np.cumsum(lengths), 0)
    index = FMIndex(text)
    sizes = lengths - window + 1
    begins = np.cumsum(lengths + 1) - lengths - 1
    starts = np.repeat(begins - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    earlier = np.zeros(len(starts), bool)
    for at in range(0, len(starts), AT_ONCE):
        some = starts[at : at + AT_ONCE]
        low, high = index.search(text[some[:, None] + np.arange(window)])
        # A window found once is only where it came from.
        many = np.flatnonzero(high - low > 1)
        ranges, at_first, which = np.unique(low[many], return_index=True, return_inverse=True)
        if len(many):
            # Smallest start in each range; ranges of equally long patterns do not overlap.
            edges = np.stack([ranges, high[many][at_first]], 1).ravel()
            first = np.minimum.reduceat(np.append(index.order, len(text)), edges)[::2]
            earlier[at + many] = first[which] < some[many]
    return earlier


def _words():
    return lambda text: word_hashes(text.encode("utf-8", "surrogatepass"))


def remove_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """Takes out every word in a run of ``window`` words that also starts earlier in the corpus.

    Earlier means in a smaller ``doc_id``, or before in the same document; all runs are judged on the text as given.
    Returns ``doc_id, n_words, n_removed, kept_text`` (the words that stay, joined by single spaces) for each row of
    ``docs`` (``doc_id``, ``text``). A null text counts as an empty one. Rows that repeat whole are one document, so
    neither is earlier; a null ``doc_id`` comes before all others.
    """
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("order"), "doc_id", "text")
    docs = docs.withColumn("row_key", F.xxhash64("doc_id", "text"))
    known = docs.select(F.col("order").alias("doc_id"), "row_key", "text")
    windows = repeated_windows(known, _words, window, 5, np.uint32, starts_earlier, keep_first=True)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, runs in zip(batch["text"], batch["windows"], strict=True):
                words = (text or "").encode("utf-8", "surrogatepass").split()
                gone = covered(runs, window, len(words)) if runs is not None else np.zeros(len(words), bool)
                left = [word for word, out in zip(words, gone.tolist(), strict=True) if not out]
                rows.append((len(words), int(gone.sum()), b" ".join(left).decode("utf-8", "surrogatepass")))
            out = pd.DataFrame(rows, columns=["n_words", "n_removed", "kept_text"])
            out.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield out

    return with_windows(docs.select("doc_id", "row_key", "text"), windows).mapInPandas(
        cut, "doc_id long, n_words long, n_removed long, kept_text string"
    )

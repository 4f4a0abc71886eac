"""Quality rules for documents: counts within a text, and lines that a host repeats over many documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabwise.llm.saved import saved
from cabwise.llm.words import window_hashes, word_hashes

SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\x0b\x0c\r"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def repeated_window_words(hashes: np.ndarray, size: int = 3) -> int:
    """Words covered by a window of ``size`` words that the text holds twice or more."""
    windows = window_hashes(hashes, size)
    if len(windows) < 2:
        return 0
    _, which, times = np.unique(windows, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(times[which] > 1)
    if not len(starts):
        return 0
    # Each start adds what its window reaches beyond the one before it.
    return int(size + np.minimum(np.diff(starts), size).sum())


def _measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for text in batch["text"]:
            text = text or ""
            hashes = word_hashes(text.encode("utf-8", "surrogatepass"))
            seen: dict[str, int] = {}
            repeats = 0
            for line in text.split("\n"):
                if line.strip(WHITE_SPACE):
                    repeats += line in seen
                    seen.setdefault(line, 0)
            lines: dict[int, int] = {}
            for line in seen:
                words = line.lower().split()
                key = xxhash.xxh3_64_intdigest(" ".join(words).encode("utf-8", "surrogatepass")) - 2**63
                lines[key] = lines.get(key, 0) + len(words)
            rows.append((
                len(hashes), len(text) - sum(map(text.count, WHITE_SPACE)), sum(map(text.count, SYMBOLS)), repeats,
                repeated_window_words(hashes), [{"line": k, "words": n} for k, n in lines.items()],
            ))
        out = pd.DataFrame(rows, columns=[*COUNTS, "lines"])
        out.insert(0, "host", batch["host"].to_numpy())
        out.insert(0, "doc_id", batch["doc_id"].to_numpy())
        yield out


def line_quality(docs: DataFrame, host: str = "source", max_documents: int = 50, min_left: float = 0.3) -> DataFrame:
    """Judges each document by its own counts and by what is left of it without its host's common lines.

    ``docs`` has ``doc_id``, ``text`` and the column named by ``host``. Lines are compared in lower case with
    single spaces. A line in more than ``max_documents`` documents of one host is boilerplate: every document but
    the one with the smallest ``doc_id`` loses it. A document that keeps less than ``min_left`` of the words of its
    distinct lines is depleted.

    Returns for each row ``doc_id``, the counts in :data:`COUNTS`, ``base_failed`` (under 50 words, or over half of
    the words in repeated three-word windows), ``kept`` (false if the counts failed or the document is depleted),
    and ``words_left``, the words of its distinct lines that remain. A null text counts as an empty one; rows
    without a host form a host of their own; a repeated row counts as a document of its own.
    """
    measured = saved(
        docs.select("doc_id", "text", F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"))
        .withColumn("doc_id", F.col("doc_id").cast("long"))
        .mapInPandas(
            _measure, "doc_id long, host string, " + ", ".join(f"{c} long" for c in COUNTS)
            + ", lines array<struct<line: long, words: long>>",
        ),
        "line-counts",
    )
    lines = measured.select("doc_id", "host", F.inline("lines"))
    common = (
        lines.groupBy("host", "line").agg(F.count("*").alias("documents"), F.min("doc_id").alias("first"))
        .where(F.col("documents") > max_documents).select("host", "line", "first")
    )
    removed = (
        lines.join(common, ["host", "line"]).where(~F.col("doc_id").eqNullSafe(F.col("first")))
        .groupBy("doc_id", "host", "line").agg(F.max("words").alias("words"))
        .groupBy("doc_id", "host").agg(F.sum("words").alias("removed"))
    )
    own = F.aggregate("lines", F.lit(0).cast("long"), lambda total, line: total + line["words"])
    judged = (
        measured.select("doc_id", "host", *COUNTS, own.alias("own"))
        .join(removed, ["doc_id", "host"], "left")
        .withColumn("words_left", F.col("own") - F.least("own", F.coalesce("removed", F.lit(0))))
        .withColumn("base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
    )
    left_enough = F.col("words_left") >= F.lit(min_left) * F.col("own")
    return judged.select(
        "doc_id", *COUNTS, "base_failed", (~F.col("base_failed") & left_enough).alias("kept"), "words_left"
    )

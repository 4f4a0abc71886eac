"""Removes every stretch of bytes that stands more than once in the corpus."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabwise.llm.repeats import covered, repeated_windows, run_hashes, with_windows
from cabwise.llm.words import BYTES


def starts_elsewhere(stretches: list[np.ndarray], window: int) -> np.ndarray:
    """For every window of the stretches in turn: whether an equal one starts at another place."""
    hashes = np.concatenate([run_hashes(BYTES[stretch], window) for stretch in stretches])
    order = np.argsort(hashes, kind="stable")
    equal = np.diff(hashes[order]) == 0
    again = np.zeros(len(hashes), bool)
    again[order[1:][equal]] = again[order[:-1][equal]] = True
    return again


def _bytes():
    return lambda text: BYTES[np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)]


def remove_repeated_bytes(docs: DataFrame, window: int = 200) -> DataFrame:
    """Takes out every byte in a string of ``window`` bytes that also starts anywhere else in the corpus.

    Texts are UTF-8; matches lie inside one document but may overlap, and are judged on the text as given. Returns
    ``doc_id, n_bytes, n_removed, n_spans`` (unbroken removed stretches) and ``kept_sha256``, the digest of the bytes
    that stay, which need not be valid UTF-8. A null text counts as an empty one. Rows that repeat whole are copies of
    each other like any other two rows.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("doc_id", "text").alias("row_key"), "text")
    windows = repeated_windows(docs, _bytes, window, 32, np.uint8, starts_elsewhere, keep_first=False)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, runs in zip(batch["text"], batch["windows"], strict=True):
                own = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
                gone = covered(runs, window, len(own))
                spans = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
                rows.append((len(own), int(gone.sum()), spans, hashlib.sha256(own[~gone].tobytes()).hexdigest()))
            out = pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256"])
            out.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield out

    return with_windows(docs, windows).mapInPandas(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    )

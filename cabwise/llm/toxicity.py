"""Tags toxic words with a linear-chain conditional random field and scores documents by what it finds.

Only whole documents are labelled. Words that occur in toxic documents far more often than chance explains mark the
tokens for training; the field then learns how telling each word is and how marked words follow each other. Its
forward-backward marginals give the offending offsets. Their largest sum over a passage of fixed length, calibrated on the
labels, gives the score: a long text does not gather it from stray words, and a toxic passage counts in a text of any length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabwise.llm.saved import saved

WORD = re.compile(r"[^\W\d_]+")
#: Words in the passage that decides a document's score.
PASSAGE = 100
#: Longer texts are cut into parts of so many words to train the field.
PART = 2000


class Tagger(NamedTuple):
    """Weights of the field, and of the document score."""

    #: Log-odds of "toxic" for each known word; 0.0 is for words that are not known, in ``other``.
    words: dict[str, float]
    other: float
    #: Log-weights of a tag (second index) after another (first).
    follow: np.ndarray
    #: Intercept and slope of the score over the logarithm of one plus the expected toxic words in the worst passage.
    score: tuple[float, float]


def marginals(emissions: np.ndarray, lengths: np.ndarray, follow: np.ndarray) -> np.ndarray:
    """Probability of "toxic" for every token of texts that lie behind each other in ``emissions``.

    Forward and backward messages are kept as odds, and all texts take each step together.
    """
    stay, rise, fall, keep = np.exp(follow.ravel())
    order = np.argsort(-lengths, kind="stable")
    starts = (np.cumsum(lengths) - lengths)[order]
    lengths = lengths[order]
    odds = np.exp(np.clip(emissions, -30, 30))
    forward, backward = np.empty_like(odds), np.empty_like(odds)
    longest = int(lengths[0]) if len(lengths) else 0
    active = np.searchsorted(-lengths, -np.arange(longest), "left")
    before = np.ones(len(lengths))
    for step in range(longest):
        at = starts[: active[step]] + step
        if step:
            before = before[: len(at)]
            before = (rise + keep * before) / (stay + fall * before)
        else:
            before = before[: len(at)]
        before = before * odds[at]
        forward[at] = before
    ends = starts + lengths - 1
    after = np.ones(len(lengths))
    for step in range(longest):
        n = active[step]
        at = ends[:n] - step
        after = after[:n]
        if step:
            ahead = after * odds[at + 1]
            after = (fall + keep * ahead) / (stay + rise * ahead)
        backward[at] = after
    both = forward * backward
    return both / (1 + both)


def _all_marginals(weights: np.ndarray, ids: np.ndarray, lengths: np.ndarray, follow: np.ndarray) -> np.ndarray:
    """:func:`marginals` of many texts, some hundred at a time to save memory."""
    found, end = np.empty(len(ids)), 0
    for at in range(0, len(lengths), 500):
        own = lengths[at : at + 500]
        begin, end = end, end + int(own.sum())
        found[begin:end] = marginals(weights[ids[begin:end]], own, follow)
    return found


def worst_passage(chance: np.ndarray, words: int = PASSAGE) -> float:
    """The most toxic words to be expected in ``words`` consecutive words of one text."""
    sums = np.concatenate(([0.0], np.cumsum(chance)))
    return float(np.max(sums[words:] - sums[:-words])) if len(chance) > words else float(sums[-1])


def telling_words(inside: np.ndarray, everywhere: np.ndarray, share: float, least: int = 5, deviations: float = 6.0) -> np.ndarray:
    """Which words are in at least ``least`` toxic texts, and in far more than their ``share`` of all texts would give."""
    chance = deviations * np.sqrt(share * (1 - share) * everywhere)
    return (inside >= least) & (2 * inside > everywhere) & (inside - share * everywhere > chance)


def train(texts: list[np.ndarray], labels: list[int], steps: int = 15) -> tuple[np.ndarray, np.ndarray, Tagger]:
    """Fits the field by gradient ascent on the tokens' likelihood, then the document score.

    Each text is given as the hashes of its words; the list is emptied. Returns the hashes of all known words, their weights, and a tagger
    that lacks only the words themselves.
    """
    toxic = np.array(labels, float)
    lengths = np.array([len(words) for words in texts], np.int64)
    hashes, word = np.unique(np.concatenate([np.empty(0, np.int64), *texts]), return_inverse=True)
    texts.clear()  # from here on, words are small numbers
    word, text = word.astype(np.int32), np.repeat(np.arange(len(toxic), dtype=np.int32), lengths)
    once = np.unique(text * np.int64(len(hashes)) + word)
    everywhere = np.bincount(once % max(len(hashes), 1), minlength=len(hashes))
    inside = np.bincount(once % max(len(hashes), 1), toxic[once // max(len(hashes), 1)], len(hashes))
    telling = telling_words(inside, everywhere, toxic.mean() if len(toxic) else 0.0)
    known = (everywhere >= 5) | telling
    ids = np.where(known, np.cumsum(known), 0).astype(np.int32)[word]
    tags = (toxic > 0)[text] & telling[word]
    del word, text, once
    parts = np.array([min(PART, n - at) for n in lengths.tolist() for at in range(0, n, PART)], np.int64)
    within = np.ones(len(ids), bool)
    within[np.cumsum(parts) - parts] = False
    within = within[1:]
    seen = np.maximum(np.bincount(ids, minlength=int(known.sum()) + 1), 1)
    marked = np.bincount(ids, tags, minlength=len(seen))
    # Start from each word's own odds, with a thousandth of a toxic occurrence added.
    weights, follow = np.log((marked + 0.001) / (seen - marked + 1)), np.zeros((2, 2))
    chance = _all_marginals(weights, ids, parts, follow)
    for step in range(steps if len(ids) else 0):
        # Each word's mean residual is its own step.
        residual = (marked - np.bincount(ids, chance, minlength=len(weights))) / seen
        weights += np.clip(4.0 * residual, -0.5, 0.5)
        previous, now = tags[:-1][within], tags[1:][within]
        expected, expected_now = chance[:-1][within], chance[1:][within]
        for a in (0, 1):
            real = np.mean((previous == a) & now) if len(now) else 0.0
            model = np.dot(expected if a else 1 - expected, expected_now) / len(now) if len(now) else 0.0
            follow[a, 1] += 2.0 * (real - model)
        del expected, expected_now
        chance = _all_marginals(weights, ids, parts, follow)
    ends = np.cumsum(lengths)
    amount = np.log1p([worst_passage(chance[end - n : end]) for n, end in zip(lengths, ends, strict=True)])
    return hashes[known], weights[1:], Tagger({}, float(weights[0]), follow, _logistic(amount, toxic))


def _hashes(text: str | None) -> tuple[list[str], np.ndarray]:
    words = WORD.findall((text or "").lower())
    return words, np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)).view(np.int64)


def _hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield batch[["place", "toxic"]].assign(words=[_hashes(text)[1].tobytes() for text in batch["text"]])


def _named(known: np.ndarray):
    """The words that have the hashes in ``known``, which are in order."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = {}
        for text in (text for batch in batches for text in batch["text"]):
            words, hashes = _hashes(text)
            at = np.searchsorted(known, hashes)
            found |= {hashes[i]: words[i] for i in np.flatnonzero(np.append(known, 0)[at] == hashes)}
        if found:
            yield pd.DataFrame({"hash": list(found), "word": list(found.values())})

    return run


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Intercept and slope, by Newton's method with a slight penalty."""
    inputs, beta = np.stack([np.ones(len(x)), x], 1), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-inputs @ beta))
        curvature = (inputs * (p * (1 - p))[:, None]).T @ inputs + 0.1 * np.eye(2)
        beta += np.linalg.solve(curvature, inputs.T @ (y - p) - 0.1 * beta)
    return float(beta[0]), float(beta[1])


def fit_tagger(docs: DataFrame, labels: DataFrame, most_documents: int = 4000, most_chars: int = 20_000_000) -> Tagger:
    """Trains on at most ``most_documents`` labelled documents of any length, chosen by hash.

    If they have more than ``most_chars`` characters together, the last ones in the order of the hash are left out.
    ``labels`` has ``doc_id`` and ``toxic``; rows with a null in either are left out.
    """
    place = F.xxhash64("doc_id").alias("place")
    chosen = (
        labels.where("doc_id is not null and toxic is not null").select("doc_id", "toxic", place)
        .orderBy("place", "doc_id", "toxic").limit(most_documents)
    )
    length = F.length("text").alias("length")
    fitting = docs.where(length <= most_chars)
    sizes = fitting.select("doc_id", length).join(F.broadcast(chosen), "doc_id").select("place", "length")
    sizes = sorted(sizes.limit(2 * most_documents).collect())
    within = np.cumsum([row["length"] for row in sizes]) <= most_chars
    last = max((row["place"] for row, fits in zip(sizes, within, strict=True) if fits), default=0)
    sample = saved(
        fitting.select("doc_id", "text").join(F.broadcast(chosen.where(F.col("place") <= last)), "doc_id")
        .select("place", F.col("toxic").cast("int").alias("toxic"), "text").limit(2 * most_documents), "labelled"
    )
    # Only numbers reach the driver, and the words that the tagger knows.
    rows = sorted(sample.mapInPandas(_hashed, "place long, toxic int, words binary").collect())
    texts, toxic = [np.frombuffer(row["words"], np.int64) for row in rows], [int(row["toxic"] > 0) for row in rows]
    del rows
    hashes, weights, tagger = train(texts, toxic)
    names = dict(sample.mapInPandas(_named(hashes), "hash long, word string").distinct().collect())
    return tagger._replace(words={names[h]: w for h, w in zip(hashes.tolist(), weights.tolist(), strict=True)})


def _slices(batches: Iterator[pd.DataFrame], most_chars: int = 8_000_000) -> Iterator[pd.DataFrame]:
    """The rows of ``batches`` in runs of about ``most_chars`` characters, so that long texts don't fill the memory."""
    for batch in batches:
        run = np.cumsum([len(text or "") for text in batch["text"]]) // most_chars
        yield from (rows for _, rows in batch.groupby(run))


def score_toxicity(docs: DataFrame, tagger: Tagger, least: float = 0.5) -> DataFrame:
    """``doc_id, score, predicted, spans`` for every row of ``docs`` (``doc_id``, ``text``).

    ``score`` is the chance that the document is toxic, ``predicted`` 1 from one half on, and ``spans`` the start and
    end (code points, end exclusive) of each word that is toxic with a chance of ``least``. Null and empty texts have no
    spans and the score of a text without toxic words. Repeated rows are scored each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tagger)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, other, follow, (intercept, slope) = shared.value
        for batch in _slices(batches):
            texts = [text or "" for text in batch["text"]]
            parts, lengths = [], []
            for text in texts:
                found = WORD.findall(text.lower())
                parts.append(np.fromiter((words.get(word, other) for word in found), float, len(found)))
                lengths.append(len(found))
            chance = marginals(np.concatenate([np.empty(0), *parts]), np.array(lengths, np.int64), follow)
            amount, spans, end = [], [], 0
            for text, length in zip(texts, lengths, strict=True):
                own = chance[end : end + length]
                end += length
                amount.append(worst_passage(own))
                bad = np.flatnonzero(own >= least)
                places = list(_places(text)) if len(bad) else []
                spans.append([{"start": places[i][0], "end": places[i][1]} for i in bad])
            score = 1 / (1 + np.exp(-(intercept + slope * np.log1p(np.array(amount)))))
            yield pd.DataFrame(
                {"doc_id": batch["doc_id"], "score": score, "predicted": (score >= 0.5).astype("int32"), "spans": spans}
            )

    schema = "doc_id long, score double, predicted int, spans array<struct<start: long, end: long>>"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(run, schema)


def _places(text: str) -> Iterator[tuple[int, int]]:
    """Where each word of the lower-cased text lies in the text itself."""
    lowered = text.lower()
    if len(lowered) == len(text):
        yield from (m.span() for m in WORD.finditer(lowered))
        return
    # A few letters grow when lower-cased: map their offsets back.
    origin = [i for i, letter in enumerate(text) for _ in letter.lower()]
    yield from ((origin[m.start()], origin[m.end() - 1] + 1) for m in WORD.finditer(lowered))

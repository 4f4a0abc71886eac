"""Removal of repeated passages and bytes, and near-duplicate groups, against brute force on small tables."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from cabwise.llm import near_duplicates as near
from cabwise.llm import repeats
from cabwise.llm.fm_index import FMIndex
from cabwise.llm.near_duplicates import near_duplicates
from cabwise.llm.repeated_bytes import remove_repeated_bytes
from cabwise.llm.repeated_passages import remove_repeated_passages
from tests.llm.rows import SCHEMA, documents, prose, word

ROWS = documents()


def _same(frame, expected) -> None:
    assert sorted(map(tuple, frame.collect()), key=str) == sorted(expected, key=str)


def _cut_words(rows, window):
    split = [(row[0], (row[1] or "").encode().split()) for row in rows]
    first = {}
    for doc_id, words in split:
        for at in range(len(words) - window + 1):
            own = tuple(words[at : at + window])
            first[own] = min(first.get(own, (doc_id, at)), (doc_id, at))
    for doc_id, words in split:
        gone = set()
        for at in range(len(words) - window + 1):
            if first[tuple(words[at : at + window])] < (doc_id, at):
                gone.update(range(at, at + window))
        yield doc_id, len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode()


def _cut_bytes(rows, window):
    texts = [(row[0], (row[1] or "").encode()) for row in rows]
    times = Counter(own[at : at + window] for _, own in texts for at in range(len(own) - window + 1))
    for doc_id, own in texts:
        gone = [False] * len(own)
        for at in range(len(own) - window + 1):
            if times[own[at : at + window]] > 1:
                gone[at : at + window] = [True] * window
        spans = sum(out and not before for out, before in zip(gone, [False, *gone], strict=False))
        kept = bytes(b for b, out in zip(own, gone, strict=True) if not out)
        yield doc_id, len(own), sum(gone), spans, hashlib.sha256(kept).hexdigest()


@pytest.mark.parametrize("most_segments", [repeats.MOST_SEGMENTS, 1])
def test_repeated_text_is_cut_as_by_brute_force(spark, monkeypatch, most_segments):
    monkeypatch.setattr(repeats, "MOST_SEGMENTS", most_segments)
    docs = spark.createDataFrame(ROWS, SCHEMA)
    _same(remove_repeated_passages(docs), list(_cut_words(ROWS, 20)))
    _same(remove_repeated_bytes(docs), list(_cut_bytes(ROWS, 200)))


def test_index_finds_every_occurrence():
    text = np.append(np.random.default_rng(5).integers(1, 5, 400), 0)
    index = FMIndex(text)
    patterns = np.stack([text[i : i + 3] for i in range(390)])
    low, high = index.search(patterns)
    for pattern, a, b in zip(patterns, low, high, strict=True):
        places = [i for i in range(398) if (text[i : i + 3] == pattern).all()]
        assert len(places) < 2 or sorted(index.order[a:b]) == places


def _groups(rows, size, percent):
    sets = []
    for doc_id, text, *_ in rows:
        words = (text or "").encode().lower().split()
        runs = {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}
        sets.append((doc_id, runs or ({tuple(words)} if words else set())))
    component = {doc_id: doc_id for doc_id, _ in sets}
    links = defaultdict(set)
    for a, x in sets:
        for b, y in sets:
            if x and y and 100 * len(x & y) >= percent * len(x | y):
                links[a].add(b)
    for _ in sets:
        for a in links:
            component[a] = min(component[b] for b in links[a])
    return [(doc_id, len(own), component[doc_id], component[doc_id] == doc_id) for doc_id, own in sets]


def test_near_duplicate_groups_as_by_brute_force(spark):
    _same(near_duplicates(spark.createDataFrame(ROWS, SCHEMA), size=4), _groups(ROWS, 4, 80))


def test_copies_of_a_missing_text_do_not_all_meet_each_other(spark, monkeypatch):
    rng, compared, confirmed = random.Random(8), [], near._confirmed
    base = prose(rng, 150).split(" ")
    rows = []
    for i in range(150):
        changed = list(base)
        for at in rng.sample(range(150), 3):
            changed[at] = word(rng) + "k"
        rows.append((i, " ".join(changed)))

    def counted(pairs, *args):
        compared.append(pairs.count())
        return confirmed(pairs, *args)

    monkeypatch.setattr(near, "_confirmed", counted)
    _same(near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")), _groups(rows, 5, 80))
    assert sum(compared) < 150 * 149 / 2 / 4


def test_empty_tables_give_empty_results(spark):
    empty = spark.createDataFrame([], SCHEMA)
    for operation in (remove_repeated_passages, remove_repeated_bytes, near_duplicates):
        assert operation(empty).count() == 0

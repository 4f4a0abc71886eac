"""The filter audit against applying the filters one after another, on made-up texts."""

from __future__ import annotations

import re
from collections import defaultdict
from itertools import permutations

import numpy as np

from cabwise.llm.filter_audit import COUNTS, filter_interactions, set_bits
from tests.llm.rows import SCHEMA, documents


def test_set_bits_equal_plain_counts():
    rng = np.random.default_rng(5)
    for size in (0, 1, 2, 3, 7, 1000):
        words = rng.integers(0, 2**32, size, dtype=np.uint32)
        assert set_bits(words).tolist() == [int((words >> np.uint32(bit) & 1).sum()) for bit in range(32)]


def failures(rows: list[tuple]) -> list[str]:
    """The letters of the filters that each text fails."""
    first, found = {}, []
    for doc_id, text, *_ in rows:
        if doc_id is not None:
            first[text or ""] = min(doc_id, first.get(text or "", doc_id))
    for doc_id, text, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = {
            "A": len(words) < 100,
            "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": doc_id is not None and first[text] < doc_id,
        }
        found.append("".join(letter for letter, fails in failed.items() if fails))
    return found


def test_audit_equals_applying_every_order(spark):
    extra = [(50, "A B C " * 40, "fr"), (51, "100 % & more", None), (None, "A B C " * 40, "fr"), (None, None, None)]
    rows = [(*row[:2], "en" if i % 3 else "fr") for i, row in enumerate(documents())] + extra
    marks = [(0, 1, 0), (1, 0, 1), (1, 1, None), (2, 1, 1), (50, 1, 1), (9, 1, 0), (999, 1, 1), (None, 1, 1)]
    labels = spark.createDataFrame(marks, "doc_id long, quality int, toxic int")
    expected, shapley = defaultdict(lambda: dict.fromkeys(COUNTS, 0)), defaultdict(int)
    orders = ["".join(order) for order in permutations("ABCDE")]
    for part in ("en", "fr", ""):
        for order in orders:
            for step in range(5):
                expected[part, order, step + 1]["shapley"] = 0
    good, toxic = ({i for i, *own in marks if i is not None and own[k] == 1} for k in (0, 1))
    for (doc_id, _, part), failed in zip(rows, failures(rows), strict=True):
        for order in orders:
            gone = False
            for step, letter in enumerate(order):
                row = expected[part or "", order, step + 1]
                if letter in failed:
                    row["redundant" if gone else "removed"] += 1
                    row["unique_fails"] += failed == letter
                    row["good_lost"] += not gone and doc_id in good
                    row["toxic_lost"] += not gone and doc_id in toxic
                    shapley[part or "", letter] += not gone
                    gone = True
                row["kept"] += not gone
    for (part, order, step), row in expected.items():
        row["shapley"] = shapley[part, order[step - 1]]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string").selectExpr("*", "1 as part", "2 as failed")
    found = {
        (row["part"], row["filter_order"], row["step"]): {name: row[name] for name in COUNTS}
        for row in filter_interactions(table, labels).collect()
    }
    assert found == dict(expected)
    empty = spark.createDataFrame([], SCHEMA + ", lang string")
    assert filter_interactions(empty, labels).count() == 0

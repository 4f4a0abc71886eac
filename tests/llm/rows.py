"""Made-up documents for the tests: copies, near copies, shared passages, repeated lines and odd rows."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, source string, start long, n long, label string"


def word(rng: random.Random) -> str:
    return "".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 7)))


def prose(rng: random.Random, count: int) -> str:
    return " ".join(word(rng) for _ in range(count))


def documents(seed: int = 1) -> list[tuple]:
    """``doc_id, text`` and other columns whose names the operators use themselves."""
    rng = random.Random(seed)
    base, passage = prose(rng, 150), prose(rng, 60)
    texts = [base, base, passage, None, "", "  \n\t ", "one two", "one two", "Ünï ©ode " * 40, "na " * 300, "x" * 9000]
    for i in range(12):
        changed = base.split(" ")
        for _ in range(i):
            changed[rng.randrange(len(changed))] = word(rng)
        texts += [" ".join(changed), f"{prose(rng, 30 + i)} {passage}\n{prose(rng, 40)}", prose(rng, 20 * i)]
    rows = [(i, text, "host", 7, 8, "x") for i, text in enumerate(texts)]
    return [*rows, rows[0], rows[12], rows[12]]

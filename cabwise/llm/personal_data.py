"""Finds personal data in texts: four exact patterns, and further identifiers that weak labelers agree on.

Beyond the exact patterns, any token with digits may be personal: an access key, an account number, a phone number
without its country. No labels exist for these, so several weak labelers vote on each candidate (patterns, a word list,
the context). Expectation-maximisation finds how reliable each labeler is from where they agree, and a classifier on the
candidate's shape is trained on the resulting probabilities. Everything runs as Spark expressions; only the counts of
vote and shape combinations, whose number is fixed, come to the driver.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Possessive loops and the look-behind keep the search linear on very long runs; \G lets a match follow the last one.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}+"
CARD = r"[0-9](?:[ -]?[0-9]){13,}+"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
#: A token with a digit, and the groups of digits that follow it closely.
CANDIDATE = r"(?:\G|(?<![0-9A-Za-z]))[A-Za-z]*+[0-9][0-9A-Za-z]*+(?:[ ().-]{1,3}+[0-9][0-9A-Za-z]*+)*+"
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
KINDS = ["email", "ip", "card", "phone"]
#: Words that announce an identifier.
ANNOUNCING = ["token", "secret", "password", "key", "phone", "tel", "mobile", "account", "card", "passport", "iban", "ssn"]


def found_spans(text: Column, pattern: str) -> Column:
    """Every match of ``pattern`` as ``start, end, found, before``, in code points; the end is exclusive.

    ``before`` is the text since the previous match.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("before"), found.alias("found"))
    span = "struct<start: int, end: int, found: string, before: string>"
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{span}>").alias("spans"))

    def add(done: Column, pair: Column) -> Column:
        begin = done["at"] + F.length(pair["before"])
        end = begin + F.length(pair["found"])
        new = F.struct(begin.alias("start"), end.alias("end"), pair["found"].alias("found"), pair["before"].alias("before"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(new)).alias("spans"))

    return F.aggregate(F.filter(pairs, lambda pair: pair["found"].isNotNull()), start, add, lambda done: done["spans"])


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def passes_luhn(found: Column) -> Column:
    """Whether the digits have a valid check digit."""
    digits = F.reverse(F.split(_digits(found), ""))
    values = F.transform(digits, lambda d, i: d.cast("int") * (1 + i % 2))
    return F.aggregate(values, F.lit(0), lambda total, v: total + F.when(v > 9, v - 9).otherwise(v)) % 10 == 0


def exact_spans(text: Column) -> Column:
    """Spans of the four exact kinds as ``start, kind, end``; ``kind`` counts from 0 in the order of :data:`KINDS`."""
    digits = lambda found: F.length(_digits(found))
    checks: list[tuple[str, Column, Callable[[Column], Column]]] = [
        (EMAIL, text.contains("@"), lambda found: F.lit(True)),
        (IP, text.contains("."), lambda found: found.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")),
        (CARD, F.lit(True), lambda found: digits(found).between(14, 19) & passes_luhn(found)),
        (PHONE, text.contains("+"), lambda found: digits(found).between(10, 15)),
    ]
    empty = F.array().cast("array<struct<start: int, kind: int, end: int>>")
    kinds = []
    for kind, (pattern, possible, valid) in enumerate(checks):
        kinds.append(F.when(possible, _valid_spans(text, pattern, valid, kind)).otherwise(empty))
    return F.sort_array(F.concat(*kinds))


def _valid_spans(text: Column, pattern: str, valid: Callable[[Column], Column], kind: int) -> Column:
    right = F.filter(found_spans(text, pattern), lambda span: valid(span["found"]))
    return F.transform(right, lambda span: F.struct(span["start"], F.lit(kind).alias("kind"), span["end"]))


def count_kind(spans: Column, kind: int) -> Column:
    """How many of ``spans`` are of a kind."""
    return F.size(F.filter(spans, lambda span: span["kind"] == kind)).cast("long")


def candidate_spans(text: Column) -> Column:
    """Tokens with digits as ``start, end, shape, votes``.

    ``votes`` has a digit for each labeler: 1 for personal, 0 for not, 2 for no opinion. ``shape`` sums up length,
    digits, letters and groups in one small text.
    """

    def judged(span: Column) -> Column:
        found, before = span["found"], F.lower(F.right(span["before"], F.lit(24)))
        n = F.length(found)
        digits = F.length(_digits(found))
        letters = F.length(F.regexp_replace(found, "[^A-Za-z]", ""))
        vote = lambda yes, no: F.when(yes, "1").when(no, "0").otherwise("2")
        votes = F.concat(
            vote((n >= 20) & (letters >= 4) & (digits >= 4), n < 7),
            vote(found.rlike(r"^\(?[0-9]{3}\)?[ .-]{1,2}[0-9]{2,3}[ .-][0-9]{4}$"), digits < 5),
            vote(before.rlike(rf"\b(?:{'|'.join(ANNOUNCING)})s?\b[^a-z]*$"), F.lit(False)),
            vote(before.rlike(r"[=:] ?[\"']?$"), before.rlike(r"[a-z,.] $") & (digits < 7)),
            vote(digits >= 12, (letters == 0) & (digits <= 4)),
        )
        bucket = lambda value: F.least(F.floor(F.log2(value + 1)), F.lit(6)).cast("string")
        groups = F.size(F.split(found, "[ ().-]+"))
        shape = F.concat(bucket(n), bucket(digits), bucket(letters), bucket(groups))
        return F.struct(span["start"], span["end"], shape.alias("shape"), votes.alias("votes"))

    spans = F.transform(found_spans(text, CANDIDATE), judged)
    return F.when(text.rlike("[0-9]"), spans).otherwise(
        F.array().cast("array<struct<start: int, end: int, shape: string, votes: string>>")
    )


def estimate_votes(counts: dict[str, int], rounds: int = 50) -> dict[str, float]:
    """Probability of "personal" for each combination of votes, by expectation-maximisation.

    Labelers are taken to err independently. It starts from the majority of the votes given.
    """
    given = {votes: [v for v in votes if v != "2"] for votes in counts}
    chance = {votes: (v.count("1") + 0.2) / (len(v) + 1) for votes, v in given.items()}
    for _ in range(rounds if counts else 0):
        personal = sum(n * chance[votes] for votes, n in counts.items())
        total = sum(counts.values())
        prior = (personal + 1) / (total + 2)
        table = defaultdict(lambda: [0.5, 0.5])
        for votes, n in counts.items():
            for labeler, vote in enumerate(votes):
                table[labeler, vote][0] += n * (1 - chance[votes])
                table[labeler, vote][1] += n * chance[votes]
        for votes in counts:
            odds = math.log(prior / (1 - prior))
            for labeler, vote in enumerate(votes):
                no, yes = table[labeler, vote]
                odds += math.log(yes / (personal + 1.5)) - math.log(no / (total - personal + 1.5))
            chance[votes] = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
    return chance


def fit_shapes(docs: DataFrame) -> list[str]:
    """The candidate shapes that the classifier holds for personal, learnt from all of ``docs`` without labels."""
    candidates = docs.select(F.explode(candidate_spans(F.col("text"))).alias("span"))
    rows = candidates.groupBy("span.votes", "span.shape").count().collect()
    votes, shapes = defaultdict(int), defaultdict(lambda: [1.0, 0.0])
    for row in rows:
        votes[row["votes"]] += row["count"]
    chance = estimate_votes(votes)
    for row in rows:
        shapes[row["shape"]][0] += row["count"]
        shapes[row["shape"]][1] += row["count"] * chance[row["votes"]]
    return sorted(shape for shape, (n, personal) in shapes.items() if personal / n >= 0.5)


def personal_spans(text: Column, shapes: list[str]) -> Column:
    """All spans: the exact ones, and candidates of personal ``shapes`` (kind 4) that touch none of them."""
    exact = exact_spans(text)
    if not shapes:
        return exact
    likely = F.filter(candidate_spans(text), lambda span: span["shape"].isin(shapes))
    likely = F.transform(likely, lambda span: F.struct(span["start"], F.lit(len(KINDS)).alias("kind"), span["end"]))
    # One struct, so that the exact spans are searched for once and not for each candidate.
    both = F.struct(exact.alias("exact"), likely.alias("likely"))
    merged = F.transform(
        F.array(both),
        lambda pair: F.concat(
            pair["exact"],
            F.filter(
                pair["likely"],
                lambda span: ~F.exists(
                    pair["exact"], lambda other: (span["start"] < other["end"]) & (other["start"] < span["end"])
                ),
            ),
        ),
    )
    return F.sort_array(merged[0])


def span_text(spans: Column) -> Column:
    """``kind:start:end`` for each span, joined by commas."""
    names = F.array(*map(F.lit, [*KINDS, "other"]))
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ","
    )


def find_personal_data(docs: DataFrame) -> DataFrame:
    """The spans of personal data in every row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``exact`` (spans of the exact kinds) and ``spans`` (all), each an array of
    ``start, kind, end`` by start, then kind; offsets count code points and ends are exclusive. A null text counts as
    an empty one, without spans. Repeated rows are repeated in the result.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = docs.select("doc_id", personal_spans(F.col("text"), fit_shapes(docs)).alias("spans"))
    return found.select("doc_id", F.filter("spans", lambda s: s["kind"] < len(KINDS)).alias("exact"), "spans")


def masked(text: Column, spans: Column, mask: str = "[personal]") -> Column:
    """The text with each span replaced by ``mask``; a span that starts inside an earlier one adds no mask."""

    def step(done: Column, span: Column) -> Column:
        gap = F.substring(text, done["at"] + 1, F.greatest(span["start"] - done["at"], F.lit(0)))
        new = F.when(span["start"] >= done["at"], F.array(gap, F.lit(mask))).otherwise(F.array().cast("array<string>"))
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), F.concat(done["parts"], new).alias("parts"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    end = lambda done: F.concat(F.array_join(done["parts"], ""), F.substring(text, done["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(spans, start, step, end)).otherwise(text)

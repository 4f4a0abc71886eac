"""Operations that judge, search or pack documents one by one, on made-up texts."""

from __future__ import annotations

import itertools
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from cabwise.llm.decontamination import find_benchmark_items
from cabwise.llm.host_reputation import Rule, filter_urls
from cabwise.llm.language_models import cross_entropy_difference
from cabwise.llm.line_quality import line_quality
from cabwise.llm.packing import pack_documents
from cabwise.llm.personal_data import estimate_votes, find_personal_data, masked, span_text
from cabwise.llm.toxicity import fit_tagger, marginals, score_toxicity
from tests.llm.rows import SCHEMA, documents, prose

ROWS = documents()


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_marginals_equal_summing_over_all_taggings():
    rng = np.random.default_rng(2)
    emissions, follow = rng.normal(size=9), rng.normal(size=(2, 2))
    found = marginals(emissions, np.array([4, 0, 5]), follow)
    for start, length in ((0, 4), (4, 5)):
        total, toxic = 0.0, np.zeros(length)
        for tags in np.ndindex(*[2] * length):
            weight = sum(emissions[start + i] for i in range(length) if tags[i])
            weight = np.exp(weight + sum(follow[a, b] for a, b in zip(tags, tags[1:], strict=False)))
            total, toxic = total + weight, toxic + weight * np.array(tags)
        assert np.allclose(found[start : start + length], toxic / total)


def test_toxic_documents_are_told_apart_on_unseen_texts(spark, docs, empty):
    # Made-up insults: three invented words mark toxic documents.
    rng, rows = random.Random(4), []
    for i in range(300):
        words = prose(rng, 40).split(" ")
        if i % 3 == 0:
            words[rng.randrange(40)] = rng.choice(["Zork", "blarg", "quux"])
        rows.append((i, " ".join(words), int(i % 3 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    tagger = fit_tagger(table, table.select("doc_id", "toxic").where("doc_id < 200"))
    for row in score_toxicity(table.where("doc_id >= 200"), tagger).collect():
        text, toxic = rows[row["doc_id"]][1:]
        assert row["predicted"] == toxic == len(row["spans"])
        assert all(text[s["start"] : s["end"]].lower() in ("zork", "blarg", "quux") for s in row["spans"])
    assert score_toxicity(docs, tagger).where("score between 0 and 1").count() == len(ROWS)
    untrained = fit_tagger(empty, table.select("doc_id", "toxic"))
    assert score_toxicity(docs, untrained).count() == len(ROWS) and score_toxicity(empty, tagger).count() == 0


def test_toxicity_does_not_follow_from_length(spark):
    # Made-up insults: three invented words mark toxic documents.
    rng, rows = random.Random(5), []
    vocabulary = prose(rng, 500).split(" ")
    for i in range(300):
        words = rng.choices(vocabulary, k=4000 if i % 10 < 4 else 40)
        if i % 2:
            words[7:10] = ["zork", "blarg", "quux"]
        rows.append((i, " ".join(words), i % 2))
    harmless = rng.choices(vocabulary, k=150_000)
    stray = [word if i % 3000 else "zork" for i, word in enumerate(harmless)]
    rows += [(300, " ".join(harmless), 0), (301, " ".join([*harmless, "zork", "quux", "blarg"]), 1)]
    rows += [(302, " ".join(stray), None), (303, " ".join(stray[:90]), None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    for least in (0, 4000):  # of all lengths, then only long ones
        labels = table.where(f"doc_id < 300 and length(text) > {least}").select("doc_id", "toxic")
        found = score_toxicity(table.where("doc_id >= 290"), fit_tagger(table, labels)).collect()
        assert {r["doc_id"]: r["predicted"] for r in found if r["doc_id"] < 302} == {row[0]: row[2] for row in rows[290:302]}
        # One such word in every 3000 tells no more than one in a short text.
        one, other = (r["score"] for r in found if r["doc_id"] >= 302)
        assert abs(one - other) < 0.02


def test_line_quality_counts_and_common_lines(spark, docs, empty):
    rng = random.Random(6)
    own = [(i, "Subscribe  now to read more of this\n" + prose(rng, 3 if i % 2 else 90), "h", 0, 0, "") for i in range(60)]
    result = {r["doc_id"]: r for r in line_quality(spark.createDataFrame(own, SCHEMA)).collect()}
    assert result[0]["words_left"] == 97 and result[2]["words_left"] == 90 and result[2]["kept"]
    assert result[3]["words_left"] == 3 and not result[3]["kept"]
    for row in line_quality(docs).collect():
        text = next(r[1] for r in ROWS if r[0] == row["doc_id"]) or ""
        words = text.encode().split()
        windows = defaultdict(list)
        for i in range(len(words) - 2):
            windows[tuple(words[i : i + 3])].append(i)
        repeated = {i + k for at in windows.values() if len(at) > 1 for i in at for k in range(3)}
        assert (row["n_words"], row["n_repeat_words"]) == (len(words), len(repeated))
    assert line_quality(empty).count() == 0


def test_scores_follow_the_target_text(spark, docs, empty):
    rng = random.Random(7)
    some, other = prose(rng, 30).split(" "), prose(rng, 30).split(" ")
    rows = [(i, " ".join(rng.choices(some if i % 2 else other, k=80))) for i in range(80)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    scores = cross_entropy_difference(table, table.where("doc_id % 2 = 1 and doc_id < 40"))
    low = {r["doc_id"] for r in scores.orderBy("score").limit(40).collect()}
    assert low == {i for i in range(80) if i % 2}
    assert cross_entropy_difference(docs, empty).where("score is null").count() == 4
    assert cross_entropy_difference(empty, empty).count() == 0


def test_losses_come_from_the_counts_of_real_words_and_pairs(spark):
    rows = [*((row[0], row[1]) for row in ROWS), (None, "one two three"), (None, None)]
    good, mix = {2, 6, 9, 12, 15, 999}, 0.6
    chains = [(i, [b"", *(text or "").encode().lower().split()]) for i, text in rows]
    expected, vocabulary = defaultdict(list), len({word for _, chain in chains for word in chain[1:]})
    models = []
    for own in ([c for i, c in chains if i in good], [c for _, c in chains]):
        word, before = Counter(w for c in own for w in c[1:]), Counter(w for c in own for w in c[:-1])
        models.append((Counter(p for c in own for p in itertools.pairwise(c)), before, word, word.total() + vocabulary))
    for i, chain in chains:
        losses = []
        for (pair, before, word, total), inside in zip(models, (i in good, True), strict=True):
            # The models lack the document's own text.
            own = chain if inside else []
            pair = pair - Counter(itertools.pairwise(own))
            before, word, total = before - Counter(own[:-1]), word - Counter(own[1:]), total - max(len(own) - 1, 0)
            chances = [mix * pair[a, b] / max(before[a], 1) + (1 - mix) * (word[b] + 1) / total for a, b in itertools.pairwise(chain)]
            losses.append(-np.mean(np.log(chances)) if chances else -1.0)
        expected[i].append((len(chain) - 1, *losses))
    table = spark.createDataFrame(rows, "doc_id long, text string")
    marks = spark.createDataFrame([(i,) for i in [*good, 2, None]], "doc_id long")
    for block_words in (300, 1_250_000):
        found = defaultdict(list)
        for row in cross_entropy_difference(table, marks, mix, block_words).fillna(-1.0, ["target_loss", "background_loss"]).collect():
            found[row["doc_id"]].append((row["n_tokens"], row["target_loss"], row["background_loss"]))
        assert found.keys() == expected.keys()
        assert all(np.allclose(sorted(found[i]), sorted(expected[i])) for i in expected)


def test_good_text_scores_alike_inside_and_outside_the_target(spark):
    rng = random.Random(11)
    some, other = prose(rng, 400).split(" "), prose(rng, 400).split(" ")
    rows = [(i, " ".join(rng.choices(some if i % 2 else other, k=60))) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    scores = cross_entropy_difference(table, table.where("doc_id % 4 = 1"))
    inside, outside, bad = (scores.where(f"doc_id % 4 in ({of})").agg(F.avg("score")).first()[0] for of in ("1", "3", "0, 2"))
    assert abs(inside - outside) < 0.1 * (bad - inside)


def test_benchmark_items_are_found_whole_and_slightly_changed(spark, docs, empty):
    rng = random.Random(8)
    items = [(i, prose(rng, 30 + i)) for i in range(20)] + [(20, None), (21, "too short")]
    changed = items[3][1].split(" ")
    changed[0] = "changed"
    texts = [f"{prose(rng, 50)} {items[i][1].upper()}, {prose(rng, 50)}" for i in range(5)]
    texts += [f"{prose(rng, 9)} {' '.join(changed)} {prose(rng, 5)}", " ".join(items[7][1].split(" ")[:15]), None]
    held = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    table = spark.createDataFrame(items, "item_id long, text string")
    expected = {(i, i) for i in range(5)} | {(5, 3)}
    for at_once in (20_000, 6):
        found = find_benchmark_items(held, table, items_at_once=at_once).collect()
        assert {(r["doc_id"], r["item_id"]) for r in found} == expected
    assert find_benchmark_items(docs, table).count() == 0 and find_benchmark_items(empty, table).count() == 0
    assert find_benchmark_items(docs, table.limit(0)).count() == 0


def test_personal_data_spans(spark, docs, empty):
    # Made-up addresses and numbers.
    text = "é mail a.b@c.example.org, from 10.0.0.256 or 10.0.0.25; pay 4111 1111 1111 1111 call +1 (202) 555-0101."
    rows = [(1, text), (2, None), (3, "a" * 50_000 + "@"), (4, "1." * 20_000), (5, "7" * 50_000)]
    found = find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    spans = {r[0]: r[1] for r in found.select("doc_id", span_text(F.col("exact"))).collect()}
    expected = [("email", "a.b@c.example.org"), ("ip", "10.0.0.25"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (202) 555-0101")]
    ip = text.rindex("10.0.0.25")
    at = [text.index(value) if kind != "ip" else ip for kind, value in expected]
    assert spans[1] == ",".join(f"{k}:{s}:{s + len(v)}" for (k, v), s in zip(expected, at, strict=True))
    assert spans[2] == spans[3] == spans[5] == ""
    own = spark.createDataFrame(rows[:1], "doc_id long, text string").join(found.select("doc_id", "exact"), "doc_id")
    hidden = own.select(masked(F.col("text"), F.col("exact"), "#")).first()[0]
    assert hidden == re.sub("|".join(re.escape(v) for _, v in expected[:1] + expected[2:]), "#", text[:ip] + "#" + text[ip + 9 :])
    assert find_personal_data(docs).count() == len(ROWS) and find_personal_data(empty).count() == 0


def test_votes_that_agree_are_trusted():
    chance = estimate_votes({"111": 40, "110": 10, "000": 200, "001": 60, "222": 5})
    assert chance["111"] > 0.9 and chance["110"] > 0.5 and chance["000"] < 0.1 and chance["001"] < 0.5


def test_rules_come_before_reputation(spark):
    rules = [Rule("allow", "org", "/"), Rule("block", "bad.org", "/a"), Rule("block", "com", "/de/")]
    urls = ["https://x.ORG/q?r", "http://www.bad.org/ab#c", "http://notbad.org/a", "no scheme", None, "http://spam.com", "x://h.net/p"]
    urls += ["http://spam.com/de/1"] * 30
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r["page_id"]: tuple(r)[1:] for r in filter_urls(pages, rules).collect()}
    assert found[0] == ("x.org", "/q", "org/", "allow") and found[1] == ("www.bad.org", "/ab", "bad.org/a", "block")
    assert found[2][3] == "allow" and found[3][:3] == found[4][:3] == ("", "", None)
    assert found[5] == ("spam.com", "", None, "block") and found[6][:3] == ("h.net", "/p", None)
    assert filter_urls(pages.limit(0), rules).count() == 0


def test_packing_loses_no_token(spark, docs, empty):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    extra = [(100, "a  b \n\n c\td\u00a0 e", "", 0, 0, ""), (101, " lead and trail ", "", 0, 0, "")]
    texts = {row[0]: row[1] or "" for row in [*ROWS, *extra]}
    packed = pack_documents(docs.union(spark.createDataFrame(extra, SCHEMA)), capacity=64).collect()
    places, pieces = defaultdict(list), defaultdict(set)
    for row in packed:
        places[row["sequence_id"]].append((row["offset"], row["length"]))
        pieces[row["doc_id"]].add((row["piece"], row["start"], row["length"], row["ids_crc32"]))
    for own in places.values():
        ends = np.cumsum([length for _, length in sorted(own)])
        assert [offset for offset, _ in sorted(own)] == [0, *ends[:-1]] and ends[-1] <= 64
    for doc_id, text in texts.items():
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        end = 0
        for _, start, length, crc in sorted(pieces[doc_id]):
            assert start == end and crc == zlib.crc32(np.array(ids[start : start + length], "<u4").tobytes())
            end += length
        assert end == len(ids)
    assert len(places) <= 1.02 * sum(row["length"] for row in packed) / 64 + 1
    assert pack_documents(empty).count() == 0

"""Power-of-two sequences and token alignment, against direct tokenization and brute force on made-up texts."""

from __future__ import annotations

import gc
import hashlib
import json
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from cabwise.llm.length_buckets import WordIds, binary_lengths, length_buckets
from cabwise.llm.perfect_hash import PerfectHash
from cabwise.llm.token_alignment import align_tokens
from tests.llm.rows import SCHEMA, documents

#: Odd white space, strings of special tokens, contractions, and characters that one tokenizer cannot spell.
ODD = [
    "a  b \n c\r\n\r\n  d ", "   ", " ", "\n", "x\t", "<|endoftext|> <s> a<|endoftext|>b", "a▁b", "== " * 20 + "=" * 999,
    "DON'T I'll 'LLama's 12a3 ~~ x_1", "İΣΑΣ é é ﬁ ´", "中文 字 テスト", "a   b  c\x1c !\x1c! \x85 \xa0  z", "!\r\n {\r x",
]
ROWS = [*documents(), *((100 + i, text, "host", 7, 8, "x") for i, text in enumerate(ODD)), (None, "no id", "", 0, 0, "")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def vocabulary(name: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def test_binary_lengths_add_up():
    for count in [*range(1, 40), 2047, 2048, 2049, 5000]:
        lengths = binary_lengths(count, 16)
        assert sum(lengths) == count and lengths == sorted(lengths, reverse=True)
        assert all(length & (length - 1) == 0 and length <= 16 for length in lengths)
        assert len(set(lengths) - {16}) == len([length for length in lengths if length < 16])


def test_sequences_spell_the_documents(docs, empty):
    found, tokenizer = length_buckets(docs, longest=64).collect(), vocabulary("word_bpe_49k.json")
    assert len({row["sequence_id"] for row in found}) == len(found)
    texts, places = defaultdict(list), defaultdict(list)
    for row in found:
        assert row["ids_crc32"] == zlib.crc32(row["tokens"]) and len(row["tokens"]) == 4 * row["length"]
        texts[row["doc_id"], row["doc_tokens"]].append((row["start"], row["tokens"]))
        places[row["length"]].append(row["place"])
    assert all(sorted(own) == list(range(len(own))) for own in places.values())
    expected = Counter()
    for doc_id, text, *_ in ROWS:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        expected[doc_id, len(ids), ids.tobytes()] += 1
    for (doc_id, size, ids), copies in expected.items():
        assert b"".join(tokens for _, tokens in sorted(texts[doc_id, size])[::copies]) == ids
    assert sum(row["length"] for row in found) == sum(size * copies for (_, size, _), copies in expected.items())
    assert length_buckets(empty).count() == 0


def test_known_words_are_no_work_for_the_garbage_collector():
    words = WordIds(vocabulary("word_bpe_49k.json"), 1)
    words.of(["One two's thr33 ünï, ONE"])
    gc.collect()
    assert len(words.units) > 5 and not any(map(gc.is_tracked, words.units.values()))


def test_plain_words_are_merged_together_without_the_tokenizer():
    tokenizer, text = vocabulary("word_bpe_49k.json"), "One two's thr33 ünï, ONE x_1 ~~ DON'T"
    words = WordIds(tokenizer, 1)
    words.tokenizer = words.model = None
    assert words.of([text])[0].tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 1]


def test_perfect_hash_numbers_every_key_once():
    keys = np.unique(np.random.default_rng(3).integers(0, 2**32, 50_000))
    function = PerfectHash.of(keys)
    assert sorted(function.numbers(keys)) == list(range(len(keys))) and len(function.bits) * 64 < 5 * len(keys)
    assert function.numbers(np.array([2**40])).max() <= len(keys)
    assert len(PerfectHash.of(keys[:0]).numbers(keys[:3])) == 3


def groups(text: str | None, first, second, spelled) -> list[tuple[list[int], list[int]]]:
    """Both tokenizers' ids, cut wherever both have a token that ends."""
    if not text:
        return []
    sides = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
    ends = [np.cumsum([len(own[i]) for i in side]).tolist() for side, own in zip(sides, spelled, strict=True)]
    if any(b"".join(own[i] for i in side) != f" {text}".encode() for side, own in zip(sides, spelled, strict=True)):
        return []
    common, found = sorted(set(ends[0]) & set(ends[1])), []
    for begin, end in zip([0, *common], common, strict=False):
        found.append(tuple([i for i, e in zip(side, own, strict=True) if begin < e <= end] for side, own in zip(sides, ends, strict=True)))
    return found


@pytest.mark.parametrize("most_pairs", [8_000_000, 60])
def test_alignment_equals_brute_force(docs, empty, most_pairs):
    import sentencepiece

    first = vocabulary("byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
    names = json.loads(first.to_str())["model"]["vocab"]
    pieces = [second.id_to_piece(i) for i in range(len(second))]
    spelled = (
        {i: bytes(byte_of[c] for c in name) for name, i in names.items() if i != 50256},
        [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)],
    )
    aligned = [groups(row[1], first, second, spelled) for row in ROWS]
    count = Counter(pair for own in aligned for pair in {(a, b) for x, y in own for a in x for b in y})
    highest = defaultdict(int)
    for (a, _), n in count.items():
        highest[a] = max(highest[a], n)
    expected = Counter()
    for row, own in zip(ROWS, aligned, strict=True):
        links = [(a, b) for x, y in own for a in x for b in y]
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in own)
        numbers = sum(len(x) for x, _ in own), sum(len(y) for _, y in own), len(own), len(links)
        sums = sum(count[link] == highest[link[0]] for link in links), sum(count[link] for link in links)
        expected[row[0], *numbers, *sums, hashlib.sha256(text.encode()).hexdigest() if own else ""] += 1
    assert Counter(map(tuple, align_tokens(docs, most_pairs=most_pairs).collect())) == expected
    assert align_tokens(empty).count() == 0


def test_alignment_of_many_tasks_is_summed_in_a_tree(spark):
    rng = random.Random(3)
    rows = [(i, " ".join(rng.choice(["one", "two", "three,", "four"]) for _ in range(6))) for i in range(80)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    sums = [align_tokens(table.repartition(n)).selectExpr("sum(n_best)", "sum(count_sum)").first() for n in (1, 40)]
    assert sums[0] == sums[1] and sums[0][0] > 0

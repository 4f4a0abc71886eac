"""Cuts tokenized documents into sequences whose lengths are powers of two, so that training needs no padding.

The binary form of a document's length says which pieces it gives: as many of the longest length as fit, then one for
each bit that is left. Every piece is a sequence of its own, so attention never crosses documents. Sequences of one
length form a bucket; a training step takes its batch from one bucket.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain, count, islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabwise.llm.byte_level import CHARACTERS
from cabwise.llm.saved import saved
from cabwise.llm.slices import text_slices

SCHEMA = "doc_id long, start long, length long, doc_tokens long, tokens binary, ids_crc32 long, nth long"
#: Bytes of text tokenized at once, and words whose ids a task remembers.
SLICE_BYTES, MOST_WORDS = 4_000_000, 400_000
#: Lines whose word is not of printable ASCII and the letters up to U+00FF alone, or may hold a special token.
ODD = re.compile("^(?=.*(?:[^\n!-~À-ÖØ-öø-ÿ]|<[|]))(.+)$", re.MULTILINE)
#: Ends of lines, and the units that the vocabulary cuts all other words into once they are in lower case, before it merges
#: their bytes.
UNITS = re.compile("\n|'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^\na-zß-öø-ÿ0-9]+")
#: How the vocabulary marks tokens that end a unit.
END = "</w>"


class TokenRuns(defaultdict):
    """Numbers its keys in the order in which they are first asked for, and keeps the token ids of each."""

    def __init__(self):
        super().__init__(count().__next__)
        self.ids, self.starts = np.empty(0, "<u4"), np.zeros(1, np.int64)

    def numbers(self, keys: Iterable) -> tuple[np.ndarray, list]:
        """The numbers of ``keys``, and those that are new: their ids must be added before they are looked up."""
        known = len(self)
        numbers = np.fromiter(map(self.__getitem__, keys), np.int64)
        return numbers, list(islice(self, known, None))

    def add(self, ids: np.ndarray, sizes: np.ndarray) -> None:
        self.ids = np.concatenate([self.ids, ids])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(sizes)])

    def in_a_row(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``numbers`` one after the other, and where those of each begin and the last end."""
        starts = self.starts[numbers]
        lengths = self.starts[numbers + 1] - starts
        before = np.append(0, np.cumsum(lengths))
        return self.ids[np.repeat(starts - before[:-1], lengths) + np.arange(before[-1])], before


class WordIds:
    """Token ids of texts, which remembers the words that it has met.

    The vocabulary lets no token reach over white space, so a text's ids are those of its words in a row. A plain word's
    ids are those of its units. All new units of many texts are merged at once; any other word goes through the tokenizer
    by itself and counts as one unit.
    """

    def __init__(self, tokenizer, end_id: int):
        import tiktoken

        self.tokenizer, self.end_id = tokenizer, end_id
        byte_of = {character: byte for byte, character in CHARACTERS.items()}
        # A zero byte stands for the mark of a word's end. Marked bytes have lower ids than all merges, so they form first.
        entries = {
            bytes(map(byte_of.__getitem__, name.removesuffix(END))) + b"\0" * name.endswith(END): i
            for name, i in json.loads(tokenizer.to_str())["model"]["vocab"].items()
            if not name.startswith("<|")
        }
        self.merges = tiktoken.Encoding("units", pat_str="[^\\x00]+\\x00", mergeable_ranks=entries, special_tokens={})
        self.closes = np.zeros(max(entries.values()) + 1, bool)
        self.closes[[i for name, i in entries.items() if name.endswith(b"\0")]] = True
        self.forget()

    def forget(self) -> None:
        """Starts anew with the end of a document, ``b""``, and the end of a word's line."""
        self.words, self.units = TokenRuns(), TokenRuns()
        self.words.numbers([b""])
        self.words.add(np.array([self.end_id], "<u4"), np.array([1]))
        self.units.numbers(["\n"])
        self.units.add(np.empty(0, "<u4"), np.array([0]))

    def _add_units(self, units: list[str], odd: set[str]) -> None:
        places = [i for i, unit in enumerate(units) if unit in odd] if odd else []
        own = [self.tokenizer.encode(units[i], add_special_tokens=False).ids for i in places]
        plain = [unit for unit in units if unit not in odd] if odd else units
        ids = self.merges.encode_to_numpy("\0".join([*plain, ""])).astype("<u4")
        ends = np.append(0, np.flatnonzero(self.closes[ids]) + 1)
        sizes = np.diff(ends)
        if places:
            before, lengths = np.array(places) - np.arange(len(places)), np.array([len(ids) for ids in own])
            ids = np.insert(ids, np.repeat(ends[before], lengths), np.fromiter(chain.from_iterable(own), "<u4"))
            sizes = np.insert(sizes, before, lengths)
        self.units.add(ids, sizes)

    def _add_words(self, words: list[bytes]) -> None:
        found, parts = [], ODD.split(b"\n".join([*words, b""]).decode())
        for i, part in enumerate(parts):
            found += [part] if i % 2 else UNITS.findall(part.lower())
        numbers, new = self.units.numbers(found)
        if new:
            self._add_units(new, set(parts[1::2]))
        ids, before = self.units.in_a_row(numbers)
        self.words.add(ids, np.diff(before[np.flatnonzero(numbers == 0)], prepend=0))

    def of(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, each text closed by the end token, and where each text's ids begin."""
        words = [text.encode("utf-8", "replace").split() for text in texts]
        sizes = np.array([len(own) + 1 for own in words])
        numbers, new = self.words.numbers(chain.from_iterable((*own, b"") for own in words))
        if new:
            self._add_words(new)
        ids, before = self.words.in_a_row(numbers)
        return ids, before[np.append(0, np.cumsum(sizes))]


def binary_lengths(count: int, longest: int) -> list[int]:
    """``count`` as a sum of powers of two up to ``longest``, in falling order, with as few terms as possible."""
    rest = count % longest
    return [longest] * (count // longest) + [1 << bit for bit in range(rest.bit_length() - 1, -1, -1) if rest >> bit & 1]


def _pieces(vocabulary: str, longest: int, end_id: int):
    names = [field.split()[0] for field in SCHEMA.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers import Tokenizer

        words = WordIds(Tokenizer.from_str(vocabulary), end_id)
        seen = dict.fromkeys((1 << bit for bit in range(longest.bit_length())), 0)
        for part in text_slices(batches, SLICE_BYTES):
            if len(words.words) > MOST_WORDS:
                words.forget()
            ids, begins = words.of([text or "" for text in part["text"].to_pylist()])
            rows = []
            for row, (begin, end) in enumerate(pairwise(begins.tolist())):
                at = begin
                for length in binary_lengths(end - begin, longest):
                    tokens = ids[at : at + length].tobytes()
                    rows.append((row, at - begin, length, end - begin, tokens, zlib.crc32(tokens), seen[length]))
                    seen[length] += 1
                    at += length
            source, *columns = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays([part["doc_id"].take(pa.array(source)), *map(pa.array, columns)], names)

    return run


def length_buckets(docs: DataFrame, tokenizer_dir: str | None = None, longest: int = 2048, end_id: int = 1) -> DataFrame:
    """Tokenizes ``docs`` (``doc_id``, ``text``), ends each with ``end_id`` and cuts it into power-of-two sequences.

    ``tokenizer_dir`` holds ``word_bpe_49k.json``; it defaults to the environment variable ``TOKENIZER_DIR``.
    ``longest`` is a power of two. Returns for each sequence ``doc_id, start, length, doc_tokens``, its ``tokens`` as
    little-endian unsigned 32-bit numbers with their ``ids_crc32``, its ``place`` among all sequences of its length,
    counted from 0 without gaps, and a ``sequence_id``. Places that follow one another make a batch.

    A null or empty text gives the end token alone. Repeated rows give sequences each on their own; a null ``doc_id``
    stays null. Other columns are ignored. An empty table gives an empty result.
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")) as file:
        vocabulary = file.read()
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    cut = docs.mapInArrow(_pieces(vocabulary, longest, end_id), SCHEMA).withColumn("part", F.spark_partition_id())
    pieces = saved(cut, "sequences")

    # Each task has counted its own sequences; what is missing is how many the tasks before it have of each length.
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    counts = counts.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    placed = pieces.join(counts, ["length", "part"]).withColumn("place", F.col("nth") + F.col("before"))
    bucket = F.length(F.bin("length")) - 1
    sequence_id = F.col("place") * longest.bit_length() + bucket
    return placed.select(
        "doc_id", "start", "length", "doc_tokens", "tokens", "ids_crc32", "place", sequence_id.alias("sequence_id")
    )

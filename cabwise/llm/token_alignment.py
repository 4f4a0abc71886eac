"""Aligns the tokens of two tokenizers over a corpus and counts how many documents link each pair of ids.

Where tokens of both end at the same byte, a group ends; all tokens of one group are linked. Both vocabularies leave a
text's tokens on either side of a space apart, so a text falls into chunks, each of which is aligned once.

There are at most as many different pairs as the vocabularies allow, however large the corpus. A minimal perfect hash
numbers them, which turns each task's counts into a dense vector; vectors are summed in a tree. A second pass over the
documents looks the counts up.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabwise.llm.byte_level import CHARACTERS
from cabwise.llm.packing import END_OF_TEXT, SPLIT
from cabwise.llm.perfect_hash import PerfectHash
from cabwise.llm.saved import saved
from cabwise.llm.slices import text_slices

#: White space before a space, or a space at the end: then tokens may reach over spaces, and a chunk begins with a run of
#: white space that a space opens, and goes up to the next space after other text.
RUN, CHUNK = re.compile(r"\s | \Z"), re.compile(r" (\s*\S*(?:[^\S ]\s*\S*|\s+\Z)*)")
#: Bytes of text aligned at once; chunks and links that a task remembers; ids of the first tokenizer in a shard.
SLICE_BYTES, MOST_CHUNKS, MOST_LINKS, SHARD_IDS = 4_000_000, 300_000, 4_000_000, 512
#: Vectors summed in one step of the tree.
FAN = 32
DIGEST = "n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


class Tokenizers:
    """Both tokenizers and the bytes of their tokens."""

    def __init__(self, first: str, second: bytes):
        import sentencepiece
        import tiktoken

        byte_of = {character: byte for byte, character in CHARACTERS.items()}
        entries = {
            bytes(map(byte_of.__getitem__, name)): i
            for name, i in json.loads(first)["model"]["vocab"].items()
            if name != END_OF_TEXT
        }
        # Ids follow the order of merges, so they serve as ranks.
        self.first = tiktoken.Encoding("first", pat_str=SPLIT, mergeable_ranks=entries, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_proto=second)
        pieces = ((i, self.second.id_to_piece(i)) for i in range(len(self.second)))
        self.pieces = [
            bytes([int(piece[3:5], 16)]) if self.second.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in pieces
        ]
        one, two = np.zeros(max(entries.values()) + 1, np.int64), np.fromiter(map(len, self.pieces), np.int64)
        one[list(entries.values())] = list(map(len, entries))
        self.widths = one, two
        #: Each id in decimal, followed by a comma, a bar and a semicolon.
        self.written = [b"%d%c" % (i, mark) for i in range(max(len(one), len(two))) for mark in b",|;"]
        self.written_widths = np.fromiter(map(len, self.written), np.int64)

    def in_a_row(self, chunks: list[str]) -> np.ndarray:
        """Ids of the first tokenizer for all chunks, each after a space. Only what ends in white space ends a text."""
        ends = [i + 1 for i, chunk in enumerate(chunks) if not chunk or chunk[-1].isspace()]
        runs = (" " + " ".join(chunks[a:b]) for a, b in pairwise([0, *ends, len(chunks)]) if a < b)
        return np.concatenate([self.first.encode_to_numpy(run) for run in runs]).astype(np.int64)


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])[: len(values)]]


def _spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All places of the runs that begin at ``starts``, one run after the other."""
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(sizes.sum())


def chunks_of(text: str) -> list[str]:
    """Cuts a space and ``text`` before spaces that no token reaches over; each chunk is given without its first space."""
    if not text:
        return []
    spaced = " " + text
    return CHUNK.findall(spaced) if RUN.search(spaced) else text.split(" ")


class Chunks(dict):
    """Numbers the chunks it is asked for and keeps how each is aligned."""

    def __init__(self, tokenizers: Tokenizers, table: Table | None = None):
        super().__init__()
        self.tokenizers, self.table, self.new = tokenizers, table, []
        self.texts: list[bytes] = []
        #: For each chunk: tokens of both, groups, links, links to a best partner, sum of counts, whether it is aligned.
        self.numbers = np.empty((0, 7), np.int64)
        #: The different links of all chunks, how often each occurs there, and where each chunk's links begin.
        self.links, self.times, self.starts = np.empty(0, np.int64), np.empty(0, np.int64), np.zeros(1, np.int64)

    def __missing__(self, chunk: str) -> int:
        self[chunk] = number = len(self)
        self.new.append(chunk)
        return number

    def of(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The chunk numbers of all texts in a row, and where each text's begin; an empty text has none."""
        found = list(map(chunks_of, texts))
        begins = np.append(0, np.cumsum([len(own) for own in found], dtype=np.int64))
        numbers = np.fromiter(map(self.__getitem__, chain.from_iterable(found)), np.int64)
        if self.new:
            self._align()
        return numbers, begins

    def _align(self) -> None:
        own, raw = self.tokenizers, [b" " + chunk.encode("utf-8", "replace") for chunk in self.new]
        lengths = np.fromiter(map(len, raw), np.int64)
        first, second = own.in_a_row(self.new), own.second.encode(self.new, num_threads=1)
        ids = [first, np.fromiter(chain.from_iterable(second), np.int64)]
        sizes = np.fromiter(map(len, second), np.int64)
        fine = np.ones(len(raw), bool)
        if b"".join(map(own.pieces.__getitem__, ids[1].tolist())) != b"".join(raw):  # the second changes some characters
            fine = np.array([b"".join(map(own.pieces.__getitem__, x)) == y for x, y in zip(second, raw, strict=True)])
            chunk_of = np.searchsorted(np.cumsum(lengths), np.cumsum(own.widths[0][first]))
            ids = [first[fine[chunk_of]], ids[1][np.repeat(fine, sizes)]]
        ends = [np.cumsum(widths[side]) for side, widths in zip(ids, own.widths, strict=True)]
        common = np.intersect1d(*ends, assume_unique=True)
        groups = [np.searchsorted(common, end) for end in ends]
        chunk_of = np.searchsorted(np.cumsum(lengths * fine), common)

        # Each side's different ids of a group, then all pairs of a group.
        (one, n_one), (two, n_two) = (
            np.unique(group << 32 | side, return_counts=True) for group, side in zip(groups, ids, strict=True)
        )
        begins = np.searchsorted(two >> 32, np.arange(len(common) + 1))
        sizes = np.diff(begins)[one >> 32]
        partner = _spread(begins[one >> 32], sizes)
        first = np.repeat(np.arange(len(one)), sizes)
        links = (one[first] & 0xFFFFFFFF) * len(own.pieces) + (two[partner] & 0xFFFFFFFF)
        keys, at = np.unique(chunk_of[one[first] >> 32] << 32 | links, return_inverse=True)
        times = np.bincount(at, n_one[first] * n_two[partner], len(keys)).astype(np.int64)
        links, chunks = keys & 0xFFFFFFFF, keys >> 32
        per_chunk = lambda where, weights=None: np.bincount(where, weights, len(raw)).astype(np.int64)

        counts, best = self.table.counts(links) if self.table is not None else np.zeros((2, len(links)), np.int64)
        columns = [per_chunk(chunk_of[group]) for group in groups] + [per_chunk(chunk_of), per_chunk(chunks, times)]
        sums = [np.zeros(len(raw), np.int64) for _ in range(2)]
        for total, value in zip(sums, (best, counts), strict=True):
            np.add.at(total, chunks, times * value)
        self.numbers = np.concatenate([self.numbers, np.stack([*columns, *sums, fine], axis=1)])
        self.links, self.times = np.concatenate([self.links, links]), np.concatenate([self.times, times])
        self.starts = np.append(self.starts, self.starts[-1] + np.cumsum(per_chunk(chunks)))

        if self.table is not None:
            self._write(ids, groups, columns[0] + columns[1])
        self.new = []

    def _write(self, ids: list[np.ndarray], groups: list[np.ndarray], sizes: np.ndarray) -> None:
        """Each chunk's groups as text: the first side's ids, a bar, the second's, a semicolon."""
        own = self.tokenizers
        codes = [3 * side + mark * (np.append(np.diff(group), 1) > 0) for side, group, mark in zip(ids, groups, (1, 2), strict=True)]
        order = np.argsort(np.concatenate([2 * groups[0], 2 * groups[1] + 1]), kind="stable")
        codes = np.concatenate(codes)[order]
        written = b"".join(map(own.written.__getitem__, codes.tolist()))
        widths = np.append(0, np.cumsum(own.written_widths[codes]))
        edges = widths[np.append(0, np.cumsum(sizes))].tolist()
        self.texts += [written[a : b - 1] for a, b in pairwise(edges)]


def _slices(batches: Iterator[pa.RecordBatch], models: tuple[str, bytes], table: Table | None = None):
    """Slices of documents with their chunks, the chunks' numbers and where each document's begin."""
    tokenizers = Tokenizers(*models)
    chunks = Chunks(tokenizers, table)
    for part in text_slices(batches, SLICE_BYTES):
        if len(chunks) > MOST_CHUNKS or len(chunks.links) > MOST_LINKS:
            chunks = Chunks(tokenizers, table)
        yield part, chunks, *chunks.of([text or "" for text in part["text"].to_pylist()])


def _summed(counted: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """The different keys of all, in order, each with the sum of its counts."""
    keys, at = np.unique(np.concatenate([k for k, _ in counted]), return_inverse=True)
    sums = np.zeros(len(keys), np.int64)
    np.add.at(sums, at, np.concatenate([n for _, n in counted]))
    return keys, sums


def _counted(models: tuple[str, bytes], partners: int):
    """For each shard of ids, the links among a task's documents and in how many of them each occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counted = [(np.empty(0, np.int64), np.empty(0, np.int64))]
        for _, chunks, numbers, begins in _slices(batches, models):
            docs = np.repeat(np.arange(len(begins) - 1), np.diff(begins))
            aligned = np.bincount(docs, chunks.numbers[numbers, 6] == 0, len(begins) - 1) == 0
            both = _distinct((docs << 32 | numbers)[aligned[docs]])
            numbers = both & 0xFFFFFFFF
            sizes = chunks.starts[numbers + 1] - chunks.starts[numbers]
            links = chunks.links[_spread(chunks.starts[numbers], sizes)]
            once = _distinct(np.repeat(both >> 32, sizes) << 32 | links) & 0xFFFFFFFF
            counted.append(np.unique(once, return_counts=True))
            if sum(len(keys) for keys, _ in counted) > MOST_LINKS:
                counted = [_summed(counted)]
        keys, counts = _summed(counted)
        shards, starts = np.unique(keys // partners // SHARD_IDS, return_index=True)
        for shard, (begin, end) in zip(shards.tolist(), pairwise([*starts, len(keys)]), strict=True):
            columns = [pa.array([shard], pa.int32()), *(pa.array([x[begin:end].tobytes()]) for x in (keys, counts))]
            yield pa.RecordBatch.from_arrays(columns, ["shard", "keys", "counts"])

    return run


def _numbers(table: pa.Table, column: str) -> list[np.ndarray]:
    return [np.frombuffer(value.as_py(), np.int64) for value in table[column]]


def _united(table: pa.Table) -> pa.Table:
    keys = np.unique(np.concatenate(_numbers(table, "keys")))
    return pa.table({"shard": table["shard"][:1], "part": table["part"][:1], "keys": [keys.tobytes()]})


def _hashed(table: pa.Table) -> pa.Table:
    """The perfect hash of a shard's links, and the links in the order of their numbers."""
    keys = np.unique(np.concatenate(_numbers(table, "keys")))
    function, stored = PerfectHash.of(keys), np.empty_like(keys)
    stored[function.numbers(keys)] = keys
    columns = {"sizes": [function.sizes], "bits": [function.bits.tobytes()], "keys": [stored.tobytes()]}
    return pa.table({"shard": table["shard"][:1], **columns})


def _dense(table: pa.Table) -> pa.Table:
    """Some tasks' counts of a shard as one vector, indexed by the number of the link."""
    function = PerfectHash(table["sizes"][0].as_py(), np.frombuffer(table["bits"][0].as_py(), "<u8"))
    vector = np.zeros(function.before[-1], np.int64)
    for keys, counts in zip(_numbers(table, "keys"), _numbers(table, "counts"), strict=True):
        vector[function.numbers(keys)] += counts
    return pa.table({"shard": table["shard"][:1], "part": table["part"][:1], "vector": [vector.tobytes()]})


def _added(table: pa.Table) -> pa.Table:
    vector = sum(_numbers(table, "vector")).tobytes()
    return pa.table({"shard": table["shard"][:1], "part": table["part"][:1], "vector": [vector]})


def _in_tree(rows: DataFrame, parts: int, merge, schema: str) -> DataFrame:
    """Merges the rows of each shard, ``FAN`` parts at a time, until at most ``FAN`` are left."""
    while parts > FAN:
        rows = rows.withColumn("part", F.floor(F.col("part") / FAN).cast("int"))
        rows, parts = rows.groupBy("shard", "part").applyInArrow(merge, schema), -(-parts // FAN)
    return rows


class Table(dict):
    """For some shards: the hash, the links it numbers, their counts, and which are their first id's highest."""

    def __init__(self, rows, partners: int):
        super().__init__()
        self.partners = partners
        for row in rows:
            keys, counts = (np.frombuffer(row[name], np.int64) for name in ("keys", "vector"))
            first = keys // partners
            highest = np.zeros(SHARD_IDS, np.int64)
            np.maximum.at(highest, first % SHARD_IDS, counts)
            function = PerfectHash(row["sizes"], np.frombuffer(row["bits"], "<u8"))
            self[row["shard"]] = function, keys.astype(np.uint32), counts, counts == highest[first % SHARD_IDS]

    def counts(self, links: np.ndarray) -> np.ndarray:
        """Counts of the links, and whether they are the highest; 0 for links of other shards."""
        found = np.zeros((2, len(links)), np.int64)
        shards = links // self.partners // SHARD_IDS
        order = np.argsort(shards, kind="stable")
        present, starts = np.unique(shards[order], return_index=True)
        for shard, (begin, end) in zip(present.tolist(), pairwise([*starts, len(links)]), strict=True):
            if shard in self:
                function, keys, counts, best = self[shard]
                at = order[begin:end]
                number = np.minimum(function.numbers(links[at]), len(keys) - 1)
                found[:, at] = np.stack([counts[number], best[number]]) * (keys[number] == links[at])
        return found


def _looked_up(models: tuple[str, bytes], table):
    names = ["doc_id", *(field.split()[0] for field in DIGEST.split(", "))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, chunks, numbers, begins in _slices(batches, models, table.value):
            sums = np.concatenate([np.zeros((1, 7), np.int64), np.cumsum(chunks.numbers[numbers], axis=0)])
            own = sums[begins[1:]] - sums[begins[:-1]]
            sizes = np.diff(begins)
            own[own[:, 6] < sizes] = 0
            texts = [
                hashlib.sha256(b";".join([chunks.texts[i] for i in numbers[a:b]])).hexdigest() if aligned else ""
                for (a, b), aligned in zip(pairwise(begins.tolist()), own[:, 6], strict=True)
            ]
            yield pa.RecordBatch.from_arrays([part["doc_id"], *map(pa.array, own[:, :6].T), pa.array(texts, pa.string())], names)

    return run


def align_tokens(docs: DataFrame, tokenizer_dir: str | None = None, most_pairs: int = 8_000_000) -> DataFrame:
    """How the tokens of ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` match in ``docs`` (``doc_id``, ``text``).

    ``tokenizer_dir`` holds both files; it defaults to the environment variable ``TOKENIZER_DIR``. Both encode a space
    and the text. Returns per document the tokens of both, their groups and links, the links to the partner that most
    documents link with the first id (``n_best``), the sum of the links' document counts, and a digest of the groups.

    Tasks hold the counts of at most ``most_pairs`` pairs, and of one shard at least. If there are more, the documents
    are aligned once for each part of the counts.

    Null and empty texts, and texts that one of the tokenizers changes, have no tokens: zeros and an empty digest.
    Repeated rows count as documents of their own. Other columns are ignored. An empty table gives an empty result.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json")) as one, open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as two:
        models = one.read(), two.read()
    partners = len(Tokenizers(*models).pieces)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    pairs = docs.mapInArrow(_counted(models, partners), "shard int, keys binary, counts binary")
    pairs = saved(pairs.withColumn("part", F.spark_partition_id()), "pairs")
    parts = (pairs.agg(F.max("part")).first()[0] or 0) + 1

    keys = _in_tree(pairs.select("shard", "part", "keys"), parts, _united, "shard int, part int, keys binary")
    hashes = "shard int, sizes array<long>, bits binary, keys binary"
    hashes = saved(keys.groupBy("shard").applyInArrow(_hashed, hashes), "hashes")
    numbered = pairs.withColumn("part", F.floor(F.col("part") / FAN).cast("int")).join(hashes.drop("keys"), "shard")
    schema = "shard int, part int, vector binary"
    vectors = _in_tree(numbered.groupBy("shard", "part").applyInArrow(_dense, schema), -(-parts // FAN), _added, schema)
    vectors = vectors.groupBy("shard").applyInArrow(_added, schema).drop("part")
    table = saved(hashes.join(vectors, "shard"), "counts")

    turns, room = [[]], most_pairs
    for shard, size in table.select("shard", F.length("keys") / 8).orderBy("shard").collect():
        if size > room and turns[-1]:
            turns.append([])
            room = most_pairs
        turns[-1].append(shard)
        room -= size
    context, found = docs.sparkSession.sparkContext, []
    for turn in turns:
        counts = context.broadcast(Table(table.where(F.col("shard").isin(turn)).collect(), partners))
        found.append(docs.mapInArrow(_looked_up(models, counts), "doc_id long, " + DIGEST))
    return found[0] if len(found) == 1 else _joined(found)


def _joined(found: list[DataFrame]) -> DataFrame:
    """Adds up what each turn found for a document; rows that repeat stay as many."""
    partial = ["n_best", "count_sum"]
    same = [name for name in found[0].columns if name not in partial]
    rows = [frame.groupBy(*found[0].columns).agg(F.count("*").alias("copies")) for frame in found]
    every = rows[0]
    for frame in rows[1:]:
        every = every.unionAll(frame)
    sums = every.groupBy(*same, "copies").agg(*(F.sum(name).alias(name) for name in partial))
    return sums.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select(found[0].columns)

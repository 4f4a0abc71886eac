"""Corpus jobs over the tables in a folder: each reads its tables whole and returns its result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabwise.llm.decontamination import find_benchmark_items
from cabwise.llm.filter_audit import filter_interactions
from cabwise.llm.host_reputation import Rule, filter_urls
from cabwise.llm.language_models import cross_entropy_difference
from cabwise.llm.length_buckets import length_buckets
from cabwise.llm.line_quality import line_quality
from cabwise.llm.near_duplicates import near_duplicates
from cabwise.llm.packing import pack_documents
from cabwise.llm.personal_data import KINDS, count_kind, find_personal_data, span_text
from cabwise.llm.repeated_bytes import remove_repeated_bytes
from cabwise.llm.repeated_passages import remove_repeated_passages
from cabwise.llm.token_alignment import align_tokens
from cabwise.llm.toxicity import fit_tagger, score_toxicity

#: What editors have decided about parts of the web.
URL_RULES = [
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _held_out(doc_id: Column) -> Column:
    """One document in five is never trained on, so that results can be measured on it."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def score_document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity score of every document, trained on the labelled documents that are not held out."""
    documents = _table(spark, data_dir, "documents")
    labels = _table(spark, data_dir, "labels").where(~_held_out(F.col("doc_id")))
    scored = score_toxicity(documents, fit_tagger(documents, labels))
    held_out = _held_out(F.col("doc_id")).alias("held_out")
    return scored.select("doc_id", held_out, "score", "predicted", "spans")


def judge_line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of every document under the quality rules."""
    return line_quality(_table(spark, data_dir, "documents")).drop("words_left")


def score_language_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """How close every document is to the documents labelled as good text."""
    good = _table(spark, data_dir, "labels").where("quality = 1")
    return cross_entropy_difference(_table(spark, data_dir, "documents"), good)


def locate_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts of the exact kinds, their digest, and all spans as text."""
    found = find_personal_data(_table(spark, data_dir, "documents"))
    counts = [count_kind(F.col("exact"), kind).alias(f"n_{name}") for kind, name in enumerate(KINDS)]
    digest = F.sha2(span_text(F.col("exact")).cast("binary"), 256).alias("base_sha256")
    return found.select("doc_id", *counts, digest, span_text(F.col("spans")).alias("spans"))


def find_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    return find_benchmark_items(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def judge_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule and verdict for the url of every page."""
    return filter_urls(_table(spark, data_dir, "pages"), URL_RULES)


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, on four-word shingles."""
    return near_duplicates(_table(spark, data_dir, "documents"), size=4)


def cut_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without byte strings that stand more than once in the corpus."""
    return remove_repeated_bytes(_table(spark, data_dir, "documents"))


def cut_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages that stand earlier in the corpus, as a digest."""
    cut = remove_repeated_passages(_table(spark, data_dir, "documents"))
    digest = F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256")
    return cut.select("doc_id", "n_words", "n_removed", digest)


def pack_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document's tokens in training sequences of 1024 tokens."""
    return pack_documents(_table(spark, data_dir, "documents"))


def cut_into_length_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document's tokens in sequences whose lengths are powers of two up to 2048."""
    pieces = length_buckets(_table(spark, data_dir, "documents")).withColumn("offset", F.lit(0).cast("long"))
    return pieces.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def audit_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove in every order, for each language."""
    return filter_interactions(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def compare_tokenizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers match in every document."""
    return align_tokens(_table(spark, data_dir, "documents"))

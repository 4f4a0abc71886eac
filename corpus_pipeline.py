"""Prepares a text corpus for training: each stage works on what the one before it kept."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabwise.llm.decontamination import find_benchmark_items
from cabwise.llm.near_duplicates import near_duplicates
from cabwise.llm.packing import pack_documents
from cabwise.llm.personal_data import fit_shapes, masked, personal_spans
from cabwise.llm.toxicity import fit_tagger, score_toxicity
from cabwise.storage import new_run_dir


def _row() -> Column:
    """A key that tells rows apart that have no id, or an id that other texts have too."""
    return F.xxhash64(F.col("doc_id").cast("long"), F.col("text"))


def _rows(docs: DataFrame) -> DataFrame:
    """The texts under the key of their row instead of their id."""
    return docs.select(_row().alias("doc_id"), "text")


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose key is not among the rejected ones, which stand in ``doc_id``."""
    rejected = rejected.select(F.col("doc_id").alias("row")).distinct()
    return docs.join(rejected, _row() == rejected["row"], "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that the toxicity tagger, trained on all labels, holds for toxic.

    Null and empty texts hold no toxic words and stay; a repeated row is judged like the first.
    """
    tagger = fit_tagger(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return _without(docs, score_toxicity(_rows(docs), tagger).where("predicted = 1"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each near-duplicate group; one without an id only if none has any.

    Of equal texts without an id one row stays. Rows that repeat an id and its text count as one document.
    """
    nameless = F.col("doc_id").isNull() & F.coalesce(F.col("text").rlike(r"\S"), F.lit(False))
    docs = docs.where(~nameless).union(docs.where(nameless).dropDuplicates(["text"]))
    groups = near_duplicates(_rows(docs)).select(F.col("doc_id").alias("row"), "component_id").distinct()
    members = docs.select(_row().alias("row"), F.struct(F.col("doc_id").isNull(), "doc_id", _row().alias("row")).alias("place"))
    members = members.join(groups, "row")
    first = members.groupBy("component_id").agg(F.min("place").alias("first"))
    others = members.join(first, "component_id").where(F.col("row") != F.col("first.row"))
    return _without(docs, others.select(F.col("row").alias("doc_id")))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item, with all their repeated rows; null and empty texts hold none."""
    return _without(docs, find_benchmark_items(_rows(docs), spark.read.parquet(f"{data_dir}/benchmark.parquet")))


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces personal data in the texts; ``n_chars`` follows the new text.

    Every row stays, repeated ones included; a null text stays null.
    """
    text = F.col("text")
    clean = docs.withColumn("text", masked(text, personal_spans(text, fit_shapes(docs))))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Packs the tokens of what is left into training sequences; a null or empty text is one end token."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents in ``data_dir``; each result is written and read by the next stage."""
    docs, folder = spark.read.parquet(f"{data_dir}/documents.parquet"), new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        path = os.path.join(folder, name)
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

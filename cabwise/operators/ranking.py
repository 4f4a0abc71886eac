"""Sorting, top-k cuts and chart axis positions.

Ties are broken by the key, ascending in binary order with nulls last, so a
top-k cut is the same on every run. ``orderBy(...).limit(k)`` becomes a
``TakeOrderedAndProject``: each task keeps only its best ``k`` rows, so the cut
never gathers the table in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sort_keys(measure: str, keys: Sequence[str]) -> list[Column]:
    """Largest ``measure`` first (null measures last), then ``keys`` ascending with nulls last."""
    return [F.desc_nulls_last(measure), *[F.asc_nulls_last(k) for k in keys]]


def sort_desc(df: DataFrame, measure: str, keys: Sequence[str]) -> DataFrame:
    """The whole table, largest ``measure`` first, ties by ``keys``."""
    return df.orderBy(*sort_keys(measure, keys))


def top_k(df: DataFrame, measure: str, keys: Sequence[str], k: int | None) -> DataFrame:
    """The ``k`` rows with the largest ``measure`` (all rows when ``k`` is None), sorted."""
    ordered = sort_desc(df, measure, keys)
    return ordered if k is None else ordered.limit(k)


def with_position(top: DataFrame, measure: str, keys: Sequence[str], name: str = "position") -> DataFrame:
    """Number the rows of an already cut table 1..n in axis order.

    Meant for the output of :func:`top_k`: the window has no partition, so it
    runs in one task, which is fine for at most ``k`` rows.
    """
    window = Window.orderBy(*sort_keys(measure, keys))
    return top.withColumn(name, F.row_number().over(window))

"""Parquet readers for the booking tables, with a check of the required columns.

Readers only name columns; Catalyst prunes the scan to what a report uses and
pushes its filters into the Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cabwise.config import RAW_COLUMNS

UPDATE_COLUMNS = (
    "update_id",
    "order_id",
    "updated_at",
    "received_at",
    "status",
    "cancelled_by",
    "drop_time",
    "travel_distance",
    "source",
    "note",
)

LINE_COLUMNS = ("file_name", "line_no", "line")


def require_columns(df: DataFrame, columns: tuple[str, ...], what: str) -> DataFrame:
    """Fail early, with the missing names, when ``df`` lacks any of ``columns``."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks required columns: {', '.join(missing)}")
    return df


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` under ``data_dir``: ``name.parquet`` (a file or a folder of parts)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw booking export: its ten columns, in export order."""
    df = spark.read.parquet(table_path(data_dir, "bookings"))
    return require_columns(df, RAW_COLUMNS, "bookings").select(*RAW_COLUMNS)


def read_booking_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The correction feed, one row per delivered message."""
    df = spark.read.parquet(table_path(data_dir, "booking_updates"))
    return require_columns(df, UPDATE_COLUMNS, "booking_updates").select(*UPDATE_COLUMNS)


def read_booking_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw CSV export lines: ``file_name``, 1-based ``line_no`` and the ``line`` text."""
    df = spark.read.parquet(table_path(data_dir, "booking_files"))
    return require_columns(df, LINE_COLUMNS, "booking_files").select(*LINE_COLUMNS)

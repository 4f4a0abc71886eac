"""Jobs that write their result tables, and the side tables that go with them, then read them back.

Each writes under ``output_dir`` (by default a new folder under the session's
shared checkpoint folder) and returns the main table read back from its files,
so later work starts from a short lineage that survives lost executors.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cabwise.operators import cleaning, corrections
from cabwise.sources import csv_lines
from cabwise.sources.csv_files import read_export_folder
from cabwise.sources.tables import read_booking_files, read_booking_updates, read_bookings
from cabwise.storage import new_run_dir


def _target(spark: SparkSession, output_dir: str | None, purpose: str) -> str:
    return output_dir or new_run_dir(spark, purpose)


def _write_read(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def write_clean_trips(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write ``trips`` (and the ``quarantine`` of rejected rows beside it); return the written trips."""
    target = _target(spark, output_dir, "clean_trips")
    distinct = _write_read(
        spark, cleaning.distinct_bookings(read_bookings(spark, data_dir)), os.path.join(target, "distinct_bookings")
    )
    cleaning.rejected_rows(distinct).write.mode("overwrite").parquet(os.path.join(target, "quarantine"))
    return _write_read(spark, cleaning.clean_rows(distinct), os.path.join(target, "trips"))


def write_quarantine(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the rejected distinct raw rows with their reason; return the written table."""
    target = _target(spark, output_dir, "quarantine")
    return _write_read(spark, cleaning.quarantine(read_bookings(spark, data_dir)), os.path.join(target, "quarantine"))


def write_merged_bookings(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Apply the correction feed: write the merged bookings and the updates for unknown orders."""
    target = _target(spark, output_dir, "corrections")
    raw, updates = read_bookings(spark, data_dir), read_booking_updates(spark, data_dir)
    corrections.unknown_order_updates(raw, updates).write.mode("overwrite").parquet(
        os.path.join(target, "unknown_order_updates")
    )
    return _write_read(spark, corrections.merge_corrections(raw, updates), os.path.join(target, "bookings"))


def write_booking_history(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write every state that the correction feed gave each booking, and the updates for unknown orders."""
    target = _target(spark, output_dir, "booking_history")
    raw, updates = read_bookings(spark, data_dir), read_booking_updates(spark, data_dir)
    corrections.unknown_order_updates(raw, updates).write.mode("overwrite").parquet(
        os.path.join(target, "unknown_order_updates")
    )
    return _write_read(spark, corrections.booking_history(raw, updates), os.path.join(target, "history"))


def write_ingested_lines(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Parse CSV export lines: write typed raw bookings and the quarantined malformed lines."""
    target = _target(spark, output_dir, "csv_ingest")
    lines = read_booking_files(spark, data_dir)
    csv_lines.malformed_export_lines(lines).write.mode("overwrite").parquet(os.path.join(target, "quarantine"))
    return _write_read(spark, csv_lines.parse_export_lines(lines), os.path.join(target, "bookings"))


def write_trips_from_csv(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """Start from a folder of CSV exports: write the clean ``trips`` and the ``malformed_lines``; return the trips.

    Rows that are equal in every column, ``fare_estimate`` included, count once across all files.
    """
    target = _target(spark, output_dir, "csv_trips")
    lines = read_export_folder(spark, folder)
    csv_lines.malformed_export_lines(lines).write.mode("overwrite").parquet(os.path.join(target, "malformed_lines"))
    distinct = csv_lines.parse_export_lines(lines).drop("file_name", "line_no").distinct()
    return _write_read(spark, cleaning.clean_rows(distinct), os.path.join(target, "trips"))

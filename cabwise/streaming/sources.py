"""Streaming readers over landing folders of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BOOKINGS_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("driver_id", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("cancelled_by", T.StringType()),
        T.StructField("pickup_loc", T.StringType()),
        T.StructField("drop_loc", T.StringType()),
        T.StructField("pickup_time", T.StringType()),
        T.StructField("start_time", T.StringType()),
        T.StructField("drop_time", T.StringType()),
        T.StructField("travel_distance", T.DoubleType()),
    ]
)

UPDATES_SCHEMA = T.StructType(
    [
        T.StructField("update_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("updated_at", T.TimestampNTZType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("cancelled_by", T.StringType()),
        T.StructField("drop_time", T.StringType()),
        T.StructField("travel_distance", T.DoubleType()),
        T.StructField("source", T.StringType()),
        T.StructField("note", T.StringType()),
    ]
)

LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)


def parquet_stream(spark: SparkSession, landing_dir: str, schema: T.StructType, files_per_batch: int | None) -> DataFrame:
    """New Parquet files of ``landing_dir`` as a stream, oldest first.

    A micro-batch takes all files that have landed, or at most ``files_per_batch``.
    """
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def booking_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    return parquet_stream(spark, landing_dir, BOOKINGS_SCHEMA, files_per_batch)


def update_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    return parquet_stream(spark, landing_dir, UPDATES_SCHEMA, files_per_batch)


def line_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    return parquet_stream(spark, landing_dir, LINES_SCHEMA, files_per_batch)

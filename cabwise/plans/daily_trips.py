"""A trips table stored by day, in which corrections replace only the days they touch.

Files are never changed. Each refresh adds the new state of the touched days under a
generation of its own, and then a list of those days; a day's trips are those of the
newest generation that lists it. A refresh that stops half-way lists nothing, so its
files are never read and the next one does the work again.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabwise.config import TRIP_COLUMNS
from cabwise.functions.timestamps import parse_day_first
from cabwise.operators import cleaning, corrections

DAYS_SCHEMA = "day date, generation string"
UPDATES_SCHEMA = "update_id bigint, generation string"


class DailyTrips:
    """The stored table: ``trips`` by generation and ``pickup_date``, and what was done in ``days`` and ``updates``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    @classmethod
    def create(cls, spark: SparkSession, path: str) -> DailyTrips:
        """A new table without days in an unused folder."""
        for name, schema in (("days", DAYS_SCHEMA), ("updates", UPDATES_SCHEMA)):
            spark.createDataFrame([], schema).write.parquet(os.path.join(path, name))
        return cls(spark, path)

    def _stored(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(os.path.join(self.path, name))

    def _append(self, rows: DataFrame, name: str, *partitions: str) -> None:
        # The rows lie in no order after the de-duplication, which the default codec hardly makes smaller.
        rows.write.mode("append").option("compression", "zstd").partitionBy(*partitions).parquet(os.path.join(self.path, name))

    def newest(self) -> DataFrame:
        """One row per stored day, with the generation that holds its trips; trips without a date form one more day."""
        return self._stored("days", DAYS_SCHEMA).groupBy("day").agg(F.max("generation").alias("generation"))

    def read(self) -> DataFrame:
        """All current trips."""
        stored = self.spark.read.parquet(os.path.join(self.path, "trips"))
        stored = stored.withColumn("pickup_date", F.col("pickup_date").cast("date"))
        current = F.broadcast(self.newest().withColumnRenamed("generation", "current"))  # as many rows as days
        same = F.col("pickup_date").eqNullSafe(F.col("day")) & (F.col("generation") == F.col("current"))
        return stored.join(current, same, "left_semi").select(*TRIP_COLUMNS)

    def replace(self, trips: DataFrame, days: DataFrame, updates: DataFrame | None = None) -> None:
        """Makes ``trips`` the whole content of ``days`` (``day``); ``updates`` are the messages this settles."""
        last = self.newest().agg(F.max("generation")).first()[0]
        generation = F.lit(f"g{int(last[1:9]) + 1 if last else 0:08d}_{uuid.uuid4().hex}")
        self._append(trips.withColumn("generation", generation), "trips", "generation", "pickup_date")
        if updates is not None:
            self._append(updates.select("update_id", generation.alias("generation")), "updates")
        self._append(days.select("day", generation.alias("generation")).coalesce(1), "days")

    def settled(self) -> DataFrame:
        """Ids of the messages that finished refreshes took in."""
        listed = self._stored("days", DAYS_SCHEMA).select("generation").distinct()
        return self._stored("updates", UPDATES_SCHEMA).join(F.broadcast(listed), "generation", "left_semi")


def _day() -> Column:
    return parse_day_first(F.col("pickup_time")).cast("date")


def store_trips(table: DailyTrips, raw: DataFrame) -> None:
    """Fills the table with the clean trips of ``raw``, uncorrected."""
    table.replace(cleaning.clean_trips(raw), raw.select(_day().alias("day")).distinct())


def refresh_trips(table: DailyTrips, raw: DataFrame, updates: DataFrame) -> DataFrame:
    """Applies the correction feed to the stored trips of ``raw`` and returns the whole table.

    Only days with an order that a new message corrects are cleaned again, from all their raw rows and all messages:
    rejected rows may come back, and corrected rows may become equal. Corrections never change a pickup time, so no
    trip changes its day. Messages for unknown orders are written to ``unknown_order_updates``. Without new messages
    nothing is written.
    """
    new = corrections.distinct_updates(updates).join(table.settled(), "update_id", "left_anti")
    known = raw.join(new.select("order_id").distinct(), "order_id", "left_semi")
    days = table.spark.createDataFrame(known.select(_day().alias("day")).distinct().collect(), "day date")
    if days.isEmpty():
        return table.read()
    unknown = corrections.unknown_order_updates(raw, new)
    unknown.write.mode("append").parquet(os.path.join(table.path, "unknown_order_updates"))
    touched = raw.withColumn("day", _day()).alias("raw").join(
        F.broadcast(days.alias("days")), F.col("raw.day").eqNullSafe(F.col("days.day")), "left_semi"
    )
    corrected = corrections.merge_corrections(touched.drop("day"), updates).drop("last_update_id")
    table.replace(cleaning.clean_trips(corrected), days, new)
    return table.read()

"""Streaming jobs of the study.

Each ``start_*`` function starts a query and returns its ``StreamingQuery``;
the matching ``read_*`` function reads the current result. All of them:

* apply the batch cleaning rules, which look at one row at a time;
* count rows repeated in all ten raw columns once across every micro-batch: the
  checkpointed state keeps a 128-bit fingerprint of each row that the job needs;
* keep their state in RocksDB, off the heap, unless the session names another store;
* write through an exactly-once sink: Spark's file sink, or an
  :class:`UpsertTable` fed by ``foreachBatch``.

``trigger`` is passed to ``DataStreamWriter.trigger``, e.g. ``{"availableNow": True}``
to process what has landed and stop, or ``{"processingTime": "1 minute"}``.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cabwise.config import DEFAULT, RAW_COLUMNS, TRIP_COLUMNS, StudyConfig
from cabwise.functions import predicates as P
from cabwise.functions.timestamps import instant_to_wall_clock, parse_day_first, wall_clock_instant
from cabwise.operators import cohorts as C
from cabwise.operators.cleaning import derive_trip_columns, reject_reason
from cabwise.operators.corrections import CORRECTED_FIELDS
from cabwise.operators.ranking import top_k
from cabwise.plans.reports import TOP
from cabwise.session import STATE_CONF, fill_unset
from cabwise.sources import csv_lines
from cabwise.streaming.sinks import UpsertTable

DEFAULT_TRIGGER = {"availableNow": True}


FINGERPRINT = ("row_hash", "row_hash_2")


def with_fingerprint(raw_stream: DataFrame) -> DataFrame:
    """Raw rows with two 64-bit hashes over all ten columns; two different rows share both by a chance of 2^-128.

    Spark's hash passes over nulls, so each column's null flag is hashed beside its value.
    """
    parts = [part for c in RAW_COLUMNS for part in (F.col(c), F.isnull(c))]
    hashes = (F.xxhash64(*parts), F.xxhash64(F.lit(1), *parts))
    return raw_stream.select(*RAW_COLUMNS, *[h.alias(name) for h, name in zip(hashes, FINGERPRINT)])


def first_arrivals(rows: DataFrame) -> DataFrame:
    """Rows whose fingerprint no earlier row had, in this micro-batch or before; the fingerprint is dropped."""
    return rows.dropDuplicates(list(FINGERPRINT)).drop(*FINGERPRINT)


def distinct_rows(raw_stream: DataFrame) -> DataFrame:
    """Raw stream rows, each distinct ten-column row once however far apart its copies arrive."""
    return first_arrivals(with_fingerprint(raw_stream))


def trips_stream(raw_stream: DataFrame, cfg: StudyConfig = DEFAULT, condition: Column | None = None,
                 columns: Sequence[str] = TRIP_COLUMNS) -> DataFrame:
    """Clean trips as a stream, each distinct raw row once: the ``columns`` of those that pass ``condition``.

    Copies of a row pass or fail together, so rows that are not wanted leave before the de-duplication and take no state.
    """
    valid = with_fingerprint(raw_stream).filter(reject_reason(cfg).isNull())
    trips = derive_trip_columns(valid, cfg, keep=FINGERPRINT)
    if condition is not None:
        trips = trips.filter(P.flag(condition))
    return first_arrivals(trips.select(*columns, *FINGERPRINT))


def _start(df: DataFrame, checkpoint_dir: str, trigger: dict | None, mode: str, sink) -> StreamingQuery:
    fill_unset(df.sparkSession, STATE_CONF)
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(**(trigger or DEFAULT_TRIGGER))
    return sink(writer)


# Clean trips, appended to a Parquet table.


def start_clean_trips(raw_stream: DataFrame, output_dir: str, checkpoint_dir: str,
                      trigger: dict | None = None, cfg: StudyConfig = DEFAULT) -> StreamingQuery:
    """Append clean trips to the Parquet table ``output_dir`` (exactly once, via the file sink's log)."""
    return _start(trips_stream(raw_stream, cfg), checkpoint_dir, trigger, "append",
                  lambda w: w.format("parquet").option("path", output_dir).start())


def read_clean_trips(spark: SparkSession, output_dir: str) -> DataFrame:
    """The streamed trips table; only files committed by the stream are read."""
    return spark.read.parquet(output_dir).select(*TRIP_COLUMNS)


# Running counts, kept in an upsert table.


def _start_counts(counts: DataFrame, table: UpsertTable, checkpoint_dir: str, trigger: dict | None) -> StreamingQuery:
    return _start(counts, checkpoint_dir, trigger, "update",
                  lambda w: w.foreachBatch(table.write_batch).start())


def start_cancellations_by_party(raw_stream: DataFrame, output_dir: str, checkpoint_dir: str,
                                 trigger: dict | None = None, cfg: StudyConfig = DEFAULT) -> StreamingQuery:
    """Keep cancellations per cancelling party current in the upsert table at ``output_dir``."""
    counts = (
        trips_stream(raw_stream, cfg, P.cancelled(cfg), ["cancelled_by"])
        .groupBy("cancelled_by")
        .agg(F.count(F.lit(1)).alias("frequency"))
    )
    return _start_counts(counts, UpsertTable(output_dir, ["cancelled_by"]), checkpoint_dir, trigger)


def read_cancellations_by_party(spark: SparkSession, output_dir: str) -> DataFrame:
    table = UpsertTable(output_dir, ["cancelled_by"]).read(spark)
    return table.orderBy(F.desc("frequency"), F.asc_nulls_last("cancelled_by"))


def start_airport_driver_cancellations_by_pickup(raw_stream: DataFrame, output_dir: str, checkpoint_dir: str,
                                                 trigger: dict | None = None,
                                                 cfg: StudyConfig = DEFAULT) -> StreamingQuery:
    """Keep airport driver cancellations per pickup place current; the ranking is cut when read."""
    counts = (
        trips_stream(raw_stream, cfg, P.adc(cfg), ["pickup_loc"])
        .groupBy("pickup_loc")
        .agg(F.count(F.lit(1)).alias("frequency"))
    )
    return _start_counts(counts, UpsertTable(output_dir, ["pickup_loc"]), checkpoint_dir, trigger)


def read_airport_driver_cancellations_by_pickup(spark: SparkSession, output_dir: str,
                                                top: int | None = TOP) -> DataFrame:
    counts = UpsertTable(output_dir, ["pickup_loc"]).read(spark)
    return top_k(counts, "frequency", ["pickup_loc"], top)


# Hourly airport outcomes by event time.


def start_hourly_airport_outcomes(raw_stream: DataFrame, output_dir: str, checkpoint_dir: str,
                                  trigger: dict | None = None,
                                  cfg: StudyConfig = DEFAULT) -> StreamingQuery:
    """Hourly windows of airport requests, completions and driver cancellations by pickup time.

    A row counts in its hour however late it arrives. There is no watermark: one mistyped future pickup
    time would move it for good and later rows would be lost. Window state grows with the hours seen, the
    de-duplication state with the distinct airport bookings.
    """
    rows = (
        distinct_rows(raw_stream.filter(F.col("drop_loc") == F.lit(cfg.focus_drop)))
        .withColumn("pickup_ts", wall_clock_instant(parse_day_first(F.col("pickup_time"))))
        .filter(F.col("pickup_ts").isNotNull() & reject_reason(cfg).isNull())
    )
    status = F.col("status")
    windows = rows.groupBy(F.window("pickup_ts", "1 hour")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.coalesce(status == cfg.completed, F.lit(False))).alias("completed"),
        F.count_if(
            F.coalesce((status == cfg.cancelled) & (F.col("cancelled_by") == F.lit(cfg.focus_party)), F.lit(False))
        ).alias("driver_cancellations"),
    )
    changed = windows.select(
        instant_to_wall_clock(F.col("window.start")).alias("window_start"),
        instant_to_wall_clock(F.col("window.end")).alias("window_end"),
        "requests",
        "completed",
        "driver_cancellations",
    )
    return _start_counts(changed, UpsertTable(output_dir, ["window_start"]), checkpoint_dir, trigger)


def read_hourly_airport_outcomes(spark: SparkSession, output_dir: str) -> DataFrame:
    return UpsertTable(output_dir, ["window_start"]).read(spark).select(
        "window_start", "window_end", "requests", "completed", "driver_cancellations"
    ).orderBy("window_start")


# Current corrections per booking.

UPSERT_COLUMNS = ["order_id", *CORRECTED_FIELDS, "last_update_id", "last_updated_at", "n_updates"]


def start_booking_updates_upsert(update_stream: DataFrame, output_dir: str, checkpoint_dir: str,
                                 trigger: dict | None = None) -> StreamingQuery:
    """Keep each order's current corrected fields from the feed, in an upsert table by ``order_id``.

    Every message counts once, by ``update_id``, however late or often it is delivered; the seen ids stay in the
    checkpointed state. The latest value per field is taken by ``(updated_at, update_id)``, so a late older message
    never overwrites a newer one.
    """
    messages = update_stream.dropDuplicates(["update_id"])

    def latest(field: str):
        return F.max_by(F.col(field), F.when(F.col(field).isNotNull(), F.struct("updated_at", "update_id"))).alias(field)

    state = messages.groupBy("order_id").agg(
        *[latest(f) for f in CORRECTED_FIELDS],
        F.max_by(F.struct("update_id", "updated_at"), F.struct("updated_at", "update_id")).alias("last"),
        F.count(F.lit(1)).alias("n_updates"),
    )
    changed = state.select(
        "order_id",
        *CORRECTED_FIELDS,
        F.col("last.update_id").alias("last_update_id"),
        F.col("last.updated_at").alias("last_updated_at"),
        "n_updates",
    )
    return _start_counts(changed, UpsertTable(output_dir, ["order_id"]), checkpoint_dir, trigger)


def read_booking_updates_upsert(spark: SparkSession, output_dir: str) -> DataFrame:
    return UpsertTable(output_dir, ["order_id"]).read(spark).select(*UPSERT_COLUMNS)


# Daily orders per driver, revised when a driver changes cohort.


def start_daily_orders_per_driver(raw_stream: DataFrame, output_dir: str, checkpoint_dir: str,
                                  trigger: dict | None = None, cfg: StudyConfig = DEFAULT) -> StreamingQuery:
    """Keep per-(date, driver) order and airport-cancellation counts current.

    Cohorts depend on the whole history, so the stream keeps counts, not
    results: the result is derived from the counts when read, which revises
    every date of a driver whose first airport cancellation just arrived.
    """
    counts = (
        trips_stream(raw_stream, cfg, columns=["pickup_date", "driver_id", "status", "drop_loc", "cancelled_by"])
        .groupBy("pickup_date", "driver_id")
        .agg(F.count(F.lit(1)).alias("orders"), F.count_if(P.flag(P.adc(cfg))).alias("adc"))
    )
    return _start_counts(counts, UpsertTable(output_dir, ["pickup_date", "driver_id"]), checkpoint_dir, trigger)


def daily_orders_from_counts(counts: DataFrame) -> DataFrame:
    """Daily orders per active driver for both cohorts from per-(date, driver) counts.

    Same result as the batch report: canceller dates only, non-canceller value or
    null on each, a missing driver counting as one id.
    """
    drivers = counts.filter(F.col("driver_id").isNotNull()).groupBy("driver_id").agg(
        (F.sum("adc") > 0).alias("is_canceller")
    ).filter("is_canceller").select("driver_id")
    marked = C.mark_members(counts, drivers, "in_d")
    driverless = F.col("driver_id").isNull()
    c_rows = F.when(F.col("in_d"), F.col("orders")).when(driverless, F.col("adc")).otherwise(0)
    n_rows = F.when(~F.col("in_d"), F.col("orders")).otherwise(0)
    per_date = marked.groupBy("pickup_date").agg(
        F.sum(c_rows).alias("c_rows"),
        F.count_if(F.col("in_d")).alias("c_drivers"),
        F.max(F.when(driverless & (F.col("adc") > 0), 1).otherwise(0)).alias("c_driverless"),
        F.sum(n_rows).alias("n_rows"),
        F.count_if(~F.col("in_d") & ~driverless).alias("n_drivers"),
        F.max(F.when(driverless & (F.col("orders") > 0), 1).otherwise(0)).alias("n_driverless"),
    )
    wide = per_date.filter(F.col("c_rows") > 0).select(
        "pickup_date",
        (F.col("c_rows") / (F.col("c_drivers") + F.col("c_driverless"))).alias(C.CANCELLERS),
        F.when(F.col("n_rows") > 0, F.col("n_rows") / (F.col("n_drivers") + F.col("n_driverless"))).alias(
            C.NON_CANCELLERS
        ),
    )
    return wide.unpivot("pickup_date", [C.CANCELLERS, C.NON_CANCELLERS], "variable", "value")


def read_daily_orders_per_driver(spark: SparkSession, output_dir: str) -> DataFrame:
    counts = UpsertTable(output_dir, ["pickup_date", "driver_id"]).read(spark)
    return daily_orders_from_counts(counts).select("pickup_date", "variable", "value")


# Incremental ingest of export files.


def start_file_ingest(line_stream: DataFrame, output_dir: str, checkpoint_dir: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Parse each newly landed export file once, appending typed rows and quarantining malformed lines.

    The file source remembers which files are done; each landing file holds whole
    export files, so a header always meets its data lines in the same batch.
    Both outputs of a batch go to that batch's folders with overwrite, so a
    replay after a failure replaces, never duplicates.
    """
    rows_dir = os.path.join(output_dir, "rows")
    quarantine_dir = os.path.join(output_dir, "quarantine")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        csv_lines.parse_export_lines(batch).write.mode("overwrite").parquet(
            os.path.join(rows_dir, f"batch={batch_id}")
        )
        csv_lines.malformed_export_lines(batch).write.mode("overwrite").parquet(
            os.path.join(quarantine_dir, f"batch={batch_id}")
        )
        batch.unpersist()

    return _start(line_stream, checkpoint_dir, trigger, "append", lambda w: w.foreachBatch(write).start())


def read_ingested_rows(spark: SparkSession, output_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(output_dir, "rows")).select(*csv_lines.INGEST_COLUMNS)


def read_quarantined_lines(spark: SparkSession, output_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(output_dir, "quarantine")).drop("batch")

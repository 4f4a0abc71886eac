"""Streaming jobs against the batch reports, over made-up rows landing in several files with a restart."""

from __future__ import annotations

import os

from cabwise.operators.cleaning import clean_trips
from cabwise.operators.corrections import current_corrections
from cabwise.plans import insights as I
from cabwise.plans import reports as R
from cabwise.streaming import jobs as S
from cabwise.streaming import sources
from tests.edge_rows import EDGE_ROWS, RAW_SCHEMA

# Arrival order: edge rows, with one exact repeat far from its first copy and a late row.
ARRIVALS = [EDGE_ROWS[:6], EDGE_ROWS[6:11], EDGE_ROWS[11:] + [EDGE_ROWS[2]],
            [(16, "D2", 5, "driver", "North", "Airport", "01-01-2024 10:30", "NULL", "NULL", 12.0), EDGE_ROWS[0]]]


def _run(spark, folder, start, reader=sources.booking_stream, waves=ARRIVALS, schema=RAW_SCHEMA):
    landing, out, ckpt = (os.path.join(folder, p) for p in ("landing", "out", "ckpt"))
    half = len(waves) // 2
    for group in (waves[:half], waves[half:]):
        for rows in group:
            spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)
        start(reader(spark, landing), out, ckpt).awaitTermination()
    return out


def _all_rows(spark):
    return spark.createDataFrame([r for wave in ARRIVALS for r in wave], RAW_SCHEMA)


def _same(a, b):
    key = lambda r: tuple((x is None, str(x)) for x in r)
    return sorted(map(tuple, a.collect()), key=key) == sorted(map(tuple, b.collect()), key=key)


def test_stream_clean_trips_equals_batch(spark, scratch_dir):
    out = _run(spark, scratch_dir, S.start_clean_trips)
    assert _same(S.read_clean_trips(spark, out), clean_trips(_all_rows(spark)))


def test_stream_counts_equal_batch(spark, scratch_dir):
    trips = clean_trips(_all_rows(spark))
    out = _run(spark, os.path.join(scratch_dir, "party"), S.start_cancellations_by_party)
    assert _same(S.read_cancellations_by_party(spark, out), R.cancellations_by_party(trips))
    out = _run(spark, os.path.join(scratch_dir, "pickup"), S.start_airport_driver_cancellations_by_pickup)
    assert _same(S.read_airport_driver_cancellations_by_pickup(spark, out), R.airport_driver_cancellations_by_pickup(trips))
    out = _run(spark, os.path.join(scratch_dir, "hourly"), S.start_hourly_airport_outcomes)
    assert _same(S.read_hourly_airport_outcomes(spark, out), I.hourly_airport_outcomes(trips))


def test_stream_daily_orders_revises_cohorts(spark, scratch_dir):
    out = _run(spark, scratch_dir, S.start_daily_orders_per_driver)
    assert _same(S.read_daily_orders_per_driver(spark, out), R.daily_orders_per_driver(clean_trips(_all_rows(spark))))


UPDATE_SCHEMA = (
    "update_id bigint, order_id bigint, updated_at timestamp_ntz, received_at timestamp_ntz, status int, "
    "cancelled_by string, drop_time string, travel_distance double, source string, note string"
)


def test_stream_upsert_equals_batch(spark, scratch_dir):
    import datetime as dt

    t = lambda h, m=0: dt.datetime(2024, 1, 1, h, m)
    u1 = (1, 10, t(9), t(9, 1), 5, "driver", None, None, "app", None)
    u2 = (2, 10, t(8), t(12), None, "customer", "NULL", 3.5, "ops_console", "late, older")
    u3 = (3, 11, t(9), t(9, 2), 4, None, "01-01-2024 09:40", None, "app", None)
    u4 = (4, 10, t(9), t(13), None, None, None, 4.0, "batch_fix", "same instant as 1")
    waves = [[u1, u3], [u2, u1], [u4], [u3, u2]]
    out = _run(spark, scratch_dir, S.start_booking_updates_upsert, sources.update_stream, waves, UPDATE_SCHEMA)
    batch = current_corrections(spark.createDataFrame([r for w in waves for r in w], UPDATE_SCHEMA))
    assert _same(S.read_booking_updates_upsert(spark, out), batch)
    row = {r.order_id: r for r in batch.collect()}[10]
    assert (row.status, row.cancelled_by, row.travel_distance, row.last_update_id, row.n_updates) == (5, "driver", 4.0, 4, 3)

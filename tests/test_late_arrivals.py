"""Streams count every row however late it comes, and cohort joins split a driver with most of the rows."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from cabwise.operators import cohorts as C
from cabwise.operators.cleaning import clean_trips
from cabwise.operators.corrections import current_corrections
from cabwise.plans import insights as I
from cabwise.streaming import jobs as S
from cabwise.streaming import sources
from tests.edge_rows import RAW_SCHEMA
from tests.test_streaming import UPDATE_SCHEMA, _run, _same


def _booking(i: int, pickup: str) -> tuple:
    return (i, "D1", 5, "driver", "North", "Airport", pickup, "NULL", "NULL", 12.0)


def test_hourly_windows_keep_late_rows_after_a_far_future_date(spark, scratch_dir):
    # Made-up bookings: a mistyped year first, then rows exactly eight days late and much later.
    waves = [[_booking(1, "20-03-2026 10:00")], [_booking(2, "20-03-2062 10:00")],
             [_booking(3, "12-03-2026 10:00")], [_booking(4, "01-01-2026 10:00"), _booking(1, "20-03-2026 10:00")]]
    out = _run(spark, scratch_dir, S.start_hourly_airport_outcomes, waves=waves)
    rows = spark.createDataFrame([r for wave in waves for r in wave], RAW_SCHEMA)
    result = S.read_hourly_airport_outcomes(spark, out)
    assert result.count() == 4 and _same(result, I.hourly_airport_outcomes(clean_trips(rows)))


def test_corrections_in_any_order_of_arrival(spark, scratch_dir):
    # Made-up messages over 60 days, shuffled and partly delivered twice.
    start, rng = dt.datetime(2026, 3, 1), random.Random(3)
    rows = [(i, i % 40, start + dt.timedelta(hours=7 * i), start + dt.timedelta(hours=7 * i, minutes=1), rng.choice([4, 5, None]),
             rng.choice(["driver", None]), None, float(i), "app", None) for i in range(200)]
    rows += rng.sample(rows, 30)
    rng.shuffle(rows)
    waves = [rows[i::4] for i in range(4)]
    out = _run(spark, scratch_dir, S.start_booking_updates_upsert, sources.update_stream, waves, UPDATE_SCHEMA)
    assert _same(S.read_booking_updates_upsert(spark, out), current_corrections(spark.createDataFrame(rows, UPDATE_SCHEMA)))


SKEW = {
    "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


def test_joins_split_a_busy_driver(spark):
    before = {k: spark.conf.get(k, None) for k in SKEW}
    for k, v in SKEW.items():
        spark.conf.set(k, v)
    try:
        driver = F.when(F.col("id") % 10 < 6, "D0").otherwise(F.concat(F.lit("D"), F.col("id") % 500))
        trips = spark.range(0, 60_000, 1, 12).select(driver.alias("driver_id"), F.sha2(F.col("id").cast("string"), 256).alias("note"))
        drivers = C.drivers_matching(trips, F.col("note") > "2")
        for join in (C.orders_of, C.orders_not_of, C.mark_members):
            result = join(trips, drivers)
            result.collect()
            assert "skew=true" in result._jdf.queryExecution().executedPlan().toString(), join.__name__
    finally:
        for k, v in before.items():
            spark.conf.set(k, v) if v is not None else spark.conf.unset(k)


def test_both_cohorts_have_a_mean(spark):
    series = spark.createDataFrame([("cancellers", 2.0), ("cancellers", 4.0)], "variable string, value double")
    assert sorted(map(tuple, C.series_means(series).collect())) == [("cancellers", 3.0), ("non_cancellers", None)]

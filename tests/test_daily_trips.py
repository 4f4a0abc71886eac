"""The trips table by day: corrections replace the days they touch and leave the files of others alone."""

from __future__ import annotations

import datetime as dt
import os

from cabwise.operators.cleaning import clean_trips
from cabwise.operators.corrections import merge_corrections
from cabwise.plans.daily_trips import DailyTrips, refresh_trips, store_trips
from tests.edge_rows import edge_bookings

UPDATES = "update_id long, order_id long, updated_at timestamp, status int, cancelled_by string, drop_time string, travel_distance double"


def files(path: str) -> dict[str, float]:
    return {
        os.path.join(folder, name): os.stat(os.path.join(folder, name)).st_mtime_ns
        for folder, _, names in os.walk(path) for name in names if name.endswith(".parquet")
    }


def same(left, right) -> bool:
    return left.exceptAll(right).count() == right.exceptAll(left).count() == 0


def test_corrections_replace_only_their_days(spark, scratch_dir):
    raw, at = edge_bookings(spark), dt.datetime(2024, 1, 9)
    table = DailyTrips.create(spark, os.path.join(scratch_dir, "daily"))
    store_trips(table, raw)
    assert same(table.read(), clean_trips(raw)) and table.read().columns == clean_trips(raw).columns
    stored = files(table.path)
    assert all(name.endswith(".zstd.parquet") for name in stored if "/trips/" in name)

    # Order 11 was rejected for its drop time and comes back; order 9, on the same day, now breaks a rule and leaves.
    feed = [(1, 11, at, None, None, "NULL", None), (2, 9, at, 4, None, None, None), (2, 9, at, 4, None, None, None), (3, 999, at, 4, None, None, None)]
    updates = spark.createDataFrame(feed, UPDATES)
    expected = clean_trips(merge_corrections(raw, updates).drop("last_update_id"))
    assert same(refresh_trips(table, raw, updates), expected)
    assert {11} == {r["order_id"] for r in table.read().exceptAll(clean_trips(raw)).collect()}
    after = files(table.path)
    assert stored.items() <= after.items()
    new = {name for name in after.keys() - stored.keys() if "/trips/" in name}
    assert new and all("pickup_date=2024-01-02" in name for name in new)
    assert [r["update_id"] for r in spark.read.parquet(f"{table.path}/unknown_order_updates").collect()] == [3]

    assert same(refresh_trips(table, raw, updates), expected) and files(table.path) == after

    # Undated trips are a day of their own, and a day may lose all its trips.
    feed += [(4, 14, at, None, None, None, 23.5), (5, 13, at, 4, "driver", None, None)]
    updates = spark.createDataFrame(feed, UPDATES)
    result = refresh_trips(DailyTrips(spark, table.path), raw, updates)
    assert same(result, clean_trips(merge_corrections(raw, updates).drop("last_update_id")))
    assert result.where("order_id = 14").first()["travel_distance"] == 23.5
    assert result.where("pickup_date = '2024-01-04'").count() == 0


def test_unfinished_refresh_is_done_again(spark, scratch_dir):
    raw = edge_bookings(spark)
    table = DailyTrips.create(spark, os.path.join(scratch_dir, "daily"))
    store_trips(table, raw)
    # What a refresh leaves behind that stops before it lists its days.
    left = spark.read.parquet(f"{table.path}/trips").drop("generation").selectExpr("*", "'g00000001_stopped' as generation")
    left.write.mode("append").partitionBy("generation", "pickup_date").parquet(f"{table.path}/trips")
    assert same(table.read(), clean_trips(raw))
    updates = spark.createDataFrame([(1, 1, dt.datetime(2024, 1, 9), None, "customer", None, None)], UPDATES)
    assert same(refresh_trips(table, raw, updates), clean_trips(merge_corrections(raw, updates).drop("last_update_id")))

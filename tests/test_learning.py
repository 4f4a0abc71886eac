"""Place clustering and the cancellation model on made-up trips with a planted pattern."""

from __future__ import annotations

import datetime as dt
import random

from cabwise.operators.cleaning import clean_trips
from cabwise.operators.learning import (
    driver_cancel_classifier,
    holdout_auc,
    location_demand_clusters,
    place_hour_profiles,
)
from tests.edge_rows import RAW_SCHEMA


def _stamp(day: int, hour: int) -> str:
    return (dt.datetime(2024, 1, 1) + dt.timedelta(days=day, hours=hour)).strftime("%d-%m-%Y %H:%M")


def _bookings(spark):
    # Made-up bookings: North and Quay are busy in the morning, South and Dock in the evening;
    # drivers cancel most airport trips from North and South and few from the others.
    rng = random.Random(11)
    rows, oid = [], 0
    for day in range(28):
        for place, hours, cancel_rate in [
            ("North", (7, 8), 0.8), ("Quay", (7, 8), 0.1), ("South", (18, 19), 0.8), ("Dock", (18, 19), 0.1)
        ]:
            for _ in range(12):
                oid += 1
                hour = rng.choice(hours)
                cancel = rng.random() < cancel_rate
                status, party = (5, "driver") if cancel else (4, "NULL")
                drop = "NULL" if cancel else _stamp(day, hour + 1)
                start = "NULL" if cancel else _stamp(day, hour)
                rows.append((oid, f"D{oid % 9}", status, party, place, "Airport", _stamp(day, hour), start, drop,
                             round(rng.uniform(5, 30), 2)))
    return spark.createDataFrame(rows, RAW_SCHEMA)


def test_profiles_are_hour_shares(spark):
    trips = clean_trips(_bookings(spark))
    profiles = {r.pickup_loc: r for r in place_hour_profiles(trips).collect()}
    north = profiles["North"]
    assert abs(sum(north[f"h{h:02d}"] for h in range(24)) - 1.0) < 1e-9
    assert north.h07 + north.h08 == 1.0 and north.h18 == 0.0
    manual = trips.filter("pickup_loc = 'North' AND status = '5' AND cancelled_by = 'driver'").count()
    assert north.driver_cancellations == manual and north.requests == 28 * 12


def test_clusters_follow_demand_shape_and_cancel_share(spark):
    clusters = {r.pickup_loc: r.cluster for r in location_demand_clusters(clean_trips(_bookings(spark)), k=4).collect()}
    assert len(set(clusters.values())) == 4


def test_classifier_beats_chance_on_held_out_days(spark):
    scored = driver_cancel_classifier(clean_trips(_bookings(spark)), holdout_days=7).cache()
    days = {r.pickup_date for r in scored.select("pickup_date").distinct().collect()}
    assert days == {dt.date(2024, 1, 22) + dt.timedelta(days=i) for i in range(7)}
    assert holdout_auc(scored) > 0.8

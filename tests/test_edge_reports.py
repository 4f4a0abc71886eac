"""Every report on the hand-made edge export, against results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from cabwise.operators.cleaning import clean_trips
from cabwise.plans import reports as R
from tests.edge_rows import edge_bookings

MON, TUE, THU = dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 4)


@pytest.fixture(scope="module")
def trips(spark):
    return clean_trips(edge_bookings(spark)).cache()


def rows(df):
    return [tuple(r) for r in df.collect()]


def as_dict(df):
    out = {}
    for r in df.collect():
        out[tuple(r)[:-1] if len(r) > 2 else r[0]] = r[-1]
    return out


def approx_dict(df):
    return {k: (None if v is None else round(v, 9)) for k, v in as_dict(df).items()}


def test_clean_trips_keeps_thirteen_orders(trips):
    assert sorted(r.order_id for r in trips.collect()) == [1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 13, 14, 15]
    assert trips.columns == [
        "order_id", "driver_id", "status", "cancelled_by", "pickup_loc", "drop_loc", "pickup_time",
        "travel_distance", "duration_seconds", "time_taken", "pickup_hour", "part_of_day", "weekday", "pickup_date",
    ]


def test_clean_trips_features(trips):
    by_id = {r.order_id: r for r in trips.collect()}
    assert by_id[3].duration_seconds == 72 * 60 and by_id[3].pickup_date == MON
    assert by_id[13].pickup_time == dt.datetime(2024, 1, 4, 22, 0) and by_id[13].part_of_day == "Night"
    assert by_id[13].cancelled_by is None and by_id[5].driver_id is None
    assert by_id[14].pickup_time is None and by_id[14].part_of_day is None and by_id[14].weekday is None
    assert by_id[8].time_taken == 0.0 and by_id[8].travel_distance is None
    assert {by_id[i].part_of_day for i in (6,)} == {"Night"} and by_id[7].part_of_day == "Morning"
    assert by_id[1].part_of_day == "Afternoon" and by_id[2].part_of_day == "Afternoon"
    assert by_id[9].part_of_day == "Evening" and by_id[10].part_of_day == "Evening"
    assert by_id[1].weekday == "Monday" and by_id[9].weekday == "Tuesday"


def test_who_and_where(trips):
    assert as_dict(R.cancellations_by_party(trips)) == {"driver": 4, "customer": 3, None: 1}
    assert as_dict(R.airport_cancellations_by_party(trips)) == {"driver": 3, "customer": 1}
    assert as_dict(R.driver_cancellations_by_drop(trips)) == {"Airport": 3, "Mall": 1}
    assert as_dict(R.cancellations_by_drop(trips)) == {"Airport": 4, "Mall": 4}
    assert rows(R.driver_cancel_share_by_drop(trips)) == [("Airport", "75%"), ("Mall", "25%")]
    assert rows(R.airport_driver_cancellations_by_pickup(trips)) == [("North", 2), ("South", 1)]
    assert approx_dict(R.airport_cancelled_distance_by_pickup(trips)) == {"North": 32.0, "South": 20.0}
    assert rows(R.airport_completed_distance_by_pickup(trips)) == [("South", 40.0), ("North", None)]
    assert approx_dict(R.airport_duration_by_pickup(trips)) == {"South": 0.05, "North": 0.0125}


def test_when(trips):
    assert as_dict(R.airport_requests_by_daypart(trips)) == {
        "Afternoon": 2, "Morning": 2, "Night": 2, "Evening": 1, None: 1
    }
    assert rows(R.airport_requests_by_daypart(trips))[-1] == (None, 1)
    assert as_dict(R.airport_driver_cancellations_by_daypart(trips)) == {"Afternoon": 2, "Evening": 1}
    assert as_dict(R.airport_driver_cancellations_by_weekday(trips)) == {"Monday": 2, "Tuesday": 1}
    assert as_dict(R.airport_driver_cancellations_by_weekday_daypart(trips)) == {
        ("Monday", "Afternoon"): 2, ("Tuesday", "Evening"): 1
    }
    assert as_dict(R.airport_requests_by_weekday(trips)) == {"Monday": 5, "Tuesday": 2, None: 1}
    assert as_dict(R.airport_completed_by_weekday(trips)) == {"Monday": 2, "Tuesday": 1}
    assert as_dict(R.airport_weekday_outcomes(trips)) == {
        ("Monday", "total_pickups"): 5, ("Monday", "fulfilled_pickups"): 2, ("Monday", "cancelled_pickups"): 2,
        ("Tuesday", "total_pickups"): 2, ("Tuesday", "fulfilled_pickups"): 1, ("Tuesday", "cancelled_pickups"): 1,
        (None, "total_pickups"): 1, (None, "fulfilled_pickups"): None, (None, "cancelled_pickups"): None,
    }
    assert approx_dict(R.airport_duration_by_daypart(trips)) == {"Night": 0.05, "Morning": 0.0125}


def test_afternoon_cohort(trips):
    assert sorted(r.order_id for r in R.afternoon_cohort_orders(trips).collect()) == [1, 2, 3, 4, 5, 15]
    assert as_dict(R.afternoon_cohort_orders_by_daypart(trips)) == {"Afternoon": 4, "Night": 1, None: 1}
    assert approx_dict(R.afternoon_cohort_afternoon_distance(trips)) == {"Airport_Drop": 25.0, "Non_Airport_Drop": 5.0}
    assert approx_dict(R.afternoon_cohort_afternoon_duration(trips)) == {"Non_Airport_Drop": 0.0125}
    assert approx_dict(R.afternoon_cohort_other_distance(trips)) == {"Airport_Drop": 40.0}
    assert approx_dict(R.afternoon_cohort_other_duration(trips)) == {"Airport_Drop": 0.05}


def test_canceller_cohorts(trips):
    assert sorted(r.order_id for r in R.canceller_orders(trips).collect()) == [1, 2, 3, 4, 5, 9, 13, 15]
    assert sorted(r.order_id for r in R.non_canceller_orders(trips).collect()) == [5, 6, 7, 8, 10, 14]
    assert sorted(r.order_id for r in R.canceller_fulfilled_orders(trips).collect()) == [2, 3, 13]
    assert sorted(r.order_id for r in R.non_canceller_fulfilled_orders(trips).collect()) == [7, 8, 14]


def test_daily_series(trips):
    assert approx_dict(R.daily_orders_per_driver(trips)) == {
        (MON, "cancellers"): 2.5, (MON, "non_cancellers"): 1.5,
        (TUE, "cancellers"): 1.0, (TUE, "non_cancellers"): 1.0,
        (THU, "cancellers"): 1.0, (THU, "non_cancellers"): None,
        (None, "cancellers"): 1.0, (None, "non_cancellers"): 1.0,
    }
    assert approx_dict(R.mean_daily_orders_per_driver(trips)) == {"cancellers": 1.375, "non_cancellers": 1.125}
    assert approx_dict(R.daily_fulfilled_per_driver(trips)) == {
        (MON, "cancellers"): 2.0, (MON, "non_cancellers"): 1.0,
        (THU, "cancellers"): 1.0, (THU, "non_cancellers"): None,
    }
    assert approx_dict(R.mean_daily_fulfilled_per_driver(trips)) == {"cancellers": 1.5, "non_cancellers": 1.0}

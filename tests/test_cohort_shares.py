"""Share of airport requests per part of day that drivers of the cancelling cohort take, on made-up rows."""

from __future__ import annotations

from cabwise.operators.cleaning import clean_trips
from cabwise.plans.insights import canceller_share_by_daypart
from tests.edge_rows import RAW_SCHEMA


def _raw(order_id, driver, status, cancelled_by, drop_loc, pickup):
    return (order_id, driver, status, cancelled_by, "P", drop_loc, pickup, "NULL", "NULL", 5.0)


def test_cohort_share_per_part_of_day(spark):
    rows = [
        _raw(1, "A", 5, "driver", "Airport", "01-01-2024 10:00"),   # makes A a canceller
        _raw(2, "A", 4, "NULL", "Airport", "02-01-2024 05:00"),
        _raw(3, "B", 4, "NULL", "Airport", "02-01-2024 06:00"),
        _raw(4, "NULL", 4, "NULL", "Airport", "03-01-2024 11:00"),  # driverless request
        _raw(5, "C", 5, "driver", "City", "03-01-2024 18:00"),      # not an airport trip: C is no canceller
        _raw(6, "C", 4, "NULL", "Airport", "04-01-2024 19:00"),
        _raw(7, "B", 4, "NULL", "Airport", "NULL"),                 # no pickup time: null part of day
    ]
    got = [tuple(r) for r in canceller_share_by_daypart(clean_trips(spark.createDataFrame(rows, RAW_SCHEMA))).collect()]
    assert got == [
        ("Afternoon", 2, 1, 0.5),
        ("Morning", 2, 1, 0.5),
        ("Evening", 1, 0, 0.0),
        (None, 1, 0, 0.0),
    ]


def test_top_cancelling_drivers_needs_a_cut(spark):
    import pytest

    from cabwise.plans.insights import top_cancelling_drivers

    trips = clean_trips(spark.createDataFrame([_raw(1, "A", 5, "driver", "Airport", "01-01-2024 10:00")], RAW_SCHEMA))
    assert [tuple(r) for r in top_cancelling_drivers(trips, 1).collect()] == [(1, "A", 1)]
    with pytest.raises(ValueError):
        top_cancelling_drivers(trips, None)

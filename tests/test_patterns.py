"""Driver counts from daily summaries, and the laws of cancellation patterns."""

from __future__ import annotations

import datetime as dt
import random

from cabwise.operators.cleaning import clean_trips
from cabwise.plans.patterns import active_drivers, cancellation_patterns, daily_driver_sketches, outcome_cube
from tests.edge_rows import edge_bookings


def test_summaries_count_drivers_of_any_span(spark):
    rng, first = random.Random(8), dt.date(2024, 2, 20)
    rows = [(first + dt.timedelta(days=rng.choice([*range(0, 12), *range(25, 45)])), f"d{rng.randrange(9000)}") for _ in range(40_000)]
    rows += [(first + dt.timedelta(days=90), None), (None, "d1")]
    sketches = daily_driver_sketches(spark.createDataFrame(rows, "pickup_date date, driver_id string"))
    found = active_drivers(sketches).collect()
    dates = {day for day, _ in rows if day}
    assert {(r["last_date"], r["span_days"]) for r in found} == {(day, span) for day in dates for span in (7, 30)}
    for row in found:
        begin = row["last_date"] - dt.timedelta(days=row["span_days"] - 1)
        exact = len({who for day, who in rows if day and who and begin <= day <= row["last_date"]})
        assert abs(row["active_drivers"] - exact) <= 0.05 * exact


def test_freeing_a_column_gives_another_pattern(spark):
    trips = clean_trips(edge_bookings(spark))
    found = {tuple(r)[:4]: r["driver_cancellations"] for r in cancellation_patterns(trips).collect()}
    assert found["North", "Airport", None, None] == 2 and found[None, "Airport", None, None] == 3
    for pattern, count in found.items():
        for i, value in enumerate(pattern):
            freed = (*pattern[:i], None, *pattern[i + 1 :])
            assert value is None or not any(freed) or found[freed] >= count
    none = trips.where("status = '4'")
    assert cancellation_patterns(none).count() == 0 and outcome_cube(trips.limit(0)).count() == 0

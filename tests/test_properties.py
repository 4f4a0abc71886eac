"""Laws of the reports under random bookings: order and repeats do not matter, counts add up, cohorts partition."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cabwise.operators.cleaning import clean_trips
from cabwise.plans import reports as R
from tests.edge_rows import RAW_SCHEMA

PLACES = ["North", "South", "Airport", "Mall", "Airport ", "airport"]
PARTIES = ["driver", "customer", "system", "NULL", "Driver", None]
TIMES = ["01-01-2024 10:00", "1-1-2024 23:30", "02-01-2024 04:00", "03-01-2024 15:59", "NULL", "n/a", "",
         "2024-01-02 09:00", "31-02-2024 10:00"]

# Made-up bookings drawn from small pools, so groups, repeats and cohorts collide often.
booking = st.tuples(
    st.integers(1, 40),
    st.sampled_from(["D1", "D2", "D3", "D3 ", "NULL", None]),
    st.sampled_from([3, 4, 5, None]),
    st.sampled_from(PARTIES),
    st.sampled_from(PLACES),
    st.sampled_from(PLACES),
    st.sampled_from(TIMES),
    st.sampled_from(TIMES),
    st.sampled_from(TIMES),
    st.sampled_from([1.5, 10.0, None]),
)

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


@SETTINGS
@given(st.lists(booking, min_size=1, max_size=40), st.randoms())
def test_shuffled_and_repeated_input_gives_the_same_reports(spark, rows, rnd):
    shuffled = rows[:] + rows[: len(rows) // 2]
    rnd.shuffle(shuffled)
    a, b = clean_trips(spark.createDataFrame(rows, RAW_SCHEMA)), clean_trips(spark.createDataFrame(shuffled, RAW_SCHEMA))
    for report in (R.cancellations_by_party, R.airport_driver_cancellations_by_pickup, R.mean_daily_orders_per_driver,
                   R.afternoon_cohort_afternoon_duration, R.driver_cancel_share_by_drop):
        assert _rows(report(a)) == _rows(report(b))


@SETTINGS
@given(st.lists(booking, min_size=1, max_size=40))
def test_counts_add_up_and_cohorts_partition(spark, rows):
    trips = clean_trips(spark.createDataFrame(rows, RAW_SCHEMA)).cache()
    by_party = sum(r.frequency for r in R.cancellations_by_party(trips).collect())
    by_drop = sum(r.frequency for r in R.cancellations_by_drop(trips).collect())
    assert by_party == by_drop == trips.filter("status = '5'").count()
    pairs = R.airport_driver_cancellations_by_weekday_daypart(trips).collect()
    weekdays = {}
    for r in pairs:
        weekdays[r.weekday] = weekdays.get(r.weekday, 0) + r.cancelled_pickups
    assert weekdays == {r.weekday: r.cancelled_pickups for r in R.airport_driver_cancellations_by_weekday(trips, top=None).collect()}
    cancellers, others = R.canceller_orders(trips), R.non_canceller_orders(trips)
    both = trips.filter("status = '5' AND drop_loc = 'Airport' AND cancelled_by = 'driver' AND driver_id IS NULL").count()
    assert cancellers.count() + others.count() == trips.count() + both
    known_c = {r.driver_id for r in cancellers.collect() if r.driver_id is not None}
    known_n = {r.driver_id for r in others.collect() if r.driver_id is not None}
    assert not known_c & known_n
    trips.unpersist()

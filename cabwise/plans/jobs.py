"""Runnable jobs: each reads the raw tables under ``data_dir`` and returns one report.

A job is ``job(spark, data_dir) -> DataFrame``. Most run when the caller acts on the
result; jobs that go over the trips several times clean and write them when called.
Each job cleans the raw bookings itself. To run many reports,
use :func:`cabwise.plans.suite.run_report_suite`, which cleans once and writes
every table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabwise.operators import approximate, cleaning, corrections, learning, profiling
from cabwise.plans import driver_comparison, driver_time, patterns
from cabwise.plans import insights as I
from cabwise.plans import reports as R
from cabwise.plans.daily_trips import DailyTrips, refresh_trips, store_trips
from cabwise.sources import csv_lines
from cabwise.sources.tables import read_booking_files, read_booking_updates, read_bookings
from cabwise.storage import new_run_dir


def trips_from(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean trips table of the bookings under ``data_dir``."""
    return cleaning.clean_trips(read_bookings(spark, data_dir))


def written_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean trips, written to a new shared folder and read back, for questions that go over them several times."""
    path = new_run_dir(spark, "trips")
    trips_from(spark, data_dir).write.parquet(path)
    return spark.read.parquet(path)


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips: de-duplicated, validated, parsed and with calendar and duration features."""
    return trips_from(spark, data_dir)


def cancellations_by_party(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.cancellations_by_party(trips_from(spark, data_dir))


def airport_cancellations_by_party(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.airport_cancellations_by_party(trips_from(spark, data_dir))


def driver_cancellations_by_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.driver_cancellations_by_drop(trips_from(spark, data_dir))


def cancellations_by_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.cancellations_by_drop(trips_from(spark, data_dir))


def driver_cancel_share_by_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.driver_cancel_share_by_drop(trips_from(spark, data_dir))


def airport_driver_cancellations_by_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.airport_driver_cancellations_by_pickup(trips_from(spark, data_dir))


def airport_cancelled_distance_by_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.airport_cancelled_distance_by_pickup(trips_from(spark, data_dir))


def airport_completed_distance_by_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.airport_completed_distance_by_pickup(trips_from(spark, data_dir))


def airport_duration_by_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.airport_duration_by_pickup(trips_from(spark, data_dir))


def airport_requests_by_daypart(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.airport_requests_by_daypart(trips_from(spark, data_dir))


def airport_driver_cancellations_by_daypart(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.airport_driver_cancellations_by_daypart(trips_from(spark, data_dir))


def airport_driver_cancellations_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.airport_driver_cancellations_by_weekday(trips_from(spark, data_dir))


def airport_driver_cancellations_by_weekday_daypart(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.airport_driver_cancellations_by_weekday_daypart(trips_from(spark, data_dir))


def airport_requests_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.airport_requests_by_weekday(trips_from(spark, data_dir))


def airport_completed_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.airport_completed_by_weekday(trips_from(spark, data_dir))


def airport_weekday_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.airport_weekday_outcomes(trips_from(spark, data_dir))


def airport_duration_by_daypart(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.airport_duration_by_daypart(trips_from(spark, data_dir))


def afternoon_cohort_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.afternoon_cohort_orders(written_trips(spark, data_dir))


def afternoon_cohort_orders_by_daypart(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.afternoon_cohort_orders_by_daypart(written_trips(spark, data_dir))


def afternoon_cohort_afternoon_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.afternoon_cohort_afternoon_distance(written_trips(spark, data_dir))


def afternoon_cohort_afternoon_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.afternoon_cohort_afternoon_duration(written_trips(spark, data_dir))


def afternoon_cohort_other_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.afternoon_cohort_other_distance(written_trips(spark, data_dir))


def afternoon_cohort_other_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.afternoon_cohort_other_duration(written_trips(spark, data_dir))


def canceller_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.canceller_orders(written_trips(spark, data_dir))


def non_canceller_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.non_canceller_orders(written_trips(spark, data_dir))


def daily_orders_per_driver(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.daily_orders_per_driver(written_trips(spark, data_dir))


def mean_daily_orders_per_driver(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.mean_daily_orders_per_driver(written_trips(spark, data_dir))


def canceller_fulfilled_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.canceller_fulfilled_orders(written_trips(spark, data_dir))


def non_canceller_fulfilled_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.non_canceller_fulfilled_orders(written_trips(spark, data_dir))


def daily_fulfilled_per_driver(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.daily_fulfilled_per_driver(written_trips(spark, data_dir))


def mean_daily_fulfilled_per_driver(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.mean_daily_fulfilled_per_driver(written_trips(spark, data_dir))


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.cleaning_audit(read_bookings(spark, data_dir))


def booking_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.quarantine(read_bookings(spark, data_dir))


def timestamp_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.timestamp_parse_audit(read_bookings(spark, data_dir))


def conflicting_order_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.conflicting_order_ids(read_bookings(spark, data_dir))


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_bookings(spark, data_dir)
    return profiling.table_shape(raw, cleaning.clean_trips(raw))


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.column_profile(read_bookings(spark, data_dir))


def clean_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.column_profile(trips_from(spark, data_dir))


def driver_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.driver_activity_summary(trips_from(spark, data_dir))


def top_cancelling_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.top_cancelling_drivers(trips_from(spark, data_dir))


def weekday_daypart_airport_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.weekday_daypart_airport_rates(trips_from(spark, data_dir))


def airport_cancel_share_by_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.airport_cancel_share_by_pickup(trips_from(spark, data_dir))


def airport_cancel_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.airport_cancel_factors(written_trips(spark, data_dir))


def canceller_share_by_daypart(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.canceller_share_by_daypart(written_trips(spark, data_dir))


def duration_quartiles_by_daypart(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.duration_quartiles_by_daypart(trips_from(spark, data_dir))


def airport_requests_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.airport_requests_by_hour(trips_from(spark, data_dir))


def daily_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.daily_cancellations(trips_from(spark, data_dir))


def pickup_drop_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.pickup_drop_cancellations(trips_from(spark, data_dir))


def ranked_bar_data(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.ranked_bar_data(trips_from(spark, data_dir))


def grouped_bar_data(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.grouped_bar_data(trips_from(spark, data_dir))


def trend_with_mean_data(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.trend_with_mean_data(written_trips(spark, data_dir))


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.approx_duration_quantiles(trips_from(spark, data_dir))


def approx_daily_active_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.approx_daily_active_drivers(trips_from(spark, data_dir))


def approx_top_cancelling_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.approx_top_cancelling_drivers(trips_from(spark, data_dir))


def booking_updates_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    return corrections.merge_corrections(read_bookings(spark, data_dir), read_booking_updates(spark, data_dir))


def corrected_cancellations_by_party(spark: SparkSession, data_dir: str) -> DataFrame:
    merged = booking_updates_merge(spark, data_dir).drop("last_update_id")
    return R.cancellations_by_party(cleaning.clean_trips(merged))


def csv_booking_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv_lines.parse_export_lines(read_booking_files(spark, data_dir))


# An example question: how long each route usually takes, and how often it is driven. ``{trips}`` is the trips table.
ROUTE_TIMES_SQL = """
SELECT pickup_loc, drop_loc, count(*) AS trips, percentile(duration_seconds, 0.5) / 60 AS median_minutes
FROM {trips}
WHERE duration_seconds > 0
GROUP BY pickup_loc, drop_loc
HAVING count(*) >= 3
"""


def sql_over_trips(spark: SparkSession, data_dir: str, query: str = ROUTE_TIMES_SQL) -> DataFrame:
    """Run an analyst's SELECT text over the clean trips table, bound as ``{trips}``.

    The text runs as a sub-query, so Spark's parser accepts only a query (a
    ``WITH`` clause included); other statements, such as ``DROP`` or ``INSERT``,
    fail to parse and change nothing. A trailing semicolon is allowed.
    """
    body = query.strip().rstrip(";").rstrip()
    return spark.sql(f"SELECT * FROM (\n{body}\n) AS analyst_query", trips=trips_from(spark, data_dir))


def report_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    from cabwise.plans.suite import report_suite as run

    return run(spark, data_dir)


def hourly_airport_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.hourly_airport_outcomes(trips_from(spark, data_dir))


def current_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    return corrections.current_corrections(read_booking_updates(spark, data_dir))


def location_demand_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return learning.location_demand_clusters(written_trips(spark, data_dir))


def driver_cancel_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    return learning.driver_cancel_classifier(written_trips(spark, data_dir))


def next_trip_after_airport_cancellation(spark: SparkSession, data_dir: str) -> DataFrame:
    """What drivers do after cancelling an airport trip."""
    return driver_time.next_trip_after_airport_cancellation(written_trips(spark, data_dir))


def driver_wait_after_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether airport drops leave drivers waiting longer than others."""
    return driver_time.driver_wait_after_drop(driver_time.timed_trips_from(spark, data_dir))


def driver_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether drivers cancel more airport trips late in their shift."""
    return driver_time.driver_shifts(trips_from(spark, data_dir))


def trips_under_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many cabs each pickup place ties up at once."""
    return driver_time.trips_under_way(driver_time.timed_trips(read_bookings(spark, data_dir)))


def outcome_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airport outcomes at every level of weekday, part of day and pickup place."""
    return patterns.outcome_cube(trips_from(spark, data_dir))


def cancellation_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which combinations of place, time and destination drivers cancel often."""
    return patterns.cancellation_patterns(written_trips(spark, data_dir))


def driver_count_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Different drivers in any 7 and 30 days, from stored daily summaries."""
    path = new_run_dir(spark, "driver_sketches")
    patterns.daily_driver_sketches(trips_from(spark, data_dir)).write.parquet(path)
    return patterns.active_drivers(spark.read.parquet(path))


def corrected_trips_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trips table by day, stored and then brought in line with the correction feed."""
    table, raw = DailyTrips.create(spark, new_run_dir(spark, "daily_trips")), read_bookings(spark, data_dir)
    store_trips(table, raw)
    return refresh_trips(table, raw, read_booking_updates(spark, data_dir))


def booking_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every state that the correction feed gave each booking."""
    return corrections.booking_history(read_bookings(spark, data_dir), read_booking_updates(spark, data_dir))


def cohort_difference_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether cancellers' daily orders differ from those of others by more than chance."""
    return driver_comparison.cohort_difference_intervals(written_trips(spark, data_dir))


def matched_driver_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancellers next to other drivers with as many working days and airport requests."""
    return driver_comparison.matched_driver_comparison(trips_from(spark, data_dir))

"""The study's report tables, each a lazy function of the clean ``trips`` table.

Every report filters, groups once and, where it is a "top ten" report, cuts with
a bounded top-k. ``top=None`` returns the whole ranked table instead of ten rows.
Means are null for a group with any null input, and zero durations of trips with
missing times count, which biases duration means downward on purpose.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabwise.config import DEFAULT, StudyConfig
from cabwise.functions import predicates as P
from cabwise.functions.aggregates import mean_or_null, mean_seconds_as_days
from cabwise.functions.text import percent_label
from cabwise.operators import cohorts as C
from cabwise.operators.ranking import sort_desc, top_k

TOP = DEFAULT.top


def count_by(trips: DataFrame, condition: Column | None, keys: list[str], name: str) -> DataFrame:
    """Row count per observed key combination of trips passing ``condition``; null keys group."""
    rows = trips if condition is None else trips.filter(condition)
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def _ranked_count(trips, condition, key, name, top):
    return top_k(count_by(trips, condition, [key], name), name, [key], top)


def _distance_mean(trips, condition, key, top):
    rows = trips if condition is None else trips.filter(condition)
    means = rows.groupBy(key).agg(mean_or_null(F.col("travel_distance")).alias("avg_dist"))
    return top_k(means, "avg_dist", [key], top)


def _duration_mean(trips, condition, key, top):
    rows = trips if condition is None else trips.filter(condition)
    means = rows.groupBy(key).agg(mean_seconds_as_days(F.col("duration_seconds")).alias("avg_time"))
    return top_k(means, "avg_time", [key], top)


# Who cancels, and where.


def cancellations_by_party(trips: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Cancelled trips per cancelling party, most first."""
    return sort_desc(count_by(trips, P.cancelled(cfg), ["cancelled_by"], "frequency"), "frequency", ["cancelled_by"])


def airport_cancellations_by_party(trips: DataFrame, top: int | None = TOP, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Cancelled airport trips per cancelling party; top ten."""
    return _ranked_count(trips, P.cancelled(cfg) & P.airport(cfg), "cancelled_by", "frequency", top)


def driver_cancellations_by_drop(trips: DataFrame, top: int | None = TOP, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Driver cancellations per destination; top ten."""
    return _ranked_count(trips, P.cancelled(cfg) & P.by_driver(cfg), "drop_loc", "frequency", top)


def cancellations_by_drop(trips: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """All cancellations per destination, most first."""
    return sort_desc(count_by(trips, P.cancelled(cfg), ["drop_loc"], "frequency"), "frequency", ["drop_loc"])


def driver_cancel_share_by_drop(trips: DataFrame, top: int | None = TOP, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Drivers' share of each destination's cancellations as a percent label.

    Ranked by the number of driver cancellations, not by the share; destinations
    without a driver cancellation are absent. One conditional aggregate replaces
    joining two separate counts.
    """
    counts = (
        trips.filter(P.cancelled(cfg))
        .groupBy("drop_loc")
        .agg(F.count_if(P.flag(P.by_driver(cfg))).alias("d"), F.count(F.lit(1)).alias("t"))
        .filter(F.col("d") > 0)
    )
    return top_k(counts, "d", ["drop_loc"], top).select(
        "drop_loc", percent_label(F.col("d"), F.col("t")).alias("driver_cancel_proportion")
    )


def airport_driver_cancellations_by_pickup(
    trips: DataFrame, top: int | None = TOP, cfg: StudyConfig = DEFAULT
) -> DataFrame:
    """Where drivers cancel airport trips: airport driver cancellations per pickup place; top ten."""
    return _ranked_count(trips, P.adc(cfg), "pickup_loc", "frequency", top)


def airport_cancelled_distance_by_pickup(
    trips: DataFrame, top: int | None = TOP, cfg: StudyConfig = DEFAULT
) -> DataFrame:
    """Mean distance of airport trips drivers cancelled, per pickup place; top ten."""
    return _distance_mean(trips, P.adc(cfg), "pickup_loc", top)


def airport_completed_distance_by_pickup(
    trips: DataFrame, top: int | None = TOP, cfg: StudyConfig = DEFAULT
) -> DataFrame:
    """Mean distance of completed airport trips, per pickup place; top ten."""
    return _distance_mean(trips, P.completed(cfg) & P.airport(cfg), "pickup_loc", top)


def airport_duration_by_pickup(trips: DataFrame, top: int | None = TOP, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Mean duration in days of completed airport trips, per pickup place; top ten."""
    return _duration_mean(trips, P.completed(cfg) & P.airport(cfg), "pickup_loc", top)


# When.


def airport_requests_by_daypart(trips: DataFrame, top: int | None = TOP, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Airport requests of any status per part of day; top ten."""
    return _ranked_count(trips, P.airport(cfg), "part_of_day", "frequency", top)


def airport_driver_cancellations_by_daypart(
    trips: DataFrame, top: int | None = TOP, cfg: StudyConfig = DEFAULT
) -> DataFrame:
    """Airport driver cancellations per part of day; top ten."""
    return _ranked_count(trips, P.adc(cfg), "part_of_day", "frequency", top)


def airport_driver_cancellations_by_weekday(
    trips: DataFrame, top: int | None = TOP, cfg: StudyConfig = DEFAULT
) -> DataFrame:
    """Airport driver cancellations per weekday; top ten."""
    return _ranked_count(trips, P.adc(cfg), "weekday", "cancelled_pickups", top)


def airport_driver_cancellations_by_weekday_daypart(trips: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Airport driver cancellations per observed weekday and part of day."""
    counts = count_by(trips, P.adc(cfg), ["weekday", "part_of_day"], "cancelled_pickups")
    return sort_desc(counts, "cancelled_pickups", ["weekday", "part_of_day"])


def airport_requests_by_weekday(trips: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Airport requests of any status per weekday."""
    return sort_desc(count_by(trips, P.airport(cfg), ["weekday"], "total_pickups"), "total_pickups", ["weekday"])


def airport_completed_by_weekday(trips: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Completed airport trips per weekday."""
    counts = count_by(trips, P.completed(cfg) & P.airport(cfg), ["weekday"], "fulfilled_pickups")
    return sort_desc(counts, "fulfilled_pickups", ["weekday"])


def airport_weekday_outcomes(trips: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Per weekday: airport requests, completed trips and driver cancellations, in long form.

    A zero count is null, as a missing bar. One conditional aggregate over airport
    trips gives all three counts, then ``unpivot`` makes three rows per weekday.
    """
    wide = (
        trips.filter(P.airport(cfg))
        .groupBy("weekday")
        .agg(
            F.count(F.lit(1)).alias("total_pickups"),
            F.nullif(F.count_if(P.flag(P.completed(cfg))), F.lit(0)).alias("fulfilled_pickups"),
            F.nullif(F.count_if(P.flag(P.cancelled(cfg) & P.by_driver(cfg))), F.lit(0)).alias("cancelled_pickups"),
        )
    )
    return wide.unpivot(
        "weekday", ["total_pickups", "fulfilled_pickups", "cancelled_pickups"], "variable", "value"
    )


def airport_duration_by_daypart(trips: DataFrame, top: int | None = TOP, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Mean duration in days of completed airport trips per part of day; top ten."""
    return _duration_mean(trips, P.completed(cfg) & P.airport(cfg), "part_of_day", top)


# Drivers who cancel afternoon airport trips.

AFTERNOON_COHORT_COLUMNS = [
    "order_id",
    "pickup_date",
    "driver_id",
    "part_of_day",
    "drop_loc",
    "time_taken",
    "travel_distance",
    "cancelled_by",
    "status",
    "drop_class",
]


def afternoon_cohort_orders(trips: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Every order of drivers who cancelled an afternoon airport trip, plus such driverless cancellations."""
    return C.afternoon_cohort(trips, cfg).select(*AFTERNOON_COHORT_COLUMNS)


def afternoon_cohort_orders_by_daypart(trips: DataFrame, top: int | None = TOP, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """When the afternoon cohort takes its orders: cohort orders per part of day; top ten."""
    return _ranked_count(C.afternoon_cohort(trips, cfg), None, "part_of_day", "frequency", top)


def afternoon_cohort_afternoon_distance(
    trips: DataFrame, top: int | None = TOP, cfg: StudyConfig = DEFAULT
) -> DataFrame:
    """Mean afternoon distance of the afternoon cohort, airport against other drops, any status."""
    return _distance_mean(C.afternoon_cohort(trips, cfg), P.afternoon(cfg), "drop_class", top)


def afternoon_cohort_afternoon_duration(
    trips: DataFrame, top: int | None = TOP, cfg: StudyConfig = DEFAULT
) -> DataFrame:
    """Mean afternoon duration of the cohort's orders not cancelled by a driver, airport against other drops."""
    condition = P.afternoon(cfg) & P.not_by_driver(cfg)
    return _duration_mean(C.afternoon_cohort(trips, cfg), condition, "drop_class", top)


def afternoon_cohort_other_distance(trips: DataFrame, top: int | None = TOP, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Mean distance of the afternoon cohort's orders at other known times of day."""
    return _distance_mean(C.afternoon_cohort(trips, cfg), P.other_hours(cfg), "drop_class", top)


def afternoon_cohort_other_duration(trips: DataFrame, top: int | None = TOP, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Mean duration of the afternoon cohort's orders at other known times, not cancelled by a driver."""
    condition = P.other_hours(cfg) & P.not_by_driver(cfg)
    return _duration_mean(C.afternoon_cohort(trips, cfg), condition, "drop_class", top)


# Cancelling against non-cancelling drivers.

ORDER_COLUMNS = ["order_id", "pickup_date", "driver_id", "cancelled_by"]
FULFILLED_COLUMNS = ["order_id", "pickup_date", "driver_id"]


def canceller_orders(trips: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Orders of drivers who ever cancelled an airport trip, plus such cancellations naming no driver."""
    return C.canceller_orders(trips, cfg).select(*ORDER_COLUMNS)


def non_canceller_orders(trips: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Orders of drivers who never cancelled an airport trip, and every driverless order."""
    return C.non_canceller_orders(trips, cfg).select(*ORDER_COLUMNS)


def canceller_fulfilled_orders(trips: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Cancellers' orders that name no cancelling party, whatever their status."""
    rows = trips.filter(P.no_canceller())
    if C.BY_CANCELLER in trips.columns:
        return rows.filter(C.BY_CANCELLER).select(*FULFILLED_COLUMNS)
    return C.orders_of(rows, C.canceller_drivers(trips, cfg)).select(*FULFILLED_COLUMNS)


def non_canceller_fulfilled_orders(trips: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Other drivers' and driverless orders that name no cancelling party."""
    rows = trips.filter(P.no_canceller())
    if C.BY_CANCELLER in trips.columns:
        return rows.filter(~F.col(C.BY_CANCELLER)).select(*FULFILLED_COLUMNS)
    return C.orders_not_of(rows, C.canceller_drivers(trips, cfg)).select(*FULFILLED_COLUMNS)


def daily_values(series: DataFrame) -> DataFrame:
    """A daily series of both cohorts as a report, on the dates cancellers worked."""
    return C.series_on_canceller_dates(series).select("pickup_date", "variable", "value")


def daily_orders_per_driver(trips: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Orders per active driver per day for both cohorts, on the dates cancellers worked."""
    return daily_values(C.daily_series(trips, False, cfg))


def mean_daily_orders_per_driver(trips: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Each cohort's mean daily orders per active driver, over all of its own dates."""
    return C.series_means(C.daily_series(trips, False, cfg))


def daily_fulfilled_per_driver(trips: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Fulfilled orders per active driver per day for both cohorts, on the cancellers' dates."""
    return daily_values(C.daily_series(trips, True, cfg))


def mean_daily_fulfilled_per_driver(trips: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Each cohort's mean daily fulfilled orders per active driver."""
    return C.series_means(C.daily_series(trips, True, cfg))


# The daily report and the report of means that one series gives; whether it counts fulfilled trips only.
SERIES_REPORTS = {
    ("daily_orders_per_driver", "mean_daily_orders_per_driver"): False,
    ("daily_fulfilled_per_driver", "mean_daily_fulfilled_per_driver"): True,
}

# Report names in study order, mapped to their functions of trips.
STUDY_REPORTS = {
    "cancellations_by_party": cancellations_by_party,
    "airport_cancellations_by_party": airport_cancellations_by_party,
    "driver_cancellations_by_drop": driver_cancellations_by_drop,
    "cancellations_by_drop": cancellations_by_drop,
    "driver_cancel_share_by_drop": driver_cancel_share_by_drop,
    "airport_driver_cancellations_by_pickup": airport_driver_cancellations_by_pickup,
    "airport_cancelled_distance_by_pickup": airport_cancelled_distance_by_pickup,
    "airport_completed_distance_by_pickup": airport_completed_distance_by_pickup,
    "airport_duration_by_pickup": airport_duration_by_pickup,
    "airport_requests_by_daypart": airport_requests_by_daypart,
    "airport_driver_cancellations_by_daypart": airport_driver_cancellations_by_daypart,
    "airport_driver_cancellations_by_weekday": airport_driver_cancellations_by_weekday,
    "airport_driver_cancellations_by_weekday_daypart": airport_driver_cancellations_by_weekday_daypart,
    "airport_requests_by_weekday": airport_requests_by_weekday,
    "airport_completed_by_weekday": airport_completed_by_weekday,
    "airport_weekday_outcomes": airport_weekday_outcomes,
    "afternoon_cohort_orders": afternoon_cohort_orders,
    "afternoon_cohort_orders_by_daypart": afternoon_cohort_orders_by_daypart,
    "afternoon_cohort_afternoon_distance": afternoon_cohort_afternoon_distance,
    "afternoon_cohort_afternoon_duration": afternoon_cohort_afternoon_duration,
    "afternoon_cohort_other_distance": afternoon_cohort_other_distance,
    "afternoon_cohort_other_duration": afternoon_cohort_other_duration,
    "canceller_orders": canceller_orders,
    "non_canceller_orders": non_canceller_orders,
    "daily_orders_per_driver": daily_orders_per_driver,
    "mean_daily_orders_per_driver": mean_daily_orders_per_driver,
    "canceller_fulfilled_orders": canceller_fulfilled_orders,
    "non_canceller_fulfilled_orders": non_canceller_fulfilled_orders,
    "daily_fulfilled_per_driver": daily_fulfilled_per_driver,
    "mean_daily_fulfilled_per_driver": mean_daily_fulfilled_per_driver,
    "airport_duration_by_daypart": airport_duration_by_daypart,
}

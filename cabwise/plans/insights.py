"""Further reports over the clean trips table: drivers, rates, hours, days, routes and chart data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabwise.config import DEFAULT, StudyConfig
from cabwise.functions import predicates as P
from cabwise.operators import cohorts as C
from cabwise.operators.ranking import sort_desc, top_k, with_position
from cabwise.plans.reports import TOP, count_by


def driver_activity_summary(trips: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Per known driver: orders, completed, driver cancellations (airport ones too), active days, canceller flag."""
    driver_cancel = P.flag(P.cancelled(cfg) & P.by_driver(cfg))
    summary = (
        trips.filter(F.col("driver_id").isNotNull())
        .groupBy("driver_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count_if(P.flag(P.completed(cfg))).alias("completed"),
            F.count_if(driver_cancel).alias("driver_cancellations"),
            F.count_if(driver_cancel & P.flag(P.airport(cfg))).alias("airport_driver_cancellations"),
            F.count_distinct("pickup_date").alias("active_days"),
        )
    )
    return summary.withColumn("is_canceller", F.col("airport_driver_cancellations") > 0)


def top_cancelling_drivers(trips: DataFrame, top: int = TOP, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """The ``top`` known drivers by airport driver cancellations, ranked 1..top.

    The ranks are numbered over the cut table only, so ``top`` must be given:
    numbering every driver would put all of them in one task.
    """
    if top is None or top < 1:
        raise ValueError("top must be a positive number of drivers")
    counts = count_by(
        trips.filter(F.col("driver_id").isNotNull()), P.adc(cfg), ["driver_id"], "airport_driver_cancellations"
    )
    best = top_k(counts, "airport_driver_cancellations", ["driver_id"], top)
    ranked = with_position(best, "airport_driver_cancellations", ["driver_id"], "rank")
    return ranked.select("rank", "driver_id", "airport_driver_cancellations").orderBy("rank")


def _airport_rates(trips: DataFrame, keys: list[str], cfg: StudyConfig) -> DataFrame:
    counts = (
        trips.filter(P.airport(cfg))
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_if(P.flag(P.cancelled(cfg) & P.by_driver(cfg))).alias("driver_cancellations"),
        )
    )
    return counts.withColumn("cancel_share", F.col("driver_cancellations") / F.col("requests"))


def weekday_daypart_airport_rates(trips: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Share of airport requests drivers cancel, per observed weekday and part of day."""
    return sort_desc(_airport_rates(trips, ["weekday", "part_of_day"], cfg), "cancel_share", ["weekday", "part_of_day"])


def airport_cancel_share_by_pickup(trips: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Per pickup place: airport requests, driver cancellations and their share."""
    return sort_desc(_airport_rates(trips, ["pickup_loc"], cfg), "requests", ["pickup_loc"])


FACTORS = ["driver_id", "pickup_loc", "pickup_hour", "part_of_day", "weekday"]


def airport_cancel_factors(trips: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """How strongly each factor goes with drivers cancelling airport trips, one row per factor.

    ``chi_square`` tests whether groups and cancellations are independent. ``strength`` takes off what chance alone
    gives to a factor with that many groups, so that drivers and parts of day compare fairly. Both are null if no
    request or every request was cancelled. A missing value is a group of its own.
    """
    requests = trips.filter(P.airport(cfg))
    by_driver = F.count_if(P.flag(P.cancelled(cfg) & P.by_driver(cfg)))
    result = None
    for factor in FACTORS:
        groups = requests.groupBy(factor).agg(F.count(F.lit(1)).alias("n"), by_driver.alias("c"))
        sums = groups.agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("requests"), F.count(F.lit(1)).alias("groups"),
            F.sum("c").cast("double").alias("c"), F.sum(F.col("c").cast("double") * F.col("c") / F.col("n")).alias("squares"),
        )
        n, c = F.col("requests").cast("double"), F.col("c")
        spread = F.greatest(F.col("squares") - c * c / n, F.lit(0.0))
        chi_square = F.when((c > 0) & (c < n), spread * n / c * n / (n - c))
        measured = sums.select(F.lit(factor).alias("factor"), "requests", "groups", chi_square.alias("chi_square"))
        result = measured if result is None else result.union(measured)
    beyond = (F.col("chi_square") - (F.col("groups") - 1)) / F.col("requests")
    strength = F.when(F.col("chi_square").isNotNull(), F.sqrt(F.greatest(beyond, F.lit(0.0))))
    return result.withColumn("strength", strength)


def canceller_share_by_daypart(trips: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Per part of day: airport requests, those taken by cancelling drivers, and their share.

    A request is taken by a canceller when its known driver has at least one
    airport driver cancellation anywhere in the history; driverless requests
    count as requests only. One left join labels the airport requests (the
    driverless ones skip it) and one aggregate counts both measures.
    """
    requests = trips.filter(P.airport(cfg)).select("driver_id", "part_of_day")
    marked = C.mark_members(requests, C.canceller_drivers(trips, cfg), "by_canceller")
    counts = marked.groupBy("part_of_day").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("by_canceller")).alias("canceller_requests"),
    )
    share = counts.withColumn("canceller_share", F.col("canceller_requests") / F.col("requests"))
    return sort_desc(share, "canceller_share", ["part_of_day"])


def duration_quartiles_by_daypart(trips: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Exact quartiles of completed airport trip duration (days) per part of day.

    Durations are whole minutes within a bounded range, so the exact percentile's
    buffer of distinct values stays small whatever the number of trips.
    """
    rows = trips.filter(P.completed(cfg) & P.airport(cfg))
    quartiles = rows.groupBy("part_of_day").agg(
        F.count(F.lit(1)).alias("n"), F.percentile(F.col("time_taken"), [0.25, 0.5, 0.75]).alias("q")
    )
    return quartiles.select(
        "part_of_day", "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3")
    ).orderBy(F.asc_nulls_last("part_of_day"))


def airport_requests_by_hour(trips: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Per pickup hour: airport requests, completed trips and driver cancellations (zeros kept)."""
    return (
        trips.filter(P.airport(cfg))
        .groupBy("pickup_hour")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_if(P.flag(P.completed(cfg))).alias("completed"),
            F.count_if(P.flag(P.cancelled(cfg) & P.by_driver(cfg))).alias("driver_cancellations"),
        )
        .orderBy(F.asc_nulls_last("pickup_hour"))
    )


def daily_cancellations(trips: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Per pickup date: requests, cancellations, driver cancellations and airport driver cancellations."""
    cancel = P.flag(P.cancelled(cfg))
    driver_cancel = cancel & P.flag(P.by_driver(cfg))
    return (
        trips.groupBy("pickup_date")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_if(cancel).alias("cancellations"),
            F.count_if(driver_cancel).alias("driver_cancellations"),
            F.count_if(driver_cancel & P.flag(P.airport(cfg))).alias("airport_driver_cancellations"),
        )
        .orderBy(F.asc_nulls_last("pickup_date"))
    )


def pickup_drop_cancellations(trips: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Driver cancellations per observed pickup place and destination."""
    counts = count_by(trips, P.cancelled(cfg) & P.by_driver(cfg), ["pickup_loc", "drop_loc"], "frequency")
    return sort_desc(counts, "frequency", ["pickup_loc", "drop_loc"])


# Chart-ready tables.


def ranked_bar_data(trips: DataFrame, top: int = TOP, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Flagship bars: pickup places by airport driver cancellations, numbered in axis order.

    ``top`` must be given, since the bars are numbered in one task.
    """
    if top is None or top < 1:
        raise ValueError("top must be a positive number of bars")
    counts = count_by(trips, P.adc(cfg), ["pickup_loc"], "value")
    best = with_position(top_k(counts, "value", ["pickup_loc"], top), "value", ["pickup_loc"])
    return best.select("position", F.col("pickup_loc").alias("category"), "value").orderBy("position")


def grouped_bar_data(trips: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Grouped bars: airport driver cancellations per weekday (category) and part of day (series)."""
    counts = count_by(trips, P.adc(cfg), ["weekday", "part_of_day"], "value")
    return counts.select(F.col("weekday").alias("category"), F.col("part_of_day").alias("series"), "value")


def trend_with_mean_data(trips: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Daily orders per active driver for both cohorts, each row with its series' own mean line."""
    series = C.daily_series(trips, False, cfg)
    means = C.series_means(series)
    daily = C.series_on_canceller_dates(series)
    # ``means`` has one row per cohort: two rows whatever the data size.
    joined = daily.join(F.broadcast(means), "variable", "left")
    return joined.select(
        "pickup_date", F.col("variable").alias("series"), "value", F.col("mean_value").alias("series_mean")
    )


def hourly_airport_outcomes(trips: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Per clock hour of pickup: airport requests, completed trips and driver cancellations."""
    hour = F.date_trunc("hour", F.col("pickup_time"))
    return (
        trips.filter(P.flag(P.airport(cfg)) & F.col("pickup_time").isNotNull())
        .groupBy(hour.alias("window_start"))
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_if(P.flag(P.completed(cfg))).alias("completed"),
            F.count_if(P.flag(P.cancelled(cfg) & P.by_driver(cfg))).alias("driver_cancellations"),
        )
        .select(
            "window_start",
            F.timestamp_add("HOUR", F.lit(1), F.col("window_start")).alias("window_end"),
            "requests",
            "completed",
            "driver_cancellations",
        )
        .orderBy("window_start")
    )

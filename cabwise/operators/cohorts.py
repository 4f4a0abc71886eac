"""Driver cohorts and their daily workload series.

A driver is a *canceller* when at least one of the driver's trips is an airport
driver cancellation (ADC). Cohort membership looks at the whole history, so it
is computed as a set of driver ids and joined back to the trips.

Scale notes:

* The canceller set grows with the number of drivers, so it is never broadcast
  by hint; adaptive execution turns the join into a broadcast at run time only
  when the measured set is small. Otherwise it splits a hot driver's partition,
  which it does only if the set's own aggregate does not share the join's
  shuffle: see :func:`_shuffled_apart`.
* Driverless orders share one (null) key and can be a large share of all rows.
  They never take part in a join: they are routed around it and unioned back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabwise.config import DEFAULT, StudyConfig
from cabwise.functions import predicates as P
from cabwise.functions.aggregates import count_distinct_with_null

# Flags of trips whose driver is in a cohort, see :func:`with_cohorts`.
BY_CANCELLER = "by_canceller"
BY_AFTERNOON_CANCELLER = "by_afternoon_canceller"

CANCELLERS = "cancellers"
NON_CANCELLERS = "non_cancellers"


def drivers_matching(trips: DataFrame, condition: Column) -> DataFrame:
    """Distinct known ``driver_id`` of trips passing ``condition`` (one column)."""
    return (
        trips.filter(P.flag(condition) & F.col("driver_id").isNotNull())
        .select("driver_id")
        .distinct()
    )


def canceller_drivers(trips: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Drivers with at least one airport driver cancellation."""
    return drivers_matching(trips, P.adc(cfg))


def afternoon_canceller_drivers(trips: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Drivers with an airport driver cancellation picked up in the afternoon."""
    return drivers_matching(trips, P.adc(cfg) & P.afternoon(cfg))


def _shuffled_apart(drivers: DataFrame) -> DataFrame:
    """The same drivers with a shuffle between the aggregate that made them and the join that uses them."""
    return drivers.hint("rebalance")


def mark_members(trips: DataFrame, drivers: DataFrame, name: str = "in_set") -> DataFrame:
    """Trips with a boolean ``name``: whether the trip's driver is in ``drivers``.

    Known drivers go through one left join on ``driver_id``; driverless trips skip
    it and get false.
    """
    flags = _shuffled_apart(drivers).select("driver_id", F.lit(True).alias(name))
    known = trips.filter(F.col("driver_id").isNotNull())
    joined = known.join(flags, "driver_id", "left").select(
        *[F.col(c) for c in trips.columns], F.coalesce(F.col(name), F.lit(False)).alias(name)
    )
    driverless = trips.filter(F.col("driver_id").isNull()).withColumn(name, F.lit(False))
    return joined.unionByName(driverless)


def orders_of(trips: DataFrame, drivers: DataFrame) -> DataFrame:
    """Trips whose driver is in ``drivers`` (semi join; driverless trips never match)."""
    known = trips.filter(F.col("driver_id").isNotNull())
    return known.join(_shuffled_apart(drivers), "driver_id", "left_semi").select(*trips.columns)


def orders_not_of(trips: DataFrame, drivers: DataFrame) -> DataFrame:
    """Trips whose driver is unknown or not in ``drivers``.

    Anti join on known drivers only, with the driverless trips unioned back, so
    their shared null key never lands in one join partition.
    """
    known = trips.filter(F.col("driver_id").isNotNull()).join(_shuffled_apart(drivers), "driver_id", "left_anti")
    return known.select(*trips.columns).unionByName(trips.filter(F.col("driver_id").isNull()))


def cohort_drivers(trips: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Every canceller as ``driver_id``, with whether one of the cancellations was in the afternoon."""
    cancelled = trips.filter(P.flag(P.adc(cfg)) & F.col("driver_id").isNotNull())
    return cancelled.groupBy("driver_id").agg(F.max(P.flag(P.afternoon(cfg))).alias(BY_AFTERNOON_CANCELLER))


def with_cohorts(trips: DataFrame, drivers: DataFrame | None = None, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Trips with a flag for each driver cohort, from one join.

    Written once, they spare every later cohort report its own join: the functions below use the flags where they exist.
    ``drivers`` are the :func:`cohort_drivers` of the trips, if they are already written: their size is then known before
    the join is planned, and a small set reaches the trips without a shuffle of them.
    """
    drivers = _shuffled_apart(cohort_drivers(trips, cfg)) if drivers is None else drivers
    known = trips.filter(F.col("driver_id").isNotNull()).join(drivers, "driver_id", "left").select(
        *trips.columns, F.col(BY_AFTERNOON_CANCELLER).isNotNull().alias(BY_CANCELLER),
        F.coalesce(BY_AFTERNOON_CANCELLER, F.lit(False)).alias(BY_AFTERNOON_CANCELLER),
    )
    nobody = {flag: F.lit(False) for flag in (BY_CANCELLER, BY_AFTERNOON_CANCELLER)}
    return known.unionByName(trips.filter(F.col("driver_id").isNull()).withColumns(nobody))


def cohort_with_driverless(trips: DataFrame, drivers: DataFrame, condition: Column, flag: str = "") -> DataFrame:
    """Trips of ``drivers`` plus the driverless trips that pass ``condition``; repeats stay."""
    if flag in trips.columns:
        return trips.filter(F.col(flag) | (F.col("driver_id").isNull() & P.flag(condition)))
    driverless = trips.filter(F.col("driver_id").isNull() & P.flag(condition))
    return orders_of(trips, drivers).unionByName(driverless)


def drop_class(cfg: StudyConfig = DEFAULT) -> Column:
    """``Airport_Drop`` / ``Non_Airport_Drop`` by destination; null when it is unknown."""
    drop = F.col("drop_loc")
    return F.when(drop == F.lit(cfg.focus_drop), F.lit(cfg.airport_label)).when(
        drop.isNotNull(), F.lit(cfg.other_label)
    )


def afternoon_cohort(trips: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """All trips of afternoon airport cancellers, plus such cancellations with no driver, with ``drop_class``."""
    condition = P.adc(cfg) & P.afternoon(cfg)
    cohort = cohort_with_driverless(trips, afternoon_canceller_drivers(trips, cfg), condition, BY_AFTERNOON_CANCELLER)
    return cohort.withColumn("drop_class", drop_class(cfg))


def canceller_orders(trips: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Trips of cancellers, plus airport driver cancellations that name no driver."""
    return cohort_with_driverless(trips, canceller_drivers(trips, cfg), P.adc(cfg), BY_CANCELLER)


def non_canceller_orders(trips: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Trips of drivers who never cancelled an airport trip, and every driverless trip."""
    if BY_CANCELLER in trips.columns:
        return trips.filter(~F.col(BY_CANCELLER))
    return orders_not_of(trips, canceller_drivers(trips, cfg))


def _cohort_labels(in_c: Column, in_n: Column) -> Column:
    labels = F.array(F.when(in_c, F.lit(CANCELLERS)), F.when(in_n, F.lit(NON_CANCELLERS)))
    return F.filter(labels, lambda x: x.isNotNull())


def daily_series(trips: DataFrame, fulfilled_only: bool = False, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Orders per active driver per ``pickup_date`` for both cohorts, in long form.

    Columns ``variable`` (cancellers / non_cancellers), ``pickup_date``, ``value``.
    A cohort's value on a date is its rows that date divided by its distinct
    driver ids, a missing driver counting as one id; the null date is one date.

    With ``fulfilled_only`` both cohorts keep only trips naming no cancelling
    party, and no driverless cancellations are added to the cancellers.

    One join labels every trip (a driverless airport driver cancellation belongs
    to both cohorts) and one aggregate computes both series.
    """
    columns = ["driver_id", "pickup_date", "status", "drop_loc", "cancelled_by"]
    if BY_CANCELLER in trips.columns:
        marked = trips.select(*columns, F.col(BY_CANCELLER).alias("in_d"))
    else:
        marked = mark_members(trips.select(*columns), canceller_drivers(trips, cfg), "in_d")
    in_d = F.col("in_d")
    if fulfilled_only:
        keep = P.no_canceller()
        in_c, in_n = in_d & keep, ~in_d & keep
    else:
        in_c = in_d | (F.col("driver_id").isNull() & P.flag(P.adc(cfg)))
        in_n = ~in_d
    labelled = marked.select("pickup_date", "driver_id", F.explode(_cohort_labels(in_c, in_n)).alias("variable"))
    ratio = F.count(F.lit(1)) / count_distinct_with_null(F.col("driver_id"))
    return labelled.groupBy("variable", "pickup_date").agg(ratio.cast("double").alias("value"))


def series_on_canceller_dates(series: DataFrame) -> DataFrame:
    """Both cohorts' values on each date the cancellers have, in long form.

    Dates only the non-cancellers have are absent; a non-canceller value missing
    on a canceller date is null. The series holds one row per cohort and date,
    so this pivot is small.
    """
    wide = (
        series.groupBy("pickup_date")
        .pivot("variable", [CANCELLERS, NON_CANCELLERS])
        .agg(F.first("value"))
        .filter(F.col(CANCELLERS).isNotNull())
    )
    return wide.unpivot("pickup_date", [CANCELLERS, NON_CANCELLERS], "variable", "value")


def series_means(series: DataFrame) -> DataFrame:
    """Unweighted mean of each cohort's series over all of its own dates; null for a cohort without dates."""
    of = lambda name: F.struct(F.lit(name).alias("variable"), F.avg(F.when(F.col("variable") == name, F.col("value"))).alias("mean_value"))
    return series.agg(F.array(of(CANCELLERS), of(NON_CANCELLERS)).alias("means")).select(F.inline("means"))

"""Whether drivers who cancel airport trips work more or less than others, or only seem to.

Two answers to the same doubt: how far the cohorts' mean lines move by chance, and how cancellers compare with drivers
who work as many days and are asked for as many airport trips.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabwise.config import DEFAULT, StudyConfig
from cabwise.functions import predicates as P
from cabwise.operators import cohorts as C
from cabwise.storage import new_run_dir

#: Drivers whose draws are made together, which bounds the memory of a task.
DRIVERS_AT_ONCE = 4000
_SUMS = ["orders", "ordering", "fulfilled", "fulfilling"]


def draws_in_group(ends: np.ndarray, group: int, times: int, seed: int) -> np.ndarray:
    """How many of each resample's draws fall on drivers of ``group``.

    ``ends`` holds 0 and the running number of drivers after each group. All draws are split between the two halves of
    the groups, those of one half again, and so on down to the group. Every split has its own seed, so tasks agree on
    it, whoever runs them, and the groups' draws add up to exactly one for each driver.
    """
    low, high, count = 0, len(ends) - 1, np.full(times, ends[-1], np.int64)
    while high - low > 1:
        middle = (low + high) // 2
        whole = ends[high] - ends[low]
        share = (ends[middle] - ends[low]) / whole if whole else 0.0
        left = np.random.default_rng([seed, low, high]).binomial(count, share)
        if group < middle:
            high, count = middle, left
        else:
            low, count = middle, count - left
    return count


def _resampler(ends: dict[bool, np.ndarray], times: int, seed: int) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    def resample(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        canceller, group = bool(key[0]), int(key[1])
        names, driver = np.unique(rows["driver_id"].to_numpy(str), return_inverse=True)
        draws = draws_in_group(ends[canceller], group, times, seed + canceller)
        rng = np.random.default_rng([seed, canceller, group, 1])
        # The first line counts every driver once: it gives the exact value.
        weights = np.ones((times + 1, len(names)))
        weights[1:] = rng.multinomial(draws, np.full(len(names), 1 / len(names)))
        counts = rows[["orders", "fulfilled"]].to_numpy(float)
        found = []
        for day, at in rows.groupby("day").indices.items():
            orders, fulfilled = counts[at].T
            sums = weights[:, driver[at]] @ np.stack([orders, orders > 0, fulfilled, fulfilled > 0], axis=1)
            out = pd.DataFrame(sums.astype(np.int64), columns=_SUMS)
            out.insert(0, "draw", np.arange(times + 1))
            out.insert(0, "day", day)
            found.append(out)
        result = pd.concat(found)
        result.insert(0, "canceller", canceller)
        return result

    return resample


def cohort_difference_intervals(
    trips: DataFrame, times: int = 1000, seed: int = 7, cfg: StudyConfig = DEFAULT
) -> DataFrame:
    """Each cohort's mean daily orders per active driver, and their difference, with 95% intervals.

    The intervals come from ``times`` resamples: from each cohort as many known drivers are drawn as it has, with
    replacement, each with all their trips. Trips without a driver are in every resample once. All resamples are
    made in one pass: a driver's trips are first counted per day, and each resample only weighs these counts.
    Returns ``measure`` (orders, fulfilled), ``variable`` (cancellers, non_cancellers, difference), ``estimate``,
    ``lower`` and ``upper``; the last three are null where a cohort has no trips.
    """
    spark = trips.sparkSession
    # Trips without a date share one day of their own.
    trips = trips.withColumn("day", F.coalesce(F.unix_date("pickup_date"), F.lit(-(2**31))))
    fulfilled = F.count_if(P.no_canceller())
    marked = C.mark_members(
        trips.filter(F.col("driver_id").isNotNull()).select("driver_id", "day", "cancelled_by"),
        C.canceller_drivers(trips, cfg), "canceller",
    )
    path = new_run_dir(spark, "driver_days")
    counted = marked.groupBy("canceller", "driver_id", "day")
    counted.agg(F.count(F.lit(1)).alias("orders"), fulfilled.alias("fulfilled")).write.parquet(path)
    known = spark.read.parquet(path)

    groups = max(1, math.ceil(known.select("driver_id").distinct().count() / DRIVERS_AT_ONCE))
    known = known.withColumn("group", F.pmod(F.xxhash64("driver_id"), F.lit(groups)).cast("int"))
    # One number for every few thousand drivers.
    sizes = {cohort: np.zeros(groups + 1, np.int64) for cohort in (True, False)}
    drivers = known.select("canceller", "group", "driver_id").distinct().groupBy("canceller", "group").count()
    for row in drivers.toLocalIterator():
        sizes[row["canceller"]][row["group"] + 1] = row["count"]
    ends = {cohort: np.cumsum(size) for cohort, size in sizes.items()}
    schema = "canceller boolean, day int, draw int, " + ", ".join(f"{name} long" for name in _SUMS)
    resampled = known.groupBy("canceller", "group").applyInPandas(_resampler(ends, times, seed), schema)

    # A missing driver counts as one on each of its days; its airport cancellations are in both cohorts' orders.
    some = lambda count: (count > 0).cast("long")
    nobody = trips.filter(F.col("driver_id").isNull()).groupBy("day").agg(
        F.count_if(P.flag(P.adc(cfg))).alias("cancelled"), F.count(F.lit(1)).alias("all"), fulfilled.alias("fulfilled")
    )
    cohort = lambda canceller, orders, done: F.struct(
        F.lit(canceller).alias("canceller"), orders.alias("orders"), some(orders).alias("ordering"),
        done.alias("fulfilled"), some(done).alias("fulfilling"),
    )
    both = F.array(
        cohort(True, F.col("cancelled"), F.lit(0).cast("long")), cohort(False, F.col("all"), F.col("fulfilled"))
    )
    driverless = nobody.select("day", F.inline(both)).withColumn("draw", F.explode(F.sequence(F.lit(0), F.lit(times))))
    totals = resampled.unionByName(driverless).groupBy("canceller", "day", "draw").agg(*[F.sum(c).alias(c) for c in _SUMS])

    def mean_line(canceller: bool, count: str, active: str) -> Column:
        used = (F.col("canceller") == canceller) & (F.col(active) > 0)
        return F.avg(F.when(used, F.col(count) / F.col(active)))

    lines, results = [], []
    for measure, active in (("orders", "ordering"), ("fulfilled", "fulfilling")):
        lines += [
            mean_line(True, measure, active).alias(f"{measure}_{C.CANCELLERS}"),
            mean_line(False, measure, active).alias(f"{measure}_{C.NON_CANCELLERS}"),
        ]
        for variable in (C.CANCELLERS, C.NON_CANCELLERS, "difference"):
            value = F.col(f"{measure}_{variable}")
            if variable == "difference":
                value = F.col(f"{measure}_{C.CANCELLERS}") - F.col(f"{measure}_{C.NON_CANCELLERS}")
            drawn = F.when(F.col("draw") > 0, value)
            results.append(F.struct(
                F.lit(measure).alias("measure"), F.lit(variable).alias("variable"),
                F.max(F.when(F.col("draw") == 0, value)).alias("estimate"),
                F.percentile(drawn, F.lit(0.025)).alias("lower"), F.percentile(drawn, F.lit(0.975)).alias("upper"),
            ))
    return totals.groupBy("draw").agg(*lines).agg(F.array(*results).alias("results")).select(F.inline("results"))


def matched_driver_comparison(trips: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Cancellers next to the most similar other drivers: orders and fulfilled orders per working day.

    A canceller's matches are the non-cancellers with as many active days whose number of airport requests is nearest;
    all equally near ones count. Drivers who are alike in both numbers are added up first, so that the search for the
    nearest goes over different numbers of requests and not over drivers. The measure ``airport_requests`` shows how
    alike the groups are. Means are null without matches.
    """
    days = trips.filter(F.col("driver_id").isNotNull()).groupBy("driver_id", "pickup_date").agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(P.no_canceller()).alias("fulfilled"),
        F.count_if(P.flag(P.airport(cfg))).alias("airport_requests"), F.max(P.flag(P.adc(cfg))).alias("canceller"),
    )
    drivers = days.groupBy("driver_id").agg(
        F.count("pickup_date").alias("active_days"), F.sum("orders").alias("orders"), F.sum("fulfilled").alias("fulfilled"),
        F.sum("airport_requests").alias("airport_requests"), F.max("canceller").alias("canceller"),
    ).filter("active_days > 0")

    measures = {
        "orders_per_day": F.col("orders") / F.col("active_days"),
        "fulfilled_per_day": F.col("fulfilled") / F.col("active_days"),
        "airport_requests": F.col("airport_requests").cast("double"),
    }
    group = lambda member: F.struct(
        F.count_if(member).alias("n"), F.first("airport_requests").alias("requests"),
        *[F.sum(F.when(member, value)).alias(name) for name, value in measures.items()],
    )
    alike = drivers.groupBy("active_days", F.col("airport_requests").alias("requests")).agg(
        group(F.col("canceller")).alias("own"), group(~F.col("canceller")).alias("other")
    )
    others = F.when(F.col("other.n") > 0, F.col("other"))
    same_days = Window.partitionBy("active_days")
    near = alike.select(
        "requests", "own",
        F.last(others, ignorenulls=True).over(same_days.orderBy("requests")).alias("below"),
        F.last(others, ignorenulls=True).over(same_days.orderBy(F.desc("requests"))).alias("above"),
    ).filter("own.n > 0")

    down, up = F.col("requests") - F.col("below.requests"), F.col("above.requests") - F.col("requests")
    # With matches of exactly the same number, both sides are the same group, which counts once.
    use_below, use_above = P.flag(down == F.least(down, up)), P.flag((up == F.least(down, up)) & (up > 0))
    of = lambda name: F.when(use_below, F.col(f"below.{name}")).otherwise(0) + F.when(use_above, F.col(f"above.{name}")).otherwise(0)
    matched = F.when(of("n") > 0, F.col("own.n"))
    total = F.coalesce(F.sum(matched), F.lit(0).cast("long"))
    rows = [
        F.struct(
            F.lit(name).alias("measure"), F.coalesce(F.sum("own.n"), F.lit(0).cast("long")).alias("cancellers"),
            total.alias("matched"),
            (F.sum(F.when(of("n") > 0, F.col(f"own.{name}"))) / F.sum(matched)).alias("canceller_mean"),
            (F.sum(F.when(of("n") > 0, F.col("own.n") * of(name) / of("n"))) / F.sum(matched)).alias("match_mean"),
        )
        for name in measures
    ]
    return near.agg(F.array(*rows).alias("rows")).select(F.inline("rows"))

"""Approximate summaries for inputs too large for exact ranks or exact distinct counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabwise.config import DEFAULT, StudyConfig
from cabwise.functions import predicates as P

QUANTILE_PROBS = (0.25, 0.5, 0.75)
# percentile_approx accuracy: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def approx_duration_quantiles(trips: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Quartiles of completed airport trip duration per part of day, with exact group sizes.

    Each value is a duration of the group whose rank is within 1/10000 of the group
    size of the exact one; the sketch per group is bounded by the accuracy.
    """
    rows = trips.filter(P.completed(cfg) & P.airport(cfg))
    sketch = rows.groupBy("part_of_day").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("time_taken", list(QUANTILE_PROBS), QUANTILE_ACCURACY).alias("values"),
    )
    probs = F.array(*[F.lit(p) for p in QUANTILE_PROBS])
    return sketch.select(
        "part_of_day", F.inline(F.arrays_zip(probs.alias("p"), F.col("values").alias("value"))), "n"
    ).select("part_of_day", "p", "n", "value")


def approx_daily_active_drivers(trips: DataFrame) -> DataFrame:
    """Per known pickup date: exact order count and a HyperLogLog++ estimate of distinct known drivers."""
    return (
        trips.filter(F.col("pickup_date").isNotNull())
        .groupBy("pickup_date")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.approx_count_distinct("driver_id", DISTINCT_RSD).cast("double").alias("active_drivers"),
        )
        .orderBy("pickup_date")
    )


def approx_top_cancelling_drivers(trips: DataFrame, k: int = 100, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """The ``k`` known drivers with most driver cancellations, with their counts.

    Counting per driver with map-side combining ships one partial count per driver
    and task, and the top-k cut keeps ``k`` rows per task, so the counts come out
    exact at the cost of a sketch; exact counts meet any error bound.
    """
    counts = (
        trips.filter(P.flag(P.cancelled(cfg) & P.by_driver(cfg)) & F.col("driver_id").isNotNull())
        .groupBy("driver_id")
        .agg(F.count(F.lit(1)).alias("est_count"))
    )
    return counts.orderBy(F.desc("est_count"), F.asc("driver_id")).limit(k)

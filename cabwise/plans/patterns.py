"""Outcomes at every level of detail, cancellation patterns, and driver counts from daily summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabwise.config import DEFAULT, StudyConfig
from cabwise.functions import predicates as P

LEVELS = ("weekday", "part_of_day", "pickup_loc")
PATTERN = ("pickup_loc", "drop_loc", "part_of_day", "weekday")
#: A pattern holds at least one cancellation in so many.
RARITY = 100


def outcome_cube(trips: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Airport requests and outcomes for every subset of weekday, part of day and pickup place, totals included.

    ``level`` names the columns that a row tells apart; the others are null. The finest level is counted first, so
    the other seven are sums over few rows.
    """
    finest = trips.filter(P.airport(cfg)).groupBy(*LEVELS).agg(
        F.count("*").alias("requests"),
        F.count_if(P.flag(P.completed(cfg))).alias("completed"),
        F.count_if(P.flag(P.adc(cfg))).alias("driver_cancellations"),
    )
    names = F.concat_ws(",", *[F.when(F.grouping(name) == 0, name) for name in LEVELS])
    counts = ["requests", "completed", "driver_cancellations"]
    cube = finest.cube(*LEVELS).agg(names.alias("level"), *[F.sum(name).alias(name) for name in counts])
    level = F.when(F.col("level") == "", "all").otherwise(F.col("level"))
    return cube.select(level.alias("level"), *LEVELS, *counts)


def cancellation_patterns(trips: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Combinations of place, destination, part of day and weekday with at least 1 % of all driver cancellations.

    No pattern is more frequent than the values in it. Values below the limit are therefore put aside before
    combinations are counted; at most a hundred of each column are left.
    """
    cancelled = P.flag(P.cancelled(cfg) & P.by_driver(cfg))
    counts = trips.groupBy(*PATTERN).agg(F.count("*").alias("requests"), F.count_if(cancelled).alias("cancellations"))
    total = counts.agg(F.sum("requests").alias("requests"), F.sum("cancellations").alias("cancellations")).first()
    if not total["cancellations"]:
        total = {"requests": 1, "cancellations": 1}
    enough = F.col("cancellations") * RARITY >= total["cancellations"]
    values = F.array(*[F.struct(F.lit(name).alias("name"), F.col(name).alias("value")) for name in PATTERN])
    single = counts.select("cancellations", F.inline(values)).filter("value is not null").groupBy("name", "value")
    frequent = single.agg(F.sum("cancellations").alias("cancellations")).filter(enough).collect()
    usual = {name: [row["value"] for row in frequent if row["name"] == name] for name in PATTERN}

    kept = counts.select(*[F.when(F.col(n).isin(usual[n]), F.col(n)).alias(n) for n in PATTERN], "requests", "cancellations")
    fixed = [F.grouping(name) == 0 for name in PATTERN]
    real = [F.when(own, F.col(name).isNotNull()).otherwise(True) for own, name in zip(fixed, PATTERN, strict=True)]
    patterns = kept.cube(*PATTERN).agg(
        F.sum("requests").alias("requests"),
        F.sum("cancellations").alias("cancellations"),
        (fixed[0] | fixed[1] | fixed[2] | fixed[3]).alias("any"),
        (real[0] & real[1] & real[2] & real[3]).alias("real"),
    )
    usual_share = total["cancellations"] / total["requests"]
    return patterns.filter(F.col("any") & F.col("real") & enough).select(
        *PATTERN,
        "requests",
        F.col("cancellations").alias("driver_cancellations"),
        (F.col("cancellations") / total["cancellations"]).alias("support"),
        (F.col("cancellations") / F.col("requests") / usual_share).alias("lift"),
    )


def daily_driver_sketches(trips: DataFrame) -> DataFrame:
    """One small summary per ``pickup_date`` from which drivers can be counted over any days: a HyperLogLog sketch."""
    dated = trips.filter(F.col("pickup_date").isNotNull())
    return dated.groupBy("pickup_date").agg(F.hll_sketch_agg("driver_id", 14).alias("drivers"))


def active_drivers(sketches: DataFrame, span_days: tuple[int, ...] = (7, 30)) -> DataFrame:
    """Different drivers in the ``span_days`` days up to each date, within about 2 %, from the summaries alone."""
    spans = F.explode(F.array(*[F.lit(days) for days in span_days]))
    spread = sketches.withColumn("span_days", spans).withColumn("after", F.explode(F.expr("sequence(0, span_days - 1)")))
    spread = spread.select(F.expr("date_add(pickup_date, after)").alias("last_date"), "span_days", "drivers")
    dates = sketches.select(F.col("pickup_date").alias("last_date"))
    merged = spread.join(dates, "last_date", "left_semi").groupBy("last_date", "span_days")
    return merged.agg(F.hll_sketch_estimate(F.hll_union_agg("drivers")).cast("double").alias("active_drivers"))

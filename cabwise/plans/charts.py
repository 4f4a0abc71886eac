"""Chart tables from report tables, so that a plotting tool needs no computation of its own."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabwise.operators.ranking import sort_keys
from cabwise.plans.suite import written_reports

RANKED = [
    "cancellations_by_party",
    "airport_cancellations_by_party",
    "driver_cancellations_by_drop",
    "airport_driver_cancellations_by_pickup",
    "airport_cancelled_distance_by_pickup",
    "airport_completed_distance_by_pickup",
    "airport_duration_by_pickup",
    "airport_requests_by_daypart",
    "airport_driver_cancellations_by_daypart",
    "airport_driver_cancellations_by_weekday",
    "afternoon_cohort_orders_by_daypart",
    "afternoon_cohort_afternoon_distance",
    "afternoon_cohort_afternoon_duration",
    "afternoon_cohort_other_distance",
    "afternoon_cohort_other_duration",
]
#: Bars that stand in the order of their names.
BY_NAME = ["driver_cancel_share_by_drop", "airport_duration_by_daypart"]
#: Reports with several bars for each weekday: name, series column and measure.
GROUPED = [
    ("airport_driver_cancellations_by_weekday_daypart", "part_of_day", "cancelled_pickups"),
    ("airport_weekday_outcomes", "variable", "value"),
]
#: Daily reports and the reports of their means.
TRENDS = [
    ("daily_orders_per_driver", "mean_daily_orders_per_driver"),
    ("daily_fulfilled_per_driver", "mean_daily_fulfilled_per_driver"),
]


def _number(report: DataFrame, measure: str) -> Column:
    """The measure as a double; a percent label such as ``75%`` gives 75."""
    if dict(report.dtypes)[measure] == "string":
        return F.regexp_replace(measure, "%$", "").cast("double")
    return F.col(measure).cast("double")


def ranked_bars(report: DataFrame, by_name: bool = False) -> DataFrame:
    """``position, category, value`` for a report of a key and a measure, largest value first or by name.

    Positions are numbered in one task: the report must be one that is cut to its top rows or has few keys.
    """
    key, measure = report.columns
    bars = report.select(F.col(key).alias("category"), _number(report, measure).alias("value"))
    order = [F.asc_nulls_last("category")] if by_name else sort_keys("value", ["category"])
    return bars.select(F.row_number().over(Window.orderBy(*order)).alias("position"), "category", "value")


def grouped_bars(report: DataFrame, category: str, series: str, measure: str) -> DataFrame:
    """``category, series, value`` for a report with two keys."""
    return report.select(
        F.col(category).alias("category"), F.col(series).alias("series"), _number(report, measure).alias("value")
    )


def trend_with_means(daily: DataFrame, means: DataFrame) -> DataFrame:
    """``category, series, value, series_mean``: each day of each series with the mean of its series."""
    points = daily.select(
        F.date_format("pickup_date", "yyyy-MM-dd").alias("category"), F.col("variable").alias("series"), "value"
    )
    # One row per cohort, whatever the data size.
    lines = means.select(F.col("variable").alias("series"), F.col("mean_value").alias("series_mean"))
    return points.join(F.broadcast(lines), "series", "left")


def study_chart_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every chart of the study in one table, made from the written report tables; ``report`` names the chart."""
    reports = written_reports(spark, data_dir)
    charts = {name: ranked_bars(reports[name]) for name in RANKED}
    charts |= {name: ranked_bars(reports[name], by_name=True) for name in BY_NAME}
    charts |= {name: grouped_bars(reports[name], "weekday", series, measure) for name, series, measure in GROUPED}
    charts |= {name: trend_with_means(reports[name], reports[means]) for name, means in TRENDS}
    named = [chart.withColumn("report", F.lit(name)) for name, chart in charts.items()]
    columns = ["report", "position", "category", "series", "value", "series_mean"]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), named).select(*columns)

"""The whole study in one run: clean once, write every report table and the cleaning audit.

The distinct bookings are written once with their number of copies; trips, the
quarantine and the audit all start from them, so the whole-row de-duplication is
paid once, and every report starts from a short, fault-tolerant lineage. What several
reports need is also written once: the drivers of the cohorts, the cohorts of each trip, and the daily series
of which one report shows the days and another the means. Each report
is written under its own name; the returned table counts each report's rows from
its written files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabwise.operators.cleaning import audit_counted, clean_rows, counted_bookings, rejected_rows
from cabwise.operators.cohorts import cohort_drivers, daily_series, series_means, with_cohorts
from cabwise.plans.reports import SERIES_REPORTS, STUDY_REPORTS, daily_values
from cabwise.sources.tables import read_bookings
from cabwise.storage import new_run_dir

#: Reports about driver cohorts, and the columns of trips that they need.
COHORT_REPORTS = {name for name in STUDY_REPORTS if name.startswith("afternoon_cohort_") or "canceller_" in name}
COHORT_TRIP_COLUMNS = [
    "order_id", "driver_id", "status", "cancelled_by", "drop_loc", "travel_distance", "duration_seconds", "time_taken",
    "part_of_day", "pickup_date",
]


def run_report_suite(spark: SparkSession, raw: DataFrame, output_dir: str) -> DataFrame:
    """Write ``trips``, every study report and ``cleaning_audit`` under ``output_dir``.

    Returns one row per report: ``report`` and its ``row_count``.
    """

    def written(table: DataFrame, name: str) -> DataFrame:
        path = os.path.join(output_dir, name)
        # The rows lie in no order after the de-duplication, which the default codec hardly makes smaller.
        table.write.mode("overwrite").option("compression", "zstd").parquet(path)
        return spark.read.parquet(path)

    distinct = written(counted_bookings(raw), "distinct_bookings")
    trips = written(clean_rows(distinct), "trips")
    written(audit_counted(distinct), "cleaning_audit")
    written(rejected_rows(distinct), "quarantine")

    drivers = written(cohort_drivers(trips), "cohort_drivers")
    marked = written(with_cohorts(trips.select(*COHORT_TRIP_COLUMNS), drivers), "cohort_trips")
    reports = {name: report(marked if name in COHORT_REPORTS else trips) for name, report in STUDY_REPORTS.items()}
    for (days, means), fulfilled in SERIES_REPORTS.items():
        series = written(daily_series(marked, fulfilled), f"{days}_series")
        reports |= {days: daily_values(series), means: series_means(series)}
    counts = []
    for name, report in reports.items():
        counts.append(written(report, name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("report"), "row_count"))
    result = counts[0]
    for more in counts[1:]:
        result = result.unionByName(more)
    return result


def report_suite(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the study over the bookings under ``data_dir``; output goes to a new shared folder by default."""
    target = output_dir or new_run_dir(spark, "report_suite")
    return run_report_suite(spark, read_bookings(spark, data_dir), target)


def written_reports(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Runs the study into a new shared folder and returns each report, read from its written table."""
    target = new_run_dir(spark, "report_suite")
    run_report_suite(spark, read_bookings(spark, data_dir), target)
    return {name: spark.read.parquet(os.path.join(target, name)) for name in STUDY_REPORTS}


#: The columns of all reports, in the order of :func:`report_suite_tables`.
REPORT_COLUMNS = [
    "cancelled_by", "drop_loc", "pickup_loc", "part_of_day", "weekday", "drop_class", "variable", "pickup_date",
    "order_id", "driver_id", "status", "frequency", "cancelled_pickups", "total_pickups", "fulfilled_pickups",
    "driver_cancel_proportion", "value", "mean_value", "avg_dist", "avg_time", "time_taken", "travel_distance",
]


def report_suite_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows of all written report tables together, for an audit of the study.

    ``report`` names the table; columns that a report does not have are null. ``value`` is a double everywhere.
    """
    result = None
    for name, table in written_reports(spark, data_dir).items():
        if "value" in table.columns:
            table = table.withColumn("value", F.col("value").cast("double"))
        table = table.withColumn("report", F.lit(name))
        result = table if result is None else result.unionByName(table, allowMissingColumns=True)
    return result.select("report", *REPORT_COLUMNS)

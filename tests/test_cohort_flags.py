"""Trips that carry their cohorts answer every cohort report without a join, with the same rows."""

from __future__ import annotations

from cabwise.operators.cleaning import clean_trips
from cabwise.operators.cohorts import cohort_drivers, with_cohorts
from cabwise.plans.reports import STUDY_REPORTS
from cabwise.plans.suite import COHORT_REPORTS, COHORT_TRIP_COLUMNS
from tests.edge_rows import edge_bookings


def test_cohort_reports_need_no_join(spark):
    trips = clean_trips(edge_bookings(spark)).cache()
    marked = with_cohorts(trips.select(*COHORT_TRIP_COLUMNS)).cache()
    marked.count()
    assert len(COHORT_REPORTS) == 10
    for name in sorted(COHORT_REPORTS):
        report = STUDY_REPORTS[name](marked)
        plan = report._jdf.queryExecution().optimizedPlan().toString().split("InMemoryRelation")[0]
        assert "Join" not in plan, name
        assert sorted(map(str, report.collect())) == sorted(map(str, STUDY_REPORTS[name](trips).collect())), name


def test_written_cohort_drivers_spare_the_trips_a_shuffle(spark, scratch_dir):
    trips, path = clean_trips(edge_bookings(spark)), f"{scratch_dir}/drivers"
    trips.write.parquet(f"{scratch_dir}/trips")
    trips = spark.read.parquet(f"{scratch_dir}/trips")
    cohort_drivers(trips).write.parquet(path)
    marked = with_cohorts(trips, spark.read.parquet(path))
    assert "hashpartitioning" not in marked._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(str, marked.collect())) == sorted(map(str, with_cohorts(trips).collect()))

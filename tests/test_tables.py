"""Jobs that write their tables return what they wrote, and write the side tables beside it."""

from __future__ import annotations

import os

from cabwise.operators.cleaning import clean_trips, quarantine
from cabwise.plans import tables
from cabwise.plans.suite import run_report_suite
from cabwise.plans.reports import STUDY_REPORTS
from tests.edge_rows import edge_bookings


def test_write_clean_trips_round_trip(spark, data_root, scratch_dir):
    data = os.path.join(data_root, "sf0.001")
    written = tables.write_clean_trips(spark, data, scratch_dir)
    lazy = clean_trips(spark.read.parquet(os.path.join(data, "bookings.parquet")))
    assert written.exceptAll(lazy).count() == 0 and lazy.exceptAll(written).count() == 0
    assert written.columns == lazy.columns
    assert spark.read.parquet(os.path.join(scratch_dir, "quarantine")).count() > 0


def test_report_suite_writes_every_report(spark, scratch_dir):
    raw = edge_bookings(spark)
    counts = {r.report: r.row_count for r in run_report_suite(spark, raw, scratch_dir).collect()}
    assert set(counts) == set(STUDY_REPORTS)
    trips = spark.read.parquet(os.path.join(scratch_dir, "trips"))
    for name, report in STUDY_REPORTS.items():
        assert counts[name] == report(trips).count()
    assert counts["canceller_orders"] == 8 and counts["airport_weekday_outcomes"] == 9
    assert spark.read.parquet(os.path.join(scratch_dir, "cleaning_audit")).first().clean_rows == 13
    assert spark.read.parquet(os.path.join(scratch_dir, "quarantine")).count() == quarantine(raw).count() == 2


def test_report_suite_tables_hold_their_reports(spark, data_root, scratch_dir):
    data = os.path.join(data_root, "sf0.001")
    raw = spark.read.parquet(os.path.join(data, "bookings.parquet"))
    run_report_suite(spark, raw, scratch_dir).collect()
    trips = clean_trips(raw)
    written_trips = spark.read.parquet(os.path.join(scratch_dir, "trips"))
    assert written_trips.exceptAll(trips).count() == 0 and trips.exceptAll(written_trips).count() == 0
    for name, report in STUDY_REPORTS.items():
        written = spark.read.parquet(os.path.join(scratch_dir, name))
        expected = report(written_trips)
        assert written.dtypes == expected.dtypes, name
        assert written.exceptAll(expected).count() == 0 and expected.exceptAll(written).count() == 0, name

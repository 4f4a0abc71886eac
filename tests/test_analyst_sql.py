"""Analyst SELECT text over the clean trips table: queries run, other statements are refused."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import ParseException

from cabwise.plans import jobs
from tests.edge_rows import RAW_SCHEMA


@pytest.fixture(scope="module")
def data(data_root):
    return os.path.join(data_root, "sf0.001")


def test_select_with_cte_and_semicolon(spark, data):
    query = """
    WITH airport AS (SELECT * FROM {trips} WHERE drop_loc = 'Airport')
    SELECT part_of_day, count(*) AS n FROM airport GROUP BY part_of_day;
    """
    got = {r.part_of_day: r.n for r in jobs.sql_over_trips(spark, data, query).collect()}
    trips = jobs.clean_trips(spark, data)
    expected = {r.part_of_day: r["count"] for r in trips.filter("drop_loc = 'Airport'").groupBy("part_of_day").count().collect()}
    assert got == expected


def test_default_query_gives_median_route_times(spark, scratch_dir):
    # Made-up trips: one route with 10, 20 and 60 minutes, another driven only twice.
    trip = lambda i, drop, end: (i, "D1", 4, "NULL", "Mall", drop, "01-03-2026 09:00", "01-03-2026 09:00", end, 5.0)
    rows = [trip(1, "Park", "01-03-2026 09:10"), trip(2, "Park", "01-03-2026 09:20"), trip(3, "Park", "01-03-2026 10:00"),
            trip(4, "Airport", "01-03-2026 09:30"), trip(5, "Airport", "01-03-2026 09:40")]
    spark.createDataFrame(rows, RAW_SCHEMA).write.parquet(os.path.join(scratch_dir, "bookings.parquet"))
    assert [tuple(r) for r in jobs.sql_over_trips(spark, scratch_dir).collect()] == [("Mall", "Park", 3, 20.0)]


@pytest.mark.parametrize("statement", [
    "DROP TABLE IF EXISTS trips_copy",
    "CREATE TABLE trips_copy AS SELECT * FROM {trips}",
    "SELECT 1; DROP TABLE IF EXISTS trips_copy",
])
def test_other_statements_are_refused(spark, data, statement):
    with pytest.raises(ParseException):
        jobs.sql_over_trips(spark, data, statement)

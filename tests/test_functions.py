"""Column expressions: time parsing, bands, labels and null-aware means."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cabwise.functions.aggregates import count_distinct_with_null, mean_or_null
from cabwise.functions.text import percent_label
from cabwise.functions.timestamps import parse_day_first, part_of_day, weekday_name


def test_parse_day_first(spark):
    cases = [
        ("01-01-2024 10:00", dt.datetime(2024, 1, 1, 10, 0)),
        ("4-1-2024 22:00:30", dt.datetime(2024, 1, 4, 22, 0)),
        ("  4-3-2026 7:05", dt.datetime(2026, 3, 4, 7, 5)),
        ("10-03-2024 02:30", dt.datetime(2024, 3, 10, 2, 30)),
        ("31-02-2024 10:00", None),
        ("2024-01-05 09:07", None),
        ("05-01-2024 24:00", None),
        ("05-01-2024 10:60", None),
        ("NULL", None),
        ("n/a", None),
        ("", None),
        ("  ", None),
        (None, None),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "s string")
    got = [r.t for r in df.select(parse_day_first(F.col("s")).alias("t")).collect()]
    assert got == [e for _, e in cases]


def test_parse_is_zone_free(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        row = spark.createDataFrame([("10-03-2024 02:30",)], "s string").select(
            F.hour(parse_day_first(F.col("s"))).alias("h")
        ).first()
        assert row.h == 2
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_part_of_day_boundaries(spark):
    df = spark.createDataFrame([(h,) for h in range(24)] + [(None,)], "h int")
    got = {r.h: r.p for r in df.select("h", part_of_day(F.col("h")).alias("p")).collect()}
    assert [got[h] for h in (3, 4, 9, 10, 15, 16, 21, 22, 0)] == [
        "Night", "Morning", "Morning", "Afternoon", "Afternoon", "Evening", "Evening", "Night", "Night"
    ]
    assert got[None] is None


def test_weekday_name(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 9, 0),)], "t timestamp_ntz")
    assert df.select(weekday_name(F.col("t")).alias("w")).first().w == "Monday"


def test_percent_label_rounds_half_to_even(spark):
    df = spark.createDataFrame([(1, 8), (3, 8), (3, 4), (1, 3)], "d long, t long")
    got = [r.p for r in df.select(percent_label(F.col("d"), F.col("t")).alias("p")).collect()]
    assert got == ["12%", "38%", "75%", "33%"]


def test_mean_or_null_and_distinct_with_null(spark):
    df = spark.createDataFrame(
        [("a", 1.0, "x"), ("a", 2.0, None), ("b", 3.0, "x"), ("b", None, "y")], "k string, v double, d string"
    )
    got = {
        r.k: (r.m, r.n)
        for r in df.groupBy("k").agg(mean_or_null(F.col("v")).alias("m"), count_distinct_with_null(F.col("d")).alias("n")).collect()
    }
    assert got == {"a": (1.5, 2), "b": (None, 2)}

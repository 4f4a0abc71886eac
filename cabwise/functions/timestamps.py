"""Parsing of day-first booking times and the calendar features derived from them.

All expressions are built-in Spark functions, so they stay inside whole-stage code
generation and never throw on dirty text, whatever the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cabwise.config import DEFAULT, StudyConfig

# Day-first booking time: optional leading spaces, then D-M-YYYY H:M with one- or
# two-digit day, month, hour and minute. Anything after the minute is ignored.
DAY_FIRST_PATTERN = r"^\s*(\d{1,2}-\d{1,2}-\d{4} \d{1,2}:\d{1,2})"
# The date fields of a matched value, for reordering to year-month-day.
_DAY_MONTH_YEAR = r"^(\d+)-(\d+)-(\d+) "


def parse_day_first(text: Column) -> Column:
    """Wall-clock ``timestamp_ntz`` of day-first text, or null.

    Null when the text does not start with the pattern, names no real calendar
    date, or has an hour outside 0-23 or a minute outside 0-59 (so ``24:00`` is
    null). Zone-free on purpose: durations are wall-clock differences.

    One regular-expression match per value isolates ``D-M-YYYY H:M``; a second,
    anchored rewrite turns it into ``YYYY-M-D H:M``, which Spark's own text to
    ``timestamp_ntz`` cast reads and checks (day of month, hour and minute
    ranges). Text that did not match never reaches the cast. This is about twice
    as fast as cutting out five integer fields and building the timestamp.
    """
    core = F.regexp_extract(text, DAY_FIRST_PATTERN, 1)
    year_first = F.regexp_replace(core, _DAY_MONTH_YEAR, "$3-$2-$1 ")
    return F.when(core != F.lit(""), year_first).try_cast("timestamp_ntz")


def duration_seconds(start: Column, end: Column) -> Column:
    """Signed whole seconds from ``start`` to ``end``; 0 when either is missing.

    Missing times count as a zero duration, which pulls group means down; the
    reports keep this on purpose so their numbers stay comparable over time.
    """
    return F.coalesce(F.timestamp_diff("SECOND", start, end), F.lit(0).cast("bigint"))


def part_of_day(hour: Column, cfg: StudyConfig = DEFAULT) -> Column:
    """Morning, Afternoon, Evening or Night band of an hour 0-23; null for a null hour."""
    return (
        F.when(hour.between(*cfg.morning), F.lit("Morning"))
        .when(hour.between(*cfg.afternoon), F.lit("Afternoon"))
        .when(hour.between(*cfg.evening), F.lit("Evening"))
        .when((hour > cfg.evening[1]) | (hour < cfg.morning[0]), F.lit("Night"))
    )


def weekday_name(ts: Column) -> Column:
    """Full English weekday name, e.g. ``Monday``."""
    return F.date_format(ts, "EEEE")


_EPOCH_NTZ = "1970-01-01 00:00:00"


def wall_clock_instant(ts: Column) -> Column:
    """A ``timestamp`` instant whose UTC reading is the wall-clock ``timestamp_ntz``.

    Streaming watermarks and windows need instants; this mapping does not depend
    on the session time zone, so hours stay wall-clock hours.
    """
    seconds = F.timestamp_diff("SECOND", F.lit(_EPOCH_NTZ).cast("timestamp_ntz"), ts)
    return F.timestamp_seconds(seconds)


def instant_to_wall_clock(ts: Column) -> Column:
    """Inverse of :func:`wall_clock_instant`."""
    return F.timestamp_add("SECOND", F.unix_seconds(ts), F.lit(_EPOCH_NTZ).cast("timestamp_ntz"))

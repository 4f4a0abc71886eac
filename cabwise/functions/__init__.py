"""Column expressions: time parsing, calendar features, labels and null-aware aggregates."""

from cabwise.functions.aggregates import count_distinct_with_null, mean_or_null, mean_seconds_as_days
from cabwise.functions.text import missing_to_null, percent_label
from cabwise.functions.timestamps import (
    DAY_FIRST_PATTERN,
    duration_seconds,
    parse_day_first,
    part_of_day,
    weekday_name,
)

__all__ = [
    "DAY_FIRST_PATTERN",
    "count_distinct_with_null",
    "duration_seconds",
    "mean_or_null",
    "mean_seconds_as_days",
    "missing_to_null",
    "parse_day_first",
    "part_of_day",
    "percent_label",
    "weekday_name",
]

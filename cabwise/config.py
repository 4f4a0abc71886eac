"""Values the study fixes: status codes, the missing-text marker, hour bands and focus labels."""

from __future__ import annotations

from dataclasses import dataclass

# The ten columns of a raw booking export, in the order the export names them.
RAW_COLUMNS = (
    "order_id",
    "driver_id",
    "status",
    "cancelled_by",
    "pickup_loc",
    "drop_loc",
    "pickup_time",
    "start_time",
    "drop_time",
    "travel_distance",
)

# Raw columns whose exact text "NULL" means "no value".
MARKER_COLUMNS = ("driver_id", "cancelled_by", "pickup_time", "start_time", "drop_time")

TIME_COLUMNS = ("pickup_time", "start_time", "drop_time")

# Columns of the clean trips table, in order.
TRIP_COLUMNS = (
    "order_id",
    "driver_id",
    "status",
    "cancelled_by",
    "pickup_loc",
    "drop_loc",
    "pickup_time",
    "travel_distance",
    "duration_seconds",
    "time_taken",
    "pickup_hour",
    "part_of_day",
    "weekday",
    "pickup_date",
)


@dataclass(frozen=True)
class StudyConfig:
    """Constants of the cancellation study; the defaults are the study's own values."""

    # Missing text in the export.
    marker: str = "NULL"
    # Status codes: 4 completed, 5 cancelled.
    completed: int = 4
    cancelled: int = 5
    # The destination the study focuses on and the cancelling party it follows.
    focus_drop: str = "Airport"
    focus_party: str = "driver"
    # Part-of-day bands by pickup hour: Morning 4-9, Afternoon 10-15, Evening 16-21, Night 22-3.
    morning: tuple[int, int] = (4, 9)
    afternoon: tuple[int, int] = (10, 15)
    evening: tuple[int, int] = (16, 21)
    # The part of day whose airport cancellations define the afternoon cohort.
    cohort_band: str = "Afternoon"
    # Labels of the airport / other-drop split.
    airport_label: str = "Airport_Drop"
    other_label: str = "Non_Airport_Drop"
    # Rows kept by the "top ten" reports.
    top: int = 10


DEFAULT = StudyConfig()

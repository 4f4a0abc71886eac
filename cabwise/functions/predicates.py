"""Named row predicates over the clean trips table. Text is matched exactly."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cabwise.config import DEFAULT, StudyConfig


def cancelled(cfg: StudyConfig = DEFAULT) -> Column:
    """Status '5'."""
    return F.col("status") == F.lit(str(cfg.cancelled))


def completed(cfg: StudyConfig = DEFAULT) -> Column:
    """Status '4'."""
    return F.col("status") == F.lit(str(cfg.completed))


def airport(cfg: StudyConfig = DEFAULT) -> Column:
    """Destination exactly ``Airport``."""
    return F.col("drop_loc") == F.lit(cfg.focus_drop)


def by_driver(cfg: StudyConfig = DEFAULT) -> Column:
    """Cancelling party exactly ``driver``."""
    return F.col("cancelled_by") == F.lit(cfg.focus_party)


def not_by_driver(cfg: StudyConfig = DEFAULT) -> Column:
    """Cancelling party missing or anything but ``driver``; never null."""
    return ~F.col("cancelled_by").eqNullSafe(F.lit(cfg.focus_party))


def no_canceller() -> Column:
    """No cancelling party named, whatever the status."""
    return F.col("cancelled_by").isNull()


def adc(cfg: StudyConfig = DEFAULT) -> Column:
    """Airport driver cancellation: cancelled, airport-bound and cancelled by the driver."""
    return cancelled(cfg) & airport(cfg) & by_driver(cfg)


def afternoon(cfg: StudyConfig = DEFAULT) -> Column:
    """Pickup in the cohort band (Afternoon)."""
    return F.col("part_of_day") == F.lit(cfg.cohort_band)


def other_hours(cfg: StudyConfig = DEFAULT) -> Column:
    """Pickup in a known band other than the cohort band; unknown bands excluded."""
    return F.col("part_of_day") != F.lit(cfg.cohort_band)


def flag(condition: Column) -> Column:
    """A predicate as a never-null boolean, unknown counting as false."""
    return F.coalesce(condition, F.lit(False))

"""Aggregate expressions whose results do not depend on row order or null skipping.

Spark's ``avg`` skips nulls and sums doubles in arrival order. The study wants a
group mean that is null as soon as one input is null, and results that are the
same on every run, so sums are taken exactly (integers or decimals) and divided once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Distances carry at most a few decimals; six places keep every digit exactly.
DISTANCE_DECIMAL = "decimal(28,6)"


def mean_or_null(value: Column) -> Column:
    """Mean of ``value`` over the group, null if any input is null.

    The sum is exact in ``decimal(28,6)`` and converted to double once, so the
    result does not depend on partitioning or row order. A value beyond that
    range (10 to the power of 22) counts as null.
    """
    exact = value.try_cast(DISTANCE_DECIMAL)
    return F.when(F.count(exact) == F.count(F.lit(1)), F.sum(exact).cast("double") / F.count(F.lit(1)))


def mean_seconds_as_days(seconds: Column) -> Column:
    """Mean of whole ``seconds`` in fractional days, null if any input is null; exact integer sum."""
    total = F.sum(seconds).cast("double")
    return F.when(F.count(seconds) == F.count(F.lit(1)), total / F.count(F.lit(1)) / F.lit(86400.0))


def count_distinct_with_null(value: Column) -> Column:
    """Distinct values of ``value`` in the group, counting null as one value."""
    return F.count_distinct(value) + F.max(F.when(value.isNull(), 1).otherwise(0))

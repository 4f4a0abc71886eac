"""Text helpers: the missing-text marker and percent labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cabwise.config import DEFAULT, StudyConfig


def missing_to_null(text: Column, cfg: StudyConfig = DEFAULT) -> Column:
    """Null for null or the exact marker text (case and spaces matter); else the text."""
    return F.nullif(text, F.lit(cfg.marker))


def is_missing(text: Column, cfg: StudyConfig = DEFAULT) -> Column:
    """True for null or the exact marker text; never null."""
    return text.isNull() | (text == F.lit(cfg.marker))


def percent_label(part: Column, whole: Column) -> Column:
    """``part * 100 / whole`` rounded half to even, as integer text with ``%``: 1 of 8 gives ``12%``."""
    share = F.try_divide(part.cast("double") * F.lit(100.0), whole.cast("double"))
    return F.concat(F.bround(share, 0).cast("bigint").cast("string"), F.lit("%"))

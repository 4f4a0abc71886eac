"""From raw booking exports to the clean ``trips`` table, with its quarantine and audit.

Order of work, as the study defines it:

1. remove rows repeated in all ten raw columns, before anything is parsed;
2. set aside cancelled rows that carry a drop time and completed rows that name a
   cancelling party (a row with unknown status is kept);
3. parse the three times, derive duration and calendar features, drop the start
   and drop times and keep the status as text.

The whole-row de-duplication is the one wide shuffle of cleaning. Rows are dealt out
by ``order_id`` first and compared afterwards, so a task holds the different rows of
one shuffle partition, however large the input files are; copies of a row take no
memory. Pay for it once: callers that run many reports should persist or write the
result of :func:`clean_trips`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabwise.config import DEFAULT, RAW_COLUMNS, TIME_COLUMNS, TRIP_COLUMNS, StudyConfig
from cabwise.functions import predicates as P
from cabwise.functions.text import is_missing, missing_to_null
from cabwise.functions.timestamps import duration_seconds, parse_day_first, part_of_day, weekday_name
from cabwise.sources.tables import require_columns

CANCELLED_WITH_DROP = "cancelled_with_drop_time"
COMPLETED_WITH_CANCELLER = "completed_with_canceller"


def _by_order(raw: DataFrame) -> DataFrame:
    """The raw columns, with all rows of an order in one partition."""
    return require_columns(raw, RAW_COLUMNS, "bookings").select(*RAW_COLUMNS).repartition("order_id")


def distinct_bookings(raw: DataFrame) -> DataFrame:
    """Raw bookings with rows repeated in all ten columns removed (nulls compare equal)."""
    return _by_order(raw).distinct()


def counted_bookings(raw: DataFrame) -> DataFrame:
    """Distinct raw rows with ``copies``, the number of times each arrived."""
    return _by_order(raw).groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def reject_reason(cfg: StudyConfig = DEFAULT) -> Column:
    """Validation rule a raw row breaks, or null when it breaks none or its status is unknown."""
    status = F.col("status")
    return F.when(
        (status == cfg.cancelled) & ~is_missing(F.col("drop_time"), cfg), F.lit(CANCELLED_WITH_DROP)
    ).when((status == cfg.completed) & ~is_missing(F.col("cancelled_by"), cfg), F.lit(COMPLETED_WITH_CANCELLER))


def quarantine(raw: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Distinct raw rows that cleaning rejects, unchanged, each with the ``reason`` it breaks."""
    return rejected_rows(distinct_bookings(raw), cfg)


def rejected_rows(distinct_raw: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """The rejected rows of already de-duplicated raw rows, each with its ``reason``; no shuffle."""
    rows = distinct_raw.select(*RAW_COLUMNS, reject_reason(cfg).alias("reason"))
    return rows.filter(F.col("reason").isNotNull())


def derive_trip_columns(valid: DataFrame, cfg: StudyConfig = DEFAULT, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse times and derive the trip features of rows that passed validation; ``keep`` columns pass through."""
    parsed = valid.withColumns(
        {
            "driver_id": missing_to_null(F.col("driver_id"), cfg),
            "cancelled_by": missing_to_null(F.col("cancelled_by"), cfg),
            "pickup_ts": parse_day_first(F.col("pickup_time")),
            "start_ts": parse_day_first(F.col("start_time")),
            "drop_ts": parse_day_first(F.col("drop_time")),
        }
    )
    seconds = duration_seconds(F.col("start_ts"), F.col("drop_ts"))
    hour = F.hour(F.col("pickup_ts"))
    return parsed.select(
        F.col("order_id"),
        F.col("driver_id"),
        F.col("status").cast("string").alias("status"),
        F.col("cancelled_by"),
        F.col("pickup_loc"),
        F.col("drop_loc"),
        F.col("pickup_ts").alias("pickup_time"),
        F.col("travel_distance").cast("double").alias("travel_distance"),
        seconds.alias("duration_seconds"),
        (seconds / F.lit(86400.0)).alias("time_taken"),
        hour.alias("pickup_hour"),
        part_of_day(hour, cfg).alias("part_of_day"),
        weekday_name(F.col("pickup_ts")).alias("weekday"),
        F.col("pickup_ts").cast("date").alias("pickup_date"),
        *keep,
    )


def clean_rows(distinct_raw: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Validation, parsing and derivation of already de-duplicated raw rows; no shuffle."""
    valid = distinct_raw.filter(reject_reason(cfg).isNull())
    return derive_trip_columns(valid, cfg)


def clean_trips(raw: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """The clean trips table every report reads, from raw bookings.

    Columns: order_id, driver_id, status (text), cancelled_by, pickup_loc, drop_loc,
    pickup_time (timestamp_ntz), travel_distance, duration_seconds, time_taken (days),
    pickup_hour, part_of_day, weekday, pickup_date. Missing text is null.
    """
    return clean_rows(distinct_bookings(raw), cfg).select(*TRIP_COLUMNS)


def _missing_time(name: str, cfg: StudyConfig) -> Column:
    return is_missing(F.col(name), cfg)


def timestamp_parse_audit(raw: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Per raw time column: rows, missing (null or marker), parsed and malformed values.

    Counted over distinct raw rows, before validation, in one aggregate pass.
    """
    distinct = distinct_bookings(raw)
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for name in TIME_COLUMNS:
        missing = _missing_time(name, cfg)
        parsed = parse_day_first(F.col(name)).isNotNull()
        aggs += [
            F.count_if(missing).alias(f"{name}__missing"),
            F.count_if(~missing & parsed).alias(f"{name}__parsed"),
            F.count_if(~missing & ~parsed).alias(f"{name}__invalid"),
        ]
    totals = distinct.agg(*aggs)
    per_column = F.array(
        *[
            F.struct(
                F.lit(name).alias("column_name"),
                F.col("n_rows"),
                F.col(f"{name}__missing").alias("n_missing"),
                F.col(f"{name}__parsed").alias("n_parsed"),
                F.col(f"{name}__invalid").alias("n_invalid"),
            )
            for name in TIME_COLUMNS
        ]
    )
    return totals.select(F.inline(per_column))


_AUDIT_SUMS = (
    "raw_rows",
    "distinct_rows",
    "removed_cancelled_with_drop",
    "removed_completed_with_canceller",
    "clean_rows",
    "airport_drops",
    "adc",
)


def cleaning_audit(raw: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """The audit of raw bookings; see :func:`audit_counted`."""
    return audit_counted(counted_bookings(raw), cfg)


def audit_counted(counted_raw: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """One row: what cleaning removes and keeps, and the headline counts of the study.

    One grouping of the raw rows yields each distinct row with its copy count;
    trip features are derived on those rows. A second grouping, by driver,
    combines on the map side into one row per driver with its counts and cohort
    flags, so the distinct-driver counts need no per-row expansion and a hot or
    null driver costs one partial row per task. A last global sum gives the row.
    """
    counted = counted_raw.withColumn("reason", reject_reason(cfg))
    rows = derive_trip_columns(counted, cfg, keep=("copies", "reason"))
    kept = F.col("reason").isNull()
    adc = kept & P.flag(P.adc(cfg))
    per_driver = rows.groupBy("driver_id").agg(
        F.sum("copies").alias("raw_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_if(F.col("reason") == CANCELLED_WITH_DROP).alias("removed_cancelled_with_drop"),
        F.count_if(F.col("reason") == COMPLETED_WITH_CANCELLER).alias("removed_completed_with_canceller"),
        F.count_if(kept).alias("clean_rows"),
        F.count_if(kept & P.flag(P.airport(cfg))).alias("airport_drops"),
        F.count_if(adc).alias("adc"),
        F.count_if(adc & P.flag(P.afternoon(cfg))).alias("afternoon_adc"),
        F.count_if(kept & F.col("pickup_time").isNull()).alias("missing_pickup_time"),
        F.count_if(kept & F.col("travel_distance").isNull()).alias("missing_distance"),
    )
    known = F.col("driver_id").isNotNull()

    def total(value: Column, name: str) -> Column:
        # An empty table has no driver rows; its counts are 0, not null.
        return F.coalesce(F.sum(value), F.lit(0)).cast("bigint").alias(name)

    return per_driver.agg(
        *[total(F.col(c), c) for c in _AUDIT_SUMS],
        total(F.when(~known, F.col("adc")).otherwise(0), "adc_no_driver"),
        total(F.col("missing_pickup_time"), "missing_pickup_time"),
        total(F.col("missing_distance"), "missing_distance"),
        F.count_if(known & (F.col("clean_rows") > 0)).alias("known_drivers"),
        F.count_if(known & (F.col("adc") > 0)).alias("all_day_cohort_drivers"),
        F.count_if(known & (F.col("afternoon_adc") > 0)).alias("afternoon_cohort_drivers"),
    )


def conflicting_order_ids(raw: DataFrame) -> DataFrame:
    """Order ids that arrive as two or more different rows, with their row and distinct-row counts.

    Rows are compared on all ten columns with nulls equal; a null id is its own group.
    """
    per_row = counted_bookings(raw)
    return (
        per_row.groupBy("order_id")
        .agg(F.sum("copies").cast("bigint").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct_rows"))
        .filter(F.col("n_distinct_rows") >= 2)
    )

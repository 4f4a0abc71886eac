"""Applying the booking correction feed.

A correction message may set any of four fields; a null field means "no change".
For each order and field the current value is the one from the latest message
that sets it, latest by ``updated_at`` and then ``update_id``, whatever the order
of arrival. Everything is one grouping by ``order_id`` with ``max_by``, so no
message list is ever gathered per order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabwise.config import RAW_COLUMNS
from cabwise.operators.cleaning import distinct_bookings

CORRECTED_FIELDS = ("status", "cancelled_by", "drop_time", "travel_distance")


def _latest(field: str) -> Column:
    order = F.when(F.col(field).isNotNull(), F.struct("updated_at", "update_id"))
    return F.max_by(F.col(field), order).alias(field)


def distinct_updates(updates: DataFrame) -> DataFrame:
    """The feed with redelivered messages (a repeated ``update_id``) removed."""
    return updates.dropDuplicates(["update_id"])


def current_corrections(updates: DataFrame) -> DataFrame:
    """One row per order in the feed: each field's latest set value and the latest message.

    Columns: order_id, status, cancelled_by, drop_time, travel_distance,
    last_update_id, last_updated_at, n_updates (distinct messages).
    """
    latest = F.max_by(F.struct("update_id", "updated_at"), F.struct("updated_at", "update_id"))
    return (
        distinct_updates(updates)
        .groupBy("order_id")
        .agg(
            *[_latest(f) for f in CORRECTED_FIELDS],
            latest.alias("last"),
            F.count(F.lit(1)).alias("n_updates"),
        )
        .select(
            "order_id",
            *CORRECTED_FIELDS,
            F.col("last.update_id").alias("last_update_id"),
            F.col("last.updated_at").cast("timestamp_ntz").alias("last_updated_at"),
            "n_updates",
        )
    )


def unknown_order_updates(raw: DataFrame, updates: DataFrame) -> DataFrame:
    """Messages (redeliveries removed) for orders that have no booking; they are set aside."""
    orders = raw.select("order_id").distinct()
    return distinct_updates(updates).join(orders, "order_id", "left_anti")


def merge_corrections(raw: DataFrame, updates: DataFrame) -> DataFrame:
    """Distinct raw bookings with the feed applied, plus ``last_update_id`` (null when none).

    A field no message sets keeps its booking value; the marker text is a value.
    Corrections for unknown orders fall away in the left join (see
    :func:`unknown_order_updates`).
    """
    base = distinct_bookings(raw)
    current = current_corrections(updates).select(
        "order_id", *[F.col(f).alias(f"new_{f}") for f in CORRECTED_FIELDS], "last_update_id"
    )
    merged = base.join(current, "order_id", "left")
    values = {f: F.coalesce(F.col(f"new_{f}"), F.col(f)).alias(f) for f in CORRECTED_FIELDS}
    return merged.select(*[values.get(c, F.col(c)) for c in RAW_COLUMNS], "last_update_id")


def booking_history(raw: DataFrame, updates: DataFrame) -> DataFrame:
    """Every state that a booking has had under the feed, with the time it was valid.

    Version 0 is the booking as exported; each message of its order, by ``updated_at`` and then ``update_id``, starts
    the next version, also one that changes nothing or is replaced at once. ``valid_from`` is null for version 0 and
    ``valid_to`` for the last. Bookings that share an ``order_id`` each have their own versions; messages for unknown
    orders fall away (see :func:`unknown_order_updates`).
    """
    so_far = Window.partitionBy("order_id").orderBy("updated_at", "update_id")
    at = F.col("updated_at").cast("timestamp_ntz")
    states = distinct_updates(updates).select(
        "order_id", F.row_number().over(so_far).alias("version"), at.alias("valid_from"),
        F.lead(at).over(so_far).alias("valid_to"), "update_id",
        *[F.last(f, ignorenulls=True).over(so_far).alias(f"new_{f}") for f in CORRECTED_FIELDS],
    )
    # The first message also ends the booking's own version.
    columns = [c for c in states.columns if c != "order_id"]
    before = {"version": F.lit(0), "valid_to": F.col("valid_from")}
    state = F.struct(*columns)
    original = F.struct(*[before.get(c, F.lit(None)).cast(states.schema[c].dataType).alias(c) for c in columns])
    entries = F.when(F.col("version") == 1, F.array(original, state)).otherwise(F.array(state))
    joined = distinct_bookings(raw).join(states.select("order_id", F.inline(entries)), "order_id", "left")
    values = {f: F.coalesce(F.col(f"new_{f}"), F.col(f)).alias(f) for f in CORRECTED_FIELDS}
    return joined.select(
        "order_id", F.coalesce("version", F.lit(0)).alias("version"), "valid_from", "valid_to", "update_id",
        *[values.get(c, F.col(c)) for c in RAW_COLUMNS if c != "order_id"],
    )

"""Cleaning rules on small made-up rows: validation, de-duplication and the audit laws."""

from __future__ import annotations

from cabwise.operators import cleaning
from cabwise.operators.cleaning import cleaning_audit, clean_trips, conflicting_order_ids, quarantine
from tests.edge_rows import RAW_SCHEMA, edge_bookings


def _row(order_id, status, cancelled_by="NULL", drop_time="NULL", distance=10.0, driver="D1"):
    return (order_id, driver, status, cancelled_by, "P", "Airport", "01-01-2024 10:00", "NULL", drop_time, distance)


def test_unknown_status_and_clean_input_are_kept(spark):
    raw = spark.createDataFrame([_row(1, None, "driver", "01-01-2024 11:00"), _row(2, 4), _row(3, 5, "driver")], RAW_SCHEMA)
    assert sorted(r.order_id for r in clean_trips(raw).collect()) == [1, 2, 3]


def test_empty_drop_time_counts_as_present(spark):
    raw = spark.createDataFrame([_row(1, 5, "driver", ""), _row(2, 5, "driver", "NULL"), _row(3, 5, "driver", None)], RAW_SCHEMA)
    assert sorted(r.order_id for r in clean_trips(raw).collect()) == [2, 3]
    assert [(r.order_id, r.reason) for r in quarantine(raw).collect()] == [(1, "cancelled_with_drop_time")]


def test_marker_is_case_and_space_exact(spark):
    raw = spark.createDataFrame([_row(1, 4, "null"), _row(2, 4, "NULL "), _row(3, 4, "NULL")], RAW_SCHEMA)
    assert [r.order_id for r in clean_trips(raw).collect()] == [3]


def test_negative_duration(spark):
    row = (1, "D1", 4, "NULL", "P", "Q", "01-01-2024 10:00", "01-01-2024 10:36", "01-01-2024 10:00", 5.0)
    trip = clean_trips(spark.createDataFrame([row], RAW_SCHEMA)).first()
    assert trip.duration_seconds == -2160 and abs(trip.time_taken + 0.025) < 1e-12


def test_audit_laws_on_edge_rows(spark):
    raw = edge_bookings(spark)
    audit = cleaning_audit(raw).first()
    assert audit.raw_rows == 16 and audit.distinct_rows == 15 and audit.clean_rows == 13
    assert audit.distinct_rows - audit.removed_cancelled_with_drop - audit.removed_completed_with_canceller == audit.clean_rows
    assert (audit.adc, audit.adc_no_driver, audit.known_drivers, audit.all_day_cohort_drivers) == (3, 1, 3, 2)
    assert audit.afternoon_cohort_drivers == 1
    assert quarantine(raw).count() + clean_trips(raw).count() == audit.distinct_rows


def test_conflicting_order_ids(spark):
    raw = spark.createDataFrame([_row(1, 4), _row(1, 4), _row(1, 5, "driver"), _row(2, 4), _row(2, 4)], RAW_SCHEMA)
    assert [tuple(r) for r in conflicting_order_ids(raw).collect()] == [(1, 3, 2)]


def test_audit_of_empty_table_is_all_zero(spark):
    audit = cleaning_audit(spark.createDataFrame([], RAW_SCHEMA)).collect()
    assert len(audit) == 1 and all(value == 0 for value in audit[0])


def test_audit_counts_drivers_once_across_many_rows(spark):
    # One hot driver with many cancelled airport trips, one with a single trip, and driverless rows.
    rows = [_row(i, 5, "driver", driver="HOT") for i in range(50)]
    rows += [_row(100, 4, driver="ONE"), _row(101, 5, "driver", driver=None), _row(102, 4, driver="NULL")]
    audit = cleaning_audit(spark.createDataFrame(rows, RAW_SCHEMA)).first()
    assert (audit.raw_rows, audit.clean_rows, audit.adc, audit.adc_no_driver) == (53, 53, 51, 1)
    assert (audit.known_drivers, audit.all_day_cohort_drivers, audit.afternoon_cohort_drivers) == (2, 1, 1)


def test_rows_are_compared_after_they_are_dealt_out_by_order(spark):
    # Comparing them before would hold a whole input split in the memory of one task.
    for rows in (cleaning.distinct_bookings(edge_bookings(spark)), cleaning.counted_bookings(edge_bookings(spark))):
        plan = rows._jdf.queryExecution().executedPlan().toString()
        assert "hashpartitioning(order_id" in plan and "Aggregate" not in plan[plan.index("Exchange"):]

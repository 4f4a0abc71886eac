"""What streams keep in their state: a short fingerprint of each row that the job needs, off the heap."""

from __future__ import annotations

import os

from cabwise.operators.cleaning import clean_trips
from cabwise.plans import reports as R
from cabwise.streaming import jobs as S
from cabwise.streaming import sources
from tests.edge_rows import RAW_SCHEMA
from tests.test_streaming import _same

LAST = ("01-01-2024 10:30", "NULL", "NULL", 12.0)
# Made-up bookings: equal texts beside a null at different places, a copy, and outcomes that the counts leave out.
ROWS = [
    (1, "D1", 5, "driver", "North", None, *LAST), (1, "D1", 5, "driver", None, "North", *LAST),
    (2, "D1", 5, "driver", "North", "Airport", *LAST), (2, "D1", 5, "driver", "North", "Airport", *LAST),
    (3, "D2", 5, "customer", "North", "Airport", *LAST), (4, "D2", 4, None, "North", "Airport", *LAST),
    (5, "D3", 4, "NULL", "East", "Airport", *LAST), (6, "D3", 4, "driver", "East", "Airport", *LAST),
]


def _deduplication(spark, folder, start):
    """The output folder, and the progress of the job's de-duplication."""
    landing, out = os.path.join(folder, "landing"), os.path.join(folder, "out")
    spark.createDataFrame(ROWS, RAW_SCHEMA).coalesce(1).write.parquet(landing)
    query = start(sources.booking_stream(spark, landing), out, os.path.join(folder, "ckpt"))
    query.awaitTermination()
    steps = [o for p in query.recentProgress for o in p["stateOperators"] if o["operatorName"] == "dedupe"]
    return out, max(steps, key=lambda o: o["numRowsUpdated"])


def test_daily_orders_keep_their_state_off_the_heap(spark, scratch_dir):
    out, state = _deduplication(spark, scratch_dir, S.start_daily_orders_per_driver)
    assert any(name.startswith("rocksdb") for name in state["customMetrics"])
    assert state["numRowsUpdated"] == 6  # not the copy, nor the rejected row
    expected = R.daily_orders_per_driver(clean_trips(spark.createDataFrame(ROWS, RAW_SCHEMA)))
    assert _same(S.read_daily_orders_per_driver(spark, out), expected)


def test_pickup_counts_keep_only_airport_driver_cancellations(spark, scratch_dir):
    out, state = _deduplication(spark, scratch_dir, S.start_airport_driver_cancellations_by_pickup)
    assert state["numRowsUpdated"] == 1
    assert [tuple(r) for r in S.read_airport_driver_cancellations_by_pickup(spark, out).collect()] == [("North", 1)]


def test_party_counts_keep_only_cancellations(spark, scratch_dir):
    out, state = _deduplication(spark, scratch_dir, S.start_cancellations_by_party)
    assert state["numRowsUpdated"] == 4
    assert [tuple(r) for r in S.read_cancellations_by_party(spark, out).collect()] == [("driver", 3), ("customer", 1)]

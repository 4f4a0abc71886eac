"""Export files in a folder become trips; the lines below are made up for the test."""

from __future__ import annotations

import os

from cabwise.plans.tables import write_trips_from_csv
from cabwise.sources.csv_files import read_export_folder

NAMES = "order_id,driver_id,status,cancelled_by,pickup_loc,drop_loc,pickup_time,start_time,drop_time,travel_distance"
ROW = '1,7,4,NULL,"Mill, Upper",Airport,01-03-2026 08:00,01-03-2026 08:00,01-03-2026 08:30,{}'


def _write(folder: str, name: str, text: str) -> None:
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", newline="", encoding="utf-8") as file:
        file.write(text)


def test_layouts_endings_and_malformed_lines(spark, scratch_dir):
    exports = os.path.join(scratch_dir, "exports")
    _write(exports, "a.csv", "\n".join([NAMES, ROW.format("3.50"), ROW.format("3.5"), "2,7,4", ""]))
    # The same booking with its columns in another order, and one whose distance is not a number.
    turned = lambda line, last: ",".join([last, line.rsplit(",", 1)[0]])
    lines = [turned(NAMES, "travel_distance"), turned(ROW, "3.5"), turned(ROW, "NaN")]
    _write(os.path.join(exports, "later"), "b.csv", "\r\n".join(lines))
    trips = write_trips_from_csv(spark, exports, os.path.join(scratch_dir, "out"))
    rows = sorted(((r.pickup_loc, r.travel_distance, r.duration_seconds) for r in trips.collect()), key=str)
    assert rows == [("Mill, Upper", 3.5, 1800), ("Mill, Upper", None, 1800)]
    bad = spark.read.parquet(os.path.join(scratch_dir, "out", "malformed_lines")).collect()
    assert [(r.line, r.line_no, r.reason) for r in bad] == [("2,7,4", 4, "field_count")]


def test_line_numbers_hold_across_blocks(spark, scratch_dir):
    for name in "ab":
        _write(scratch_dir, f"{name}.csv", "".join(f"{name}{n}\n" for n in range(1, 501)))
    block = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        lines = read_export_folder(spark, scratch_dir).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", block)
    assert len(lines) == 1000 and all(r.line[1:] == str(r.line_no) for r in lines)

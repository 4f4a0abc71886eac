"""CSV export lines against Python's csv module as a brute-force parser."""

from __future__ import annotations

import csv
import io

from cabwise.sources.csv_lines import INGEST_COLUMNS, malformed_export_lines, parse_export_lines

HEADER_A = "order_id,driver_id,status,cancelled_by,pickup_loc,drop_loc,pickup_time,start_time,drop_time,travel_distance"
HEADER_B = "status,order_id,driver_id,cancelled_by,pickup_time,start_time,drop_time,pickup_loc,drop_loc,travel_distance,fare_estimate"

# Made-up export files: two layouts, quoting, CR endings, NA, empty fields and a short line.
FILES = {
    "a.csv": [
        HEADER_A + "\r",
        '1,D1,5,driver,"Redcliffe, East",Airport,01-01-2024 10:00,NULL,NULL,12.50\r',
        '2,NA,4,NULL,"St ""Old"" Gate",Mall,01-01-2024 11:00,01-01-2024 11:05,01-01-2024 11:30,NA\r',
        "3,,4,NULL,North,Mall,01-01-2024 12:00,NULL,NULL,\r",
        "4,D2,5,driver,North\r",
        "",
    ],
    "b.csv": [
        HEADER_B,
        "5,6,D3,customer,02-01-2024 09:00,NULL,NULL,Çamlık Yolu,Airport,7.5,10.00",
        "x,7,D3,customer ,02-01-2024 09:00,NULL,NULL,North,airport,abc,NA",
        "5,6,D3,customer,02-01-2024 09:00,NULL,NULL,Çamlık Yolu,Airport,7.5,10.00",
    ],
}


def _lines(spark):
    rows = [(f, i, line) for f, lines in FILES.items() for i, line in enumerate(lines, start=1)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def _expected():
    numeric = {"order_id": int, "status": int, "travel_distance": float}
    out, bad = [], []
    for f, lines in FILES.items():
        header = next(csv.reader(io.StringIO(lines[0].rstrip("\r"))))
        for i, line in enumerate(lines[1:], start=2):
            text = line[:-1] if line.endswith("\r") else line
            if text == "":
                continue
            fields = next(csv.reader(io.StringIO(text)))
            if len(fields) != len(header):
                bad.append((f, i))
                continue
            row = dict(zip(header, fields))
            typed = []
            for c in INGEST_COLUMNS[2:]:
                v = row.get(c)
                if v == "NA":
                    v = None
                if c in numeric and v is not None:
                    try:
                        v = numeric[c](v) if v != "" else None
                    except ValueError:
                        v = None
                typed.append(v)
            out.append((f, i, *typed))
    return sorted(out), sorted(bad)


def test_parse_matches_csv_module(spark):
    lines = _lines(spark)
    expected, bad = _expected()
    got = sorted(tuple(r) for r in parse_export_lines(lines).collect())
    assert got == expected
    assert sorted((r.file_name, r.line_no) for r in malformed_export_lines(lines).collect()) == bad
    assert parse_export_lines(lines).columns == list(INGEST_COLUMNS)

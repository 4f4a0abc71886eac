"""Each report against its DuckDB reference SQL, on the generated tables and on the odd copy."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from cabwise.plans import jobs
from cabwise.plans.reference_sql import available, reference_sql

RAW_TABLES = ("bookings", "booking_files", "booking_updates")
NAMES = [n for n in available() if n != "trips" and hasattr(jobs, n)]


def _sort_key(row):
    return tuple((v is None, str(type(v)), float(f"{v:.6g}") if isinstance(v, float) else v) for v in row)


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def assert_same_rows(got, expected):
    """Equal as multisets of rows; doubles compared to a relative 1e-9."""
    assert len(got) == len(expected)
    for g, e in zip(sorted(got, key=_sort_key), sorted(expected, key=_sort_key)):
        assert len(g) == len(e) and all(_same(x, y) for x, y in zip(g, e)), (g, e)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    folder = os.path.join(data_root, request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"no tables at {folder}")
    con = duckdb.connect()
    for t in RAW_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return folder, con


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, tables, name):
    folder, con = tables
    expected = con.execute(reference_sql(name)).fetchall()
    got = [tuple(r) for r in getattr(jobs, name)(spark, folder).collect()]
    assert_same_rows(got, [tuple(r) for r in expected])

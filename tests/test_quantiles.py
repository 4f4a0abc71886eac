"""Distributed exact quantiles against numpy's linear interpolation."""

from __future__ import annotations

import random

import numpy as np

from cabwise.operators.profiling import column_profile
from cabwise.operators.quantiles import exact_quantiles


def test_matches_numpy_with_repeats_and_a_hot_value(spark):
    rng = random.Random(3)
    rows = [(1, float(v)) for v in (1, 2, 3, 4)]
    rows += [(2, float(rng.randint(0, 50))) for _ in range(700)] + [(2, 7.0)] * 400
    rows += [(3, float(rng.random())) for _ in range(333)] + [(3, None), (4, 5.0)]
    df = spark.createDataFrame(rows, "k int, v double")
    probs = [0.0, 0.25, 0.5, 0.75, 1.0]
    got = {(r.k, r.p): r.quantile for r in exact_quantiles(df, "k", "v", probs, partitions=5).collect()}
    for k in (1, 2, 3, 4):
        values = [v for key, v in rows if key == k and v is not None]
        for p in probs:
            assert abs(got[(k, p)] - float(np.quantile(values, p))) < 1e-9
    assert got[(1, 0.25)] == 1.75 and got[(1, 0.5)] == 2.5 and got[(1, 0.75)] == 3.25


def test_profile_quartiles_and_empty_columns(spark):
    df = spark.createDataFrame([(1, None, "a"), (2, None, None), (3, None, "c"), (4, None, "d")], "x long, y double, s string")
    rows = {r.column_name: r for r in column_profile(df).collect()}
    assert (rows["x"].q1, rows["x"].median, rows["x"].q3, rows["x"].mean) == (1.75, 2.5, 3.25, 2.5)
    assert rows["y"].n_missing == 4 and rows["y"].q1 is None and rows["y"].min is None
    assert rows["s"].data_type == "string" and rows["s"].n_missing == 1 and rows["s"].median is None
    assert [r.position for r in column_profile(df).collect()] == [1, 2, 3]

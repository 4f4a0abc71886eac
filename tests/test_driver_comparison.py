"""Cohort intervals against plain resampling, on made-up trips."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import numpy as np
import pytest

from cabwise.plans import driver_comparison
from cabwise.plans.driver_comparison import cohort_difference_intervals, draws_in_group, matched_driver_comparison

SCHEMA = "driver_id string, pickup_date date, status string, cancelled_by string, drop_loc string"


def made_up_trips(seed: int) -> list[tuple]:
    """Every third driver cancels airport trips; some trips lack a driver or a date."""
    rng, rows = np.random.default_rng(seed), []
    for driver in range(90):
        for day in range(6):
            for _ in range(rng.poisson(1 + driver % 5)):
                cancels = driver % 3 == 0 and rng.random() < 0.5
                date = None if day == 5 else dt.date(2024, 5, 1 + day)
                rows.append((f"d{driver}", date, "5" if cancels else "4", "driver" if cancels else None, "Airport"))
    nobody = [(None, dt.date(2024, 5, 1 + i % 8), "5", "driver", "Airport" if i % 2 else "Mall") for i in range(40)]
    return rows + nobody


def mean_lines(rows: list[tuple], weight: dict[str, int], cancellers: set[str]) -> dict[tuple[str, str], float]:
    """Each cohort's mean over days of trips per active driver, drivers counted by weight."""
    trips, active = defaultdict(int), defaultdict(dict)
    for driver, date, _, party, drop in rows:
        cohorts = ["cancellers"] if driver in cancellers else ["non_cancellers"]
        if driver is None and party == "driver" and drop == "Airport":
            cohorts.append("cancellers")
        for cohort in cohorts:
            for measure in ("orders", "fulfilled"):
                if measure == "fulfilled" and party is not None:
                    continue
                trips[measure, cohort, date] += weight.get(driver, 1)
                active[measure, cohort, date][driver] = weight.get(driver, 1)
    lines = defaultdict(list)
    for (measure, cohort, date), drivers in active.items():
        if sum(drivers.values()):
            lines[measure, cohort].append(trips[measure, cohort, date] / sum(drivers.values()))
    found = {key: float(np.mean(values)) for key, values in lines.items()}
    for measure in ("orders", "fulfilled"):
        found[measure, "difference"] = found[measure, "cancellers"] - found[measure, "non_cancellers"]
    return found


@pytest.mark.parametrize("at_once", [7, 4000])
def test_intervals_equal_plain_resampling(spark, monkeypatch, at_once):
    monkeypatch.setattr(driver_comparison, "DRIVERS_AT_ONCE", at_once)
    rows = made_up_trips(3)
    cancellers = {r[0] for r in rows if r[3] == "driver" and r[0]}
    cohorts = [sorted(cancellers), sorted({r[0] for r in rows if r[0]} - cancellers)]
    exact, rng, drawn = mean_lines(rows, {}, cancellers), np.random.default_rng(1), defaultdict(list)
    for _ in range(1500):
        weight = {}
        for drivers in cohorts:
            weight |= dict(zip(drivers, rng.multinomial(len(drivers), [1 / len(drivers)] * len(drivers)).tolist()))
        for key, value in mean_lines(rows, weight, cancellers).items():
            drawn[key].append(value)
    found = cohort_difference_intervals(spark.createDataFrame(rows, SCHEMA), times=1500).collect()
    assert len(found) == 6
    for row in found:
        key = row["measure"], row["variable"]
        lower, upper = np.quantile(drawn[key], [0.025, 0.975])
        assert row["estimate"] == pytest.approx(exact[key])
        assert abs(row["lower"] - lower) < 0.15 * (upper - lower) and abs(row["upper"] - upper) < 0.15 * (upper - lower)


def test_draws_add_up_over_groups():
    ends = np.cumsum([0, 5, 0, 9, 1, 30])
    draws = np.array([draws_in_group(ends, group, 2000, 4) for group in range(5)])
    assert (draws.sum(axis=0) == 45).all() and (draws[1] == 0).all()
    assert np.allclose(draws.mean(axis=1), np.diff(ends), atol=0.5)


def test_a_missing_cohort_has_no_values(spark):
    none = [(f"{i}", dt.date(2024, 5, 1), "4", None, "Mall") for i in range(5)]
    found = {(r["measure"], r["variable"]): tuple(r)[2:] for r in cohort_difference_intervals(spark.createDataFrame(none, SCHEMA), 20).collect()}
    assert found["orders", "non_cancellers"] == (1.0, 1.0, 1.0) and found["orders", "difference"] == (None,) * 3
    empty = cohort_difference_intervals(spark.createDataFrame([], SCHEMA), 20).collect()
    assert len(empty) == 6 and all(tuple(r)[2:] == (None,) * 3 for r in empty)
    assert [tuple(r)[1:] for r in matched_driver_comparison(spark.createDataFrame([], SCHEMA)).collect()] == [(0, 0, None, None)] * 3


def test_equally_near_drivers_all_count(spark):
    day = lambda driver, requests, others, party=None: [
        (driver, dt.date(2024, 5, 1), "5" if party else "4", party, "Airport" if i < requests else "Mall") for i in range(requests + others)
    ]
    # The canceller has 3 requests; others have 1, 5, 5 and 9.
    rows = day("c", 3, 0, "driver") + day("a", 1, 1) + day("b", 5, 0) + day("d", 5, 3) + day("e", 9, 0)
    found = {r["measure"]: tuple(r)[1:] for r in matched_driver_comparison(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found["orders_per_day"] == (1, 1, 3.0, 5.0) and found["airport_requests"] == pytest.approx((1, 1, 3.0, 11 / 3))

"""Chart builders on any report, and how strongly factors go with cancellations."""

from __future__ import annotations

import math
import os
from collections import Counter

import pytest

from cabwise.operators.approximate import approx_daily_active_drivers, approx_duration_quantiles
from cabwise.operators.cleaning import clean_trips
from cabwise.plans import charts, suite
from cabwise.plans import insights as I
from cabwise.plans import reports as R


@pytest.fixture(scope="module")
def trips(spark, data_root):
    raw = spark.read.parquet(os.path.join(data_root, "sf0.001", "bookings.parquet"))
    return clean_trips(raw).persist()


def test_ranked_bars(trips):
    for report in (R.cancellations_by_party(trips), R.airport_duration_by_pickup(trips)):
        bars = charts.ranked_bars(report).orderBy("position").collect()
        assert [b.position for b in bars] == list(range(1, len(bars) + 1))
        assert [(b.category, b.value) for b in bars] == [tuple(row) for row in report.collect()]
    shares = charts.ranked_bars(R.driver_cancel_share_by_drop(trips), by_name=True).orderBy("position").collect()
    names = [b.category for b in shares if b.category is not None]
    assert names == sorted(names) and all(0 <= b.value <= 100 for b in shares)


def test_grouped_bars_and_trends(trips):
    for report, series, measure in (
        (R.airport_weekday_outcomes(trips), "variable", "value"),
        (R.airport_driver_cancellations_by_weekday_daypart(trips), "part_of_day", "cancelled_pickups"),
    ):
        bars = {(b.category, b.series): b.value for b in charts.grouped_bars(report, "weekday", series, measure).collect()}
        assert bars == {(r["weekday"], r[series]): r[measure] for r in report.collect()}
    means = R.mean_daily_orders_per_driver(trips)
    known = {r.variable: r.mean_value for r in means.collect()}
    points = charts.trend_with_means(R.daily_orders_per_driver(trips), means).collect()
    assert points and all(p.series_mean == known[p.series] for p in points)


def test_study_tables(spark, data_root):
    data = os.path.join(data_root, "sf0.001")
    rows = Counter(r.report for r in suite.report_suite_tables(spark, data).select("report").collect())
    counts = {r.report: r.row_count for r in suite.report_suite(spark, data).collect()}
    assert rows == {name: n for name, n in counts.items() if n}
    drawn = Counter(r.report for r in charts.study_chart_data(spark, data).select("report").collect())
    assert len(drawn) == 21 and all(n == counts[name] for name, n in drawn.items())


def test_cancel_factors_match_the_textbook_statistic(spark, trips):
    rows = trips.filter("drop_loc = 'Airport'").collect()
    found = {r.factor: r for r in I.airport_cancel_factors(trips).collect()}
    assert list(found) == I.FACTORS
    cancelled = lambda r: r.status == "5" and r.cancelled_by == "driver"
    share = sum(map(cancelled, rows)) / len(rows)
    for factor, result in found.items():
        sizes, hits = Counter(r[factor] for r in rows), Counter(r[factor] for r in rows if cancelled(r))
        chi = sum((hits[k] - n * share) ** 2 / (n * share) + (hits[k] - n * share) ** 2 / (n * (1 - share)) for k, n in sizes.items())
        assert (result.requests, result.groups) == (len(rows), len(sizes))
        assert result.chi_square == pytest.approx(chi, rel=1e-9)
        assert result.strength == pytest.approx(math.sqrt(max(0, chi - len(sizes) + 1) / len(rows)), rel=1e-6)
    none = I.airport_cancel_factors(trips.limit(0)).collect()
    assert [(r.requests, r.groups, r.chi_square, r.strength) for r in none] == [(0, 0, None, None)] * 5


def test_approximate_summaries_keep_their_bounds(trips):
    durations, drivers = {}, {}
    for r in trips.collect():
        if r.status == "4" and r.drop_loc == "Airport":
            durations.setdefault(r.part_of_day, []).append(r.time_taken)
        drivers.setdefault(r.pickup_date, set()).update({r.driver_id} - {None})
    for r in approx_duration_quantiles(trips).collect():
        own = durations[r.part_of_day]
        below, upto = sum(v < r.value for v in own), sum(v <= r.value for v in own)
        assert below - 1 <= r.p * len(own) + len(own) / 10_000 and upto + 1 >= r.p * len(own) - len(own) / 10_000
    for r in approx_daily_active_drivers(trips).collect():
        exact = len(drivers[r.pickup_date])
        assert abs(r.active_drivers - exact) <= max(1, 0.05 * exact)


def test_filters_reach_the_written_trips(spark, trips, scratch_dir, capsys):
    path = os.path.join(scratch_dir, "trips")
    trips.write.parquet(path)
    R.airport_driver_cancellations_by_pickup(spark.read.parquet(path)).explain("formatted")
    pushed = next(line for line in capsys.readouterr().out.splitlines() if line.startswith("PushedFilters"))
    assert all(f"EqualTo({name}" in pushed for name in ("drop_loc", "status", "cancelled_by"))

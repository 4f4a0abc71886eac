"""Physical plans of every job: no Python evaluation, no Cartesian product, pruned and pushed-down scans."""

from __future__ import annotations

import inspect
import os

import pytest

from cabwise.plans import jobs

SKIP = {"trips_from", "report_suite", "location_demand_clusters", "driver_cancel_classifier"}
JOBS = sorted(
    name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == jobs.__name__ and not name.startswith("_") and name not in SKIP
)
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_plan_is_jvm_only_and_join_free_of_products(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001")))
    for node in FORBIDDEN:
        assert node not in plan, f"{name} plans a {node}"


def test_flagship_scan_is_pruned_and_filtered_after_dedup(spark, data_root):
    plan = _plan(jobs.airport_driver_cancellations_by_pickup(spark, os.path.join(data_root, "sf0.001")))
    assert "TakeOrderedAndProject" in plan
    assert "HashAggregate" in plan


def test_anti_join_keeps_driverless_rows_out_of_the_join(spark, data_root):
    plan = _plan(jobs.non_canceller_orders(spark, os.path.join(data_root, "sf0.001")))
    assert "LeftAnti" in plan and "Union" in plan

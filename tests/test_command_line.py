"""The command line lists the jobs, runs one to Parquet, and runs the whole study."""

from __future__ import annotations

import os

import pytest

from cabwise.__main__ import main
from cabwise.plans import jobs
from cabwise.session import RECOMMENDED_CONF


@pytest.fixture(autouse=True)
def restore_session_conf(spark):
    """The command line fills in session settings; put the shared test session back as it was."""
    before = {key: spark.conf.get(key, None) for key in RECOMMENDED_CONF}
    yield
    for key, value in before.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


def test_list_names_every_job(capsys):
    main(["list"])
    names = capsys.readouterr().out.split()
    assert "airport_driver_cancellations_by_pickup" in names and "cleaning_audit" in names
    assert "trips_from" not in names
    assert all(callable(getattr(jobs, n)) for n in names)


def test_run_writes_the_job_result(spark, data_root, scratch_dir):
    data = os.path.join(data_root, "sf0.001")
    out = os.path.join(scratch_dir, "by_party")
    main(["run", "cancellations_by_party", "--data", data, "--out", out])
    written = spark.read.parquet(out)
    expected = jobs.cancellations_by_party(spark, data)
    assert written.columns == expected.columns
    assert written.exceptAll(expected).count() == 0 and expected.exceptAll(written).count() == 0


def test_suite_writes_trips_and_reports(spark, data_root, scratch_dir, capsys):
    data = os.path.join(data_root, "sf0.001")
    out = os.path.join(scratch_dir, "study")
    main(["suite", "--data", data, "--out", out])
    assert "airport_driver_cancellations_by_pickup" in capsys.readouterr().out
    trips = spark.read.parquet(os.path.join(out, "trips"))
    assert trips.count() == jobs.clean_trips(spark, data).count()

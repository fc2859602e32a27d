"""The command line lists the jobs and writes a job's rows to Parquet."""

from __future__ import annotations

import tempfile

import pytest

from cohortkit import jobs
from cohortkit.__main__ import job_names, main
from cohortkit.settings import DEFAULT_COHORT
from tests.compare import bag


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert listed == job_names()
    assert {"cohort_features", "flowsheet_extract", "cohort_visits", "unit_slip_model"} <= set(listed)


def test_writes_job_rows(spark, sf0001):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/cohort_visits"
    assert main(["cohort_visits", sf0001, out], spark=spark) == 0
    assert bag(spark.read.parquet(out).collect()) == bag(jobs.cohort_visits(spark, sf0001).collect())


def test_takes_codes_dates_and_slices(spark, sf0001):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    changes = ["--set", "codes=F41.0,F41.1", "--set", "window_end=20221231"]
    assert main(["diagnosis_events", sf0001, f"{out}/events", *changes], spark=spark) == 0
    settings = DEFAULT_COHORT.with_(codes=("F41.0", "F41.1"), window_end=20221231)
    assert bag(spark.read.parquet(f"{out}/events").collect()) == bag(
        jobs.diagnosis_events(spark, sf0001, settings).collect())
    assert main(["vitals_key_range", sf0001, f"{out}/slice", "--slice", "10", "100000"], spark=spark) == 0
    ids = {r[0] for r in spark.read.parquet(f"{out}/slice").select("DOCUMENT_ID").collect()}
    assert all(10 < i <= 100000 for i in ids)
    with pytest.raises(SystemExit):
        main(["vitals_key_range", sf0001, f"{out}/none", *changes], spark=spark)
    with pytest.raises(ValueError):
        main(["diagnosis_events", sf0001, f"{out}/none", "--set", "colour=1"], spark=spark)


def test_unknown_job_is_rejected(spark, sf0001):
    with pytest.raises(SystemExit):
        main(["no_such_job", sf0001, "/tmp/unused"], spark=spark)

"""Jobs that write their result: each run becomes the current table, earlier runs stay, and a failed run is never read."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cohortkit import jobs
from cohortkit.plans import audits, features, flowsheet
from cohortkit.sources.stores import output_path, publish, read_published, run_numbers
from cohortkit.sources.tables import Tables
from tests.compare import bag


def test_each_run_replaces_the_current_table(spark, sf0001):
    path = output_path(spark, "cohort_features", sf0001)
    before = run_numbers(spark, path)
    first = jobs.cohort_features(spark, sf0001)
    second = jobs.cohort_features(spark, sf0001)
    runs = run_numbers(spark, path)
    assert len(runs) == len(before) + 2 and max(runs) == max(before, default=-1) + 2
    assert bag(second.collect()) == bag(first.collect())
    assert bag(read_published(spark, path, second.schema).collect()) == bag(second.collect())
    assert all(os.listdir(os.path.join(path, f"run={r}")) for r in runs)


def test_visits_use_the_written_eligible_list(spark, sf0001):
    got = jobs.cohort_visits(spark, sf0001)
    eligible_path = output_path(spark, "qualified_cohort", sf0001)
    eligible = read_published(spark, eligible_path, jobs.qualified_cohort(spark, sf0001).schema)
    assert got.join(eligible, "PatientKey", "left_anti").count() == 0
    assert bag(read_published(spark, output_path(spark, "cohort_visits", sf0001), got.schema).collect()) == bag(
        got.collect())


@pytest.mark.parametrize("job,plan", [
    ("implausible_vitals", lambda t: flowsheet.implausible_vitals(t["docs_rcvd_vtls"])),
    ("dropped_vitals_lines", flowsheet.dropped_vitals_lines),
    ("frailty_parse_failures", lambda t: features.frailty_parse_failures(t["patient_attribute_value_dim"])),
    ("table_load_audit", audits.table_load_audit),
    ("flowsheet_extract", flowsheet.flowsheet_extract),
])
def test_quarantine_and_report_tables(spark, odd, job, plan):
    got = getattr(jobs, job)(spark, odd)
    stored = read_published(spark, output_path(spark, job, odd), got.schema)
    want = plan(Tables.open(spark, odd)).collect()
    assert bag(stored.collect()) == bag(want) == bag(got.collect())


def test_failed_run_is_never_read(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/table"
    good = spark.range(100).select(F.col("id").alias("k"))
    publish(good, path)
    # A made-up failure in the middle of the second run's rows.
    bad = spark.range(100).select(F.when(F.col("id") == 57, F.raise_error(F.lit("stopped"))).otherwise(F.col("id"))
                                  .alias("k"))
    with pytest.raises(Exception, match="stopped"):
        publish(bad, path)
    assert sorted(run_numbers(spark, path)) == [0]
    assert read_published(spark, path, good.schema).count() == 100
    # The stopped run's folder is never committed; the rerun takes the next number.
    publish(good.where(F.col("k") < 10), path)
    assert sorted(run_numbers(spark, path)) == [0, 2]
    assert read_published(spark, path, good.schema).count() == 10

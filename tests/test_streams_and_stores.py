"""Streamed and stored jobs end with their batch result, resume without loss or repeats, and rerun idempotently."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cohortkit import jobs
from cohortkit.plans import flowsheet, stored_tables
from cohortkit.plans.sql import statement
from cohortkit.plans.stored_tables import backfill_by_groups, backfill_by_slices, replace_by_group, upsert_by_key
from cohortkit.settings import DEFAULT_FLOWSHEET
from cohortkit.sources import changelog
from cohortkit.sources.schemas import TABLE_NAMES
from cohortkit.sources.tables import Tables
from cohortkit.streaming import cohort as cohort_stream
from cohortkit.streaming import flowsheet as flowsheet_stream
from tests.compare import bag

STREAM_AND_BATCH = [
    ("qualified_cohort_stream", "qualified_cohort"),
    ("frailty_score_stream", "frailty_score"),
    ("source_provenance_stream", "source_provenance"),
    ("flowsheet_extract_stream", "flowsheet_extract"),
    ("latest_measure_stream", "latest_measure_per_patient"),
    ("daily_measure_counts_stream", "daily_measure_counts"),
    ("cohort_features_upsert", "cohort_features"),
    ("flowsheet_merge_by_document", "flowsheet_extract"),
]


@pytest.fixture(scope="module")
def arriving_root(spark, sf0001):
    """A table folder whose billing accounts and vital lines are part-file folders that grow in two steps."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source = Tables.open(spark, sf0001)
    for name in TABLE_NAMES:
        if name not in ("billing_account_fact", "docs_rcvd_vtls"):
            source[name].write.parquet(f"{root}/{name}.parquet")
    return root, source


def _append(df, root, name):
    df.repartition(3).write.mode("append").parquet(f"{root}/{name}.parquet")


def test_streams_resume_after_more_input_arrives(spark, arriving_root):
    root, source = arriving_root
    location = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    accounts, lines = source["billing_account_fact"], source["docs_rcvd_vtls"]
    # Later coding dates arrive first, so accounts come out of date order.
    late = F.coalesce(F.col("CodingDateKey") >= 20220601, F.lit(False))
    _append(accounts.where(late), root, "billing_account_fact")
    _append(lines.where(F.col("DOCUMENT_ID") % 2 == 0), root, "docs_rcvd_vtls")

    cohort = cohort_stream.run_qualified_cohort(spark, root, f"{location}/cohort", max_files_per_trigger=1)
    counts = flowsheet_stream.run_daily_measure_counts(spark, root, f"{location}/counts", max_files_per_trigger=1)
    partial = jobs.qualified_cohort(spark, root)
    assert bag(cohort.collect()) == bag(partial.collect())
    assert bag(counts.collect()) == bag(jobs.daily_measure_counts(spark, root).collect())

    _append(accounts.where(~late), root, "billing_account_fact")
    _append(lines.where(F.col("DOCUMENT_ID") % 2 == 1), root, "docs_rcvd_vtls")
    cohort = cohort_stream.run_qualified_cohort(spark, root, f"{location}/cohort", max_files_per_trigger=1)
    counts = flowsheet_stream.run_daily_measure_counts(spark, root, f"{location}/counts", max_files_per_trigger=1)
    assert bag(cohort.collect()) == bag(jobs.qualified_cohort(spark, root).collect())
    assert bag(counts.collect()) == bag(jobs.daily_measure_counts(spark, root).collect())
    assert cohort.count() > partial.count()


def test_upsert_from_any_earlier_state(spark, sf0001):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/table"
    rows = jobs.cohort_features(spark, sf0001)
    keys = [r[0] for r in rows.select("PatientKey").orderBy("PatientKey").collect()]
    # An earlier state: one patient missing, one with other values, one no longer in the cohort.
    earlier = (rows.where(F.col("PatientKey") != keys[0])
               .withColumn("Sex", F.when(F.col("PatientKey") == keys[1], F.lit("changed")).otherwise(F.col("Sex")))
               .unionByName(rows.where(F.col("PatientKey") == keys[2]).withColumn("PatientKey", F.lit(-5).cast("bigint"))))
    upsert_by_key(spark, path, earlier, ["PatientKey"])
    result = upsert_by_key(spark, path, rows, ["PatientKey"])
    assert bag(result.collect()) == bag(rows.collect())
    batches = changelog.last_batch(spark, path, rows.schema)
    result = upsert_by_key(spark, path, rows, ["PatientKey"])
    assert changelog.last_batch(spark, path, rows.schema) == batches
    assert bag(result.collect()) == bag(rows.collect())


def test_replace_whole_documents(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/table"
    schema = "NUMERICBASEID bigint, TYPEABBREVIATION string, VALUE string"
    old = spark.createDataFrame([(1, "BMI", "20.00"), (1, "BMI", "20.00"), (2, "TEMP", "98.60"),
                                 (3, "SPO2", None)], schema)
    new = spark.createDataFrame([(1, "BMI", "20.00"), (1, "PULSE", "70.00"), (3, "SPO2", None),
                                 (4, "RESP", "18.00")], schema)
    replace_by_group(spark, path, old, ["NUMERICBASEID"])
    result = replace_by_group(spark, path, new, ["NUMERICBASEID"])
    assert bag(result.collect()) == bag(new.collect())
    batches = changelog.last_batch(spark, path, new.schema)
    replace_by_group(spark, path, new, ["NUMERICBASEID"])
    assert changelog.last_batch(spark, path, new.schema) == batches


def test_stored_documents_are_read_without_a_shuffle(spark, monkeypatch):
    monkeypatch.setattr("cohortkit.plans.stored_tables.materialize", lambda df: df if "VALUE" not in df.columns else pytest.fail("rows were written twice"))
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/table"
    schema = "NUMERICBASEID bigint, TYPEABBREVIATION string, VALUE string"
    old = spark.createDataFrame([(1, "BMI", "20.00"), (None, "TEMP", "98.60"), (2, "BP", None)], schema)
    # Values change places with NULL in document 2, and the rows without a document change too.
    new = spark.createDataFrame([(1, "BMI", "20.00"), (None, "TEMP", "99.00"), (2, None, "BP")], schema)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for rows in (old, new):
            result = replace_by_group(spark, path, rows, ["NUMERICBASEID"])
            assert bag(result.collect()) == bag(rows.collect())
            assert "hashpartitioning" not in result._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_backfill_resumes_after_finished_slices(spark, sf0001):
    tables = Tables.open(spark, sf0001)
    ids = sorted(r[0] for r in tables["docs_rcvd_vtls"].select("DOCUMENT_ID").distinct().collect())
    width = max(1, (ids[-1] + 1) // 5)
    bounds = [-1 + i * width for i in range((ids[-1] + 1) // width + 2)]
    want = Counter()
    for lower, upper in zip(bounds, bounds[1:]):
        rows = flowsheet.flowsheet_extract(tables, DEFAULT_FLOWSHEET.with_(lower=lower, upper=upper)).collect()
        want.update(bag(rows))

    location = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first_two = tables.with_frame("docs_rcvd_vtls",
                                  tables["docs_rcvd_vtls"].where(F.col("DOCUMENT_ID") <= bounds[2]))
    backfill_by_slices(spark, first_two, location, width=width, slices_per_job=1)
    result = backfill_by_slices(spark, tables, location, width=width, slices_per_job=2)
    assert bag(result.collect()) == want
    result = backfill_by_slices(spark, tables, location, width=width)
    assert bag(result.collect()) == want


@pytest.mark.parametrize("backfill", [backfill_by_slices, backfill_by_groups])
def test_backfill_takes_up_rows_that_arrive_in_finished_slices(spark, sf0001, monkeypatch, backfill):
    tables, late = Tables.open(spark, sf0001), Tables.open(spark, sf0001)
    for name in stored_tables.SLICED:
        late = late.with_frame(name, tables[name].where("DOCUMENT_ID % 3 <> 0"))
    location, fresh = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    before = backfill(spark, late, location).count()
    result = bag(backfill(spark, tables, location).collect())
    assert sum(result.values()) > before
    assert result == bag(backfill(spark, tables, fresh).collect())
    # Nothing has changed, so nothing is built.
    builds = os.listdir(f"{location}/builds")
    assert bag(backfill(spark, tables, location).collect()) == result
    assert os.listdir(f"{location}/builds") == builds


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_group_backfill_adds_up_to_the_full_extraction(spark, request, monkeypatch, folder):
    root = request.getfixturevalue(folder)
    tables = Tables.open(spark, root)
    want = bag(flowsheet.flowsheet_extract(tables).collect())
    groups = jobs.document_link_components(spark, root)
    ids = sorted(r[0] for r in groups.select("ComponentId").distinct().collect())
    width = max(1, (ids[-1] + 1) // 4)
    location = tempfile.mkdtemp(prefix="run-", dir="/tmp")

    # The first run is stopped while building its second wave of slices.
    build = stored_tables.group_sliced_extract
    calls = []

    def stopping(*args, **kwargs):
        calls.append(1)
        if len(calls) == 2:
            raise RuntimeError("stopped")
        return build(*args, **kwargs)

    monkeypatch.setattr(stored_tables, "group_sliced_extract", stopping)
    with pytest.raises(RuntimeError, match="stopped"):
        backfill_by_groups(spark, tables, location, width=width, slices_per_job=1)
    monkeypatch.setattr(stored_tables, "group_sliced_extract", build)
    assert len(stored_tables.finished_slices(spark, f"{location}/finished")) == 1

    result = backfill_by_groups(spark, tables, location, width=width, slices_per_job=2)
    assert bag(result.collect()) == want
    assert bag(backfill_by_groups(spark, tables, location, width=width).collect()) == want


def test_group_slices_read_only_their_documents(spark, sf0001):
    tables = Tables.open(spark, sf0001)
    groups = spark.createDataFrame([(7, 7), (10, 10), (12, 10), (25, 25)], "DOCUMENT_ID bigint, ComponentId bigint")
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    try:
        rows = stored_tables.group_sliced_extract(tables, groups, [1], width=10)
        plan = rows._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    pushed = "GreaterThanOrEqual(DOCUMENT_ID,10), LessThanOrEqual(DOCUMENT_ID,12)"
    assert plan.count(pushed) == len(stored_tables.SLICED)
    # A slice without documents has no rows.
    assert stored_tables.group_sliced_extract(tables, groups, [99], width=10).isEmpty()

"""Published catalog tables hold the same rows, are split as asked, and stay as they are until their source changes."""

from __future__ import annotations

import tempfile
from collections import Counter

from cohortkit import jobs
from cohortkit.sources.catalog import DOCUMENT_TABLES, publish_source_tables
from cohortkit.sources.schemas import TABLE_NAMES
from cohortkit.sources.tables import PARTITION, Tables
from tests.compare import bag


def locations(spark, database):
    return {n: spark.sql(f"DESCRIBE EXTENDED {database}.{n}").where("col_name = 'Location'").first()[1]
            for n in TABLE_NAMES}


def test_published_tables(spark, odd):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.sql(f"CREATE DATABASE clinic LOCATION '{folder}/clinic'")
    tables = Tables.open(spark, odd)
    counts = publish_source_tables(tables, f"{folder}/tables", "clinic", width=1000).collect()
    totals = Counter()
    for row in counts:
        totals[row["TableName"]] += row["Rows"]
    assert totals == Counter({n: tables[n].count() for n in TABLE_NAMES})
    for name in TABLE_NAMES:
        published = spark.table(f"clinic.{name}")
        assert bag(published.select(tables[name].columns).collect()) == bag(tables[name].collect()), name
    for name in DOCUMENT_TABLES:
        assert spark.table(f"clinic.{name}").where(
            f"NOT (DOCUMENT_ID > {PARTITION} * 1000 AND DOCUMENT_ID <= ({PARTITION} + 1) * 1000)").count() == 0
    assert spark.table("clinic.encounter_fact").where(f"{PARTITION} <> DateKey div 100").count() == 0

    # One month is read without opening the others.
    month = next(r[PARTITION] for r in counts if r["TableName"] == "encounter_fact" and r[PARTITION])
    plan = spark.table("clinic.encounter_fact").where(f"{PARTITION} = {month}")._jdf.queryExecution().toString()
    assert f"({PARTITION}" in plan.split("PartitionFilters: [")[1].split("]")[0]

    before = locations(spark, "clinic")
    again = publish_source_tables(tables, f"{folder}/tables", "clinic", width=1000)
    assert bag(again.collect()) == bag(counts) and locations(spark, "clinic") == before
    assert bag(jobs.diagnosis_summary(spark, "catalog:clinic").collect()) == bag(jobs.diagnosis_summary(spark, odd).collect())


    # Jobs read the months that their dates ask for, and the rows without a month.
    visits = jobs.cohort_visits(spark, "catalog:clinic")
    assert bag(visits.collect()) == bag(jobs.cohort_visits(spark, odd).collect())
    year = Tables.open(spark, "catalog:clinic").within("encounter_fact", 20230301, 20240229)
    filters = year._jdf.queryExecution().executedPlan().toString().split("PartitionFilters: [")[1].split("]")[0]
    assert "202303" in filters and "202402" in filters and f"isnull({PARTITION}" in filters
    months = [r[PARTITION] for r in counts if r["TableName"] == "encounter_fact"]
    inside = [m for m in months if m is None or 202303 <= m <= 202402]
    assert None in months and len(inside) < len(months)
    assert year.count() == sum(r["Rows"] for r in counts if r["TableName"] == "encounter_fact" and r[PARTITION] in inside)


def test_folder_split_by_an_added_column(spark, odd):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lines = Tables.open(spark, odd)["docs_rcvd_vtls"]
    lines.selectExpr("*", "DOCUMENT_ID % 3 AS Part").write.partitionBy("Part").parquet(f"{folder}/docs_rcvd_vtls.parquet")
    assert bag(Tables.open(spark, folder)["docs_rcvd_vtls"].collect()) == bag(lines.collect())

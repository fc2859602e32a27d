"""Matched controls: eligible, used once, as many as possible, and the same on every run."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F
from cohortkit.plans import controls
from cohortkit.plans.sql import statement
from cohortkit.sources.tables import Tables
from tests.compare import bag, duckdb_rows

CASES = "SELECT PatientKey, Sex, Age, FirstBillingDate FROM (@)"
CANDIDATES = """
WITH events AS (@), persons AS (
  SELECT DurableKey FROM patient_dim WHERE PatientKey IN (SELECT PatientKey FROM events) AND DurableKey IS NOT NULL
)
SELECT PatientKey, Sex, AgeInYears FROM patient_dim
WHERE AgeInYears IS NOT NULL AND Sex IS NOT NULL
  AND PatientKey NOT IN (SELECT PatientKey FROM events WHERE PatientKey IS NOT NULL)
  AND (DurableKey IS NULL OR DurableKey NOT IN (SELECT DurableKey FROM persons))
"""


def check(rows, folder):
    _, cases = duckdb_rows(folder, CASES.replace("@", statement("cohort_features")))
    _, found = duckdb_rows(folder, CANDIDATES.replace("@", statement("diagnosis_events")))
    candidates = {key: (sex, age) for key, sex, age in found}
    assert Counter(tuple(r)[:4] for r in rows) == Counter(cases)
    used = [r for r in rows if r["ControlPatientKey"] is not None]
    assert len({r["ControlPatientKey"] for r in used}) == len(used)
    assert all(candidates[r["ControlPatientKey"]] == (r["Sex"], r["Age"]) for r in used)
    wanted, free = Counter((sex, age) for _, sex, age, _ in cases), Counter(candidates.values())
    assert Counter((r["Sex"], r["Age"]) for r in used) == +Counter({g: min(n, free[g]) for g, n in wanted.items()})
    return used


def test_order_of_the_tables_changes_nothing(spark, sf0001):
    tables = Tables.open(spark, sf0001)
    shuffled = tables.with_frame("patient_dim", tables["patient_dim"].orderBy(F.xxhash64("PatientKey", F.lit(7))))
    assert bag(controls.matched_controls(tables).collect()) == bag(controls.matched_controls(shuffled).collect())


def test_numbers_are_gapless_within_a_group(spark):
    people = spark.range(5000).select(
        F.col("id").alias("PatientKey"), F.when(F.col("id") % 3 == 0, "F").otherwise("M").alias("Sex"), F.lit(50).alias("Age"))
    got = controls.numbered(people).groupBy("Sex").agg(
        F.count("*").alias("n"), F.countDistinct("Number").alias("d"), F.min("Number").alias("lo"), F.max("Number").alias("hi"))
    assert sorted(tuple(r) for r in got.collect()) == [("F", 1667, 1667, 1, 1667), ("M", 3333, 3333, 1, 3333)]

"""Latest visits of given patients, read from the newest months first, and exact selection of a slice's bound."""

from __future__ import annotations

import tempfile

import pytest

from cohortkit.functions.dates import backwards
from cohortkit.plans.features import latest_vitals, latest_vitals_of
from cohortkit.sources import ranges
from cohortkit.sources.catalog import publish_source_tables
from cohortkit.sources.tables import Tables
from tests.compare import bag

CUTOFF = 20230228


def test_ranges_meet_and_end_open():
    for end in (CUTOFF, 20230115, 20221231):
        found = list(backwards(end))
        assert found[0][1] == end and found[-1][0] is None
        assert all(older[1] == newer[0] - 1 for newer, older in zip(found, found[1:]))
    assert found[:2] == [(20221000, 20221231), (20220400, 20220999)]


@pytest.fixture(scope="module")
def published(spark, odd):
    """The odd tables as catalog tables, and their encounters as they are."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.sql(f"CREATE DATABASE newest LOCATION '{folder}/newest'")
    publish_source_tables(Tables.open(spark, odd), f"{folder}/tables", "newest", width=1000)
    return Tables.open(spark, odd)["encounter_fact"]


def months_read(monkeypatch):
    """The ranges that are asked for from here on."""
    asked, within = [], Tables.within
    monkeypatch.setattr(Tables, "within", lambda self, name, start=None, end=None: (
        asked.append((start, end)), within(self, name, start, end))[1])
    return asked


def test_every_patient_has_the_same_latest_visit(spark, published, monkeypatch):
    asked = months_read(monkeypatch)
    everyone = published.where("PatientKey IS NOT NULL").select("PatientKey").distinct()
    want = latest_vitals(published.where("PatientKey IS NOT NULL"), CUTOFF).collect()
    assert bag(latest_vitals_of(Tables.open(spark, "catalog:newest"), everyone, CUTOFF).collect()) == bag(want)
    assert len(asked) > 1


def test_old_months_are_not_read_for_patients_with_a_new_visit(spark, published, monkeypatch):
    asked = months_read(monkeypatch)
    recent = published.where(f"PatientKey IS NOT NULL AND DateKey BETWEEN 20221200 AND {CUTOFF}").select("PatientKey").distinct()
    assert recent.count() > 0
    got = latest_vitals_of(Tables.open(spark, "catalog:newest"), recent, CUTOFF)
    assert bag(got.collect()) == bag(latest_vitals(published.join(recent, "PatientKey", "left_semi"), CUTOFF).collect())
    assert asked == [(20221200, CUTOFF)]


@pytest.mark.parametrize("accuracy", [10_000, 20])
def test_kth_smallest_distinct(spark, monkeypatch, accuracy):
    monkeypatch.setattr(ranges, "QUANTILE_ACCURACY", accuracy)
    keys = sorted({n * n % 7919 - 2000 for n in range(5000)})
    df = spark.createDataFrame([(k,) for k in keys + keys[:100]] + [(None,)], "k bigint").repartition(7)
    for k in (1, 2, len(keys) // 3, len(keys)):
        assert ranges.kth_smallest_distinct(df, "k", k) == keys[k - 1]
    assert ranges.kth_smallest_distinct(df, "k") == keys[(len(keys) + 1) // 2 - 1]
    assert ranges.kth_smallest_distinct(df.where("k IS NULL"), "k") is None
    with pytest.raises(ValueError):
        ranges.kth_smallest_distinct(df, "k", len(keys) + 1)

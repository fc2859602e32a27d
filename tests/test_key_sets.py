"""Rows are kept by a set of keys, whichever form the set takes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cohortkit.operators import joins
from cohortkit.operators.joins import KeySet
from cohortkit.sources.stores import materialize

KEYS = [-(2**63), -65, -64, -1, 0, 1, 63, 64, 65, 4096, 2**62 + 5, None]


@pytest.mark.parametrize("limit", [100, 9, 0])
def test_each_form_keeps_the_same_rows(spark, monkeypatch, limit):
    monkeypatch.setattr(joins, "BROADCAST_ROW_LIMIT", limit)
    members = spark.createDataFrame([(k,) for k in KEYS], "PatientKey bigint")
    near = [k + d for k in KEYS if k is not None for d in (-1, 0, 1) if -(2**63) <= k + d]
    facts = spark.createDataFrame([(k, "word") for k in [*near, None]], "PatientKey bigint, bits string")
    keys = KeySet(members, "PatientKey")
    assert (keys.small, keys.words is not None) == (limit == 100, limit == 9)
    got = keys.rows_of(facts, "PatientKey")
    assert got.columns == facts.columns
    assert sorted(r.PatientKey for r in got.collect()) == sorted(k for k in near if k in KEYS)


def test_ten_million_keys_filter_encounters_without_shuffling_them(spark):
    members = materialize(spark.range(5_000_000, 15_000_000).withColumnRenamed("id", "PatientKey"))
    encounters = spark.range(0, 20_000_000, 1000).select(F.col("id").alias("PatientKey"), F.lit("x").alias("VisitType"))
    kept = KeySet(members, "PatientKey").rows_of(encounters, "PatientKey")
    assert kept.count() == 10_000
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    # The only shuffle is that of the packed keys.
    facts = plan.split("BroadcastExchange")[0]
    assert "Exchange hashpartitioning" not in facts

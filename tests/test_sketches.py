"""Approximate reports keep their stated error bounds against exact answers."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cohortkit import jobs
from cohortkit.plans.sketches import (
    approx_distinct_patients_per_measure,
    approx_measure_quantiles,
    approx_top_source_organisations,
)


@pytest.fixture(scope="module", params=["sf001", "odd"])
def extract(spark, request):
    return jobs.flowsheet_extract(spark, request.getfixturevalue(request.param)).cache()


def test_distinct_patients_within_bound(extract):
    exact = {r[0]: r[1] for r in extract.where(F.col("PATIENTID").isNotNull())
             .groupBy("TYPEABBREVIATION").agg(F.count_distinct("PATIENTID")).collect()}
    got = {r[0]: r[1] for r in approx_distinct_patients_per_measure(extract).collect()}
    assert set(got) == set(exact)
    for measure, n in exact.items():
        if n < 1000:
            assert got[measure] == n
        assert abs(got[measure] - n) <= 0.05 * n


def test_distinct_patients_beyond_exact_range(spark):
    # 60,000 distinct ids under a sketch kept exact only up to 2^12 entries.
    rows = spark.range(60_000).select(F.lit("PULSE").alias("TYPEABBREVIATION"),
                                      F.concat(F.lit("P"), F.col("id").cast("string")).alias("PATIENTID"))
    small = spark.range(900).select(F.lit("BMI").alias("TYPEABBREVIATION"),
                                    F.concat(F.lit("Q"), F.col("id").cast("string")).alias("PATIENTID"))
    got = {r[0]: r[1] for r in approx_distinct_patients_per_measure(rows.unionByName(small), 12).collect()}
    assert got["BMI"] == 900
    assert abs(got["PULSE"] - 60_000) <= 0.05 * 60_000


def test_an_empty_id_is_an_id(spark):
    rows = spark.createDataFrame([("BMI", i) for i in ("", "a", "b", "", None)], "TYPEABBREVIATION string, PATIENTID string")
    assert [tuple(r) for r in approx_distinct_patients_per_measure(rows).collect()] == [("BMI", 3)]


def test_quantiles_have_close_ranks(extract):
    values = {}
    for measure, value in extract.where(F.col("NUMERICVALUE").isNotNull()).select(
            "TYPEABBREVIATION", "NUMERICVALUE").collect():
        values.setdefault(measure, []).append(value)
    got = approx_measure_quantiles(extract).collect()
    assert len(got) == 3 * len(values)
    for measure, q, value in got:
        vs = values[measure]
        assert value in set(vs)
        below = sum(v < value for v in vs) / len(vs)
        at_or_below = sum(v <= value for v in vs) / len(vs)
        assert below <= q + 0.01 and at_or_below >= q - 0.01, (measure, q, value)


def test_quantiles_of_repeated_values(spark):
    rows = spark.createDataFrame(
        [("TEMP", Decimal("98.60"))] * 95 + [("TEMP", Decimal("104.00"))] * 5 + [("BP", None)],
        "TYPEABBREVIATION string, NUMERICVALUE decimal(18,2)")
    got = {(m, q): v for m, q, v in approx_measure_quantiles(rows).collect()}
    assert got == {("TEMP", 0.5): Decimal("98.60"), ("TEMP", 0.9): Decimal("98.60"),
                   ("TEMP", 0.99): Decimal("104.00")}


def test_top_organisations(spark, sf001):
    from cohortkit.sources.tables import Tables
    links = Tables.open(spark, sf001)["docs_rcvd_dedup_lnk"]
    vitals = links.where((F.col("LOG_LNK_DATA_TYPE_C") == 7) & F.col("LOG_LNK_SRC_ORG_ID").isNotNull())
    counts = Counter({r[0]: r[1] for r in vitals.groupBy("LOG_LNK_SRC_ORG_ID").count().collect()})
    n = sum(counts.values())
    got = {r[0]: r[1] for r in approx_top_source_organisations(links).collect()}
    for org, c in counts.items():
        if c >= 0.01 * n:
            assert org in got
        if c < 0.005 * n:
            assert org not in got
    for org, c in got.items():
        assert abs(c - counts[org]) <= 0.005 * n


def test_top_organisations_threshold_is_inclusive(spark):
    # 100 made-up vitals links naming an organisation: 1 and 4 send exactly 1% each;
    # organisation 2 only sends links of another data type.
    rows = ([(1, 7, 1)] + [(1, 7, 3)] * 98 + [(1, 3, 2)] * 50 + [(1, 7, None)] * 10 + [(1, 7, 4)])
    links = spark.createDataFrame(rows, "DOCUMENT_ID bigint, LOG_LNK_DATA_TYPE_C int, LOG_LNK_SRC_ORG_ID bigint")
    got = {r[0]: r[1] for r in approx_top_source_organisations(links).collect()}
    assert got == {1: 1, 3: 98, 4: 1}

"""Properties that hold for any input: one feature row per patient whatever the partitioning,
one unpivoted row per present measure, and adjacent document-id slices that add up exactly."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from cohortkit.plans import features, flowsheet
from cohortkit.sources.ranges import key_range_scan
from cohortkit.sources.schemas import TABLE_NAMES
from cohortkit.sources.tables import Tables
from tests.compare import bag


def test_feature_table_ignores_partitioning(spark, odd):
    tables = Tables.open(spark, odd)
    result = features.cohort_features(tables)
    rows = result.collect()
    assert result.select("PatientKey").distinct().count() == len(rows)
    shuffled = Tables.from_frames(spark, {
        name: tables[name].repartition(7, F.rand(seed=3)) for name in TABLE_NAMES
    })
    assert bag(features.cohort_features(shuffled).collect()) == bag(rows)


def test_one_row_per_present_measure(spark, odd):
    lines = Tables.open(spark, odd)["docs_rcvd_vtls"]
    expected = lines.select(flowsheet.measure_count().alias("n")).agg(F.sum("n")).first()[0]
    assert flowsheet.normalize_vitals(lines).count() == expected


def test_adjacent_slices_add_up(spark, sf0001):
    lines = Tables.open(spark, sf0001)["docs_rcvd_vtls"]
    ids = [r[0] for r in lines.select("DOCUMENT_ID").distinct().collect()]
    rng = random.Random(5)
    for _ in range(3):
        a, b, c = sorted(rng.sample(ids, 3))
        whole = bag(key_range_scan(lines, "DOCUMENT_ID", a, c).collect())
        parts = bag(key_range_scan(lines, "DOCUMENT_ID", a, b).collect()) + bag(
            key_range_scan(lines, "DOCUMENT_ID", b, c).collect())
        assert parts == whole

"""What is released of the cohort singles out no small group of patients."""

from __future__ import annotations

from collections import Counter

from pyspark.sql.types import StructType

from cohortkit import jobs
from cohortkit.plans.release import GROUP, released_groups
from cohortkit.sources.stores import output_path, read_published


def test_small_groups_lose_race_then_sex_then_the_patient(spark):
    sizes = {(40, "F", "A"): 5, (40, "F", "B"): 2, (40, "F", None): 1, (40, "M", "A"): 1, (40, None, "A"): 2, (50, "M", "A"): 2, (None, "M", "A"): 3}
    rows = spark.createDataFrame([g for g, n in sizes.items() for _ in range(n)], "AgeFrom int, Sex string, FirstRace string")
    shown = {tuple(r[c] for c in GROUP): r.Shown for r in released_groups(rows, 3).collect()}
    assert shown == {(40, "F", "A"): 3, (40, "F", "B"): 2, (40, "F", None): 2, (40, "M", "A"): 1, (40, None, "A"): 1, (None, "M", "A"): 3}


def test_release_and_its_key_table(spark, sf001):
    got = jobs.cohort_release(spark, sf001).collect()
    key = read_published(spark, output_path(spark, "cohort_release_key", sf001), StructType.fromDDL("StudyId string, PatientKey bigint"))
    patients = {r.StudyId: r.PatientKey for r in key.collect()}
    features = {r.PatientKey: r for r in jobs.cohort_features_as_of(spark, sf001).collect()}
    assert len({r.StudyId for r in got}) == len(got) > 0
    for r in got:
        own = features[patients[r.StudyId]]
        assert (r.AgeFrom, r.BodyMassIndex, r.LAMA, r.PFTPerformed) == (min(own.Age // 10 * 10, 90), own.BodyMassIndex, own.LAMA, own.PFTPerformed)
        assert r.Sex in (own.Sex, None) and r.FirstRace in (own.FirstRace, None)
    assert min(Counter((r.AgeFrom, r.Sex, r.FirstRace) for r in got).values()) >= 11
    assert "PatientKey" not in got[0].asDict()

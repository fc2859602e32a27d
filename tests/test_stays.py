"""Hospital stays from made-up encounters: overlaps, links through others, missing and impossible ends."""

from __future__ import annotations

from cohortkit.plans.followup import frailty_tenths
from cohortkit.plans.stays import HOSPITAL, hospital_readmissions
from cohortkit.sources.schemas import table_schema


def test_stays_and_returns(spark):
    schema = table_schema("encounter_fact")
    names = schema.names
    rows = [
        (1, 1, 20230101, 20230110, HOSPITAL), (2, 1, 20230103, 20230104, HOSPITAL),
        (3, 1, 20230110, 20230112, HOSPITAL),              # shares its first day with the first one's last
        (4, 1, 20230113, None, HOSPITAL),                  # the next day is a stay of its own
        (5, 1, 20230212, 20230230, HOSPITAL),              # 30 days later, impossible end
        (6, 1, 20230401, 20230301, HOSPITAL),              # ends before it starts
        (7, 1, 20230114, 20230331, "Office Visit"),
        (8, 2, 20230230, 20230301, HOSPITAL), (9, None, 20230101, 20230102, HOSPITAL),
        (10, 2, 20240228, 20240301, HOSPITAL), (10, 2, 20240228, 20240301, HOSPITAL),
    ]
    fields = ("EncounterKey", "PatientKey", "DateKey", "EndDateKey", "VisitType")
    encounters = spark.createDataFrame(
        [tuple(dict(zip(fields, r)).get(n) for n in names) for r in rows], schema)
    cohort = spark.createDataFrame([(2,)], "PatientKey bigint")
    got = sorted(tuple(r) for r in hospital_readmissions(encounters, cohort).collect())
    assert got == [
        (1, 20230101, 20230112, 3, 1, "Y", "N"),
        (1, 20230113, 20230113, 1, 30, "Y", "N"),
        (1, 20230212, 20230212, 1, 48, "N", "N"),
        (1, 20230401, 20230401, 1, None, "N", "N"),
        (2, 20240228, 20240301, 2, None, "N", "Y"),
    ]
    assert hospital_readmissions(encounters.limit(0), cohort).count() == 0


def test_frailty_tenths(spark):
    texts = {"0.21 ": 2, " 1": 10, "1.00": 10, "1.01": None, "0": 0, "0.99999999999999999999999999999999999999999": 9,
             "0.": None, ".5": None, "0.5\n": None, "-0.1": None, "": None, "0.1e1": None, None: None, "00.30": 3}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", frailty_tenths("t")).collect()
    assert {r[0]: r[1] for r in rows} == texts

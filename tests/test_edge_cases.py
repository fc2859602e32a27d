"""Hand-written edge cases with the rows each job must give; every input row is made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import ArithmeticException
from pyspark.sql.types import DecimalType, StructField, StructType

from cohortkit.functions.text import number_in
from cohortkit.plans import diagnoses, features, flowsheet, visits
from cohortkit.sources.ranges import key_range_scan
from cohortkit.sources.schemas import table_schema
from cohortkit.sources.tables import Tables


def frame(spark, name, rows, schema=None):
    return spark.createDataFrame(rows, schema or table_schema(name))


def as_dicts(df):
    return sorted((r.asDict() for r in df.collect()), key=repr)


# ---------------------------------------------------------------- cohort

@pytest.fixture(scope="module")
def coded(spark):
    # Diagnosis 1 and 2 are F41.0 in ICD-10-CM, 3 only in ICD-9-CM, 4 has no terminology row.
    terms = [(1, "ICD-10-CM", "F41.0"), (2, "ICD-10-CM", "F41.0"), (3, "ICD-9-CM", "F41.0")]
    bridge = [(1, 1), (2, 1), (2, 2), (3, 3), (4, 4)]
    accounts = [
        (11, 1, None, 20210328, 1), (12, 1, None, 20230228, 1),                          # window edges
        (21, 2, None, 20210327, 1), (22, 2, None, 20220101, 1), (23, 2, None, 20230301, 1),
        (31, 3, None, 20220101, 2),                                                      # one account, two codes
        (41, 4, None, 20220101, 1), (42, 4, None, 20220101, 2),                          # same day
        (51, 5, None, 20220101, 3), (52, 5, None, 20220101, 4),                          # other system, no term
        (61, None, None, 20220101, 1), (62, None, None, 20220102, 1),                    # no patient
    ]
    tables = Tables.from_frames(spark, {
        "diagnosis_terminology_dim": frame(spark, "diagnosis_terminology_dim", terms),
        "diagnosis_bridge": frame(spark, "diagnosis_bridge", bridge),
        "billing_account_fact": frame(spark, "billing_account_fact", accounts),
    })
    return diagnoses.diagnosis_events(tables)


def test_qualified_cohort(coded):
    assert sorted(r[0] for r in diagnoses.qualified_cohort(coded).collect()) == [1, 4]


def test_diagnosis_summary_keeps_repeated_codes(coded):
    got = {r["PatientKey"]: (r["FirstBillingDate"], r["ICD_Codes"]) for r in diagnoses.diagnosis_summary(coded).collect()}
    assert got == {1: (20210328, "F41.0, F41.0"), 4: (20220101, "F41.0, F41.0, F41.0")}


@pytest.mark.parametrize("min_accounts, patients", [(1, [1, 2, 3, 4]), (2, [1, 4]), (3, [])])
def test_diagnosis_summary_has_the_patients_of_the_cohort(coded, min_accounts, patients):
    assert sorted(r[0] for r in diagnoses.diagnosis_summary(coded, min_accounts).collect()) == patients
    assert sorted(r[0] for r in diagnoses.qualified_cohort(coded, min_accounts).collect()) == patients


# ---------------------------------------------------------------- vitals

def encounter(key, patient, date, grams=None, visit_type="Office Visit"):
    return (key, patient, date, date, None, 1, visit_type, grams, None, None)


def test_latest_vitals_cutoff_nulls_and_ties(spark):
    rows = [
        encounter(1, 1, 20230228, 70500), encounter(2, 1, 20230301, 80000),
        encounter(3, 2, 20230101, None), encounter(4, 2, 20220101, 60000),
        encounter(5, 3, 20230101, 70000), encounter(6, 3, 20230101, 71000),
    ]
    got = {r["PatientKey"]: r["WeightInKg"] for r in
           features.latest_vitals(frame(spark, "encounter_fact", rows)).collect()}
    assert got == {1: Decimal("70.500"), 2: None, 3: Decimal("71.000")}


# ---------------------------------------------------------------- frailty

def test_latest_frailty_score_wins_even_after_the_study(spark):
    rows = [(7, 1, "FRAILTY", 20220101, dt.date(2022, 1, 1), "0.10 (pct = 10)"),
            (7, 1, "FRAILTY", 20240101, dt.date(2024, 1, 1), "0.30 (pct = 90)"),
            (7, 1, "FRAILTY_OLD", 20240601, dt.date(2024, 6, 1), "0.99 (pct = 99)")]
    got = features.frailty_score(frame(spark, "patient_attribute_value_dim", rows)).collect()
    assert [(r["Score"], r["Percentile"]) for r in got] == [("0.30 ", "90")]


SCORE_TEXT = [
    ("0.21 (pct = 85)", "0.21 ", "85"),
    ("0.21(pct=85)", "0.21", "5"),
    ("0.21 (85)", "0.21 ", ".21 (85"),
    ("0.21 (pct = )", "0.21 ", ""),
    ("0.21 (pct = 85", "0.21 ", None),
    ("pending", None, None),
    (None, None, None),
]


def test_positional_score_text(spark):
    rows = [(i, 1, "FRAILTY", 20220101, dt.date(2022, 1, 1), text) for i, (text, _, _) in enumerate(SCORE_TEXT)]
    got = {r["PatientDurableKey"]: (r["Score"], r["Percentile"])
           for r in features.frailty_score(frame(spark, "patient_attribute_value_dim", rows)).collect()}
    assert got == {i: (score, pct) for i, (_, score, pct) in enumerate(SCORE_TEXT)}


@pytest.mark.parametrize("text", ["0.21 (pct = 85", "pending"])
def test_strict_score_text_fails(spark, text):
    rows = [(1, 1, "FRAILTY", 20220101, dt.date(2022, 1, 1), text)]
    with pytest.raises(Exception, match="frailty"):
        features.frailty_score(frame(spark, "patient_attribute_value_dim", rows), strict=True).collect()


# ---------------------------------------------------------------- medications and procedures

def test_medication_flags_three_states(spark):
    rows = [
        (1, 1, 20230228, "Tiotropium", "Inhalation"),     # on the study end: excluded
        (2, 2, 20220101, "budesonide", "Nasal"),          # nasal: excluded
        (3, 3, 20220101, "salmeterol", None),             # unknown route: excluded
        (4, 4, 20220101, "metformin", "Oral"),
        (5, 5, 20220101, "BUDESONIDE", "inhalation"),
        (6, 6, 20220101, "budesonide and salmeterol", "Inhalation"),
    ]
    got = {r["PatientKey"]: (r["LAMA"], r["LABA"], r["ICS"]) for r in
           features.medication_flags(frame(spark, "medication_order_fact", rows)).collect()}
    assert got == {4: ("N", "N", "N"), 5: ("N", "N", "Y"), 6: ("N", "Y", "Y")}


def test_procedure_history_first_match_and_cutoff(spark):
    rows = [
        (1, 1, 20220101, "CT chest and pulmonary function test"),
        (2, 2, 20220101, "CT Chest w/o contrast"), (2, 3, 20230227, "ct chest"), (2, 4, 20230228, "CT CHEST"),
        (3, 5, 20220101, "Knee X-ray"),
    ]
    got = {r["PatientKey"]: tuple(r)[1:] for r in
           features.procedure_history(frame(spark, "procedure_fact", rows)).collect()}
    assert got == {1: ("Y", 20220101, "N", None), 2: ("Y", 20230227, "N", None)}


# ---------------------------------------------------------------- follow-up visits

def test_cohort_visits_window_repeats_and_unknown_types(spark):
    rows = [encounter(1, 1, 20230228), encounter(2, 1, 20230301), encounter(3, 1, 20240229),
            encounter(4, 1, 20240301), encounter(5, 1, 20230601, visit_type=None), encounter(6, 2, 20230601)]
    cohort = spark.createDataFrame([(1,), (1,)], "PatientKey bigint")
    got = visits.cohort_visits(frame(spark, "encounter_fact", rows), cohort)
    assert got.columns == ["PatientKey", "DateKey", "PrimaryDiagnosisKey", "EncounterKey", "VisitType", "EndDateKey"]
    assert sorted(r["EncounterKey"] for r in got.collect()) == [2, 3]


# ---------------------------------------------------------------- flowsheet

def line(doc, n, ref, **measures):
    cols = ["VTL_BMI", "VTL_HEIGHT", "VTL_WEIGHT", "VTL_CIRCUM", "VTL_PULSE", "VTL_SYSTOLIC_BP",
            "VTL_DIASTOLIC_BP", "VTL_TEMP", "VTL_RESP", "VTL_SPO2"]
    values = [measures.get(c) for c in cols]
    return (doc, Decimal("66000.01"), n, ref, dt.datetime(2023, 1, 1, 9, 30), *values)


def test_measures_converted_and_formatted(spark):
    lines = frame(spark, "docs_rcvd_vtls", [
        line(1, 1, "R1", VTL_HEIGHT=Decimal("170"), VTL_WEIGHT=Decimal("70"), VTL_CIRCUM=Decimal("55"),
             VTL_TEMP=Decimal("37"), VTL_PULSE=72),
        line(1, 2, "R2", VTL_SYSTOLIC_BP=120, VTL_DIASTOLIC_BP=80),
        line(1, 3, "R3", VTL_SYSTOLIC_BP=120),
        line(1, 4, "R4"),
    ])
    got = {(r["LINE"], r["TYPEABBREVIATION"]): r["VALUE"] for r in flowsheet.normalize_vitals(lines).collect()}
    assert got == {
        (1, "HEIGHT"): "66.93", (1, "WEIGHT"): "2469.18", (1, "CIRCUMF"): "21.65", (1, "TEMP"): "98.60",
        (1, "PULSE"): "72.00", (2, "BP"): "120/80", (3, "BP"): "*Unspecified",
    }


def widened(column: str) -> StructType:
    return StructType([StructField(f.name, DecimalType(24, 4)) if f.name == column else f
                       for f in table_schema("docs_rcvd_vtls").fields])


def test_lenient_cast_overflow_gives_no_row(spark):
    lines = frame(spark, None, [line(1, 1, "R1", VTL_WEIGHT=Decimal(10) ** 15, VTL_PULSE=60)], widened("VTL_WEIGHT"))
    assert [r["TYPEABBREVIATION"] for r in flowsheet.normalize_vitals(lines).collect()] == ["PULSE"]


def test_strict_cast_overflow_fails(spark):
    lines = frame(spark, None, [line(1, 1, "R1", VTL_BMI=Decimal(10) ** 17)], widened("VTL_BMI"))
    with pytest.raises(ArithmeticException):
        flowsheet.normalize_vitals(lines).collect()


def link(doc, reading, src_type, org, data_type=7):
    return (doc, reading, data_type, src_type, org)


def test_source_rules(spark):
    links = frame(spark, "docs_rcvd_dedup_lnk", [
        link(1, "A", 400, 5), link(1, "A", 400, 6),
        link(1, "B", None, 5),
        link(1, "C", 400, 5), link(1, "C", None, 5),
        link(1, "D", 400, 5), link(1, "D", 100, 6),
        link(1, "E", 100, 5), link(1, "E", 100, None),
        link(1, "F", 100, None),
        link(1, "G", 400, 5, data_type=3), link(1, None, 400, 5),
    ])
    got = {r[0]: (r[1], r[2]) for r in flowsheet.source_provenance(links).collect()}
    assert got == {"A": ("1|3", 1), "B": (None, None), "C": ("1|2|5", 0), "D": ("1|2|multiple", 0),
                   "E": ("1|2|5", 0), "F": ("1|2", 1)}


def test_slice_changes_the_source(spark):
    links = frame(spark, "docs_rcvd_dedup_lnk", [link(20, "R", 100, 5), link(21, "R", 100, 6)])
    assert flowsheet.source_provenance(links, lower=10, upper=20).collect()[0]["SOURCEID"] == "1|2|5"
    assert flowsheet.source_provenance(links).collect()[0]["SOURCEID"] == "1|2|multiple"


def test_key_range_is_lower_exclusive_upper_inclusive(spark):
    docs = frame(spark, "docs_rcvd", [(10, "p", 51, None), (11, "p", 51, None), (20, "p", 51, None),
                                      (21, "p", 51, None)])
    assert sorted(r[0] for r in key_range_scan(docs, "DOCUMENT_ID", 10, 20).collect()) == [11, 20]
    assert key_range_scan(docs, "DOCUMENT_ID", 20, 10).count() == 0


def test_extract_drops_dead_headers_and_unsourced_readings(spark):
    tables = Tables.from_frames(spark, {
        "docs_rcvd_vtls": frame(spark, "docs_rcvd_vtls", [
            line(1, 1, "R1", VTL_PULSE=70), line(2, 1, "R2", VTL_PULSE=71), line(3, 1, "R3", VTL_PULSE=72),
            line(4, 1, "R4", VTL_PULSE=73), line(5, 1, "R5", VTL_PULSE=74)]),
        "docs_rcvd": frame(spark, "docs_rcvd", [(1, "P1", 51, None), (2, "P2", 50, None), (3, "P3", 51, 1),
                                                 (4, "P4", 51, None), (5, "P5", 51, None)]),
        "docs_rcvd_dedup_lnk": frame(spark, "docs_rcvd_dedup_lnk", [
            link(1, "R1", 100, 9), link(2, "R2", 100, 9), link(3, "R3", 100, 9),
            link(4, "R4", 100, 9, data_type=3), link(5, "R5", None, 9)]),
    })
    got = as_dicts(flowsheet.flowsheet_extract(tables))
    assert [(r["PATIENTID"], r["SOURCEID"], r["SOURCEIDTYPE"], r["FLOWSHEETROWID"], r["NUMERICVALUE"], r["COMMENT"])
            for r in got] == [("P1", "1|2|9", 0, "8", Decimal("70.00"), "")]


def test_frailty_trend_skips_unparseable_entries(spark):
    rows = [(7, 1, "FRAILTY", 20220101, dt.date(2022, 1, 1), "0.10 (pct = 10)"),
            (7, 1, "FRAILTY", 20230101, dt.date(2023, 1, 1), "pending"),
            (7, 1, "FRAILTY", 20240101, dt.date(2024, 1, 1), "0.30 (pct = 90)"),
            (7, 1, "FRAILTY", 20240101, dt.date(2024, 1, 1), "0.25 (pct = 80)"),
            (8, 1, "FRAILTY", 20220101, dt.date(2022, 1, 1), "0,40 (pct = 95)"),
            (9, 1, "FRAILTY", 20220101, None, "0.50 (pct = 99)")]
    got = [r.asDict() for r in features.frailty_score_trend(frame(spark, "patient_attribute_value_dim", rows)).collect()]
    assert len(got) == 1
    row = got[0]
    assert (row["PatientDurableKey"], row["FirstDate"], row["FirstScore"], row["LatestDate"], row["LatestScore"],
            row["Entries"]) == (7, dt.date(2022, 1, 1), 0.10, dt.date(2024, 1, 1), 0.30, 3)
    assert abs(row["Change"] - 0.20) < 1e-12


def test_stale_days_do_not_depend_on_the_session_time_zone(spark):
    # Half a year apart, with a change to summer time in between.
    lines = spark.sql("SELECT 1L DOCUMENT_ID, id LINE, 5L VTL_REF_ID, "
                      "IF(id = 0, TIMESTAMP_NTZ'2021-01-10 00:30:00', TIMESTAMP_NTZ'2022-07-10 00:30:00') VTL_DATETIME FROM range(2)")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for name in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", name)
            assert [r.DaysBefore for r in flowsheet.stale_readings(lines).collect()] == [546]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_only_plain_numbers_are_scores(spark):
    texts = ["0.21 ", "1", ".5", "2.", "-1", "NaN", "inf", "1d", "1e3", "0,2", "", " ", None, "1\n2", "٣"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in rows.select(number_in("t")).collect()] == [0.21, 1.0, 0.5, 2.0, -1.0] + [None] * 10

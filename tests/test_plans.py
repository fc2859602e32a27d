"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import pytest

from cohortkit import jobs
from cohortkit.plans import diagnoses, features, flowsheet, visits
from cohortkit.sources.tables import Tables

# Jobs that write their result return a plan that reads it back, so their rows are planned here before the write.
WRITTEN = {
    "cohort_features": features.cohort_features,
    "flowsheet_extract": flowsheet.flowsheet_extract,
    "dropped_vitals_lines": flowsheet.dropped_vitals_lines,
    "cohort_visits": lambda t: visits.cohort_visits(
        t["encounter_fact"], diagnoses.qualified_cohort(diagnoses.diagnosis_events(t))),
}
PLANNED = ["latest_vitals", "frailty_score",
           "source_provenance", "measure_value_profile", "approx_distinct_patients_per_measure",
           "vitals_key_range", "recent_visits", "cohort_size_per_code",
           "document_measure_counts", "unit_slip_model", "frailty_score_trend", "document_link_components",
           "code_variant_audit", "stale_readings", "approx_measure_quantiles",
           "cohort_comorbidities", "matched_controls", "hospital_readmissions", "followup_by_frailty",
           "patient_daily_vitals", "cohort_features_history"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def check_plan(text, name):
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in text, f"{name} plans {banned}"


@pytest.mark.parametrize("name", PLANNED)
def test_no_python_udf_or_cartesian_product(spark, sf0001, name):
    check_plan(plan_text(getattr(jobs, name)(spark, sf0001)), name)


@pytest.mark.parametrize("name", WRITTEN)
def test_written_rows_have_no_python_udf_or_cartesian_product(spark, sf0001, name):
    text = plan_text(WRITTEN[name](Tables.open(spark, sf0001)))
    assert "Join" in text
    check_plan(text, name)


def test_summary_reads_accounts_and_bridge_once(spark, sf0001):
    text = plan_text(jobs.diagnosis_summary(spark, sf0001))
    assert text.count("ReadSchema") == 3  # accounts, bridge and terminology


def test_summary_shuffles_events_twice(spark, sf0001):
    text = plan_text(jobs.diagnosis_summary(spark, sf0001))
    after_join = text.split("Join")[0]
    assert after_join.count("Exchange hashpartitioning") == 2


def test_large_accounts_are_filtered_before_their_shuffle(spark, sf001):
    """With broadcasts off, only accounts with a study combination are shuffled, whatever the size of the bridge."""
    expected = sorted(jobs.diagnosis_events(spark, sf001).collect())
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0",
    }
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        events = jobs.diagnosis_events(spark, sf001)
        text = plan_text(events)
        assert sorted(events.collect()) == expected
    finally:
        for key in settings:
            spark.conf.unset(key)
    filters = [line for line in text.splitlines() if "might_contain" in line]
    assert len(filters) == 1 and "CodingDateKey" in filters[0]


@pytest.mark.parametrize("name", ["latest_vitals", "frailty_score", "recent_visits"])
def test_latest_rows_are_limited_before_the_shuffle(spark, sf0001, name):
    df = getattr(jobs, name)(spark, sf0001)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan_text(df)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "WindowGroupLimit" in text and "Partial" in text


def test_document_slice_reaches_the_scan(spark, sf0001):
    text = plan_text(jobs.vitals_key_range(spark, sf0001))
    assert "PushedFilters: [IsNotNull(DOCUMENT_ID), GreaterThan(DOCUMENT_ID,0), LessThanOrEqual(DOCUMENT_ID," in text


def test_feature_scans_read_only_needed_columns(spark, sf0001):
    text = plan_text(jobs.medication_flags(spark, sf0001))
    assert "ReadSchema: struct<PatientKey:bigint,OrderedDateKey:int,GenericName:string,Route:string>" in text

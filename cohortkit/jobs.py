"""Runnable jobs: each takes a SparkSession and the folder holding the source
tables (or `catalog:<database>`) and returns the job's result as a DataFrame, with the study
defaults. Cohort jobs take other `settings`, slice jobs the `bounds` of a slice.

These are the entry points a scheduler or the command line calls; the
functions in `cohortkit.plans` are the composable DataFrame transformations
behind them, taking tables and parameters.

Jobs whose result other processes consume (the feature table, the measurement
rows, the eligible-patient list and the visits built from it, the quarantine
tables and the load audit) also write it as a new run of a stored table and
return the rows of that run. Reports derived from those results use the
plans directly, so they write nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortkit.plans import (
    audits,
    completeness,
    controls,
    diagnoses,
    document_links,
    features,
    flowsheet,
    followup,
    history,
    models,
    outages,
    release,
    sketches,
    stays,
    stored_tables,
    timeline,
    unplanned,
    visits,
)
from cohortkit.settings import DEFAULT_COHORT, DEFAULT_FLOWSHEET, CohortSettings
from cohortkit.sources import catalog
from cohortkit.sources.ranges import key_range_scan, kth_smallest_distinct
from cohortkit.sources.stores import materialize, output_path, publish, run_location
from cohortkit.sources.tables import Tables
from cohortkit.streaming import cohort as cohort_stream
from cohortkit.streaming import deliveries as delivery_stream
from cohortkit.streaming import flowsheet as flowsheet_stream


def _tables(spark: SparkSession, data_dir: str) -> Tables:
    return Tables.open(spark, data_dir)


def _events(t: Tables, settings=DEFAULT_COHORT) -> DataFrame:
    return diagnoses.diagnosis_events(t, settings)


def _followups(t: Tables, settings: CohortSettings = DEFAULT_COHORT) -> DataFrame:
    return t.within("encounter_fact", settings.followup_start, settings.followup_end)


def _published(spark: SparkSession, job: str, data_dir: str, rows: DataFrame,
               settings: CohortSettings = DEFAULT_COHORT) -> DataFrame:
    """Write `rows` as the new run of `job`'s result table and return that run.

    Other settings than the study's have a table of their own.
    """
    source = data_dir if settings == DEFAULT_COHORT else f"{data_dir} {settings}"
    return publish(rows, output_path(spark, job, source))


# ---------------------------------------------------------------- cohort selection

def diagnosis_events(spark: SparkSession, data_dir: str,
                     settings: CohortSettings = DEFAULT_COHORT) -> DataFrame:
    return _events(_tables(spark, data_dir), settings)


def qualified_cohort(spark: SparkSession, data_dir: str,
                     settings: CohortSettings = DEFAULT_COHORT) -> DataFrame:
    """The eligible-patient list, written as a table that the visit job reads."""
    cohort = diagnoses.qualified_cohort(_events(_tables(spark, data_dir), settings), settings.min_accounts)
    return _published(spark, "qualified_cohort", data_dir, cohort, settings)


def diagnosis_summary(spark: SparkSession, data_dir: str,
                      settings: CohortSettings = DEFAULT_COHORT) -> DataFrame:
    return diagnoses.diagnosis_summary(_events(_tables(spark, data_dir), settings), settings.min_accounts)


def single_account_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnoses.single_account_patients(_events(_tables(spark, data_dir)))


def monthly_new_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnoses.monthly_new_diagnoses(_events(_tables(spark, data_dir)))


def cohort_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnoses.cohort_attrition(_tables(spark, data_dir))


def cohort_size_per_code(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnoses.cohort_size_per_code(_tables(spark, data_dir))


def account_code_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnoses.account_code_lists(_tables(spark, data_dir))


def cohort_comorbidities(spark: SparkSession, data_dir: str,
                         settings: CohortSettings = DEFAULT_COHORT) -> DataFrame:
    """Which other diagnoses are more common in the cohort than among other billed patients."""
    return diagnoses.cohort_comorbidities(_tables(spark, data_dir), settings)


def matched_controls(spark: SparkSession, data_dir: str,
                     settings: CohortSettings = DEFAULT_COHORT) -> DataFrame:
    """A comparison patient of the same sex and age for each cohort patient."""
    return controls.matched_controls(_tables(spark, data_dir), settings)


def code_variant_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnoses.code_variant_audit(_tables(spark, data_dir), DEFAULT_COHORT.codes)


# ---------------------------------------------------------------- features

def latest_vitals(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.latest_vitals(_tables(spark, data_dir).within("encounter_fact", end=DEFAULT_COHORT.cutoff))


def recent_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.recent_visits(_tables(spark, data_dir)["encounter_fact"], DEFAULT_COHORT.cutoff, 3)


def cohort_vitals_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.cohort_vitals_as_of(_tables(spark, data_dir), DEFAULT_COHORT.cutoff)


def area_deprivation(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return features.area_deprivation(t["patient_dim"], t["area_deprivation_index_fact"])


def frailty_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.frailty_score(_tables(spark, data_dir)["patient_attribute_value_dim"])


def frailty_score_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.frailty_score(_tables(spark, data_dir)["patient_attribute_value_dim"],
                                  cutoff=DEFAULT_COHORT.cutoff)


def frailty_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.frailty_history(_tables(spark, data_dir)["patient_attribute_value_dim"])


def frailty_score_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.frailty_score_trend(_tables(spark, data_dir)["patient_attribute_value_dim"])


def frailty_parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unusable frailty entries, written to a quarantine table."""
    failures = features.frailty_parse_failures(_tables(spark, data_dir)["patient_attribute_value_dim"])
    return _published(spark, "frailty_parse_failures", data_dir, failures)


def medication_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.medication_flags(_tables(spark, data_dir)["medication_order_fact"])


def qualifying_medication_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.qualifying_medication_orders(_tables(spark, data_dir)["medication_order_fact"])


def procedure_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.procedure_events(_tables(spark, data_dir)["procedure_fact"])


def procedure_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.procedure_history(_tables(spark, data_dir)["procedure_fact"])


def latest_procedure_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.latest_procedure_per_category(_tables(spark, data_dir)["procedure_fact"])


def _cohort_features(spark: SparkSession, data_dir: str,
                     settings: CohortSettings = DEFAULT_COHORT) -> DataFrame:
    return features.cohort_features(_tables(spark, data_dir), settings)


def cohort_features(spark: SparkSession, data_dir: str,
                    settings: CohortSettings = DEFAULT_COHORT) -> DataFrame:
    """The feature table, written as a new run that replaces the previous one."""
    return _published(spark, "cohort_features", data_dir, _cohort_features(spark, data_dir, settings), settings)


def cohort_features_as_of(spark: SparkSession, data_dir: str,
                          settings: CohortSettings = DEFAULT_COHORT) -> DataFrame:
    settings = settings.with_(frailty_cutoff=settings.cutoff)
    return features.cohort_features(_tables(spark, data_dir), settings)


def cohort_features_history(spark: SparkSession, data_dir: str,
                            settings: CohortSettings = DEFAULT_COHORT) -> DataFrame:
    """The feature table as of each month end of the study, for trends."""
    return history.cohort_features_history(_tables(spark, data_dir), settings)


def code_cohort_features(spark: SparkSession, data_dir: str) -> DataFrame:
    settings = DEFAULT_COHORT.with_(codes=("F41.0", "F41.1"))
    return features.cohort_features(_tables(spark, data_dir), settings)


def cohort_feature_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.cohort_feature_completeness(_cohort_features(spark, data_dir))


def cohort_flag_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.cohort_flag_summary(_cohort_features(spark, data_dir))


def duplicate_person_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.duplicate_person_versions(_tables(spark, data_dir))


# ---------------------------------------------------------------- follow-up visits

def _cohort_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    cohort = diagnoses.qualified_cohort(_events(t), DEFAULT_COHORT.min_accounts)
    return visits.cohort_visits(_followups(t), cohort)


def cohort_visits(spark: SparkSession, data_dir: str,
                  settings: CohortSettings = DEFAULT_COHORT) -> DataFrame:
    """Follow-up visits of the eligible-patient list that `qualified_cohort` writes, written as a table."""
    eligible = qualified_cohort(spark, data_dir, settings)
    followups = visits.cohort_visits(_followups(_tables(spark, data_dir), settings), eligible, settings)
    return _published(spark, "cohort_visits", data_dir, followups, settings)


def cohort_visit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return visits.cohort_visit_counts(_cohort_visits(spark, data_dir))


def followup_visit_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return visits.followup_visit_type_summary(_cohort_visits(spark, data_dir))


def followup_by_frailty(spark: SparkSession, data_dir: str,
                        settings: CohortSettings = DEFAULT_COHORT) -> DataFrame:
    """How often cohort patients of each frailty level return, for the codes and dates of `settings`."""
    return followup.followup_by_frailty(_tables(spark, data_dir), settings)


def hospital_readmissions(spark: SparkSession, data_dir: str,
                          settings: CohortSettings = DEFAULT_COHORT) -> DataFrame:
    """Every hospital stay, and whether the patient was back within 30 days."""
    t = _tables(spark, data_dir)
    return stays.hospital_readmissions(
        t["encounter_fact"], diagnoses.qualified_cohort(_events(t, settings), settings.min_accounts))


# ---------------------------------------------------------------- flowsheet

def _median_slice(df: DataFrame) -> tuple[int, int | None]:
    """The slice (0, lower median of the distinct document ids]."""
    return 0, kth_smallest_distinct(df, "DOCUMENT_ID")


def vitals_key_range(spark: SparkSession, data_dir: str,
                     bounds: tuple[int, int] | None = None) -> DataFrame:
    lines = _tables(spark, data_dir)["docs_rcvd_vtls"]
    lower, upper = bounds or _median_slice(lines)
    return key_range_scan(lines, "DOCUMENT_ID", lower, upper)


def live_vitals_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return flowsheet.live_vitals_lines(t["docs_rcvd_vtls"], t["docs_rcvd"])


def vitals_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return flowsheet.vitals_links(_tables(spark, data_dir)["docs_rcvd_dedup_lnk"])


def normalize_vitals(spark: SparkSession, data_dir: str) -> DataFrame:
    return flowsheet.normalize_vitals(_tables(spark, data_dir)["docs_rcvd_vtls"])


def converted_vitals_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    return flowsheet.converted_vitals_wide(_tables(spark, data_dir)["docs_rcvd_vtls"])


def implausible_vitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Implausible weights and temperatures, written to a quarantine table."""
    flagged = flowsheet.implausible_vitals(_tables(spark, data_dir)["docs_rcvd_vtls"])
    return _published(spark, "implausible_vitals", data_dir, flagged)


def source_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    return flowsheet.source_provenance(_tables(spark, data_dir)["docs_rcvd_dedup_lnk"])


def source_provenance_range(spark: SparkSession, data_dir: str,
                            bounds: tuple[int, int] | None = None) -> DataFrame:
    links = _tables(spark, data_dir)["docs_rcvd_dedup_lnk"]
    lower, upper = bounds or _median_slice(links)
    return flowsheet.source_provenance(links, DEFAULT_FLOWSHEET.link_data_types, lower, upper)


def readings_spanning_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return flowsheet.readings_spanning_documents(_tables(spark, data_dir)["docs_rcvd_dedup_lnk"])


def _extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return flowsheet.flowsheet_extract(_tables(spark, data_dir))


def flowsheet_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flowsheet measurement rows, written as the output table."""
    return _published(spark, "flowsheet_extract", data_dir, _extract(spark, data_dir))


def flowsheet_extract_range(spark: SparkSession, data_dir: str,
                            bounds: tuple[int, int] | None = None) -> DataFrame:
    t = _tables(spark, data_dir)
    lower, upper = bounds or _median_slice(t["docs_rcvd_vtls"])
    return flowsheet.flowsheet_extract(t, DEFAULT_FLOWSHEET.with_(lower=lower, upper=upper))


def document_link_components(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return document_links.document_link_components(t["docs_rcvd_vtls"], t["docs_rcvd_dedup_lnk"])


def dropped_vitals_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that give no flowsheet row, written to a quarantine table with their reason."""
    return _published(spark, "dropped_vitals_lines", data_dir, flowsheet.dropped_vitals_lines(_tables(spark, data_dir)))


def document_measure_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return flowsheet.document_measure_counts(_tables(spark, data_dir))


def stale_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return flowsheet.stale_readings(_tables(spark, data_dir)["docs_rcvd_vtls"], 365)


def measure_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return flowsheet.measure_value_profile(_extract(spark, data_dir))


def measures_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return flowsheet.measures_by_source(_extract(spark, data_dir))


def patient_measure_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return flowsheet.patient_measure_history(_extract(spark, data_dir))


def daily_measure_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized vital rows per day taken and measure, over the whole lines table."""
    return flowsheet_stream.daily_measure_counts(_tables(spark, data_dir)["docs_rcvd_vtls"])


def latest_measure_per_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    return flowsheet.latest_measure_per_patient(_extract(spark, data_dir))


def patient_daily_vitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The median of each vital sign per outside patient and day, for analysis."""
    return flowsheet.patient_daily_vitals(_tables(spark, data_dir))


# ---------------------------------------------------------------- approximate reports

def approx_distinct_patients_per_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_distinct_patients_per_measure(_extract(spark, data_dir))


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_measure_quantiles(_extract(spark, data_dir))


def approx_top_source_organisations(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_top_source_organisations(_tables(spark, data_dir)["docs_rcvd_dedup_lnk"])


# ---------------------------------------------------------------- research tables

def unplanned_care_by_frailty(spark: SparkSession, data_dir: str,
                              settings: CohortSettings = DEFAULT_COHORT) -> DataFrame:
    """Share of each frailty band that is still free of unplanned care on each day of follow-up."""
    return unplanned.unplanned_care_by_frailty(_tables(spark, data_dir), settings)


def unplanned_care_hazard(spark: SparkSession, data_dir: str,
                          settings: CohortSettings = DEFAULT_COHORT) -> DataFrame:
    """How much frailty, age and sex raise the risk of unplanned care in the follow-up year."""
    return unplanned.unplanned_care_hazard(_tables(spark, data_dir), settings)


def sender_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spells of more than 30 days in which a sending organisation delivered nothing."""
    return outages.silent_spells(outages.delivery_days(_tables(spark, data_dir)["docs_rcvd_delivery"]))


def vitals_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of a month's readings have arrived after how many months."""
    t = _tables(spark, data_dir)
    return completeness.vitals_completeness(t["docs_rcvd_vtls"], t["docs_rcvd_delivery"])


def cohort_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table without what identifies patients.

    The key from study id to patient is written to a table of its own, which must not be shared.
    """
    rows = materialize(cohort_features_as_of(spark, data_dir))
    ids = _published(spark, "cohort_release_key", data_dir, release.study_ids(rows))
    return _published(spark, "cohort_release", data_dir, release.cohort_release(rows, ids))


def patient_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every person's events in date order, and those without a person or a real day to a quarantine table."""
    events = materialize(timeline.dated_events(_tables(spark, data_dir)))
    usable = "DurableKey IS NOT NULL AND EventDate IS NOT NULL"
    _published(spark, "patient_timeline_quarantine", data_dir, events.where(f"NOT ({usable})"))
    return _published(spark, "patient_timeline", data_dir, timeline.in_order(timeline.with_gaps(events.where(usable))))


# ---------------------------------------------------------------- models

def frailty_score_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.frailty_score_model(_tables(spark, data_dir))


def followup_visit_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features and follow-up visits of one cohort, selected once and checkpointed."""
    t = _tables(spark, data_dir)
    summary = materialize(diagnoses.diagnosis_summary(_events(t), DEFAULT_COHORT.min_accounts))
    cohort_rows = features.cohort_features_from_summary(t, summary, with_frailty=False)
    followups = visits.cohort_visits(_followups(t), summary.select("PatientKey"))
    return models.followup_visit_model(cohort_rows, followups)


def unit_slip_model(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return models.unit_slip_model(t["docs_rcvd_vtls"], t["docs_rcvd"])


# ---------------------------------------------------------------- stored tables

def cohort_features_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge this run's cohort feature rows into the stored table on PatientKey; return the table."""
    location = run_location(spark, "cohort_features_upsert", data_dir)
    return stored_tables.upsert_by_key(spark, f"{location}/table", _cohort_features(spark, data_dir), ["PatientKey"])


def flowsheet_merge_by_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the stored flowsheet rows of every changed document; return the table."""
    location = run_location(spark, "flowsheet_merge_by_document", data_dir)
    return stored_tables.replace_by_group(spark, f"{location}/table", _extract(spark, data_dir),
                                          ["NUMERICBASEID"])


def flowsheet_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all documents slice by slice, resuming after finished slices; return the output."""
    location = run_location(spark, "flowsheet_backfill", data_dir)
    return stored_tables.backfill_by_slices(spark, _tables(spark, data_dir), location)


def flowsheet_backfill_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all documents in slices cut by document group, so the slices add up to the full extraction."""
    location = run_location(spark, "flowsheet_backfill_components", data_dir)
    return stored_tables.backfill_by_groups(spark, _tables(spark, data_dir), location)


# ---------------------------------------------------------------- data quality

def table_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-table load figures, written to a report table."""
    return _published(spark, "table_load_audit", data_dir, audits.table_load_audit(_tables(spark, data_dir)))


def dangling_references(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.dangling_references(_tables(spark, data_dir))


def invalid_date_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.invalid_date_keys(_tables(spark, data_dir))


def publish_source_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the source tables in the default catalog database, split by month or document range."""
    return catalog.publish_source_tables(_tables(spark, data_dir), run_location(spark, "source_tables", data_dir))


# ---------------------------------------------------------------- streams
#
# Each stream job drives its streaming query over what has arrived (the
# availableNow trigger) into a stored table under the session's store folder,
# then returns that table. Calling it again resumes from the checkpoint.

def qualified_cohort_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort_stream.run_qualified_cohort(spark, data_dir, run_location(spark, "qualified_cohort_stream", data_dir))


def frailty_score_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort_stream.run_frailty_score(spark, data_dir, run_location(spark, "frailty_score_stream", data_dir))


def source_provenance_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return flowsheet_stream.run_source_provenance(
        spark, data_dir, run_location(spark, "source_provenance_stream", data_dir))


def flowsheet_extract_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return flowsheet_stream.run_flowsheet_extract(
        spark, data_dir, run_location(spark, "flowsheet_extract_stream", data_dir))


def daily_measure_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return flowsheet_stream.run_daily_measure_counts(
        spark, data_dir, run_location(spark, "daily_measure_counts_stream", data_dir))


def sender_outages_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery_stream.run_sender_outages(spark, data_dir, run_location(spark, "sender_outages_stream", data_dir))


def latest_measure_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return flowsheet_stream.run_latest_measure(spark, data_dir, run_location(spark, "latest_measure_stream", data_dir))

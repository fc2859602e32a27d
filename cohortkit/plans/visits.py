"""Follow-up encounters of a cohort.

The encounters of the follow-up year are filtered in the scan (the date range
is pushed to Parquet), then kept when their patient is a cohort member. The
cohort is a list of patient keys; a key listed twice still yields each
encounter once (a semi join, not an inner join).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.operators.joins import KeySet
from cohortkit.settings import DEFAULT_COHORT, CohortSettings
from cohortkit.sources.stores import materialize

VISIT_COLUMNS = ["PatientKey", "DateKey", "PrimaryDiagnosisKey", "EncounterKey", "VisitType", "EndDateKey"]


def cohort_visits(encounters: DataFrame, cohort: DataFrame,
                  settings: CohortSettings = DEFAULT_COHORT) -> DataFrame:
    """Encounters of cohort patients in the follow-up window that have a known visit type.

    The cohort's keys are broadcast to the encounter scan, packed if there are
    many. Only keys beyond that bound are shuffled with the encounters (adaptive
    skew handling splits a patient with a very large share of them).
    """
    s = settings
    window = encounters.where(
        F.col("DateKey").between(s.followup_start, s.followup_end) & F.col("VisitType").isNotNull()
    ).select(*VISIT_COLUMNS)
    # Checkpointed first, so the size check and the join share one computation of the cohort.
    return KeySet(materialize(cohort.select("PatientKey")), "PatientKey").rows_of(window, "PatientKey")


def cohort_visit_counts(visits: DataFrame) -> DataFrame:
    """Per cohort patient and visit type: follow-up encounters, first and last date."""
    return visits.groupBy("PatientKey", "VisitType").agg(
        F.count(F.lit(1)).alias("Visits"),
        F.min("DateKey").alias("FirstDateKey"),
        F.max("DateKey").alias("LastDateKey"),
    )


def followup_visit_type_summary(visits: DataFrame) -> DataFrame:
    """Per visit type: follow-up encounters and distinct cohort patients.

    Distinct patients are counted from per-(type, patient) partial counts.
    """
    per_patient = visits.groupBy("VisitType", "PatientKey").agg(F.count(F.lit(1)).alias("n"))
    return per_patient.groupBy("VisitType").agg(
        F.sum("n").alias("Encounters"), F.count("PatientKey").alias("Patients")
    )

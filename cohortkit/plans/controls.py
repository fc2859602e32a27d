"""Comparison patients of the same sex and age for the cohort.

Cases and candidates of one sex and age are numbered, and equal numbers are
matched. A sex and age can hold a large share of all patients, so no task
numbers a whole group: each group is dealt into slots by a hash of the patient
key, rows are numbered within their slot, and the sizes of the slots before it
are added. The same tables therefore give the same pairs on every run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.plans.diagnoses import diagnosis_events, diagnosis_summary
from cohortkit.settings import DEFAULT_COHORT, CohortSettings
from cohortkit.sources.stores import materialize
from cohortkit.sources.tables import Tables

GROUP = ["Sex", "Age"]
SLOTS = 1024


def numbered(people: DataFrame) -> DataFrame:
    """`people` (PatientKey, Sex, Age, ...) with a Number from 1 up within each sex and age."""
    slotted = people.withColumn("Slot", F.pmod(F.xxhash64("PatientKey"), F.lit(SLOTS)))
    before = Window.partitionBy(*GROUP).orderBy("Slot").rowsBetween(Window.unboundedPreceding, -1)
    sizes = slotted.groupBy(*GROUP, "Slot").agg(F.count(F.lit(1)).alias("n"))
    offsets = sizes.select(*GROUP, "Slot", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("Before"))
    place = F.row_number().over(Window.partitionBy(*GROUP, "Slot").orderBy("PatientKey"))
    return slotted.withColumn("Place", place).join(offsets, [*GROUP, "Slot"]).withColumn(
        "Number", F.col("Before") + F.col("Place")
    ).drop("Slot", "Place", "Before")


def control_candidates(patients: DataFrame, events: DataFrame) -> DataFrame:
    """Patients of known sex and age of whom no version has a diagnosis event."""
    diagnosed = events.select("PatientKey").where("PatientKey IS NOT NULL").distinct()
    persons = patients.join(diagnosed, "PatientKey", "left_semi").select("DurableKey").where("DurableKey IS NOT NULL")
    known = patients.where(F.col("AgeInYears").isNotNull() & F.col("Sex").isNotNull())
    free = known.join(diagnosed, "PatientKey", "left_anti")
    # Patients without a durable key would all meet in one task of the second join.
    with_key = free.where("DurableKey IS NOT NULL").join(persons.distinct(), "DurableKey", "left_anti")
    columns = ["PatientKey", "Sex", F.col("AgeInYears").alias("Age")]
    return with_key.select(*columns).unionByName(free.where("DurableKey IS NULL").select(*columns))


def matched_controls(tables: Tables, settings: CohortSettings = DEFAULT_COHORT) -> DataFrame:
    """Each cohort patient with a recorded age and a control of equal sex and age, or NULL where none is left.

    No control serves two cases, and as many cases as possible are matched. A
    case of unknown sex has no control.
    """
    events = materialize(diagnosis_events(tables, settings))
    patients = tables["patient_dim"].select("PatientKey", "DurableKey", "Sex", "AgeInYears")
    cases = patients.where("AgeInYears IS NOT NULL").join(
        diagnosis_summary(events, settings.min_accounts), "PatientKey"
    ).select("PatientKey", "Sex", F.col("AgeInYears").alias("Age"), F.col("FirstBillingDate").alias("IndexDateKey"))
    cases = materialize(cases)
    controls = numbered(control_candidates(patients, events)).withColumnRenamed("PatientKey", "ControlPatientKey")
    matched = numbered(cases.where("Sex IS NOT NULL")).join(controls, [*GROUP, "Number"], "left").drop("Number")
    unmatched = cases.where("Sex IS NULL").withColumn("ControlPatientKey", F.lit(None).cast("bigint"))
    return matched.unionByName(unmatched).select("PatientKey", "Sex", "Age", "IndexDateKey", "ControlPatientKey")

"""Hospital stays joined from overlapping encounters, and returns to hospital.

A patient's encounters are first combined per first day, map-side. What is left
is at most one row per patient and calendar day, so the windows that join them
into stays stay small however many encounters a patient has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.functions.dates import date_of, key_of
from cohortkit.operators.joins import broadcast_if_small
from cohortkit.sources.stores import materialize

HOSPITAL = "Hospital Encounter"


def hospital_stays(encounters: DataFrame, visit_type: str = HOSPITAL) -> DataFrame:
    """PatientKey, first and last day (dates) and number of encounters of each stay.

    Encounters that share a day belong to one stay, also when only others link
    them. An encounter without a usable end lasts one day; one without a patient
    or a real first day is left out.
    """
    first, last = date_of("DateKey"), date_of("EndDateKey")
    days = encounters.where(
        (F.col("VisitType") == F.lit(visit_type)) & F.col("PatientKey").isNotNull()
    ).select("PatientKey", first.alias("First"), F.greatest(first, last).alias("Last")).where("First IS NOT NULL")
    starts = days.groupBy("PatientKey", "First").agg(F.max("Last").alias("Last"), F.count(F.lit(1)).alias("n"))

    in_order = Window.partitionBy("PatientKey").orderBy("First")
    reached = F.max("Last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(F.col("First") <= F.col("Reached"), 0).otherwise(1)
    numbered = starts.withColumn("Reached", reached).withColumn("Stay", F.sum(opens).over(in_order))
    return numbered.groupBy("PatientKey", "Stay").agg(
        F.min("First").alias("Admitted"), F.max("Last").alias("Discharged"), F.sum("n").alias("Encounters")
    ).drop("Stay")


def hospital_readmissions(encounters: DataFrame, cohort: DataFrame, within_days: int = 30,
                          visit_type: str = HOSPITAL) -> DataFrame:
    """Every hospital stay, the days until the patient's next one, and whether the patient is in `cohort`."""
    following = F.lead("Admitted").over(Window.partitionBy("PatientKey").orderBy("Admitted"))
    stays = hospital_stays(encounters, visit_type).withColumn("Days", F.date_diff(following, F.col("Discharged")))
    members = broadcast_if_small(materialize(cohort.select("PatientKey", F.lit("Y").alias("Member"))))
    return stays.join(members, "PatientKey", "left").select(
        "PatientKey",
        key_of("Admitted").alias("AdmitDateKey"),
        key_of("Discharged").alias("DischargeDateKey"),
        "Encounters",
        F.col("Days").alias("DaysToReadmission"),
        F.when(F.col("Days") <= within_days, "Y").otherwise("N").alias("Readmitted"),
        F.coalesce("Member", F.lit("N")).alias("InCohort"),
    )

"""How long cohort patients stay free of unplanned care in the follow-up year, and what raises their risk."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.functions.dates import date_of
from cohortkit.operators.joins import KeySet
from cohortkit.plans.diagnoses import diagnosis_events, qualified_cohort
from cohortkit.plans.features import frailty_of
from cohortkit.plans.followup import NO_BAND, frailty_tenths
from cohortkit.plans.hazards import fit_hazards
from cohortkit.settings import DEFAULT_COHORT, CohortSettings
from cohortkit.sources.stores import materialize
from cohortkit.sources.tables import Tables

UNPLANNED, DEATH = ("Urgent", "Emergency"), "Expired"


def first_outcomes(tables: Tables, patients: DataFrame, settings: CohortSettings = DEFAULT_COHORT) -> DataFrame:
    """Per patient with one: the day of the first unplanned encounter in follow-up, and the day of death.

    Days are counted from the first of follow-up. An encounter ends on the day it
    began if its end is missing, no real day or earlier. Encounters are filtered to the
    patients, and admissions to the few kinds that matter, before they meet.
    """
    start, end = (date_of(F.lit(key)) for key in (settings.followup_start, settings.followup_end))
    first = date_of("DateKey")
    encounters = KeySet(patients, "PatientKey").rows_of(tables["encounter_fact"], "PatientKey").select(
        "EncounterKey", "PatientKey", first.alias("First"), F.greatest(first, date_of("EndDateKey")).alias("Last")).where("First IS NOT NULL")
    admissions = tables["encounter_admission_fact"].select(
        "EncounterKey", F.col("AdmissionType").isin(*UNPLANNED).alias("Unplanned"), (F.col("DischargeDisposition") == DEATH).alias("Died")
    ).where("Unplanned OR Died")
    event = F.when(F.col("Unplanned") & F.col("First").between(start, end), F.date_diff("First", start))
    return encounters.join(admissions, "EncounterKey").groupBy("PatientKey").agg(
        F.min(event).alias("Event"), F.min(F.when(F.col("Died"), F.date_diff("Last", start))).alias("Death"))


def followed(tables: Tables, patients: DataFrame, settings: CohortSettings = DEFAULT_COHORT) -> DataFrame:
    """The patients alive at the start of follow-up, the day each leaves (NULL: stays to the end), and whether with an event.

    A patient leaves with the first unplanned encounter or after the day of death; on that day an event still counts.
    """
    outcomes = first_outcomes(tables, patients, settings)
    alive = patients.join(outcomes, "PatientKey", "left").where("Death IS NULL OR Death >= 0")
    return alive.select(*[alive[c] for c in patients.columns], F.least("Event", "Death").alias("Day"),
                        F.expr("coalesce(Event <= coalesce(Death, Event), false)").alias("HadEvent"))


def unplanned_care_by_frailty(tables: Tables, settings: CohortSettings = DEFAULT_COHORT) -> DataFrame:
    """Per frailty band and day with such events: patients at risk, events, and the share still free of unplanned care.

    This is the Kaplan-Meier estimate. Patients who died before follow-up are left
    out, and the others leave after their day of death. Patients and bands are those of
    `followup_by_frailty`. Patients are counted per band and day first, so the
    windows see a few thousand rows.
    """
    s = settings.with_(cutoff=settings.window_end, frailty_cutoff=settings.window_end)
    cohort = materialize(qualified_cohort(diagnosis_events(tables, s), s.min_accounts))
    band = F.coalesce(frailty_tenths("Score"), F.lit(NO_BAND)).alias("Band")
    patients = materialize(frailty_of(tables, cohort, s).select("PatientKey", band))
    counted = followed(tables, patients, s).groupBy("Band", "Day").agg(
        F.count(F.lit(1)).alias("Leaving"), F.count_if("HadEvent").alias("Events"))
    # Those who stay to the end have no day and come last.
    later = Window.partitionBy("Band").orderBy(F.col("Day").desc_nulls_first())
    days = counted.select("Band", "Day", "Events", F.sum("Leaving").over(later).alias("AtRisk")).where("Events > 0")
    free = F.product(1 - F.col("Events") / F.col("AtRisk")).over(Window.partitionBy("Band").orderBy("Day"))
    return days.select(F.when(F.col("Band") != NO_BAND, F.col("Band") / F.lit(10)).cast("decimal(2,1)").alias("FrailtyBand"),
                       "Day", "AtRisk", "Events", free.alias("ShareFree"))


def unplanned_care_hazard(tables: Tables, settings: CohortSettings = DEFAULT_COHORT) -> DataFrame:
    """How much a tenth of frailty score, ten years of age and male sex each multiply the risk of unplanned care.

    A proportional-hazards model over the patients of `unplanned_care_by_frailty`
    who have a frailty band and are recorded as female or male. The estimates are NULL where the
    patients do not determine them, for example if all are of one sex.
    """
    s = settings.with_(cutoff=settings.window_end, frailty_cutoff=settings.window_end)
    cohort = materialize(qualified_cohort(diagnosis_events(tables, s), s.min_accounts))
    known = frailty_of(tables, cohort, s, keep=("AgeInYears", "Sex")).where(
        frailty_tenths("Score").isNotNull() & F.col("Sex").isin("Female", "Male"))
    patients = materialize(known.select(
        "PatientKey", (F.btrim("Score", F.lit(" ")).cast("double") * 10).alias("Frailty"),
        (F.col("AgeInYears").cast("double") / 10).alias("Age"), (F.col("Sex") == "Male").cast("double").alias("Male")))
    return fit_hazards(followed(tables, patients, s), ["Frailty", "Age", "Male"])

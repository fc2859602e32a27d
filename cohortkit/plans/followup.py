"""How often cohort patients of each frailty level return in the follow-up year."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.plans.diagnoses import diagnosis_events, qualified_cohort
from cohortkit.plans.features import frailty_of
from cohortkit.plans.visits import cohort_visit_counts, cohort_visits
from cohortkit.settings import DEFAULT_COHORT, CohortSettings
from cohortkit.sources.stores import materialize
from cohortkit.sources.tables import Tables

NO_BAND = -1


def frailty_tenths(score: str | Column) -> Column:
    """A score text from 0 to 1 in whole tenths, rounded down; NULL for any other text.

    Read from the digits, so that a text of any length is never rounded up.
    """
    text = F.btrim(score, F.lit(" "))
    tenth = F.regexp_extract(text, r"\A0+\.([0-9])[0-9]*\z", 1)
    return (
        F.when(text.rlike(r"\A0*1(\.0+)?\z"), 10)
        .when(text.rlike(r"\A0+\z"), 0)
        .when(tenth != "", F.try_to_number(tenth, F.lit("9")).cast("int"))
    )


def followup_by_frailty(tables: Tables, settings: CohortSettings = DEFAULT_COHORT) -> DataFrame:
    """Per frailty band and visit type: patients, those with such a visit, and the visits.

    Patients are those of the feature table, with the frailty score as of the
    end of the coding window. A band is the score rounded down to one decimal,
    NULL for a missing or unreadable score. Each band that has patients is
    paired with each visit type found, also where it has no such visit.
    """
    s = settings.with_(cutoff=settings.window_end, frailty_cutoff=settings.window_end)
    cohort = materialize(qualified_cohort(diagnosis_events(tables, s), s.min_accounts))
    band = F.coalesce(frailty_tenths("Score"), F.lit(NO_BAND)).alias("Band")
    patients = materialize(frailty_of(tables, cohort, s).select("PatientKey", band))
    counts = materialize(cohort_visit_counts(cohort_visits(tables.within("encounter_fact", s.followup_start, s.followup_end), patients, s)))

    per_band = patients.groupBy("Band").agg(F.count(F.lit(1)).alias("Patients"))
    # There are twelve possible bands, so the pairs are listed from the visit types alone.
    bands = F.explode(F.array(*[F.lit(b) for b in range(NO_BAND, 11)])).alias("Band")
    pairs = counts.select("VisitType").distinct().select("VisitType", bands).join(per_band, "Band")
    visits = counts.join(patients, "PatientKey").groupBy("Band", "VisitType").agg(
        F.count(F.lit(1)).alias("PatientsWithVisits"), F.sum("Visits").alias("Visits")
    )
    n = F.coalesce("Visits", F.lit(0))
    return pairs.join(visits, ["Band", "VisitType"], "left").select(
        F.when(F.col("Band") != NO_BAND, F.col("Band") / F.lit(10)).cast("decimal(2,1)").alias("FrailtyBand"),
        "VisitType",
        "Patients",
        F.coalesce("PatientsWithVisits", F.lit(0)).cast("bigint").alias("PatientsWithVisits"),
        n.cast("bigint").alias("Visits"),
        (n / F.col("Patients")).alias("VisitsPerPatient"),
    )

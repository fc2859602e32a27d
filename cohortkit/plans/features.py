"""Per-patient features and the cohort feature table.

Each feature is a distributed job keyed by patient (or durable patient key):
latest body measurements, area deprivation ranks, the latest frailty index
entry split into score and percentile text, inhaler medication flags and chest
CT / pulmonary function test history. `cohort_features` assembles them for the
qualified cohort with left joins, so a patient missing a feature keeps the row
with NULLs.

Plan shape of the assembly: the cohort (diagnosis summary) is materialized
once; when its keys fit a broadcast, each fact table is filtered to cohort
patients in the scan stage. Encounters, orders and procedures of the cohort
then go through one shuffle, as one table, and one aggregate per patient gives
all their features (`patient_history`). The durable-key frailty join comes last.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.dates import backwards
from cohortkit.functions.text import (
    first_match_label,
    contains_term,
    frailty_parse_failure,
    frailty_percentile_text,
    frailty_score_text,
    number_in,
)
from cohortkit.functions.units import grams_to_kg
from cohortkit.operators.aggregates import any_match_flag, null_counts, yes_no
from cohortkit.operators.joins import KeySet, broadcast_if_small
from cohortkit.operators.latest import latest_per_group
from cohortkit.plans.diagnoses import diagnosis_events, diagnosis_summary, qualified_cohort
from cohortkit.settings import DEFAULT_COHORT, FLAG_COLUMNS, CohortSettings
from cohortkit.sources.stores import materialize
from cohortkit.sources.tables import Tables

VITALS_ORDER = ["DateKey", "WeightInGrams", "HeightInCentimeters", "BodyMassIndex"]


# ---------------------------------------------------------------- vitals

def latest_vitals(encounters: DataFrame, cutoff: int = DEFAULT_COHORT.cutoff) -> DataFrame:
    """Weight, height and BMI of each patient's last visit on or before `cutoff`.

    Same-day visits are ordered by weight, height, BMI, descending with NULLs
    last. The chosen row is taken whole, so a latest visit without
    measurements gives NULLs rather than older values.
    """
    visits = encounters.where(F.col("DateKey") <= cutoff).select("PatientKey", *VITALS_ORDER)
    latest = latest_per_group(visits, ["PatientKey"], VITALS_ORDER)
    return latest.select(
        "PatientKey",
        F.col("DateKey").alias("EncounterDateKey"),
        "WeightInGrams",
        "HeightInCentimeters",
        "BodyMassIndex",
        grams_to_kg("WeightInGrams").alias("WeightInKg"),
    )


def latest_vitals_of(tables: Tables, patients: DataFrame, cutoff: int = DEFAULT_COHORT.cutoff) -> DataFrame:
    """`latest_vitals` of the `patients` (a written table of their keys).

    Of a table that is split by month the newest months are read first, and older
    ones only for the patients who have no visit yet. Each search goes back twice as far as the last.
    """
    if not tables.has_months("encounter_fact"):
        return latest_vitals(restrict(tables["encounter_fact"], patients, "PatientKey"), cutoff)
    found, missing = [], patients
    for start, end in backwards(cutoff):
        visits = restrict(tables.within("encounter_fact", start, end), missing, "PatientKey")
        visits = visits if start is None else visits.where(F.col("DateKey") >= start)
        found.append(materialize(latest_vitals(visits, end)))
        missing = materialize(missing.join(found[-1], "PatientKey", "left_anti"))
        if missing.isEmpty():
            break
    return reduce(DataFrame.unionByName, found)


def recent_visits(encounters: DataFrame, cutoff: int = DEFAULT_COHORT.cutoff, n: int = 3) -> DataFrame:
    """Each patient's `n` most recent encounters on or before `cutoff`, numbered 1 (newest) to n."""
    visits = encounters.where(F.col("PatientKey").isNotNull() & (F.col("DateKey") <= cutoff))
    ranked = latest_per_group(visits, ["PatientKey"], [*VITALS_ORDER, "EncounterKey"], n=n,
                              rank_column="Recency")
    return ranked.select(
        "PatientKey", "Recency", "EncounterKey", "DateKey", "VisitType",
        "WeightInGrams", "HeightInCentimeters", "BodyMassIndex",
    )


def cohort_vitals_as_of(tables: Tables, as_of: int = DEFAULT_COHORT.cutoff,
                        settings: CohortSettings = DEFAULT_COHORT) -> DataFrame:
    """Every qualified patient with the measurements of their last visit on or before `as_of`."""
    cohort = materialize(qualified_cohort(diagnosis_events(tables, settings), settings.min_accounts))
    vitals = latest_vitals_of(tables, cohort, as_of)
    return cohort.join(vitals, "PatientKey", "left").select(
        "PatientKey", "EncounterDateKey", "WeightInGrams", "HeightInCentimeters", "BodyMassIndex", "WeightInKg"
    )


# ---------------------------------------------------------------- deprivation

def area_deprivation(patients: DataFrame, index: DataFrame) -> DataFrame:
    """National percentile and state decile ranks per patient (inner match on the area key).

    The deprivation index is a fixed-size reference table, broadcast after a size check.
    """
    ranks = index.select("AreaDeprivationIndexKey", "NationalPercentileRank", "StateDecileRank")
    return patients.select("PatientKey", "AreaDeprivationIndexKey").join(
        broadcast_if_small(ranks), "AreaDeprivationIndexKey"
    ).select("PatientKey", "NationalPercentileRank", "StateDecileRank")


# ---------------------------------------------------------------- frailty

def frailty_entries(values: DataFrame, attribute: str = DEFAULT_COHORT.frailty_attribute) -> DataFrame:
    """Rows of the frailty index attribute (exact attribute name)."""
    return values.where(F.col("AttributeId") == F.lit(attribute))


def split_frailty(df: DataFrame, value: str = "Value", strict: bool = False) -> DataFrame:
    """Add Score and Percentile text parsed by position from an entry such as '0.21 (pct = 85)'."""
    return df.withColumn("Score", frailty_score_text(value, strict)).withColumn(
        "Percentile", frailty_percentile_text(value, strict)
    )


def frailty_score(values: DataFrame, attribute: str = DEFAULT_COHORT.frailty_attribute,
                  cutoff: int | None = None, strict: bool = False) -> DataFrame:
    """Latest dated frailty entry per durable patient key, split into score and percentile text.

    Entries need a calendar date; with `cutoff`, entries keyed after it are
    ignored before picking. Same-day entries are ordered by text, descending,
    NULL last. The winner is parsed after ranking, and a malformed winner gives
    NULLs (or fails the job when `strict`) rather than an older entry.
    """
    entries = frailty_entries(values, attribute).where(F.col("DateValue").isNotNull())
    if cutoff is not None:
        entries = entries.where(F.col("DateKey") <= cutoff)
    latest = latest_per_group(entries.select("PatientDurableKey", "DateValue", "Value"),
                              ["PatientDurableKey"], ["DateValue", "Value"])
    return split_frailty(latest, strict=strict).select("PatientDurableKey", "Score", "Percentile")


def frailty_history(values: DataFrame, attribute: str = DEFAULT_COHORT.frailty_attribute) -> DataFrame:
    """Every frailty entry, any date, split into score and percentile text."""
    rows = frailty_entries(values, attribute).select("PatientDurableKey", "DateKey", "DateValue", "Value")
    return split_frailty(rows)


def frailty_score_trend(values: DataFrame, attribute: str = DEFAULT_COHORT.frailty_attribute) -> DataFrame:
    """Per durable key: first and latest dated entry whose score parses as a number, and the change.

    Entries are ordered by calendar date, same-day entries by text, as in
    `frailty_score`. One hash aggregate of (date, text, score) structs per
    key, combined map-side, so a key with very many entries is never
    gathered into one task.
    """
    rows = split_frailty(frailty_entries(values, attribute).where(F.col("DateValue").isNotNull()))
    scored = rows.select(
        "PatientDurableKey", "DateValue", "Value",
        number_in("Score").alias("ScoreValue"),
    ).where(F.col("ScoreValue").isNotNull())
    entry = F.struct("DateValue", "Value", "ScoreValue")
    per_key = scored.groupBy("PatientDurableKey").agg(
        F.min(entry).alias("first"), F.max(entry).alias("latest"), F.count(F.lit(1)).alias("Entries"))
    return per_key.select(
        "PatientDurableKey",
        F.col("first.DateValue").alias("FirstDate"),
        F.col("first.ScoreValue").alias("FirstScore"),
        F.col("latest.DateValue").alias("LatestDate"),
        F.col("latest.ScoreValue").alias("LatestScore"),
        (F.col("latest.ScoreValue") - F.col("first.ScoreValue")).alias("Change"),
        "Entries",
    )


def frailty_parse_failures(values: DataFrame, attribute: str = DEFAULT_COHORT.frailty_attribute) -> DataFrame:
    """Frailty entries whose text gives no usable score or percentile, with the first reason."""
    rows = frailty_entries(values, attribute).select(
        "PatientDurableKey", "DateKey", "Value", frailty_parse_failure("Value").alias("Reason")
    )
    return rows.where(F.col("Reason").isNotNull())


# ---------------------------------------------------------------- medications

def qualifying_orders(orders: DataFrame, settings: CohortSettings = DEFAULT_COHORT) -> DataFrame:
    """Orders before the study end with a known route that is not nasal."""
    s = settings
    return orders.where(
        (F.col("OrderedDateKey") < s.cutoff)
        & F.col("Route").isNotNull()
        & ~contains_term("Route", s.excluded_route_term, ignore_case=True)
    )


def medication_flags(orders: DataFrame, settings: CohortSettings = DEFAULT_COHORT) -> DataFrame:
    """Per patient with a qualifying order: 'Y'/'N' for each inhaler class its generic names match."""
    s = settings
    rows = qualifying_orders(orders, s).where(F.col("PatientKey").isNotNull())
    flags = [
        any_match_flag(contains_term("GenericName", term, s.ignore_case)).alias(name)
        for name, term in s.medication_classes
    ]
    return rows.groupBy("PatientKey").agg(*flags)


def qualifying_medication_orders(orders: DataFrame, settings: CohortSettings = DEFAULT_COHORT) -> DataFrame:
    """Each qualifying order once per inhaler class it matches, or once with a NULL class."""
    s = settings
    matched = F.array(*[
        F.when(F.coalesce(contains_term("GenericName", term, s.ignore_case), F.lit(False)), F.lit(name))
        for name, term in s.medication_classes
    ])
    classes = F.filter(matched, lambda c: c.isNotNull())
    rows = qualifying_orders(orders, s).withColumn(
        "Classes", F.when(F.size(classes) > 0, classes).otherwise(F.array(F.lit(None).cast("string")))
    )
    return rows.select(
        "PatientKey", "MedicationKey", "OrderedDateKey", "GenericName", "Route",
        F.explode("Classes").alias("Class"),
    )


# ---------------------------------------------------------------- procedures

def procedure_events(procedures: DataFrame, settings: CohortSettings = DEFAULT_COHORT) -> DataFrame:
    """Procedures before the study end whose name marks a category, with the first category matched."""
    s = settings
    category = first_match_label("ProcedureName", s.procedure_categories, s.ignore_case)
    rows = procedures.where(F.col("ProcedureDateKey") < s.cutoff).withColumn("Category", category)
    return rows.where(F.col("Category").isNotNull()).select(
        "PatientKey", "ProcedureKey", "ProcedureDateKey", "ProcedureName", "Category"
    )


def procedure_history(procedures: DataFrame, settings: CohortSettings = DEFAULT_COHORT) -> DataFrame:
    """Per patient with a matched procedure: whether and when each category was last done.

    The last date is the greatest date of the category, so no window is needed:
    one hash aggregate with map-side combining.
    """
    s = settings
    (ct, _), (pft, _) = s.procedure_categories[:2]
    events = procedure_events(procedures, s).where(F.col("PatientKey").isNotNull())
    is_ct, is_pft = F.col("Category") == ct, F.col("Category") == pft
    return events.groupBy("PatientKey").agg(
        any_match_flag(is_ct).alias("CTChestPerformed"),
        F.max(F.when(is_ct, F.col("ProcedureDateKey"))).alias("CTChestDate"),
        any_match_flag(is_pft).alias("PFTPerformed"),
        F.max(F.when(is_pft, F.col("ProcedureDateKey"))).alias("PFTDate"),
    )


def latest_procedure_per_category(procedures: DataFrame, settings: CohortSettings = DEFAULT_COHORT) -> DataFrame:
    """The whole latest matching procedure row per patient and category."""
    events = procedure_events(procedures, settings).where(F.col("PatientKey").isNotNull())
    latest = latest_per_group(events, ["PatientKey", "Category"],
                              ["ProcedureDateKey", "ProcedureKey", "ProcedureName"])
    return latest.select("PatientKey", "Category", "ProcedureDateKey", "ProcedureKey", "ProcedureName")


# ---------------------------------------------------------------- assembly

def restrict(facts: DataFrame, members: DataFrame, key: str) -> DataFrame:
    """Facts of cohort members only."""
    return KeySet(members, key).rows_of(facts, key)


def patient_history(tables: Tables, cohort: KeySet, settings: CohortSettings = DEFAULT_COHORT) -> DataFrame:
    """Per cohort patient: measurements of the last visit, inhaler flags, and procedure flags and dates.

    The same values as `latest_vitals`, `medication_flags` and `procedure_history`,
    from one union of the three fact tables and one aggregate. A row has NULLs in
    the columns of the other tables, which the aggregates skip, so a flag stays NULL for
    a patient without qualifying rows. The newest visit is the greatest, as NULLs
    sort before every value.
    """
    s = settings
    (ct, _), (pft, _) = s.procedure_categories[:2]
    classes = [name for name, _ in s.medication_classes]
    visits = cohort.rows_of(tables.within("encounter_fact", end=s.cutoff), "PatientKey").where(
        F.col("DateKey") <= s.cutoff).select("PatientKey", F.struct(*VITALS_ORDER).alias("Visit"))
    orders = qualifying_orders(cohort.rows_of(tables.within("medication_order_fact", end=s.cutoff), "PatientKey"), s).select(
        "PatientKey", *[F.coalesce(contains_term("GenericName", term, s.ignore_case), F.lit(False)).alias(name)
                        for name, term in s.medication_classes])
    events = procedure_events(cohort.rows_of(tables.within("procedure_fact", end=s.cutoff), "PatientKey"), s).select(
        "PatientKey", "ProcedureDateKey", (F.col("Category") == ct).alias("IsCT"), (F.col("Category") == pft).alias("IsPFT"))
    rows = visits.unionByName(orders, allowMissingColumns=True).unionByName(events, allowMissingColumns=True)
    found = rows.groupBy("PatientKey").agg(
        F.max("Visit").alias("Visit"), *[yes_no(F.bool_or(name)).alias(name) for name in classes],
        yes_no(F.bool_or("IsCT")).alias("CTChestPerformed"), F.max(F.when(F.col("IsCT"), F.col("ProcedureDateKey"))).alias("CTChestDate"),
        yes_no(F.bool_or("IsPFT")).alias("PFTPerformed"), F.max(F.when(F.col("IsPFT"), F.col("ProcedureDateKey"))).alias("PFTDate"))
    return found.select("*", grams_to_kg("Visit.WeightInGrams").alias("WeightInKg"), "Visit.HeightInCentimeters",
                        "Visit.BodyMassIndex").drop("Visit")


def frailty_of(tables: Tables, cohort: DataFrame, settings: CohortSettings = DEFAULT_COHORT,
               keep: tuple[str, ...] = ()) -> DataFrame:
    """Cohort patients with a recorded age and the score text of their frailty entry (NULL without one).

    `keep` names further columns of `patient_dim` to return.
    """
    s = settings
    patients = restrict(tables["patient_dim"].where(F.col("AgeInYears").isNotNull()), cohort, "PatientKey").select(
        "PatientKey", F.col("DurableKey").alias("PatientDurableKey"), *keep
    )
    durable = patients.where(F.col("PatientDurableKey").isNotNull())
    values = restrict(tables["patient_attribute_value_dim"], durable, "PatientDurableKey")
    scores = frailty_score(values, s.frailty_attribute, s.frailty_cutoff, s.strict_frailty)
    return patients.join(scores, "PatientDurableKey", "left").select("PatientKey", "Score", *keep)


def feature_columns(settings: CohortSettings = DEFAULT_COHORT, with_frailty: bool = True) -> list[str | Column]:
    """The columns of the feature table, in order, from the joined features of a patient."""
    scores = [F.col("Score").alias("eFI_Score"), F.col("Percentile").alias("eFI_Percentile")] if with_frailty else []
    return [
        "PatientKey", "DurableKey", "PrimaryMRN", F.col("AgeInYears").alias("Age"), "BirthDate", "Sex",
        "Ethnicity", "FirstRace", "SecondRace", "ThirdRace", "FourthRace", "FifthRace", "MultiRacial",
        "WeightInKg", "HeightInCentimeters", "BodyMassIndex", "HighestLevelOfEducation", "SmokingStatus",
        "NationalPercentileRank", "StateDecileRank",
        *scores,
        "FirstBillingDate", "ICD_Codes",
        *[name for name, _ in settings.medication_classes],
        "CTChestPerformed", "CTChestDate", "PFTPerformed", "PFTDate",
    ]


def cohort_features_from_summary(tables: Tables, summary: DataFrame,
                                 settings: CohortSettings = DEFAULT_COHORT, with_frailty: bool = True) -> DataFrame:
    """The feature table for the patients of a diagnosis summary (PatientKey, FirstBillingDate, ICD_Codes).

    Without `with_frailty` the frailty entries are not read, and their columns are left out.
    """
    s = settings
    summary = materialize(summary)
    cohort = KeySet(summary, "PatientKey")
    patients = tables["patient_dim"].where(F.col("AgeInYears").isNotNull())
    # Only keys are broadcast: the summary's code lists have no length limit.
    base = cohort.rows_of(patients, "PatientKey").join(summary, "PatientKey")
    ranks = tables["area_deprivation_index_fact"].select("AreaDeprivationIndexKey", "NationalPercentileRank", "StateDecileRank")
    joined = base.join(patient_history(tables, cohort, s), "PatientKey", "left").join(
        broadcast_if_small(ranks), "AreaDeprivationIndexKey", "left")
    if with_frailty:
        durable = base.select(F.col("DurableKey").alias("PatientDurableKey")).where(
            F.col("PatientDurableKey").isNotNull()
        )
        people = KeySet(durable, "PatientDurableKey", small=cohort.small or None)
        values = people.rows_of(tables["patient_attribute_value_dim"], "PatientDurableKey")
        frailty = frailty_score(values, s.frailty_attribute, s.frailty_cutoff, s.strict_frailty)
        joined = joined.join(frailty, F.col("DurableKey") == F.col("PatientDurableKey"), "left")
    return joined.select(*feature_columns(s, with_frailty))


def cohort_features(tables: Tables, settings: CohortSettings = DEFAULT_COHORT) -> DataFrame:
    """One feature row per qualified patient with a recorded age."""
    summary = diagnosis_summary(diagnosis_events(tables, settings), settings.min_accounts)
    return cohort_features_from_summary(tables, summary, settings)


def cohort_feature_completeness(features: DataFrame) -> DataFrame:
    """Per feature column (all but PatientKey): rows with it NULL, and the row count."""
    columns = [c for c in features.columns if c != "PatientKey"]
    return null_counts(features, columns)


def cohort_flag_summary(features: DataFrame, flags=FLAG_COLUMNS) -> DataFrame:
    """Per yes/no feature: how many cohort rows say yes, no, or nothing."""
    aggs = []
    for i, flag in enumerate(flags):
        c = F.col(flag)
        aggs += [
            F.count(F.when(c == "Y", 1)).alias(f"y{i}"),
            F.count(F.when(c == "N", 1)).alias(f"n{i}"),
            F.count(F.when(c.isNull(), 1)).alias(f"u{i}"),
        ]
    wide = features.agg(*aggs)
    pairs = ", ".join(f"'{flag}', y{i}, n{i}, u{i}" for i, flag in enumerate(flags))
    return wide.selectExpr(f"stack({len(flags)}, {pairs}) as (Flag, YesCount, NoCount, NullCount)")


def duplicate_person_versions(tables: Tables, settings: CohortSettings = DEFAULT_COHORT) -> DataFrame:
    """Durable keys held by several patient rows, their patient keys and how many are in the cohort."""
    cohort = qualified_cohort(diagnosis_events(tables, settings), settings.min_accounts).withColumn(
        "InCohort", F.lit(1)
    )
    patients = tables["patient_dim"].where(F.col("DurableKey").isNotNull()).select("PatientKey", "DurableKey")
    tagged = patients.join(cohort, "PatientKey", "left")
    grouped = tagged.groupBy("DurableKey").agg(
        F.count(F.lit(1)).alias("Versions"),
        F.array_sort(F.collect_set("PatientKey")).alias("Keys"),
        F.count("InCohort").alias("InCohort"),
    )
    return grouped.where(F.col("Versions") >= 2).select(
        "DurableKey", "Versions",
        F.concat_ws(",", F.transform("Keys", lambda k: k.cast("string"))).alias("PatientKeys"),
        "InCohort",
    )

"""The cohort feature table as of each month end of the study.

Every fact table is read once for all dates. Its rows are combined per patient
and month, and a patient's state at a date is the running value over at most
one row a month. Each state has one row per patient and date, so the joins that
assemble the table meet few rows of any patient.
"""

from __future__ import annotations

from calendar import monthrange
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.text import contains_term, sorted_join
from cohortkit.functions.units import grams_to_kg
from cohortkit.operators.aggregates import yes_no
from cohortkit.operators.running import AS_OF, first_counted, states_as_of
from cohortkit.plans.diagnoses import diagnosis_events
from cohortkit.plans.features import (
    VITALS_ORDER,
    area_deprivation,
    feature_columns,
    frailty_entries,
    procedure_events,
    qualifying_orders,
    restrict,
    split_frailty,
)
from cohortkit.settings import DEFAULT_COHORT, CohortSettings
from cohortkit.sources.stores import materialize
from cohortkit.sources.tables import Tables


def month_ends(start: int, end: int) -> list[int]:
    """The last days (yyyyMMdd) of the months from that of `start` to that of `end`."""
    first, last = (key // 10000 * 12 + key // 100 % 100 - 1 for key in (start, end))
    months = [(n // 12, n % 12 + 1) for n in range(first, last + 1)]
    return [year * 10000 + month * 100 + monthrange(year, month)[1] for year, month in months]


def summary_as_of(events: DataFrame, dates: Sequence[int], settings: CohortSettings) -> DataFrame:
    """Patients qualified by each date, with first coding date and sorted code list as of then."""
    rows = {f"code{i}": F.count(F.when(F.col("ICD_Code") == code, 1)) for i, code in enumerate(settings.codes)}
    accounts = events.where("PatientKey IS NOT NULL").groupBy("PatientKey", "BillingAccountKey").agg(
        F.min("CodingDateKey").alias("Coded"), *[n.alias(name) for name, n in rows.items()]
    )
    states = states_as_of(accounts, "PatientKey", first_counted("Coded", dates), dates, {
        "Accounts": (F.sum, F.lit(1)),
        "FirstBillingDate": (F.min, F.col("Coded")),
        **{name: (F.sum, F.col(name)) for name in rows},
    })
    codes = F.array(*[
        F.struct(F.lit(code).alias("value"), F.col(f"code{i}").alias("n")) for i, code in enumerate(settings.codes)
    ])
    listed = sorted_join(F.filter(codes, lambda c: c.getField("n") > 0))
    return states.where(F.col("Accounts") >= settings.min_accounts).select(
        "PatientKey", AS_OF, "FirstBillingDate", listed.alias("ICD_Codes")
    )


def cohort_features_history(tables: Tables, settings: CohortSettings = DEFAULT_COHORT,
                            dates: Sequence[int] | None = None) -> DataFrame:
    """The feature table at each of `dates` (default: the month ends of the coding window).

    The rows of a date are those of `cohort_features` with that date as the end
    of the coding window and as every cutoff. Demographics, age and deprivation
    ranks are as stored now. A date by which nobody has qualified has no rows.
    """
    dates = sorted(dates or month_ends(settings.window_start, settings.window_end))
    s = settings.with_(window_end=dates[-1], cutoff=dates[-1], frailty_cutoff=dates[-1])
    summary = materialize(summary_as_of(diagnosis_events(tables, s), dates, s))
    # Who has qualified stays qualified, so the last date has every patient.
    cohort = materialize(summary.where(F.col(AS_OF) == dates[-1]).select("PatientKey"))

    visits = states_as_of(
        restrict(tables["encounter_fact"], cohort, "PatientKey"), "PatientKey", first_counted("DateKey", dates), dates,
        {"Visit": (F.max, F.struct(*VITALS_ORDER))},
    ).select("PatientKey", AS_OF, grams_to_kg("Visit.WeightInGrams").alias("WeightInKg"),
             "Visit.HeightInCentimeters", "Visit.BodyMassIndex")

    classes = {name: contains_term("GenericName", term, s.ignore_case) for name, term in s.medication_classes}
    orders = states_as_of(
        qualifying_orders(restrict(tables["medication_order_fact"], cohort, "PatientKey"), s), "PatientKey",
        first_counted("OrderedDateKey", dates, inclusive=False), dates,
        {name: (F.max, F.coalesce(match, F.lit(False))) for name, match in classes.items()},
    ).withColumns({name: yes_no(F.col(name)) for name in classes})

    (ct, _), (pft, _) = s.procedure_categories[:2]
    date_in = {name: F.when(F.col("Category") == category, F.col("ProcedureDateKey"))
               for name, category in (("CTChestDate", ct), ("PFTDate", pft))}
    procedures = states_as_of(
        procedure_events(restrict(tables["procedure_fact"], cohort, "PatientKey"), s), "PatientKey",
        first_counted("ProcedureDateKey", dates, inclusive=False), dates,
        {name: (F.max, date) for name, date in date_in.items()},
    ).withColumns({"CTChestPerformed": yes_no(F.col("CTChestDate").isNotNull()),
                   "PFTPerformed": yes_no(F.col("PFTDate").isNotNull())})

    patients = materialize(restrict(tables["patient_dim"], cohort, "PatientKey"))
    durable = patients.select(F.col("DurableKey").alias("PatientDurableKey")).where("PatientDurableKey IS NOT NULL")
    entries = frailty_entries(restrict(tables["patient_attribute_value_dim"], durable, "PatientDurableKey"),
                              s.frailty_attribute).where("DateValue IS NOT NULL")
    frailty = split_frailty(states_as_of(
        entries, "PatientDurableKey", first_counted("DateKey", dates), dates,
        {"Entry": (F.max, F.struct("DateValue", "Value"))},
    ), "Entry.Value", s.strict_frailty).select(F.col("PatientDurableKey").alias("DurableKey"), AS_OF, "Score", "Percentile")

    by_date = ["PatientKey", AS_OF]
    return (
        summary.join(patients.where("AgeInYears IS NOT NULL"), "PatientKey")
        .join(area_deprivation(patients, tables["area_deprivation_index_fact"]), "PatientKey", "left")
        .join(visits, by_date, "left").join(orders, by_date, "left").join(procedures, by_date, "left")
        .join(frailty, ["DurableKey", AS_OF], "left")
        .select(AS_OF, *feature_columns(s))
    )

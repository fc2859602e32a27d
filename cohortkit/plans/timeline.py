"""Everything the warehouse knows about each person, as one dated record of events.

A person can have several rows in the patient table, all with the same durable key;
their events share one timeline. Source rows that are equal in every column are one event.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.functions.dates import date_of
from cohortkit.operators.joins import broadcast_if_small
from cohortkit.plans.diagnoses import code_terms
from cohortkit.settings import DEFAULT_COHORT
from cohortkit.sources.stores import materialize
from cohortkit.sources.tables import Tables

EVENT = ["EventDate", "Kind", "Detail", "Value"]


def dated_events(tables: Tables, code_system: str = DEFAULT_COHORT.code_system) -> DataFrame:
    """All events with the durable key of their person and their day, either of which may be NULL."""

    def event(rows: DataFrame, kind: str, date: str, detail: str, value: Column | None = None) -> DataFrame:
        value = F.lit(None).cast("string") if value is None else value
        return rows.select(rows.columns[0], F.col(date).alias("DateKey"), F.lit(kind).alias("Kind"), F.col(detail).alias("Detail"),
                           value.alias("Value"))

    codes = tables["diagnosis_bridge"].join(broadcast_if_small(code_terms(tables, code_system)), "DiagnosisKey")
    coded = tables["billing_account_fact"].join(codes, "DiagnosisComboKey").select(
        "PatientKey", "BillingAccountKey", "CodingDateKey", "Code").distinct()
    visits = tables["encounter_fact"].distinct().select("PatientKey", "DateKey", "VisitType")
    by_patient = reduce(DataFrame.unionByName, [
        event(coded, "diagnosis", "CodingDateKey", "Code"), event(visits, "visit", "DateKey", "VisitType"),
        event(tables["medication_order_fact"].distinct(), "medication", "OrderedDateKey", "GenericName"),
        event(tables["procedure_fact"].distinct(), "procedure", "ProcedureDateKey", "ProcedureName")])
    people = tables["patient_dim"].where(F.col("DurableKey").isNotNull()).select("PatientKey", "DurableKey")
    known = materialize(people.select(F.col("DurableKey").alias("PatientDurableKey")).distinct())
    attributes = event(tables["patient_attribute_value_dim"].distinct(), "attribute", "DateKey", "AttributeId", F.col("Value"))
    attributes = attributes.join(known.withColumn("DurableKey", F.col("PatientDurableKey")), "PatientDurableKey", "left")
    rows = by_patient.join(people, "PatientKey", "left").unionByName(attributes, allowMissingColumns=True)
    return rows.withColumn("EventDate", date_of("DateKey"))


def with_gaps(events: DataFrame) -> DataFrame:
    """Events with the days since the person's latest earlier day that has any.

    Each person's days are listed once and compared there, so a person with very
    many events on a day does not make a large window.
    """
    before = F.lag("EventDate").over(Window.partitionBy("DurableKey").orderBy("EventDate"))
    days = events.select("DurableKey", "EventDate").distinct()
    gaps = materialize(days.withColumn("DaysSincePrevious", F.date_diff("EventDate", before)))
    return events.join(gaps, ["DurableKey", "EventDate"]).select("DurableKey", *EVENT, "DaysSincePrevious")


def in_order(timeline: DataFrame) -> DataFrame:
    """Each person's events side by side and in date order, also across the files that are written."""
    return timeline.repartitionByRange("DurableKey", "EventDate", "Kind", "Detail").sortWithinPartitions("DurableKey", *EVENT)

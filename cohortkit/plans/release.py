"""A copy of the cohort feature table that does not say who the patients are.

Patients are told apart only by age group, sex and race, and no combination of
these in the release belongs to fewer than `least` of them. Where one would, race
is left out, then sex, and patients who would still stand out are not released.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.functions.dates import date_of
from cohortkit.plans.followup import frailty_tenths
from cohortkit.sources.stores import materialize

GROUP = ["AgeFrom", "Sex", "FirstRace"]
COPIED = ["BodyMassIndex", "LAMA", "LABA", "ICS", "CTChestPerformed", "PFTPerformed"]


def study_ids(features: DataFrame) -> DataFrame:
    """A random id for each patient, to be written before it is used: it cannot be computed again."""
    return features.select("PatientKey").distinct().select(F.expr("uuid()").alias("StudyId"), "PatientKey")


def released_groups(rows: DataFrame, least: int) -> DataFrame:
    """For each combination that is released, how many of its values are shown (3, 2 or 1).

    Only the combinations are compared with each other, and there are few.
    """
    groups = rows.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("n"))

    def left(shown: int) -> Column:
        """Patients that agree in the first values, among those that no earlier step released."""
        return F.sum(F.when(F.col("Shown").isNull(), F.col("n"))).over(Window.partitionBy(*GROUP[:shown]))

    groups = groups.withColumn("Shown", F.when(F.col("n") >= least, 3))
    for shown in (2, 1):
        groups = groups.withColumn("Left", left(shown)).withColumn(
            "Shown", F.coalesce("Shown", F.when(F.col("Left") >= least, shown)))
    return groups.where("Shown IS NOT NULL").select(*GROUP, "Shown")


def cohort_release(features: DataFrame, ids: DataFrame, least: int = 11) -> DataFrame:
    """The rows of the feature table that can be shared; `ids` has the written StudyId of each PatientKey."""
    rows = features.withColumn("AgeFrom", F.least(F.floor(F.col("Age") / 10) * 10, F.lit(90)).cast("int"))
    groups = materialize(released_groups(rows, least))
    same = [rows[c].eqNullSafe(groups[c]) for c in GROUP]
    shown = rows.join(groups.withColumnRenamed("Shown", "Columns"), same).select(
        *[rows[c] for c in rows.columns], "Columns").join(ids, "PatientKey")

    def days(date: str) -> Column:
        return F.date_diff(date_of(date), date_of("FirstBillingDate"))

    columns = {c: F.col(c) for c in COPIED} | {"CTChestDays": days("CTChestDate"), "PFTDays": days("PFTDate")}
    order = [*COPIED[:5], "CTChestDays", "PFTPerformed", "PFTDays"]
    return shown.select(
        "StudyId", "AgeFrom", F.when(F.col("Columns") >= 2, F.col("Sex")).alias("Sex"),
        F.when(F.col("Columns") == 3, F.col("FirstRace")).alias("FirstRace"),
        (frailty_tenths("eFI_Score") / F.lit(10)).cast("decimal(2,1)").alias("FrailtyBand"),
        *[columns[c].alias(c) for c in order])

"""Spells in which a sending organisation delivered no documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SILENT_DAYS = 30


def delivery_days(deliveries: DataFrame) -> DataFrame:
    """The first and last delivery of each organisation on each day with one.

    No long silence lies within a day, so these are all that spells depend on, however many documents arrive.
    """
    known = deliveries.where("SRC_ORG_ID IS NOT NULL AND RECEIVED_DATETIME IS NOT NULL")
    return known.groupBy("SRC_ORG_ID", F.to_date("RECEIVED_DATETIME").alias("Day")).agg(
        F.min("RECEIVED_DATETIME").alias("First"), F.max("RECEIVED_DATETIME").alias("Last"))


def silent_spells(days: DataFrame, limit: int = SILENT_DAYS) -> DataFrame:
    """Per organisation, each silence of more than `limit` times 24 hours between two of its `delivery_days`.

    One that lasts until the latest delivery of any organisation has no end yet (`SilentTo` is NULL).
    """
    newest = days.agg(F.max("Last")).scalar()
    after = F.lead("First").over(Window.partitionBy("SRC_ORG_ID").orderBy("Day"))
    spells = days.select("SRC_ORG_ID", F.col("Last").alias("SilentFrom"), after.alias("SilentTo"))
    silence = F.coalesce("SilentTo", newest) - F.col("SilentFrom")
    return spells.withColumn("Silence", silence).where(F.col("Silence") > F.expr(f"INTERVAL '{limit}' DAY")).select(
        "SRC_ORG_ID", "SilentFrom", "SilentTo", F.extract(F.lit("DAY"), "Silence").cast("int").alias("DaysSilent"))

"""How long readings from outside take to arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.sources.stores import materialize


def vitals_completeness(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per month in which readings were taken: how many had arrived so many calendar months later.

    A reading was taken at its earliest time and arrived with the first delivery of
    any document that has it; one that arrived before it was taken counts as arrived in
    the same month. Lines are combined per reading and document before the join, and
    each document has one row there, so a document with very many lines or
    deliveries is never gathered. The months are counted last, on a few thousand rows.
    """
    received = materialize(deliveries.groupBy("DOCUMENT_ID").agg(F.min("RECEIVED_DATETIME").alias("Received")))
    held = lines.where(F.col("VTL_REF_ID").isNotNull()).groupBy("VTL_REF_ID", "DOCUMENT_ID").agg(F.min("VTL_DATETIME").alias("Taken"))
    readings = held.join(received, "DOCUMENT_ID", "left").groupBy("VTL_REF_ID").agg(
        F.min("Taken").alias("Taken"), F.min("Received").alias("Received")).where("Taken IS NOT NULL")

    def month(time: str) -> F.Column:
        return F.year(time) * 12 + F.month(time) - 1

    counted = readings.groupBy(month("Taken").alias("Month"), F.greatest(month("Received") - month("Taken"), F.lit(0)).alias("Waited"),
                               F.col("Received").isNotNull().alias("Came")).agg(F.count(F.lit(1)).alias("Arrived"))
    per_month = Window.partitionBy("Month")
    so_far = F.sum(F.when(F.col("Came"), F.col("Arrived"))).over(per_month.orderBy("Came", "Waited"))
    return counted.select("*", F.sum("Arrived").over(per_month).alias("Readings"), so_far.alias("SoFar")).where("Came").select(
        (F.floor(F.col("Month") / 12) * 100 + F.col("Month") % 12 + 1).cast("int").alias("TakenMonth"),
        F.col("Waited").alias("MonthsLater"), "Arrived", "Readings", (F.col("SoFar") / F.col("Readings")).alias("ShareArrived"))

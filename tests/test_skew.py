"""A bulk document holding a third of all lines: adaptive execution splits its join partition and no row changes."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from cohortkit.plans import flowsheet
from cohortkit.sources.schemas import table_schema
from cohortkit.sources.tables import Tables
from tests.compare import bag

SKEW_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "32",
}


def skewed_tables(spark, n=30_000):
    # Made-up documents: every third line belongs to document 500, the rest spread over 997 others.
    ids = F.col("id")
    lines = spark.range(n).select(
        F.when(ids % 3 == 0, F.lit(500)).otherwise(ids % 997 + 1000).cast("bigint").alias("DOCUMENT_ID"),
        F.lit(Decimal("66000.01")).cast("decimal(9,2)").alias("CONTACT_DATE_REAL"),
        ids.cast("int").alias("LINE"),
        F.concat(F.lit("R"), ids.cast("string")).alias("VTL_REF_ID"),
        F.lit(dt.datetime(2023, 1, 1)).alias("VTL_DATETIME"),
        *[F.lit(None).cast("decimal(18,4)").alias(c) for c in ("VTL_BMI", "VTL_HEIGHT", "VTL_WEIGHT", "VTL_CIRCUM")],
        (ids % 80 + 40).cast("int").alias("VTL_PULSE"),
        *[F.lit(None).cast("int").alias(c) for c in ("VTL_SYSTOLIC_BP", "VTL_DIASTOLIC_BP")],
        F.lit(None).cast("decimal(18,4)").alias("VTL_TEMP"),
        *[F.lit(None).cast("int").alias(c) for c in ("VTL_RESP", "VTL_SPO2")],
    )
    headers = spark.range(997).select(
        (F.col("id") + 1000).alias("DOCUMENT_ID"), F.lit("P").alias("PAT_ID"), F.lit(51).alias("TYPE_C"),
        F.lit(None).cast("int").alias("RECORD_STATE_C"),
    ).unionByName(spark.createDataFrame([(500, "BULK", 51, None)], table_schema("docs_rcvd")))
    links = lines.select(
        "DOCUMENT_ID", F.col("VTL_REF_ID").alias("LOG_LNK_DDUP_REFIDS"), F.lit(7).alias("LOG_LNK_DATA_TYPE_C"),
        F.lit(100).alias("LOG_LNK_SRC_TYPE_C"), (F.col("LINE") % 3 + 9000).cast("bigint").alias("LOG_LNK_SRC_ORG_ID"),
    )
    return Tables.from_frames(spark, {"docs_rcvd_vtls": lines, "docs_rcvd": headers, "docs_rcvd_dedup_lnk": links})


def test_hot_document_is_split_and_rows_are_whole(spark):
    tables = skewed_tables(spark)
    expected = bag(flowsheet.flowsheet_extract(tables).collect())
    previous = {key: spark.conf.get(key, None) for key in SKEW_SETTINGS}
    try:
        for key, value in SKEW_SETTINGS.items():
            spark.conf.set(key, value)
        df = flowsheet.flowsheet_extract(tables)
        got = bag(df.collect())
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
    assert "SortMergeJoin(skew=true)" in plan
    assert got == expected
    assert sum(got.values()) == 30_000

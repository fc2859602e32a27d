"""The source tables as named catalog tables, split so that a study or a slice reads only what it needs.

Fact tables are split by calendar month of their date key, received documents by
ranges of document ids. `spark.table(name).where("Partition = 202301")` then
reads one month. Jobs read published tables from `catalog:<database>`.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.dates import is_valid_date_key, month_of
from cohortkit.sources.schemas import TABLE_NAMES
from cohortkit.sources.tables import MONTH_KEYS, PARTITION, Tables, source_stamp

DOCUMENT_TABLES = ("docs_rcvd", "docs_rcvd_vtls", "docs_rcvd_dedup_lnk")
SOURCE_PROPERTY = "cohortkit.source"


def partition_of(name: str, width: int) -> Column | None:
    """The partition of a row: yyyyMM of its date key, or k for document ids above k*width up to (k+1)*width.

    NULL for a date key that is NULL or no real day; None for a table that is not split.
    """
    if name in MONTH_KEYS:
        return F.when(is_valid_date_key(MONTH_KEYS[name]), month_of(MONTH_KEYS[name])).cast("bigint")
    if name in DOCUMENT_TABLES:
        return F.expr(f"(DOCUMENT_ID - 1 - pmod(DOCUMENT_ID - 1, {width})) div {width}")
    return None


def publish_source_tables(tables: Tables, location: str, database: str = "default", width: int = 100_000) -> DataFrame:
    """Write the twelve source tables as catalog tables; return their partitions and row counts.

    A table whose source files have not changed since it was published is left
    as it is. Otherwise its rows go to a new folder under `location` before the
    catalog name is pointed at it, so readers never see half a table and no earlier
    copy is deleted. Rows are rebalanced by partition: a large partition is
    written by several tasks and a small one into few files.
    """
    spark = tables.spark
    counts = []
    for name in TABLE_NAMES:
        table, stamp = f"{database}.{name}", f"{source_stamp(spark, tables.root, name)}-{width}"
        partition = partition_of(name, width)
        if not (spark.catalog.tableExists(table) and _property(spark, table) == stamp):
            writer = tables[name].write
            if partition is not None:
                rows = tables[name].withColumn(PARTITION, partition).hint("rebalance", F.col(PARTITION))
                writer = rows.write.partitionBy(PARTITION)
            folder = f"{location}/{name}/{uuid.uuid4().hex}"
            writer.mode("overwrite").format("parquet").option("path", folder).saveAsTable(table)
            spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('{SOURCE_PROPERTY}' = '{stamp}')")
        value = F.col(PARTITION) if partition is not None else F.lit(None).cast("bigint")
        split = spark.table(table).groupBy(value.alias(PARTITION)).agg(F.count(F.lit(1)).alias("Rows"))
        counts.append(split.select(F.lit(name).alias("TableName"), PARTITION, "Rows"))
    return reduce(DataFrame.unionByName, counts)


def _property(spark, table: str) -> str | None:
    found = {row["key"]: row["value"] for row in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}
    return found.get(SOURCE_PROPERTY)

"""Stored tables kept current by appending change batches (merge on read).

A stored table is a Parquet folder partitioned by a batch number. Each run or
micro-batch writes only the rows that changed, into its own partition, with
dynamic partition overwrite: writing batch n again (a retried micro-batch, a
rerun after a stop) replaces exactly what batch n wrote before and touches no
other batch. A removed key is written as a tombstone row.

Two read forms give the current contents:

* keyed by a unique key: the newest row of each key, unless it is a tombstone;
* keyed by a group (all rows of a document): the rows of each group's newest
  batch. Only groups that several batches have need a look, and their keys are
  written once and broadcast, so the rows themselves are not shuffled.

Writes cost the size of the change, not of the table.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from cohortkit.operators.joins import broadcast_if_small
from cohortkit.operators.latest import latest_per_group
from cohortkit.sources.stores import materialize

BATCH = "_batch"
DELETED = "_deleted"


def stored_schema(schema: StructType) -> StructType:
    """The schema of a change table holding rows of `schema`."""
    return StructType([*schema.fields, StructField(DELETED, BooleanType()), StructField(BATCH, LongType())])


def read_changes(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Every change row written so far (empty when nothing was written yet)."""
    try:
        return spark.read.schema(stored_schema(schema)).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return spark.createDataFrame([], stored_schema(schema))
        raise


def last_batch(spark: SparkSession, path: str, schema: StructType) -> int:
    """Number of the newest written batch, -1 when there is none."""
    newest = read_changes(spark, path, schema).agg(F.max(BATCH)).first()[0]
    return -1 if newest is None else int(newest)


def write_batch(changes: DataFrame, path: str, batch: int, deleted: bool | None = False) -> None:
    """Write `changes` as batch number `batch`, replacing any earlier attempt of that batch.

    With `deleted` None the rows already carry the tombstone column.
    """
    rows = changes if deleted is None else changes.withColumn(DELETED, F.lit(deleted))
    (rows.withColumn(BATCH, F.lit(batch).cast("bigint"))
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(BATCH)
     .parquet(path))


def tombstones(keys: DataFrame, schema: StructType) -> DataFrame:
    """Tombstone rows for `keys` (key columns set, every other column NULL)."""
    cols = [F.col(f.name) if f.name in keys.columns else F.lit(None).cast(f.dataType).alias(f.name)
            for f in schema.fields]
    return keys.select(*cols).withColumn(DELETED, F.lit(True))


def current_by_key(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Newest row per key, tombstones removed, without the bookkeeping columns."""
    latest = latest_per_group(changes, list(keys), [BATCH])
    return latest.where(~F.col(DELETED)).drop(DELETED, BATCH)


def apart(groups: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, Column]:
    """`groups` with other names for `keys`, and the condition that joins them to rows; NULL is a key like any other."""
    names = {k: f"_key_{k}" for k in keys}
    return groups.withColumnsRenamed(names), reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(n)) for k, n in names.items()])


def current_by_group(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """All rows of each group's newest batch, tombstones removed."""
    batches = changes.groupBy(*keys).agg(F.min(BATCH).alias("_first"), F.max(BATCH).alias("_newest"))
    replaced, same = apart(materialize(batches.where("_first < _newest").drop("_first")), keys)
    older = same & (F.col(BATCH) < F.col("_newest"))
    return changes.where(~F.col(DELETED)).join(broadcast_if_small(replaced), older, "left_anti").drop(DELETED, BATCH)

"""A SparkSession configured the way the jobs expect.

The jobs rely on ANSI SQL semantics (a strict cast that overflows fails the
job instead of giving NULL), on UTC as the session time zone (reading times
are stored without a zone), and on adaptive execution for runtime join
choice, partition coalescing and skew splitting. Streaming state (per-patient
account sets, per-reading source aggregates) grows with the data and is kept
in RocksDB, off the executor heap, with changelog checkpointing so a commit
uploads only the changed keys.

Before a join that shuffles a large table, Spark may filter that table by a
Bloom filter of the other side's keys. By default it does so only if the other
side's files are tiny. Here they may be large, as few of their rows are left
once a study's codes are selected, and the filter has room for about 4 million keys.

Shuffle width is left to the deployment: size `spark.sql.shuffle.partitions`
(or `spark.sql.adaptive.coalescePartitions.initialPartitionNum`) so that the
largest shuffle gives partitions of about the advisory size, and let adaptive
execution coalesce the small ones.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULT_CONF: dict[str, str] = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "50g",
    "spark.sql.optimizer.runtime.bloomFilter.expectedNumItems": "4000000",
    "spark.sql.optimizer.runtime.bloomFilter.numBits": "33554432",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "cohortkit",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with the library's settings plus `conf`."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_settings(spark: SparkSession) -> SparkSession:
    """Set the SQL settings the jobs need on an existing session."""
    for key, value in DEFAULT_CONF.items():
        if key.startswith("spark.sql."):
            spark.conf.set(key, value)
    return spark

"""Running the streaming jobs and keeping their output tables.

Every streaming job is a Structured Streaming query with a checkpoint folder,
so a restarted query resumes after the last committed micro-batch and neither
loses nor repeats input. Two sinks are used:

* append jobs write Parquet through the file sink, whose commit log makes
  each micro-batch's files visible exactly once;
* aggregating jobs run in update mode and write each micro-batch's changed
  keys as one batch of a change table (`cohortkit.sources.changelog`), keyed
  by the micro-batch id, so a replayed micro-batch overwrites its own earlier
  attempt. The current result is the newest row per key.

`run_available` processes what is available and stops (the `availableNow`
trigger), which is how a scheduled job or a test drives a stream to the end;
a long-running deployment passes a processing-time trigger instead.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cohortkit.sources import changelog


def _start(writer, trigger: dict | None):
    return writer.trigger(**(trigger or {"availableNow": True}))


def _finish(query, wait: bool) -> None:
    if wait:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()


def append_to_parquet(stream: DataFrame, path: str, checkpoint: str,
                      trigger: dict | None = None, wait: bool = True):
    """Append every row of `stream` to the Parquet folder `path`, exactly once."""
    writer = stream.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    query = _start(writer, trigger).start(path)
    _finish(query, wait)
    return query


def upsert_changes(stream: DataFrame, path: str, checkpoint: str,
                   trigger: dict | None = None, wait: bool = True, then: Callable[[], object] | None = None):
    """Write the rows each micro-batch updates as that micro-batch's change batch at `path`.

    `then` runs after each write, before the micro-batch is committed, so it runs again if it was stopped.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        changelog.write_batch(batch, path, batch_id)
        if then is not None:
            then()

    writer = stream.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    query = _start(writer, trigger).start()
    _finish(query, wait)
    return query


def current_rows(spark: SparkSession, path: str, schema: StructType, keys: Sequence[str]) -> DataFrame:
    """The current contents of an upserted stream output: the newest row per key."""
    return changelog.current_by_key(changelog.read_changes(spark, path, schema), keys)

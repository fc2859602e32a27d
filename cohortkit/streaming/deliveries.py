"""Sender outages kept current from streamed deliveries.

The state is the first and last delivery of each organisation and day. It has no
watermark, so a document that arrives years late still splits or ends the spell
it falls in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortkit.plans.outages import SILENT_DAYS, delivery_days, silent_spells
from cohortkit.sources.stores import publish, read_published, run_numbers
from cohortkit.sources.tables import stream_table
from cohortkit.streaming.runner import current_rows, upsert_changes


def run_sender_outages(spark: SparkSession, root: str, location: str, limit: int = SILENT_DAYS,
                       trigger: dict | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream `docs_rcvd_delivery` under `root` into the table of outages at `location`; return its rows.

    After each micro-batch the table is published anew, so readers always see the spells of all deliveries so far.
    """
    days = delivery_days(stream_table(spark, root, "docs_rcvd_delivery", max_files_per_trigger))
    table = f"{location}/table"

    def spells() -> DataFrame:
        return silent_spells(current_rows(spark, f"{location}/days", days.schema, ["SRC_ORG_ID", "Day"]), limit)

    upsert_changes(days, f"{location}/days", f"{location}/checkpoint", trigger, then=lambda: publish(spells(), table))
    return read_published(spark, table, spells().schema) if run_numbers(spark, table) else publish(spells(), table)

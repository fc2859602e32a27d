"""Flowsheet results kept current from streamed vital-sign lines and links.

The vital-sign lines (or the dedup links) arrive as a stream; document headers
and links are complete tables, turned once per run into the small static sides
of stream-static joins (live headers, resolved sources) and materialized, so
micro-batches do not recompute them.

* `flowsheet_extract`: stateless; each micro-batch's rows are appended
  through the file sink, exactly once.
* `source_provenance`: per-reading aggregate state (all links from type 400,
  typed-link count, least and greatest organisation), so a reading can move
  from one organisation to 'multiple' as links arrive; update mode.
* daily measure counts: per (day, measure) counts of normalized rows, with no
  watermark, so lines arriving years late still count; update mode.
* latest measure: per (patient, measure) the greatest (taken time, document,
  line, text) struct, the batch job's order, so a late older line never wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.plans.flowsheet import (
    extract_with,
    live_headers,
    normalize_vitals,
    resolved_sources,
    source_provenance,
)
from cohortkit.settings import DEFAULT_FLOWSHEET, FlowsheetSettings
from cohortkit.sources.stores import materialize
from cohortkit.sources.tables import Tables, stream_table
from cohortkit.streaming.runner import append_to_parquet, current_rows, upsert_changes


def static_sides(tables: Tables, settings: FlowsheetSettings = DEFAULT_FLOWSHEET) -> tuple[DataFrame, DataFrame]:
    """Live headers and resolved sources, computed once and materialized."""
    live = materialize(live_headers(tables["docs_rcvd"], settings))
    sources = materialize(resolved_sources(tables["docs_rcvd_dedup_lnk"], settings))
    return live, sources


def daily_measure_counts(lines: DataFrame) -> DataFrame:
    """Per calendar day of the reading time (NULL day for no time) and measure: normalized rows."""
    rows = normalize_vitals(lines)
    return rows.groupBy(F.to_date("TAKENDATE").alias("TakenDay"), "TYPEABBREVIATION").agg(
        F.count(F.lit(1)).alias("Rows")
    )


def latest_measure_updates(extract: DataFrame) -> DataFrame:
    """Per outside patient and measure, the newest row: greatest (time, document, line, text)."""
    rows = extract.where(F.col("PATIENTID").isNotNull() & F.col("TAKENDATE").isNotNull())
    best = rows.groupBy("PATIENTID", "TYPEABBREVIATION").agg(
        F.max(F.struct("TAKENDATE", "NUMERICBASEID", "LINE", "VALUE", "NUMERICVALUE")).alias("best")
    )
    return best.select("PATIENTID", "TYPEABBREVIATION", "best.TAKENDATE", "best.VALUE", "best.NUMERICVALUE")


def run_flowsheet_extract(spark: SparkSession, root: str, location: str,
                          settings: FlowsheetSettings = DEFAULT_FLOWSHEET, trigger: dict | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream `docs_rcvd_vtls` under `root` into the flowsheet table at `location`; return it."""
    live, sources = static_sides(Tables.open(spark, root), settings)
    lines = stream_table(spark, root, "docs_rcvd_vtls", max_files_per_trigger)
    rows = extract_with(lines, live, sources, settings)
    append_to_parquet(rows, f"{location}/table", f"{location}/checkpoint", trigger)
    return spark.read.schema(rows.schema).parquet(f"{location}/table")


def run_source_provenance(spark: SparkSession, root: str, location: str,
                          settings: FlowsheetSettings = DEFAULT_FLOWSHEET, trigger: dict | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream `docs_rcvd_dedup_lnk` under `root` into the per-reading source table; return it."""
    links = stream_table(spark, root, "docs_rcvd_dedup_lnk", max_files_per_trigger)
    updates = source_provenance(links, settings.link_data_types)
    upsert_changes(updates, f"{location}/table", f"{location}/checkpoint", trigger)
    return current_rows(spark, f"{location}/table", updates.schema, ["LOG_LNK_DDUP_REFIDS"])


def run_daily_measure_counts(spark: SparkSession, root: str, location: str, trigger: dict | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream `docs_rcvd_vtls` under `root` into the per-day measure counts; return them."""
    lines = stream_table(spark, root, "docs_rcvd_vtls", max_files_per_trigger)
    updates = daily_measure_counts(lines)
    upsert_changes(updates, f"{location}/table", f"{location}/checkpoint", trigger)
    return current_rows(spark, f"{location}/table", updates.schema, ["TakenDay", "TYPEABBREVIATION"])


def run_latest_measure(spark: SparkSession, root: str, location: str,
                       settings: FlowsheetSettings = DEFAULT_FLOWSHEET, trigger: dict | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream `docs_rcvd_vtls` under `root` into each patient's latest value per measure; return it."""
    live, sources = static_sides(Tables.open(spark, root), settings)
    lines = stream_table(spark, root, "docs_rcvd_vtls", max_files_per_trigger)
    updates = latest_measure_updates(extract_with(lines, live, sources, settings))
    upsert_changes(updates, f"{location}/table", f"{location}/checkpoint", trigger)
    return current_rows(spark, f"{location}/table", updates.schema, ["PATIENTID", "TYPEABBREVIATION"])

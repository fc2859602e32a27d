"""Stored result tables kept current across runs.

* `upsert_by_key`: merges a run's rows into a stored table on a unique key.
  The new rows are compared with the stored ones by a full outer join on the
  key; only changed or new rows are written, plus a tombstone for each key
  that left. A rerun over unchanged input writes nothing.
* `replace_by_group`: stored rows are owned by a group key (a document); a
  group whose bag of rows differs is replaced whole, and a group that now has
  no rows gets a tombstone. Bags are compared by a stamp for each group: the
  number of its rows and the sums of two 64-bit hashes of them. So only stamps
  are shuffled, and the first run has nothing to compare and writes at once.
* `backfill_by_slices`: extracts consecutive key slices into one output,
  recording finished slices so a restarted run skips them. Several slices run
  as one Spark job: the slice number is a column, source resolution groups by
  (slice, reading), so every slice gets exactly the rows of its own sliced
  extraction. Each slice's rows are a partition of the output written with
  dynamic partition overwrite, so a slice rerun after a stop replaces its
  earlier attempt instead of adding to it.

What has changed is materialized (checkpointed) before it is written, so it is
computed once and a lost executor does not recompute the comparison.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.operators.joins import broadcast_if_small
from cohortkit.plans.document_links import document_link_components
from cohortkit.plans.flowsheet import extract_with, live_headers, resolved_sources
from cohortkit.settings import DEFAULT_FLOWSHEET, FlowsheetSettings
from cohortkit.sources import changelog
from cohortkit.sources.ranges import key_range_scan
from cohortkit.sources.stores import materialize
from cohortkit.sources.tables import Tables


def _any(conds: list) -> F.Column:
    return reduce(lambda a, b: a | b, conds, F.lit(False))


def _write_if_any(spark: SparkSession, delta: DataFrame, path: str, schema) -> None:
    delta = materialize(delta)
    if not delta.isEmpty():
        changelog.write_batch(delta, path, changelog.last_batch(spark, path, schema) + 1, deleted=None)


def upsert_by_key(spark: SparkSession, path: str, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Make the stored table at `path` hold exactly `rows` (unique on `keys`); return it."""
    schema = rows.schema
    current = changelog.current_by_key(changelog.read_changes(spark, path, schema), keys)
    values = [c for c in rows.columns if c not in keys]
    stored = current.select(*keys, *[F.col(c).alias(f"_old_{c}") for c in values], F.lit(True).alias("_stored"))
    fresh = rows.withColumn("_fresh", F.lit(True))
    joined = fresh.join(stored, list(keys), "full_outer")
    changed = _any([~F.col(c).eqNullSafe(F.col(f"_old_{c}")) for c in values])
    upserts = joined.where(F.col("_fresh") & (F.col("_stored").isNull() | changed)).select(*rows.columns)
    removed = joined.where(F.col("_fresh").isNull()).select(*keys)
    delta = upserts.withColumn(changelog.DELETED, F.lit(False)).unionByName(changelog.tombstones(removed, schema))
    _write_if_any(spark, delta, path, schema)
    return changelog.current_by_key(changelog.read_changes(spark, path, schema), keys)


def group_stamps(rows: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """A stamp of the rows of each group of `keys`; it does not depend on their order."""
    values = [F.col(c) for c in rows.columns if c not in keys]
    # Spark's hash passes over NULL, so where a row has NULL is hashed too.
    hashes = [F.xxhash64(F.lit(seed), *values, *[v.isNull() for v in values]).cast("decimal(20,0)") for seed in (1, 2)]
    return rows.groupBy(*keys).agg(F.struct(F.count(F.lit(1)), *[F.sum(h) for h in hashes]).alias(name))


def replace_by_group(spark: SparkSession, path: str, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Make the stored table at `path` hold exactly `rows`, replacing whole groups of `keys`; return it.

    Where groups of a stored table have changed, `rows` are computed a second
    time to write these groups.
    """
    schema = rows.schema
    last = changelog.last_batch(spark, path, schema)
    if last < 0:
        changelog.write_batch(rows, path, 0)
    else:
        new = group_stamps(rows, keys, "_new")
        stored = changelog.current_by_group(changelog.read_changes(spark, path, schema), keys)
        old, same = changelog.apart(group_stamps(stored, keys, "_old"), keys)
        differ = new.join(old, same, "full_outer").where(~F.col("_new").eqNullSafe(F.col("_old")))
        gone = F.col("_new").isNull()
        changed = materialize(differ.select(
            *[F.when(gone, F.col(f"_key_{k}")).otherwise(F.col(k)).alias(k) for k in keys], gone.alias("_gone")))
        if not changed.isEmpty():
            present, same = changelog.apart(changed.where(~F.col("_gone")), keys)
            replaced = rows.join(broadcast_if_small(present), same, "left_semi").withColumn(changelog.DELETED, F.lit(False))
            emptied = changelog.tombstones(changed.where("_gone").select(*keys), schema)
            changelog.write_batch(replaced.unionByName(emptied), path, last + 1, deleted=None)
    return changelog.current_by_group(changelog.read_changes(spark, path, schema), keys)


# ---------------------------------------------------------------- sliced backfill

SLICE = "Slice"
#: Tables that a slice is built from; the first one decides which slices have rows.
SLICED = ("docs_rcvd_vtls", "docs_rcvd", "docs_rcvd_dedup_lnk")


def slice_number(key: str, first_bound: int, width: int) -> F.Column:
    """Slice i holds keys in (first_bound + i*width, first_bound + (i+1)*width]; exact integer division."""
    return F.expr(f"({key} - {first_bound} - 1) div {width}")


def sliced_extract(tables: Tables, slices: Sequence[int], first_bound: int, width: int,
                   settings: FlowsheetSettings = DEFAULT_FLOWSHEET) -> DataFrame:
    """flowsheet_extract_range of every slice in `slices`, with the slice number as a column, in one plan."""
    lo = first_bound + min(slices) * width
    hi = first_bound + (max(slices) + 1) * width

    def part(name: str) -> DataFrame:
        df = key_range_scan(tables[name], "DOCUMENT_ID", lo, hi)
        return df.withColumn(SLICE, slice_number("DOCUMENT_ID", first_bound, width)).where(
            F.col(SLICE).isin(list(slices))
        )

    live = live_headers(part("docs_rcvd"), settings)
    sources = resolved_sources(part("docs_rcvd_dedup_lnk"), settings, by=[SLICE])
    return extract_with(part("docs_rcvd_vtls"), live, sources, settings, by=[SLICE])


def _missing(exc: AnalysisException) -> bool:
    return "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc)


FINISHED = "Slice bigint, Stamp string, Build string, Number bigint"


def finished_slices(spark: SparkSession, path: str) -> dict[int, tuple[str, str, int]]:
    """The newest record of each finished slice at `path`: stamp of its input, build of its rows, number.

    The record is small, one row for each slice and build.
    """
    try:
        rows = spark.read.schema(FINISHED).parquet(path).where("Build IS NOT NULL").collect()
    except AnalysisException as exc:
        if _missing(exc):
            return {}
        raise
    return {r.Slice: (r.Stamp, r.Build, r.Number) for r in sorted(rows, key=lambda r: r.Number)}


def slice_stamps(parts: Sequence[DataFrame]) -> dict[int, str]:
    """For each slice that has rows in the first of `parts`, a stamp of its rows in all of them.

    The stamp holds the number of rows and the sum of their hashes for each
    part, so it does not depend on the order of the rows. Each part is read
    once, with partial aggregation.
    """
    sums = None
    for n, part in enumerate(parts):
        row_hash = F.xxhash64(*sorted(c for c in part.columns if c != SLICE)).cast("decimal(38,0)")
        one = part.groupBy(SLICE).agg(F.count(F.lit(1)).alias("rows"), F.sum(row_hash).alias("hashes")).withColumn("part", F.lit(n))
        sums = one if sums is None else sums.unionByName(one)
    stamps: dict[int, dict[int, str]] = {}
    for row in sums.collect():
        stamps.setdefault(row[SLICE], {})[row["part"]] = f"{row['rows']}:{row['hashes']}"
    return {i: " ".join(own.get(n, "0") for n in range(len(parts))) for i, own in stamps.items() if 0 in own}


def _backfill(spark: SparkSession, location: str, stamps: dict[int, str], rows_of, slices_per_job: int) -> DataFrame:
    """Write `rows_of(wave)` for every slice whose input is new or has changed; return all slices' rows.

    `stamps` has the slices to fill and what each is built from now;
    `rows_of(slices)` gives their extraction rows with the slice number as a
    column. Each job writes a build of its own under `location`/builds and
    then records its slices with their stamps in `location`/finished. A slice
    is skipped while its stamp stays the same. Readers take each slice from
    its newest recorded build, so a stopped job leaves nothing that is read.
    """
    output, record = f"{location}/builds", f"{location}/finished"
    done = finished_slices(spark, record)
    todo = sorted(i for i, stamp in stamps.items() if i not in done or done[i][0] != stamp)
    number = max((n for _, _, n in done.values()), default=0)
    for start in range(0, len(todo), slices_per_job):
        wave, build, number = todo[start:start + slices_per_job], f"b{uuid.uuid4().hex}", number + 1
        rows_of(wave).withColumn("Build", F.lit(build)).write.mode("append").partitionBy("Build", SLICE).parquet(output)
        finished = [(i, stamps[i], build, number) for i in wave]
        spark.createDataFrame(finished, FINISHED).coalesce(1).write.mode("append").parquet(record)
        done.update({i: (stamp, own, n) for i, stamp, own, n in finished})
    schema = rows_of(sorted(stamps) or [0]).withColumn("Build", F.lit("")).schema
    columns = [c for c in schema.names if c not in (SLICE, "Build")]
    current = spark.createDataFrame([(done[i][1], i) for i in stamps], "Build string, Slice bigint")
    try:
        return spark.read.schema(schema).parquet(output).join(F.broadcast(current), ["Build", SLICE]).select(*columns)
    except AnalysisException as exc:
        if _missing(exc):
            return spark.createDataFrame([], schema).select(*columns)
        raise


def backfill_by_slices(spark: SparkSession, tables: Tables, location: str, width: int = 10_000_000_000,
                       first_bound: int = -1, slices_per_job: int = 64,
                       settings: FlowsheetSettings = DEFAULT_FLOWSHEET) -> DataFrame:
    """Extract every slice of document ids under `location`, skipping finished slices whose input is unchanged.

    Slices run `slices_per_job` at a time. Only slices holding vital-sign
    lines can give rows, so those are the ones scheduled.
    """
    parts = [tables[name].where(F.col("DOCUMENT_ID") > first_bound)
             .withColumn(SLICE, slice_number("DOCUMENT_ID", first_bound, width)) for name in SLICED]
    return _backfill(spark, location, slice_stamps(parts),
                     lambda wave: sliced_extract(tables, wave, first_bound, width, settings), slices_per_job)


# ---------------------------------------------------------------- backfill by document group

def group_slice(component: str, width: int) -> F.Column:
    """Floor of the group id divided by `width`, exact for negative ids too."""
    return F.expr(f"({component} - pmod({component}, {width})) div {width}")


def group_sliced_extract(tables: Tables, groups: DataFrame, slices: Sequence[int], width: int,
                         settings: FlowsheetSettings = DEFAULT_FLOWSHEET) -> DataFrame:
    """Extraction rows of the documents whose group falls in `slices`, with the slice number as a column.

    `groups` maps DOCUMENT_ID to ComponentId (the least document of the
    documents tied by shared readings). All links of a reading lie in one
    group, so every reading resolves from all of its links. Only the range of
    ids that these documents span is read from the tables.
    """
    slice_of = groups.select("DOCUMENT_ID", group_slice("ComponentId", width).alias(SLICE)).where(
        F.col(SLICE).isin(list(slices)))
    least, greatest = slice_of.agg(F.min("DOCUMENT_ID"), F.max("DOCUMENT_ID")).first()

    def part(name: str) -> DataFrame:
        return tables[name].where(F.col("DOCUMENT_ID").between(least, greatest)).join(slice_of, "DOCUMENT_ID")

    live = live_headers(part("docs_rcvd"), settings)
    sources = resolved_sources(part("docs_rcvd_dedup_lnk"), settings, by=[SLICE])
    return extract_with(part("docs_rcvd_vtls"), live, sources, settings, by=[SLICE])


def backfill_by_groups(spark: SparkSession, tables: Tables, location: str, width: int = 10_000_000_000,
                       slices_per_job: int = 64, settings: FlowsheetSettings = DEFAULT_FLOWSHEET) -> DataFrame:
    """Extract all documents slice by slice, slicing by document group, skipping finished slices whose input is unchanged.

    Slice i holds the documents whose group id g has floor(g / width) = i, so
    a group is never split, no reading's links are cut, and the slices add up
    to exactly the unsliced extraction. The groups are computed once per run
    and checkpointed.
    """
    groups = materialize(document_link_components(tables["docs_rcvd_vtls"], tables["docs_rcvd_dedup_lnk"], settings))
    slice_of = groups.select("DOCUMENT_ID", group_slice("ComponentId", width).alias(SLICE))
    return _backfill(spark, location, slice_stamps([tables[name].join(slice_of, "DOCUMENT_ID") for name in SLICED]),
                     lambda wave: group_sliced_extract(tables, groups, wave, width, settings), slices_per_job)

"""Exact deduplication with content-defined chunk recipes.

Texts are cut where their content says so: after each place whose next eight
bytes hash to a multiple of a fixed number, with a least chunk size. Equal
passages therefore give equal chunks wherever they stand. A chunk is named by
the first half of its SHA-256 digest, and an aggregate over all chunks verifies
with the second half that no name stands for two contents. A text's recipe is
the list of its chunk names; two texts are equal when their recipes are. Long
texts are read once, where they are stored, and only recipes are shuffled.

Texts count as equal when they are identical after lower-casing A to Z. A null
text counts as empty. Of equal texts, the row with the largest `doc_id` stays
(a null id is less than any other; of repeated ids one row stays).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.llm.words import LOWER, joined, mixed, slices
from cohortkit.sources.stores import materialize

#: A chunk has at least LEAST bytes and about AVERAGE more.
LEAST, AVERAGE = 256, 1024
NAME = 16
UPPER, PLAIN = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def cuts(data: np.ndarray) -> np.ndarray:
    """Where the content allows a cut."""
    if len(data) < 8:
        return np.zeros(0, np.int64)
    eight = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    return np.flatnonzero(mixed(eight.astype(np.uint64)) % np.uint64(AVERAGE) == 0) + 8


def chunks(text: bytes, allowed: np.ndarray) -> Iterator[bytes]:
    """The chunks of a text, in order; `allowed` are the places where it may be cut."""
    at = 0
    while len(text) - at > LEAST:
        n = int(np.searchsorted(allowed, at + LEAST))
        if n == len(allowed):
            break
        yield text[at:int(allowed[n])]
        at = int(allowed[n])
    yield text[at:]


def recipes(documents: DataFrame) -> DataFrame:
    """For each row its id, the digest of its lower-cased text, and its chunks' names and checks."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text", 1_000_000)):
            data, offsets = joined(batch.column("text"))
            data = LOWER[data]
            places, whole = cuts(data), data.tobytes()
            digests, names, checks = [], [], []
            for begin, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                text = whole[begin:end]
                inside = places[np.searchsorted(places, begin + 8):np.searchsorted(places, end, "right")] - begin
                parts = [hashlib.sha256(part).digest() for part in chunks(text, inside)]
                digests.append(hashlib.sha256(text).hexdigest())
                names.append(b"".join(part[:NAME] for part in parts))
                checks.append(b"".join(part[NAME:] for part in parts))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(digests), pa.array(names, pa.binary()),
                 pa.array(checks, pa.binary())], ["doc_id", "text_sha256", "recipe", "checks"])

    return documents.select("doc_id", "text").mapInArrow(
        rows, "doc_id bigint, text_sha256 string, recipe binary, checks binary")


def verify_names(listed: DataFrame) -> None:
    """Fail if a chunk name stands for two different chunks."""
    place = F.explode(F.sequence(F.lit(0), (F.length("recipe") / NAME).cast("int") - 1))
    each = listed.select("recipe", "checks", place.alias("n")).select(
        F.substring("recipe", F.col("n") * NAME + 1, F.lit(NAME)).alias("name"),
        F.xxhash64(F.substring("checks", F.col("n") * NAME + 1, F.lit(NAME))).alias("check"))
    clashes = each.groupBy("name").agg(F.min("check").alias("low"), F.max("check").alias("high")).where("low != high")
    if not clashes.isEmpty():
        raise ValueError("two different chunks have the same name")


def with_groups(listed: DataFrame) -> DataFrame:
    """Each row of `listed` with the row that stays of its group and the group's size.

    Groups are counted with partial aggregation. Those with more than a
    thousandth of all rows, of which there are fewer than a thousand, are
    broadcast; the others are joined by their recipe.
    """
    key = F.xxhash64("recipe")
    rows = listed.select("doc_id", "text_sha256", F.monotonically_increasing_id().alias("row"), key.alias("part"),
                         F.md5("recipe").alias("list"))
    rows = materialize(rows)
    same = ["part", "list"]
    total = rows.count()
    groups = rows.groupBy(same).agg(F.max(F.struct("doc_id", "row")).alias("last"), F.count("*").alias("group_size"))
    groups = materialize(groups.where("group_size > 1"))
    large = F.col("group_size") * 1000 > total
    hot = F.broadcast(groups.where(large))
    found = rows.join(hot, same).unionByName(
        rows.join(hot, same, "left_anti").join(groups.where(~large), same, "left"), allowMissingColumns=True)
    return found.select(
        "doc_id", F.when(F.col("last").isNull(), F.col("doc_id")).otherwise(F.col("last.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"),
        F.coalesce(F.col("last.row") == F.col("row"), F.lit(True)).alias("kept"), "text_sha256")


def grouped(documents: DataFrame) -> DataFrame:
    """One row for each row of `documents` (doc_id, text): the id that stays, group size, kept, digest."""
    listed = materialize(recipes(documents))
    verify_names(listed)
    return with_groups(listed)


def without_copies(documents: DataFrame) -> DataFrame:
    """`documents` with one row of each group of equal texts, all columns kept.

    Only the ids and digests of rows to drop are joined to the documents. A row to
    drop that has the id of the one that stays is told apart by nothing, so such rows,
    if there are any, are reduced to one on their own.
    """
    dropped = materialize(grouped(documents).where("not kept").select("doc_id", "keep_id", "text_sha256"))
    digest = F.sha2(F.translate(F.coalesce(documents["text"], F.lit("")), UPPER, PLAIN), 256)

    def named_in(rows: DataFrame, how: str) -> DataFrame:
        return documents.join(rows, documents["doc_id"].eqNullSafe(rows["doc_id"]) & (digest == rows["text_sha256"]), how)

    repeated = dropped.where(F.col("doc_id").eqNullSafe(F.col("keep_id")))
    left = named_in(dropped, "left_anti")
    if repeated.isEmpty():
        return left
    # Rows with one id and one text after lower-casing may still differ in case, so the id and digest decide.
    number = F.row_number().over(Window.partitionBy("row.doc_id", "digest").orderBy("row.text"))
    again = named_in(repeated, "left_semi").select(F.struct(*documents.columns).alias("row"), digest.alias("digest"))
    return left.unionByName(again.withColumn("number", number).where("number = 1").select("row.*"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal documents and the one of each that stays."""
    return grouped(spark.read.parquet(f"{folder}/documents.parquet"))

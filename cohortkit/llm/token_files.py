"""Token ids of documents in ORC files, ordered by document id.

Each file holds a range of document ids in ascending order, one row for each
document: `part` (the file's number), `start` (ids before it in the file),
`n_tokens` and `ids`. ORC keeps the ids run-length encoded in stripes, which
Spark reads in parallel, and has the least and greatest `doc_id` and a Bloom
filter for every few thousand rows, so a reader that asks for some documents
skips the rest (`of_documents`).

Where a document starts among all ids follows from the number of ids in the
files before its own, so no file is rewritten for it.

A null text is encoded as an empty one and has only the end id. Rows without an
id come first; rows with equal ids stay apart, in the order of a hash of their text.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.llm.byte_tokens import byte_tokens, parts
from cohortkit.llm.words import slices
from cohortkit.sources.stores import store_path

END = 2
DOCUMENT = "doc_id bigint, start bigint, n_tokens bigint, ids array<int>"
FILE = f"part int, {DOCUMENT}"
#: Rows of an index entry, and the share of absent ids that a Bloom filter lets pass.
ORC = {"orc.row.index.stride": "2000", "orc.bloom.filter.columns": "doc_id", "orc.bloom.filter.fpp": "0.01"}


def encoded(documents: DataFrame, definition: str) -> DataFrame:
    """Ids of each row of `documents` (doc_id, text) in its order, with the number of ids before it in its partition."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, before = byte_tokens(definition), 0
        for batch in (part for whole in batches for part in slices(whole, "text", 2_000_000)):
            units = parts(batch.column("text"))
            ids, sizes = encoder.ids(units)
            ends = np.concatenate([[0], np.cumsum(sizes)])[units.first[1:]]
            ids = np.insert(ids, ends, END).astype(np.int32)
            ends = ends + np.arange(1, len(ends) + 1)
            starts = np.concatenate([[0], ends[:-1]])
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(before + starts), pa.array(ends - starts),
                pa.ListArray.from_arrays(pa.array(np.append(starts, ends[-1]), pa.int32()), pa.array(ids)),
            ], ["doc_id", "start", "n_tokens", "ids"])
            before += int(ends[-1])

    return documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(rows, DOCUMENT)


def write(documents: DataFrame, path: str, definition: str) -> None:
    """Write the ids of `documents` (doc_id, text) to a new folder; `definition` is the tokenizer's JSON text."""
    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    encoded(ordered, definition).select(F.spark_partition_id().alias("part"), "*").write.options(**ORC).orc(path)


def read(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the folder, with the number of ids in the whole folder before it as `start`."""
    stored = spark.read.schema(FILE).orc(path)
    # One row for each file; only the counts are read for it.
    files = stored.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    before = files.select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("before"))
    return stored.join(F.broadcast(before), "part").select(
        "doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids")


def of_documents(spark: SparkSession, path: str, doc_ids: list[int]) -> DataFrame:
    """The ids of some documents; stripes and row groups that cannot have them are not read."""
    return spark.read.schema(FILE).orc(path).where(F.col("doc_id").isin(doc_ids)).select("doc_id", "n_tokens", "ids")


def checksums(tokens: DataFrame) -> DataFrame:
    """`tokens` with the CRC-32 of each document's ids, as little-endian unsigned 32-bit integers, in place of the ids."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            data, ends = ids.values.to_numpy().astype("<u4", copy=False), ids.offsets.to_numpy()
            found = [zlib.crc32(data[a:b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(found, pa.int64())],
                                             ["doc_id", "start", "n_tokens", "ids_crc32"])

    return tokens.select("doc_id", "start", "n_tokens", "ids").mapInArrow(
        rows, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def stored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ids of every document to files in the store folder, and report on what the files hold.

    The byte-level vocabulary is that of `TOKENIZER_DIR`.
    """
    path = store_path(spark, f"token_files/{uuid.uuid4().hex}")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        write(spark.read.parquet(f"{folder}/documents.parquet"), path, file.read())
    return checksums(read(spark, path))

"""Packing of tokenized documents into training sequences of fixed length.

Documents are cut only where they are longer than a sequence. Which pieces share
a sequence is a bin-packing problem, solved by a grouping genetic algorithm: a
solution is a set of filled sequences (bins). Crossover puts whole well-filled
bins of one parent into the other, removes the bins that then hold a piece twice,
and best-fits the pieces that lost their place. Fitness is the mean squared fill.

Pieces are dealt at random into cells of a few thousand. Each cell is bred on
several islands, which are groups of their own in Spark; after each epoch the best
solution of an island moves on to the next. A cell that needs no more bins than
its total length asks for is done and is not bred further. Only lengths are
shuffled for this, two bytes for each piece.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.word_tokens import word_tokens
from cohortkit.llm.words import Words, slices
from cohortkit.sources.stores import materialize

LENGTH, END = 4096, 1
PIECES = "row bigint, doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, ids binary"
ISLAND = "cell int, island int, lengths binary, bins binary"


@dataclass(frozen=True)
class Breeding:
    """Pieces of a cell, islands of a cell, epochs between which solutions move, and crossovers in an epoch."""

    cell: int = 8000
    islands: int = 3
    epochs: int = 2
    crossovers: int = 12


def pieces(documents: DataFrame, definition: str, keep_ids: bool = False) -> DataFrame:
    """The pieces of each row of `documents` (doc_id, text): place in the document, length, CRC-32 of the ids.

    `definition` is the tokenizer's JSON text. Each document ends with the id
    `END`; a null text has only that. With `keep_ids` the ids come along.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_tokens(definition)
        for batch in (part for whole in batches for part in slices(whole, "text", 1_000_000)):
            words = Words.of(batch.column("text"))
            ids, sizes = encoder.ids(words)
            ends = np.concatenate([[0], np.cumsum(sizes)])[words.first]
            cells = []
            for row, doc_id, a, b in zip(batch.column("row").to_pylist(), batch.column("doc_id").to_pylist(),
                                         ends[:-1].tolist(), ends[1:].tolist()):
                own = np.append(ids[a:b], np.uint32(END)).astype("<u4")
                for n, start in enumerate(range(0, len(own), LENGTH)):
                    data = own[start:start + LENGTH].tobytes()
                    cells.append((row, doc_id, n, start, len(data) // 4, zlib.crc32(data), data if keep_ids else None))
            names, kinds = zip(*(c.split() for c in PIECES.split(", ")))
            types = {"int": pa.int32(), "bigint": pa.int64(), "binary": pa.binary()}
            yield pa.RecordBatch.from_arrays(
                [pa.array(values, types[kind]) for values, kind in zip(zip(*cells), kinds)], list(names))

    return documents.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("bigint").alias("doc_id"),
                            "text").mapInArrow(rows, PIECES)


def best_fit(lengths: np.ndarray, items: np.ndarray, room: list[int]) -> list[int]:
    """Put each of `items`, in order, into the fullest bin that holds it; new bins are appended to `room`.

    The bins' free lengths are bits of an integer, so the next larger one is a
    shift away.
    """
    by_room: dict[int, list[int]] = {}
    mask = 0
    for n, free in enumerate(room):
        by_room.setdefault(free, []).append(n)
        mask |= 1 << free
    out = []
    for size in lengths[items].tolist():
        fitting = mask >> size
        if fitting:
            free = size + (fitting & -fitting).bit_length() - 1
            n = by_room[free].pop()
            if not by_room[free]:
                mask ^= 1 << free
        else:
            n, free = len(room), LENGTH
            room.append(free)
        room[n] = free - size
        by_room.setdefault(room[n], []).append(n)
        mask |= 1 << room[n]
        out.append(n)
    return out


def crossover(lengths: np.ndarray, one: np.ndarray, two: np.ndarray, draw: np.random.Generator) -> np.ndarray:
    """A child of two solutions; a solution is the bin of each piece."""
    fill = np.bincount(two, lengths)
    injected = (fill >= np.quantile(fill, 0.3)) & (draw.random(len(fill)) < 0.5)
    given = injected[two]
    broken = np.zeros(one.max() + 1, bool)
    broken[one[given]] = True
    lost = np.flatnonzero(broken[one] & ~given)
    child = np.where(given, two + len(broken), one)
    child[lost] = -1
    bins, numbers = np.unique(child[child >= 0], return_inverse=True)
    child[child >= 0] = numbers
    placed = child >= 0
    room = (LENGTH - np.bincount(child[placed], lengths[placed], len(bins)).astype(np.int64)).tolist()
    lost = lost[np.argsort(-lengths[lost], kind="stable")]
    child[lost] = best_fit(lengths, lost, room)
    return child


def fitness(lengths: np.ndarray, bins: np.ndarray) -> float:
    """Mean squared fill: fewer bins, and full ones beside nearly empty ones, are better."""
    return float(np.mean((np.bincount(bins, lengths) / LENGTH) ** 2))


def least_bins(lengths: np.ndarray) -> int:
    return -(-int(lengths.sum()) // LENGTH)


def bred(lengths: np.ndarray, population: list[np.ndarray], crossovers: int, seed: int) -> list[np.ndarray]:
    """The population, best first, after some crossovers; each child takes the place of the worst."""
    draw = np.random.default_rng(seed)
    while len(population) < 4:
        loose = lengths * (1 + 0.3 * len(population) * draw.random(len(lengths)))
        order, bins = np.argsort(-loose, kind="stable"), np.zeros(len(lengths), np.int64)
        bins[order] = best_fit(lengths, order, [])
        population.append(bins)
        if bins.max() + 1 == least_bins(lengths):
            return [bins]
    for _ in range(crossovers):
        population.sort(key=lambda bins: -fitness(lengths, bins))
        if population[0].max() + 1 == least_bins(lengths):
            break
        one, two = draw.choice(len(population), 2, replace=False)
        population[-1] = crossover(lengths, population[one], population[two], draw)
    return sorted(population, key=lambda bins: -fitness(lengths, bins))


def evolved(cells: DataFrame, breeding: Breeding) -> DataFrame:
    """The best bins found for each cell; `cells` has rows (cell, piece lengths in order)."""

    def epoch(key: tuple, rows: pa.Table) -> pa.Table:
        cell, island = (k.as_py() for k in key)
        lengths = np.frombuffer(rows.column("lengths")[0].as_py(), "<u2").astype(np.int64)
        own = [np.frombuffer(b, "<u2").astype(np.int64) for b in rows.column("bins").to_pylist() if b]
        found = bred(lengths, own, breeding.crossovers, seed=cell * 1000 + island * 10 + len(own))
        out = [(island, bins) for bins in found[:3]]
        if found[0].max() + 1 > least_bins(lengths):
            out.append(((island + 1) % breeding.islands, found[0]))
        return pa.table({
            "cell": pa.array([cell] * len(out), pa.int32()), "island": pa.array([i for i, _ in out], pa.int32()),
            "lengths": pa.array([rows.column("lengths")[0].as_py()] * len(out), pa.binary()),
            "bins": pa.array([b.astype("<u2").tobytes() for _, b in out], pa.binary())})

    def best(rows: pa.Table) -> pa.Table:
        lengths = np.frombuffer(rows.column("lengths")[0].as_py(), "<u2").astype(np.int64)
        order = [fitness(lengths, np.frombuffer(b, "<u2")) for b in rows.column("bins").to_pylist()]
        return rows.select(["cell", "bins"]).slice(int(np.argmax(order)), 1)

    islands = cells.select("cell", F.explode(F.sequence(F.lit(0), F.lit(breeding.islands - 1))).alias("island"), "lengths",
                           F.lit(None).cast("binary").alias("bins"))
    for _ in range(breeding.epochs):
        islands = islands.groupBy("cell", "island").applyInArrow(epoch, ISLAND)
    return islands.groupBy("cell").applyInArrow(best, "cell int, bins binary")


def ordered(rows: pa.Table) -> pa.Table:
    """A cell's pieces in an order that does not depend on how they arrived."""
    return rows.combine_chunks().sort_by([("row", "ascending"), ("piece", "ascending")])


def packed(cut: DataFrame, breeding: Breeding = Breeding()) -> DataFrame:
    """The written `cut` pieces with their sequence and their place in it."""
    count = cut.count()
    dealt = cut.withColumn("cell", F.pmod(F.xxhash64("row", "piece"), F.lit(count // breeding.cell + 1)).cast("int"))

    def lengths(key: tuple, rows: pa.Table) -> pa.Table:
        own = ordered(rows).column("length").to_numpy().astype("<u2").tobytes()
        return pa.table({"cell": pa.array([key[0].as_py()], pa.int32()), "lengths": pa.array([own], pa.binary())})

    def place(key: tuple, rows: pa.Table, found: pa.Table) -> pa.Table:
        rows = ordered(rows.select(["row", "piece", "length"]))
        bins = np.frombuffer(found.column("bins")[0].as_py(), "<u2").astype(np.int64)
        sizes, order = rows.column("length").to_numpy(), np.argsort(bins, kind="stable")
        ends = np.cumsum(sizes[order])
        begins = np.flatnonzero(np.diff(bins[order], prepend=-1))
        offsets = np.empty(len(bins), np.int64)
        offsets[order] = ends - sizes[order] - np.repeat((ends - sizes[order])[begins], np.diff(np.append(begins, len(bins))))
        return rows.select(["row", "piece"]).append_column("sequence_id", pa.array(key[0].as_py() * (1 << 31) + bins)) \
            .append_column("offset", pa.array(offsets))

    # The ids, if the pieces have them, do not pass through Python again.
    narrow = dealt.select("cell", "row", "piece", "length")
    solved = evolved(narrow.groupBy("cell").applyInArrow(lengths, "cell int, lengths binary"), breeding)
    placed = narrow.groupBy("cell").cogroup(solved.groupBy("cell")).applyInArrow(
        place, "row bigint, piece int, sequence_id bigint, offset bigint")
    return cut.join(placed, ["row", "piece"]).drop("row")


def pack(documents: DataFrame, tokenizer: str, keep_ids: bool = False, breeding: Breeding = Breeding()) -> DataFrame:
    """One row for each piece of `documents` (doc_id, text), with its sequence and place; `tokenizer` is a file's path."""
    with open(tokenizer, encoding="utf-8") as file:
        cut = materialize(pieces(documents, file.read(), keep_ids))
    return packed(cut, breeding)


def sequences(placed: DataFrame) -> DataFrame:
    """The ids of each sequence, from pieces that were packed with their ids."""
    parts = F.transform(F.array_sort(F.collect_list(F.struct("offset", "ids"))), lambda part: part["ids"])
    return placed.groupBy("sequence_id").agg(F.aggregate(parts, F.lit(b""), lambda a, b: F.concat(a, b)).alias("ids"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document goes, with the word-level vocabulary of `TOKENIZER_DIR`."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    return pack(documents, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).drop("ids")

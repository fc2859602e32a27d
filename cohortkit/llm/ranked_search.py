"""Exact ranked search with ball trees.

Every document is a sparse vector of term values, every item (a query text) one of
term counts, and a document's score for an item is their inner product. All of
it is integer arithmetic, so the ranking is exact and the same everywhere.

1. `vectors`: one pass over the texts keeps, for each document, its length and the
   counts of those terms that some item has.
2. `statistics`: two aggregates over the vectors give the number of documents and
   terms, and in how many documents each term is.
3. `best`: each batch of vectors becomes a ball tree. A node covers documents within
   a radius of a centroid; none of them can score more than the centroid's inner
   product with the item plus the radius times the item's length. Nodes are visited
   by that bound, best first, until it falls below the worst of the item's best
   scores so far. Bounds are rounded up, so no document is lost to rounding.
4. The best of all batches are ranked once more.

Items are searched in blocks of bounded size, each of which all documents are
compared with. Of the rows with one item id the texts count as one. A null text
has no terms; an item or document without terms has no scores. Documents with
equal scores are ranked by id, nulls first, and rows with equal ids stay apart.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.llm.word_tokens import spread
from cohortkit.llm.words import Words, slices
from cohortkit.sources.stores import materialize

#: Bytes of ASCII characters other than letters and digits, which separate terms.
BETWEEN = np.array([n < 128 and not chr(n).isalnum() for n in range(256)])
#: Bytes of item text that are searched at a time. A tree has a number for each of their terms and each node.
ITEM_BYTES = 400_000
#: Documents of a tree and of a leaf.
TREE, LEAF = 4096, 64
VECTOR = "doc_id bigint, length bigint, terms array<int>, counts array<int>"


@dataclass(frozen=True)
class Items:
    """Items as vectors of term counts. `names` are the hashes of all their terms, sorted."""

    ids: list
    names: np.ndarray
    terms: list[np.ndarray]
    counts: list[np.ndarray]

    @classmethod
    def of(cls, rows: list) -> Items:
        """From rows (item_id, text)."""
        texts: dict = {}
        for item, text in rows:
            texts.setdefault(item, []).append(text or "")
        words = Words.of(pa.array([" ".join(own) for own in texts.values()], pa.string()), lower=True, between=BETWEEN)
        names, places = np.unique(words.hashes(), return_inverse=True)
        own = [np.unique(part, return_counts=True) for part in np.split(places, words.first[1:-1])] if texts else []
        return cls(list(texts), names, [t for t, _ in own], [c for _, c in own])


def vectors(documents: DataFrame, names: np.ndarray) -> DataFrame:
    """For each row of `documents` (doc_id, text) its number of terms, and which of `names` it has how often."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text")):
            words = Words.of(batch.column("text"), lower=True, between=BETWEEN)
            hashes = words.hashes()
            at = np.minimum(np.searchsorted(names, hashes), max(len(names) - 1, 0))
            found = np.flatnonzero(names[at] == hashes) if len(names) else np.zeros(0, np.int64)
            keys, counts = np.unique(words.rows[found] * len(names) + at[found], return_counts=True)
            ends = pa.array(np.searchsorted(keys, np.arange(batch.num_rows + 1) * len(names)), pa.int32())
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(np.diff(words.first)),
                pa.ListArray.from_arrays(ends, pa.array(keys % max(len(names), 1), pa.int32())),
                pa.ListArray.from_arrays(ends, pa.array(counts, pa.int32())),
            ], ["doc_id", "length", "terms", "counts"])

    return documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(rows, VECTOR)


@dataclass(frozen=True)
class Statistics:
    """Documents with a term, terms of all documents, and the weight of each term of the items."""

    documents: int
    length: int
    weights: np.ndarray

    @classmethod
    def of(cls, found: DataFrame, terms: int) -> Statistics:
        documents, length = found.where("length > 0").agg(F.count("*"), F.sum("length")).first()
        holders = np.zeros(terms, np.int64)
        for term, count in found.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            holders[term] = count
        weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holders.tolist()]
        return cls(documents, length or 0, np.array(weights, np.int64))

    def values(self, lengths: np.ndarray, terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """What each count of a term adds to the score, given the length of its document."""
        size = 25 + 75 * lengths * self.documents // max(self.length, 1)
        return self.weights[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * size))


class BallTree:
    """Documents as sparse vectors, halved until a node has at most `LEAF` of them.

    `terms` and `values` have all vectors one after the other; `ends` tells where each ends.
    """

    def __init__(self, terms: np.ndarray, values: np.ndarray, ends: np.ndarray, dimensions: int) -> None:
        self.sizes = np.diff(ends, prepend=0)
        self.order = np.arange(len(ends))
        self.terms, self.values, self.dimensions = terms, values, dimensions
        self.starts = ends - self.sizes
        self.nodes: list[tuple[int, int]] = []
        self.children: list[tuple[int, ...]] = []
        centroids, radii = [], []
        waiting = [(0, len(ends), None)]
        while waiting:
            first, last, parent = waiting.pop()
            if parent is not None:
                self.children[parent] += (len(self.nodes),)
            centroid, distances = self.ball(first, last)
            centroids.append(centroid)
            radii.append(distances.max())
            if last - first > LEAF:
                middle = (first + last) // 2
                self.halve(first, middle, last, int(distances.argmax()))
                waiting += [(first, middle, len(self.nodes)), (middle, last, len(self.nodes))]
            self.nodes.append((first, last))
            self.children.append(())
        self.centroids, self.radii = np.array(centroids), np.array(radii)

    def entries(self, first: int, last: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Places of the entries of some documents, the document of each, and how many each document has."""
        rows = self.order[first:last]
        sizes = self.sizes[rows]
        return spread(self.starts[rows], sizes), np.repeat(np.arange(len(rows)), sizes), sizes

    def ball(self, first: int, last: int) -> tuple[np.ndarray, np.ndarray]:
        """The centroid of some documents, and an upper bound of each one's distance to it."""
        at, owner, sizes = self.entries(first, last)
        terms, values = self.terms[at], self.values[at].astype(float)
        centroid = np.bincount(terms, values, self.dimensions) / len(sizes)
        own = np.bincount(owner, values * values, len(sizes))
        middle = float(centroid @ centroid)
        square = own - 2 * np.bincount(owner, values * centroid[terms], len(sizes)) + middle
        # Each sum has a relative error far below one in a billion of its terms.
        return centroid, np.sqrt(np.maximum(square, 0) + 1e-9 * (own + middle))

    def halve(self, first: int, middle: int, last: int, far: int) -> None:
        """Put the documents that are most like the one farthest from the centroid into the first half."""
        at, owner, sizes = self.entries(first, last)
        terms, values = self.terms[at], self.values[at].astype(float)
        pole = np.bincount(terms[owner == far], values[owner == far], self.dimensions)
        own = np.bincount(owner, values * values, len(sizes))
        distance = own - 2 * np.bincount(owner, values * pole[terms], len(sizes))
        self.order[first:last] = self.order[first:last][np.argpartition(distance, middle - first)]

    def bounds(self, terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """For each node, a score that none of its documents exceeds for an item with these terms and counts."""
        bound = self.centroids[:, terms] @ counts.astype(float) + self.radii * math.sqrt(int((counts * counts).sum()))
        return bound * (1 + 1e-9) + 1

    def scores(self, node: int, item: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents of a leaf and their exact scores for an item, given the count of every term."""
        first, last = self.nodes[node]
        at, _, sizes = self.entries(first, last)
        gains = np.concatenate([[0], np.cumsum(item[self.terms[at]] * self.values[at])])
        ends = np.cumsum(sizes)
        return self.order[first:last], gains[ends] - gains[ends - sizes]


def search(tree: BallTree, doc_ids: list, terms: np.ndarray, counts: np.ndarray, best: list, most: int) -> None:
    """Bring an item's `best` up to date with the tree's documents.

    `best` is a heap of (score, whether the id is null, -id) with the worst first.
    """
    item, bounds = np.zeros(tree.dimensions, np.int64), tree.bounds(terms, counts)
    item[terms] = counts
    waiting = [(-bounds[0], 0)]
    while waiting:
        bound, node = heapq.heappop(waiting)
        least = best[0][0] if len(best) == most else 1
        if -bound < least:
            return
        if tree.children[node]:
            for child in tree.children[node]:
                heapq.heappush(waiting, (-bounds[child], child))
            continue
        rows, scores = tree.scores(node, item)
        for i in np.flatnonzero(scores >= least).tolist():
            doc_id = doc_ids[rows[i]]
            heapq.heappush(best, (int(scores[i]), doc_id is None, -(doc_id or 0)))
            if len(best) > most:
                heapq.heappop(best)


def best(found: DataFrame, items: Items, known: Statistics, most: int) -> DataFrame:
    """The documents of each partition of `found` that may be among the `most` best of an item."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heaps: list[list] = [[] for _ in items.ids]
        for batch in (b.slice(n, TREE) for b in batches for n in range(0, b.num_rows, TREE)):
            terms = batch.column("terms").flatten().to_numpy()
            counts = batch.column("counts").flatten().to_numpy().astype(np.int64)
            sizes = np.diff(batch.column("terms").offsets.to_numpy())
            lengths = np.repeat(batch.column("length").to_numpy(), sizes)
            tree = BallTree(terms, known.values(lengths, terms, counts), np.cumsum(sizes), len(items.names))
            doc_ids = batch.column("doc_id").to_pylist()
            for heap, own, counts in zip(heaps, items.terms, items.counts):
                search(tree, doc_ids, own, counts, heap, most)
        out = [(n, None if null else -doc_id, score) for n, heap in enumerate(heaps) for score, null, doc_id in heap]
        numbers, doc_ids, scores = zip(*out) if out else ((), (), ())
        yield pa.RecordBatch.from_arrays([pa.array(numbers, pa.int32()), pa.array(doc_ids, pa.int64()), pa.array(scores, pa.int64())],
                                         ["item", "doc_id", "score"])

    return found.mapInArrow(rows, "item int, doc_id bigint, score bigint")


def ranked(documents: DataFrame, items: DataFrame, most: int = 10) -> DataFrame:
    """The `most` best rows of `documents` (doc_id, text) for each of `items` (item_id, text), as (item_id, rank, doc_id, score)."""
    spark, kind = documents.sparkSession, items.schema["item_id"].dataType
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks, out = size // ITEM_BYTES + 1, None
    for n in range(blocks):
        own = Items.of(items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == n).select("item_id", "text").collect())
        found = materialize(vectors(documents, own.names))
        places = spark.createDataFrame(list(enumerate(own.ids)), f"item int, item_id {kind.simpleString()}")
        order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
        top = best(found, own, Statistics.of(found, len(own.names)), most).withColumn("rank", F.row_number().over(order))
        part = materialize(top.where(F.col("rank") <= most).join(F.broadcast(places), "item").select("item_id", "rank", "doc_id", "score"))
        out = part if out is None else out.unionByName(part)
    return out


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))

"""Groups of documents whose sets of five-word runs overlap by three quarters.

The join is exact: it finds every pair with a Jaccard similarity of at least
`THRESHOLD` percent, without comparing all pairs.

1. `signatures`: a first pass finds how many texts have each run of words. A text
   with more than a quarter of runs of its own cannot be similar to another. For
   the few that remain, the rarest runs are their keys: similar texts share one.
2. `candidates`: texts that share a key, directly or by way of others, form a
   cluster. Each cluster is joined on its own; large ones are split into cells.
3. `CountTree`: the runs of a text are hashed into groups, and the counts of the
   groups are a point in an R-tree. Two texts cannot share more runs than the
   summed minima of their counts, nor more than those of a node's largest
   counts, which rules out whole nodes.
4. Pairs that survive are verified on their full sets. Texts that are already
   connected need no further link, so a group of copies takes one link for each.

Words are lower-cased (A to Z). A text with fewer than five words has one run,
all its words; one without words, or without text, has none and is linked to
nothing. Rows with the same id count as one document. A row without an id
stands alone and has no component.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.blocks import Keys, blocked, in_order, rarity, sequence_hashes
from cohortkit.llm.words import Words
from cohortkit.operators.components import connected_components
from cohortkit.sources.stores import materialize

SIZE, THRESHOLD = 5, 75
#: Coordinates of a point, and children of a node.
GROUPS, FANOUT = 64, 16
#: Texts of a cluster that are joined in one task; larger clusters are split into cells of this size.
CELL = 4000
SIGNATURE = "doc_id bigint, n_shingles bigint, digest binary, keys array<bigint>, shingles binary"


def shingles(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of each text's runs of words, sorted by text and hash, and the text of each."""
    words = Words.of(rows.column("text"), lower=True)
    hashes = words.hashes()
    runs, at = words.windows(hashes, SIZE)
    counts = np.diff(words.first)
    short = np.flatnonzero((counts > 0) & (counts < SIZE))
    few = np.isin(words.rows, short)
    starts = np.searchsorted(words.rows[few], short)
    runs = np.concatenate([runs, sequence_hashes(hashes[few], starts, SIZE)])
    owner = np.concatenate([words.rows[at], short])
    order = np.lexsort((runs, owner))
    runs, owner = runs[order], owner[order]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:] != runs[:-1]) | (owner[1:] != owner[:-1])
    return runs[new], owner[new]


def signatures(rows: DataFrame, answers: DataFrame, parts: int) -> DataFrame:
    """For each row its set's size and digest; keys and set only where another text may be similar.

    Of equal sets in a block, the one with the least id has them.
    """

    def sign(_: tuple, rows: pa.Table, replies: pa.Table) -> pa.Table:
        rows = in_order(rows)
        runs, owner = shingles(rows)
        level = Keys.of(runs, owner, parts).answers(replies)
        sizes = np.bincount(owner, minlength=len(rows))
        shared = np.bincount(owner[level > 0], minlength=len(rows))
        filled = np.flatnonzero(sizes)
        starts = np.concatenate([[0], np.cumsum(sizes)])
        digests = np.zeros((len(rows), 2), np.uint64)
        for n in range(2):
            digests[filled, n] = sequence_hashes(runs, starts[filled], n + 1)
        known = rows.column("doc_id").is_valid().to_numpy()
        first = np.zeros(len(rows), bool)
        first[np.unique(digests, axis=0, return_index=True)[1]] = True
        chosen = first & known & (sizes > 0) & (100 * shared >= THRESHOLD * sizes)
        order = np.lexsort((runs, level, owner))
        place = np.arange(len(runs)) - starts[owner]
        prefix = sizes - -(-THRESHOLD * sizes // 100) + 1
        is_key = (place < prefix[owner]) & (level[order] > 0)
        keys, sets = [None] * len(rows), [None] * len(rows)
        for i in np.flatnonzero(chosen).tolist():
            a, b = starts[i], starts[i + 1]
            keys[i], sets[i] = runs[order[a:b][is_key[a:b]]].view(np.int64), runs[a:b].tobytes()
        names = [d.tobytes() if n else None for d, n in zip(digests, sizes)]
        return pa.table({
            "doc_id": rows.column("doc_id"), "n_shingles": pa.array(sizes, pa.int64()),
            "digest": pa.array(names, pa.binary()), "keys": pa.array(keys, pa.list_(pa.int64())),
            "shingles": pa.array(sets, pa.binary()),
        })

    return rows.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(sign, SIGNATURE)


def clusters(signed: DataFrame) -> DataFrame:
    """Rows (node, cluster) of the sets that share a key with another, directly or by way of others."""
    keys = signed.where("keys is not null").select(F.xxhash64("digest").alias("node"), F.explode("keys").alias("key"))
    least = materialize(keys.groupBy("key").agg(F.min("node").alias("least"), F.max("node").alias("most"))
                        .where("least < most").select("key", "least"))
    edges = keys.join(least, "key").where("node > least").select("node", "least").distinct()
    return connected_components(edges.select("node").limit(0), "node", edges, "node", "least", "cluster")


def in_cells(members: DataFrame, cell: int) -> DataFrame:
    """`members` (cluster, n_shingles, ...) with the number of the task that joins them.

    A cluster of up to `cell` texts is one task. In a larger one, texts are put
    into classes by size, each a third wider than the one before, so that similar
    texts are in the same or neighbouring classes. Classes are dealt into cells,
    and each two cells of such classes are a task.
    """
    size = F.floor(F.log("n_shingles") / F.log(F.lit(100 / THRESHOLD)) + 1e-9).cast("bigint")
    members = members.withColumn("size", size)
    counts = members.groupBy("cluster", "size").count()
    cells = materialize(counts.groupBy("cluster").agg(
        F.sum("count").alias("texts"),
        F.map_from_entries(F.collect_list(F.struct("size", F.ceil(F.col("count") / cell).alias("cells")))).alias("cells")))

    def of_class(step: int) -> F.Column:
        near = F.col("size") + step
        count = F.coalesce(F.try_element_at("cells", near), F.lit(0))
        return F.when(count > 0, F.transform(F.sequence(F.lit(0), F.greatest(count - 1, F.lit(0))), lambda i: near * 1_000_000 + i)) \
            .otherwise(F.array().cast("array<bigint>"))

    own = F.col("size") * 1_000_000 + F.pmod(F.xxhash64("doc_id"), F.element_at("cells", F.col("size")))
    others = F.concat(of_class(-1), of_class(0), of_class(1))
    tasks = F.when(F.col("texts") <= cell, F.array(F.struct(F.lit(0).cast("bigint").alias("low"), F.lit(0).cast("bigint").alias("high")))) \
        .otherwise(F.transform(others, lambda o: F.struct(F.least(own, o).alias("low"), F.greatest(own, o).alias("high"))))
    return members.join(cells, "cluster").withColumn("task", F.explode(tasks)).drop("cells", "texts", "size")


class CountTree:
    """An R-tree over count vectors, packed from points in order.

    A node covers `FANOUT` neighbours and keeps their largest count in each
    coordinate and their least total.
    """

    def __init__(self, counts: np.ndarray) -> None:
        self.levels = [(counts, counts.sum(1, dtype=np.int64))]
        while len(self.levels[-1][0]) > FANOUT:
            largest, least = self.levels[-1]
            starts = np.arange(0, len(largest), FANOUT)
            self.levels.append((np.maximum.reduceat(largest, starts), np.minimum.reduceat(least, starts)))

    def near(self, point: int, wanted: np.ndarray) -> np.ndarray:
        """Points among the `wanted` whose bound on the shared runs with `point` reaches the threshold."""
        own, total = self.levels[0][0][point], self.levels[0][1][point]
        found = np.arange(len(self.levels[-1][0]))
        for depth, (largest, least) in reversed(list(enumerate(self.levels))):
            if depth == 0:
                found = found[wanted[found]]
            shared = np.minimum(largest[found], own).sum(1, dtype=np.int64)
            found = found[(100 + THRESHOLD) * shared >= THRESHOLD * (total + least[found])]
            if depth:
                found = (found[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                found = found[found < len(self.levels[depth - 1][0])]
        return found


def links(sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Similar pairs among `sets` (sorted and distinct) that connect all that similar pairs connect."""
    # Near copies mostly have the same least run, so they become neighbours in the tree.
    order = sorted(range(len(sets)), key=lambda i: (int(sets[i][0]), len(sets[i])))
    sets = [sets[i] for i in order]
    counts = np.stack([np.bincount((s % np.uint64(GROUPS)).astype(np.int64), minlength=GROUPS) for s in sets])
    tree = CountTree(counts.astype(np.uint32))
    label, out = np.arange(len(sets)), []
    for i, own in enumerate(sets):
        for j in tree.near(i, (label != label[i]) & (np.arange(len(sets)) > i)).tolist():
            if label[i] != label[j]:
                at = np.searchsorted(own, sets[j])
                shared = int(np.count_nonzero(own[np.minimum(at, len(own) - 1)] == sets[j]))
                if 100 * shared >= THRESHOLD * (len(own) + len(sets[j]) - shared):
                    label[label == label[j]] = label[i]
                    out.append((order[i], order[j]))
    return out


def similar_pairs(signed: DataFrame, same: DataFrame, cell: int = CELL) -> DataFrame:
    """Pairs (a, b) of similar documents that connect all similar documents with different sets.

    `same` has the least id of each set. Only that document takes part, so copies add no work.
    """
    chosen = same.select(F.xxhash64("digest").alias("node"), F.col("least").alias("doc_id")).join(clusters(signed), "node")
    members = signed.where("shingles is not null").withColumn("node", F.xxhash64("digest"))
    members = members.join(chosen, ["node", "doc_id"]).select("cluster", "doc_id", "n_shingles", "shingles")

    def pairs(rows: pa.Table) -> pa.Table:
        ids = rows.column("doc_id").to_numpy()
        found = np.array(links([np.frombuffer(s, np.uint64) for s in rows.column("shingles").to_pylist()]), np.int64)
        found = ids[found.reshape(-1, 2)]
        return pa.table({"a": found[:, 0], "b": found[:, 1]})

    return in_cells(members, cell).groupBy("cluster", "task").applyInArrow(pairs, "a bigint, b bigint")


def components(documents: DataFrame, cell: int = CELL) -> DataFrame:
    """One row for each row of `documents` (doc_id, text): id, size of its set, least id of its group."""
    rows, parts = blocked(documents)
    signed = materialize(signatures(rows, rarity(rows, parts, shingles), parts))
    same = materialize(signed.where("digest is not null and doc_id is not null").groupBy("digest")
                       .agg(F.min("doc_id").alias("least")))
    every = signed.select("doc_id", "n_shingles", "digest").join(same, "digest", "left").withColumn(
        "least", F.when(F.col("doc_id").isNotNull(), F.coalesce("least", "doc_id")))
    repeated = every.groupBy("doc_id").agg(F.min("least").alias("a"), F.max("least").alias("b")).where("a < b")
    again = every.join(repeated, "doc_id").select(F.col("doc_id").alias("a"), F.col("least").alias("b"))
    edges = similar_pairs(signed, same, cell).unionByName(again)
    groups = materialize(connected_components(same.select("least").limit(0), "least", edges, "a", "b", "component_id"))
    return every.join(groups, "least", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "least").alias("component_id"))


def without_near_copies(documents: DataFrame) -> DataFrame:
    """`documents` with the least id of each group of similar texts; all columns are kept."""
    gone = materialize(components(documents).where("doc_id <> component_id").select("doc_id").distinct())
    return documents.join(gone, documents["doc_id"] == gone["doc_id"], "left_anti")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group of similar documents that each document belongs to."""
    return components(spark.read.parquet(f"{folder}/documents.parquet"))

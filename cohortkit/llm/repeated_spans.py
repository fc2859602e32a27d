"""Substring deduplication by compaction of a de Bruijn graph of words.

Each run of thirteen words is an edge between the twelve words it begins with
and the twelve it ends with. Only edges that several texts have matter. Where
every text that reaches a node comes by the same edge and leaves by the same
edge, the two edges are joined into one path. So each text that has an edge of a
path has the whole path, and one question for each path decides all its words:
which document has it first, and where. Paths are long where texts are copies,
so the last joins move few rows.

1. `rarity`: which edges do several texts have?
2. `branching`: at which nodes do paths end?
3. `paths`: the blocks' paths, with a digest of their words and the coordinates
   (document, first word) of their first occurrence. Equal digests verify that
   two coordinates hold the same words.
4. `cut`: words are removed where a document with a smaller id has the path.

A word is removed when it lies in a run of thirteen words whose sequence also
begins in a document with a smaller id. Removal is judged on the input. Rows
with equal ids do not remove each other's words, and a null id is greater than
any other. A null text has no words.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.llm.blocks import QUESTION, Keys, answered, blocked, in_order, rarity, sequence_hashes
from cohortkit.llm.words import PLACES, Words, covered, mixed, selected

WINDOW = 13
#: Digests of a node's two sides have this bit; a digest of zero marks a node where paths end.
BRANCHES = np.uint64(1)
LAST_ID = np.iinfo(np.int64).max
PATHS = "block int, path binary, doc_id bigint, start bigint, last_id bigint, length bigint, places binary"


def edges(rows: pa.Table) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """The words of a block, their hashes, and its edges: hash and first word."""
    words = Words.of(rows.column("text"))
    hashes = words.hashes()
    return words, hashes, *words.windows(hashes, WINDOW)


def edge_owners(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    words, _, found, at = edges(rows)
    return found, words.rows[at]


def nodes(words: Words, hashes: np.ndarray, found: np.ndarray,
          at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each node that a shared edge touches: first word, hash, and a digest of the edges before and after it.

    `found` and `at` are the shared edges. Nodes come in the order of their first
    word; where an edge is followed by another, they have one node between them.
    """
    by_word = np.zeros(len(words) + 2, np.uint64)
    by_word[at] = found
    shared = np.zeros(len(words) + 2, bool)
    shared[at] = True
    begin = np.flatnonzero(shared[:-1] | np.append(False, shared[:-2]))
    before = np.where(begin > 0, shared[begin - 1], False)
    edge_before = np.where(before, by_word[begin - 1], np.uint64(1))
    edge_after = np.where(shared[begin], by_word[begin], np.uint64(2))
    total = np.zeros(len(begin), np.uint64)
    for j in range(WINDOW - 1):
        total += hashes[begin + j] * PLACES[j]
    return begin, mixed(total), mixed(mixed(edge_before) + edge_after) | BRANCHES


def branching(rows: DataFrame, answers: DataFrame, parts: int) -> DataFrame:
    """Answers to each block which of its edges are shared, and which of their nodes lie inside a path.

    The block's own note of its shared edges travels along as a part of its own.
    """

    def ask(block: tuple, rows: pa.Table, replies: pa.Table) -> pa.Table:
        rows, block = in_order(rows), block[0].as_py()
        words, hashes, found, at = edges(rows)
        shared = Keys.of(found, words.rows[at], parts).answers(replies) > 0
        note = pa.table({"part": pa.array([parts + block], pa.int32()), "block": pa.array([block], pa.int32()),
                         "keys": pa.array([None], pa.binary()), "notes": pa.array([np.packbits(shared).tobytes()])})
        _, node, sides = nodes(words, hashes, found[shared], at[shared])
        keys = Keys.of(node, sides, parts)
        one = np.where(keys.texts > 1, np.uint64(0), sides[keys.first])
        return pa.concat_tables([keys.questions(block, one), note.select(["part", "block", "keys", "notes"])])

    def inside(_: np.ndarray, sides: np.ndarray, starts: np.ndarray) -> np.ndarray:
        least = np.minimum.reduceat(sides, starts)
        same = (least == np.maximum.reduceat(sides, starts)) & (least > 0)
        return np.repeat(same.astype(np.uint8), np.diff(np.append(starts, len(sides))))

    asked = rows.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(ask, QUESTION)
    return answered(asked, inside, "<u8")


def paths(rows: DataFrame, answers: DataFrame, parts: int) -> DataFrame:
    """One row for each path of each block: digest, first occurrence, and the words where it begins."""

    def compact(block: tuple, rows: pa.Table, replies: pa.Table) -> pa.Table:
        rows, block = in_order(rows), block[0].as_py()
        words, hashes, found, at = edges(rows)
        own = replies.column("part").to_numpy() >= parts
        note = replies.filter(pa.array(own)).column("answers").to_pylist()
        shared = np.unpackbits(np.frombuffer(b"".join(note), np.uint8), count=len(at)).astype(bool)
        found, at = found[shared], at[shared]
        begin, node, sides = nodes(words, hashes, found, at)
        inner = np.zeros(len(words) + 2, bool)
        inner[begin] = Keys.of(node, sides, parts).answers(replies.filter(pa.array(~own))) > 0
        joined = np.zeros(len(at), bool)
        joined[1:] = (at[1:] == at[:-1] + 1) & inner[at[1:]]
        starts = np.flatnonzero(~joined)
        sizes = np.diff(np.append(starts, len(at)))
        digest = np.column_stack([sequence_hashes(found, starts, seed) for seed in (11, 12)])
        ids = rows.column("doc_id").fill_null(LAST_ID).to_numpy()[words.rows[at[starts]]]
        order = np.lexsort((at[starts], ids, digest[:, 1], digest[:, 0]))
        digest, first, ids, sizes = digest[order], at[starts][order], ids[order], sizes[order]
        new = np.flatnonzero(np.append(True, (digest[1:] != digest[:-1]).any(1))[:len(digest)])
        return pa.table({
            "block": pa.array([block] * len(new), pa.int32()),
            "path": pa.array([d.tobytes() for d in digest[new]], pa.binary()), "doc_id": pa.array(ids[new], pa.int64()),
            "start": pa.array(first[new] - words.first[words.rows[first[new]]], pa.int64()),
            "last_id": pa.array(ids[np.append(new[1:], len(ids))[:len(new)] - 1], pa.int64()),
            "length": pa.array(sizes[new] + WINDOW - 1, pa.int64()),
            "places": pa.array([p.astype("<i8").tobytes() for p in np.split(first, new[1:])][:len(new)], pa.binary()),
        })

    return rows.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(compact, PATHS)


def first_owners(found: DataFrame) -> DataFrame:
    """The paths that a block must cut, with the document that has each first.

    A path has one row for each block at most, however many texts have it.
    """
    first = F.min(F.struct("doc_id", "start")).over(Window.partitionBy("path"))
    return (found.withColumn("source", first).where(F.col("source.doc_id") < F.col("last_id"))
            .select("block", "length", "places", "source.doc_id"))


def cut(rows: DataFrame, owned: DataFrame, finish: Callable[[pa.Table, Words, np.ndarray], pa.Table],
        schema: str) -> DataFrame:
    """Mark the words to remove in each block, and let `finish` make its rows."""

    def remove(_: tuple, rows: pa.Table, spans: pa.Table) -> pa.Table:
        rows = in_order(rows)
        words = Words.of(rows.column("text"))
        ids = rows.column("doc_id").fill_null(LAST_ID).to_numpy()
        places = [np.frombuffer(p, "<i8") for p in spans.column("places").to_pylist()]
        counts = [len(p) for p in places]
        at = np.concatenate([np.zeros(0, np.int64), *places])
        length = np.repeat(spans.column("length").to_numpy(), counts)
        later = np.repeat(spans.column("doc_id").to_numpy(), counts) < ids[words.rows[at]]
        return finish(rows, words, covered(len(words), at[later], length[later]))

    return rows.groupBy("block").cogroup(owned.groupBy("block")).applyInArrow(remove, schema)


def deduplicated(documents: DataFrame, finish: Callable, schema: str, columns: list[str] = ()) -> DataFrame:
    rows, parts = blocked(documents, columns)
    shared = rarity(rows, parts, edge_owners)
    return cut(rows, first_owners(paths(rows, branching(rows, shared, parts), parts)), finish, schema)


def removal_report(documents: DataFrame) -> DataFrame:
    """For each row of `documents` (doc_id, text) its words, how many are removed, and a digest of the rest."""

    def finish(rows: pa.Table, words: Words, removed: np.ndarray) -> pa.Table:
        total = np.concatenate([[0], np.cumsum(removed, dtype=np.int64)])[words.first]
        digests = [hashlib.sha256(text).hexdigest() for text in selected(words, ~removed, tidy=True)]
        return pa.table({"doc_id": rows.column("doc_id"), "n_words": pa.array(np.diff(words.first)),
                         "n_removed": pa.array(np.diff(total)), "kept_sha256": pa.array(digests, pa.string())})

    return deduplicated(documents, finish, "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string")


def without_repeats(documents: DataFrame) -> DataFrame:
    """`documents` without the repeated words; all columns are kept.

    The rest of a text keeps its white space. Rows that lose all their words go.
    """
    columns = documents.columns
    others = [c for c in columns if c != "text"]

    def finish(rows: pa.Table, words: Words, removed: np.ndarray) -> pa.Table:
        left = np.concatenate([[0], np.cumsum(~removed, dtype=np.int64)])[words.first]
        texts = pa.array([t.decode() for t in selected(words, ~removed, tidy=False)], pa.string())
        texts = pc.if_else(pc.is_valid(rows.column("text").combine_chunks()), texts, None)
        rest = dict(zip(others, rows.column("rest").combine_chunks().flatten()))
        out = pa.table({c: texts if c == "text" else rest[c] for c in columns})
        return out.filter(pa.array((np.diff(left) > 0) | (np.diff(words.first) == 0)))

    return deduplicated(documents, finish, documents.schema, others)


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What substring deduplication removes from each document."""
    return removal_report(spark.read.parquet(f"{folder}/documents.parquet"))

"""Questions about every window of words in a large table of documents.

Some operators must know, for each run of words in each text, something about
all other texts, such as how many contain it. One row for each run of words
would be far larger than the texts. Here the documents are dealt into blocks of
a few megabytes. A block sends each part of the hash range one row with the
distinct hashes it has there, packed as four-byte numbers. The part answers
with one byte for each number, and the answers go back to the block, which reads
its texts again. A run of words that is in very many texts is sent once by each
block.

`blocked` gives the table of blocks. Spark writes its shuffle once, and every
later step that groups by block in the same plan reads it again. For a table that
was cached with `cache()`, Spark writes it again for each step, so pass tables as
they are read from storage.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.words import mixed, release

#: Bytes of text in a block, and bytes of text whose windows one part of the hash range answers for.
BLOCK_BYTES, PART_BYTES = 4_000_000, 16_000_000
QUESTION = "part int, block int, keys binary, notes binary"
ANSWER = "block int, part int, answers binary"
LOW = np.uint64(0xFFFFFFFF)


def blocked(documents: DataFrame, columns: list[str] = ()) -> tuple[DataFrame, int]:
    """Rows (block, doc_id, text, digest, rest) of `documents`, and the number of parts of the hash range.

    `rest` holds the given further columns, under their own names.
    """
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    block = F.pmod(F.xxhash64("doc_id"), F.lit(size // BLOCK_BYTES + 1)).cast("int")
    rows = documents.select(block.alias("block"), F.col("doc_id").cast("bigint").alias("doc_id"), "text",
                            F.xxhash64("text").alias("digest"), *([F.struct(*columns).alias("rest")] if columns else []))
    return rows, size // PART_BYTES + 1


def in_order(rows: pa.Table) -> pa.Table:
    """The rows of a block in an order that does not depend on how they arrived."""
    release()
    return rows.combine_chunks().sort_by([("doc_id", "ascending"), ("digest", "ascending")]).combine_chunks()


@dataclass
class Keys:
    """The distinct keys of a block, sorted by part and number."""

    codes: np.ndarray
    #: For each hash given, the place of its key.
    index: np.ndarray
    #: For each key, one of the hashes that has it.
    first: np.ndarray
    #: For each key, how many neighbouring groups of equal `rows` have it.
    texts: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray, rows: np.ndarray, parts: int) -> Keys:
        codes = (((hashes >> np.uint64(32)) % np.uint64(parts)) << np.uint64(32)) | (hashes & LOW)
        order = np.argsort(codes, kind="stable")
        codes, rows = codes[order], rows[order]
        new = np.ones(len(codes), bool)
        new[1:] = codes[1:] != codes[:-1]
        other = new.copy()
        other[1:] |= rows[1:] != rows[:-1]
        starts = np.flatnonzero(new)
        index = np.empty(len(codes), np.int64)
        index[order] = np.cumsum(new) - 1
        texts = np.add.reduceat(other, starts, dtype=np.int64) if len(starts) else np.zeros(0, np.int64)
        return cls(codes[starts], index, order[starts], texts)

    def questions(self, block: int, notes: np.ndarray) -> pa.Table:
        """One row for each part, with its keys and a note of fixed size on each."""
        part = (self.codes >> np.uint64(32)).astype(np.int32)
        starts = np.flatnonzero(np.diff(part, prepend=-1))
        ends = np.append(starts[1:], len(part))
        low = (self.codes & LOW).astype("<u4")
        spans = list(zip(starts.tolist(), ends.tolist()))
        return pa.table({
            "part": pa.array(part[starts], pa.int32()), "block": pa.array([block] * len(spans), pa.int32()),
            "keys": pa.array([low[a:b].tobytes() for a, b in spans], pa.binary()),
            "notes": pa.array([notes[a:b].tobytes() for a, b in spans], pa.binary()),
        })

    def answers(self, replies: pa.Table) -> np.ndarray:
        """For each hash given, the answer to its key."""
        replies = replies.sort_by("part")
        found = np.frombuffer(b"".join(replies.column("answers").to_pylist()), np.uint8)
        return found[self.index] if len(found) else np.zeros(len(self.index), np.uint8)


def answered(questions: DataFrame, answer: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray],
             note: str) -> DataFrame:
    """Answer the questions of each part.

    `answer` gets the keys and notes of all blocks, sorted by key, and where
    each key begins. It returns a byte for each. A question without keys is a
    note to the block itself and comes back as it is.
    """

    def replies(asked: pa.Table) -> pa.Table:
        if not asked.column("keys")[0].is_valid:
            return asked.select(["block", "part", "notes"]).rename_columns(["block", "part", "answers"])
        keys = [np.frombuffer(k, "<u4") for k in asked.column("keys").to_pylist()]
        notes = np.frombuffer(b"".join(asked.column("notes").to_pylist()), note)
        ends = np.cumsum([len(k) for k in keys])
        keys = np.concatenate(keys)
        order = np.argsort(keys)
        starts = np.flatnonzero(np.diff(keys[order].astype(np.int64), prepend=-1))
        out = np.empty(len(keys), np.uint8)
        out[order] = answer(keys[order], notes[order], starts)
        return pa.table({"block": asked.column("block"), "part": asked.column("part"),
                         "answers": pa.array([a.tobytes() for a in np.split(out, ends[:-1])], pa.binary())})

    return questions.groupBy("part").applyInArrow(replies, ANSWER)


def rarity(rows: DataFrame, parts: int, windows: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """Answers with the binary logarithm of the number of texts that have each window.

    `windows` gives the hashes of a block's windows and the text of each. Zero
    means that no other text has the window. As keys have four bytes within
    their part, about one in a thousand counts is too high; none is too low.
    """

    def ask(block: tuple, rows: pa.Table) -> pa.Table:
        hashes, owner = windows(in_order(rows))
        keys = Keys.of(hashes, owner, parts)
        return keys.questions(block[0].as_py(), np.minimum(keys.texts, 255).astype(np.uint8))

    def level(_: np.ndarray, texts: np.ndarray, starts: np.ndarray) -> np.ndarray:
        total = np.add.reduceat(texts, starts, dtype=np.int64)
        return np.repeat(np.log2(total).astype(np.uint8), np.diff(np.append(starts, len(texts))))

    return answered(rows.groupBy("block").applyInArrow(ask, QUESTION), level, "u1")


def sequence_hashes(values: np.ndarray, starts: np.ndarray, seed: int) -> np.ndarray:
    """A hash of each run of `values` that begins at one of `starts` and ends at the next."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    sizes = np.diff(np.append(starts, len(values)))
    place = np.arange(len(values)) - np.repeat(starts, sizes)
    weights = mixed(place.astype(np.uint64) + np.uint64(seed)) | np.uint64(1)
    return mixed(np.add.reduceat(mixed(values ^ np.uint64(seed)) * weights, starts) + sizes.astype(np.uint64))

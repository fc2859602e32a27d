"""SentencePiece encoding by matching all pieces at once against a suffix array.

Text is taken in units: spaces and what follows up to the next space. No piece
reaches over the start of a unit, so each distinct unit is encoded once. The
new units of a batch are written end to end and all their suffixes are sorted.
A binary search for every piece of the vocabulary gives the range of suffixes
that begin with it: the places where it occurs. These are edges over the text,
sorted by position. A unit starts as single characters, and is relaxed: of all
edges that join two neighbouring tokens, the one with the best score does so,
until none is left. That is the order in which byte-pair models merge, so the ids
equal those of the `sentencepiece` library. Characters without a piece become
bytes.

The models served are byte-pair models with byte fallback, a leading space and
no other normalisation. Rows are encoded where they are stored; a null text has
null ids, an empty one has none. Decoding gives back the exact text, but for the
mark that stands for a space in the model, which comes back as one.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from cohortkit.llm.word_tokens import KnownWords, spread
from cohortkit.llm.words import Words, joined, slices

MARK = "▁"
#: Pieces have less than this many bytes. Longer units are relaxed one by one.
PIECE_BYTES, LONG_UNIT = 64, 200


def units(texts: pa.Array) -> Words:
    """The units of a batch of texts, each with a space put before it."""
    marked = pc.replace_substring(pc.fill_null(texts, ""), MARK, " ")
    data, offsets = joined(pc.if_else(pc.equal(marked, ""), "", pc.binary_join_element_wise(" ", marked, "")))
    space = data == 32
    begins = space.copy()
    begins[1:] &= ~space[:-1]
    begins[offsets[:-1][np.diff(offsets) > 0]] = True
    starts = np.flatnonzero(begins)
    first = np.searchsorted(starts, offsets)
    return Words(data, starts, np.append(starts[1:], len(data))[:len(starts)],
                 np.repeat(np.arange(len(texts)), np.diff(first)), first, offsets)


def blocks_of(data: np.ndarray, at: np.ndarray, count: int) -> np.ndarray:
    """`count` times eight bytes from each place, as numbers that sort like the bytes."""
    padded = np.concatenate([data, np.zeros(8 * count, np.uint8)])
    eight = np.ndarray((len(padded) - 7,), ">u8", padded, strides=(1,))
    return np.stack([eight[at + 8 * k] for k in range(count)]).astype(np.uint64)


class PieceTokens(KnownWords):
    """Encoder and decoder for the model in the bytes `model`."""

    def __init__(self, model: bytes) -> None:
        super().__init__()
        processor = SentencePieceProcessor(model_proto=model)
        ids = range(processor.get_piece_size())
        self.bytes = np.zeros(256, np.uint32)
        table = []
        for i in ids:
            piece = processor.id_to_piece(i)
            if processor.is_byte(i):
                self.bytes[int(piece[3:5], 16)] = i
                table.append(bytes([int(piece[3:5], 16)]))
            else:
                table.append(b"" if processor.is_control(i) else piece.replace(MARK, " ").encode())
        normal = [i for i in ids if not (processor.is_byte(i) or processor.is_control(i) or processor.is_unknown(i))]
        self.normal, self.scores = np.array(normal, np.uint32), np.array([processor.get_score(i) for i in normal])
        self.lengths = np.array([len(table[i]) for i in normal])
        self.blocks = -(-int(self.lengths.max()) // 8)
        starts = np.cumsum(self.lengths) - self.lengths
        written = np.frombuffer(b"".join(table[i] for i in normal), np.uint8)
        kept = np.clip(self.lengths - 8 * np.arange(self.blocks)[:, None], 0, 8).astype(np.uint64)
        self.mask = np.where(kept > 0, ~np.uint64(0) << (np.uint64(64) - np.maximum(kept, 1) * np.uint64(8)), np.uint64(0))
        self.pieces = blocks_of(written, starts, self.blocks) & self.mask
        self.table = np.frombuffer(b"".join(table), np.uint8)
        self.table_sizes = np.array([len(t) for t in table])
        self.table_starts = np.cumsum(self.table_sizes) - self.table_sizes

    def edges(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every occurrence of every piece: place and length in one sorted number, and the piece."""
        every = blocks_of(data, np.arange(len(data)), self.blocks)
        order = np.lexsort(every[::-1])
        bounds = []
        for after in (False, True):
            low, high = np.zeros(len(self.lengths), np.int64), np.full(len(self.lengths), len(data))
            while (low < high).any():
                middle = (low + high) // 2
                suffix = every[:, order[np.minimum(middle, len(data) - 1)]] & self.mask
                differs = suffix != self.pieces
                at = differs.argmax(0), np.arange(len(middle))
                right = np.where(differs.any(0), suffix[at] < self.pieces[at], after) & (low < high)
                low, high = np.where(right, middle + 1, low), np.where(right | (low >= high), high, middle)
            bounds.append(low)
        counts = bounds[1] - bounds[0]
        piece = np.repeat(np.arange(len(counts)), counts)
        keys = order[spread(bounds[0], counts)] * PIECE_BYTES + self.lengths[piece]
        by_place = np.argsort(keys)
        return keys[by_place], piece[by_place]

    def encoded(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        if not words:
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        # Units are kept apart by a zero byte, which no piece has.
        data = np.frombuffer(b"\0".join(words) + b"\0", np.uint8)
        sizes = np.array([len(w) for w in words])
        begins = np.cumsum(sizes + 1) - sizes - 1
        keys, piece = self.edges(data)

        def found(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            """The piece between each start and end, or -1."""
            size = ends - starts
            key = np.where(size < PIECE_BYTES, starts * PIECE_BYTES + size, -1)
            at = np.minimum(np.searchsorted(keys, key), max(len(keys) - 1, 0))
            return np.where(keys[at] == key, piece[at], -1) if len(keys) else np.full(len(key), -1)

        heads = (data & 0xC0) != 0x80
        heads[begins + sizes] = False
        starts = np.flatnonzero(heads)
        owner = np.searchsorted(begins, starts, "right") - 1
        ends = np.minimum(np.append(starts[1:], len(data)), (begins + sizes)[owner])
        long = sizes[owner] > LONG_UNIT
        done = [self.relaxed(starts[~long], ends[~long], owner[~long], found)]
        for word in np.flatnonzero(sizes > LONG_UNIT):
            own = owner == word
            done.append(self.relaxed_long(starts[own], ends[own], word, found))
        starts, ends, owner = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(starts)
        starts, ends, owner = starts[order], ends[order], owner[order]
        last = found(starts, ends)
        # A token without a piece gives an id for each byte.
        widths = np.where(last >= 0, 1, ends - starts)
        place = spread(starts, widths)
        ids = np.where(np.repeat(last >= 0, widths), self.normal[np.repeat(np.maximum(last, 0), widths)], self.bytes[data[place]])
        return ids.astype(np.uint32), np.bincount(owner, widths, len(words)).astype(np.int64)

    def joins(self, starts: np.ndarray, ends: np.ndarray, owner: np.ndarray, found) -> np.ndarray:
        """Score of joining each token with the next, or minus infinity."""
        out = np.full(len(starts), -np.inf)
        same = np.flatnonzero(owner[:-1] == owner[1:])
        piece = found(starts[same], ends[same + 1])
        out[same] = np.where(piece >= 0, self.scores[piece], -np.inf)
        return out

    def relaxed(self, starts: np.ndarray, ends: np.ndarray, owner: np.ndarray, found) -> tuple:
        """Join the best neighbours of every unit, one pair of each at a time, until none can be joined."""
        done, score = [], self.joins(starts, ends, owner, found)
        while len(starts):
            first = np.flatnonzero(np.diff(owner, prepend=-1))
            best = np.maximum.reduceat(score, first)
            counts = np.diff(np.append(first, len(owner)))
            active = np.repeat(best > -np.inf, counts)
            done.append((starts[~active], ends[~active], owner[~active]))
            top = np.flatnonzero(active & (score == np.repeat(best, counts)))
            left = top[np.flatnonzero(np.diff(owner[top], prepend=-1))]
            ends[left] = ends[left + 1]
            active[left + 1] = False
            moved = np.cumsum(active) - 1
            left = moved[left]
            starts, ends, owner, score = starts[active], ends[active], owner[active], score[active]
            for at in (left, left[left > 0] - 1):
                near = at[(at + 1 < len(owner))]
                near = near[owner[near] == owner[near + 1]]
                score[at] = np.where(owner[at] == owner[np.minimum(at + 1, len(owner) - 1)], score[at], -np.inf)
                piece = found(starts[near], ends[near + 1])
                score[near] = np.where(piece >= 0, self.scores[piece], -np.inf)
                if len(at) and at[-1] == len(owner) - 1:
                    score[-1] = -np.inf
        return tuple(np.concatenate(x) for x in zip(*done)) if done else (starts, ends, owner)

    def relaxed_long(self, starts: np.ndarray, ends: np.ndarray, word: int, found) -> tuple:
        """The same for one long unit, with a heap of the pairs that can be joined."""
        score = self.joins(starts, ends, np.zeros(len(starts)), found)
        heap = [(-score[i], i, int(ends[i + 1])) for i in np.flatnonzero(score > -np.inf).tolist()]
        heapq.heapify(heap)
        end, after = ends.tolist(), list(range(1, len(starts) + 1))
        before, alive = list(range(-1, len(starts) - 1)), [True] * len(starts)
        while heap:
            _, i, stop = heapq.heappop(heap)
            j = after[i]
            if not alive[i] or j == len(starts) or end[j] != stop:
                continue
            end[i], after[i], alive[j] = stop, after[j], False
            if after[i] < len(starts):
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < len(starts):
                    piece = int(found(starts[a:a + 1], np.array([end[b]]))[0])
                    if piece >= 0:
                        heapq.heappush(heap, (-self.scores[piece], a, end[b]))
        left = np.flatnonzero(alive)
        return starts[left], np.array(end)[left], np.full(len(left), word)

    def decoded(self, ids: np.ndarray, sizes: np.ndarray) -> list[str]:
        """The texts whose ids stand one after the other; `sizes` says how many each has."""
        data = self.table[spread(self.table_starts[ids], self.table_sizes[ids])].tobytes()
        ends = np.concatenate([[0], np.cumsum(self.table_sizes[ids])])[np.concatenate([[0], np.cumsum(sizes)])].tolist()
        return [data[a + 1:b].decode(errors="replace") for a, b in zip(ends[:-1], ends[1:])]


@lru_cache(maxsize=1)
def piece_tokens(model: bytes) -> PieceTokens:
    """The encoder of this Python process, with the units it knows from earlier batches."""
    return PieceTokens(model)


def encode(documents: DataFrame, model: bytes) -> DataFrame:
    """Piece ids of each row of `documents` (doc_id, text); `model` is the content of a model file."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_tokens(model)
        for batch in (part for whole in batches for part in slices(whole, "text", 2_000_000)):
            words = units(batch.column("text"))
            ids, sizes = encoder.ids(words)
            ends = np.concatenate([[0], np.cumsum(sizes)])[words.first]
            own = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids.astype(np.int32)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pc.if_else(batch.column("text").is_valid(), own, None)], ["doc_id", "ids"])

    return documents.select("doc_id", "text").mapInArrow(rows, "doc_id bigint, ids array<int>")


def decode(encoded: DataFrame, model: bytes, keep_ids: bool = False) -> DataFrame:
    """Text of each row of `encoded` (doc_id, ids); with `keep_ids` the ids stay beside it."""
    names = ["doc_id", "ids", "text"] if keep_ids else ["doc_id", "text"]
    kinds = {"doc_id": "bigint", "ids": "array<int>", "text": "string"}

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = piece_tokens(model)
        for batch in batches:
            for at in range(0, len(batch), 500):
                own = batch.slice(at, 500)
                ids = own.column("ids")
                sizes = np.asarray(pc.fill_null(pc.list_value_length(ids), 0))
                texts = pa.array(decoder.decoded(np.asarray(ids.flatten()), sizes), pa.string())
                columns = {"doc_id": own.column("doc_id"), "ids": ids, "text": pc.if_else(ids.is_valid(), texts, None)}
                yield pa.RecordBatch.from_arrays([columns[name] for name in names], names)

    return encoded.select("doc_id", "ids").mapInArrow(rows, ", ".join(f"{name} {kinds[name]}" for name in names))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document and the text that they decode to, with the 32,000-piece model of `TOKENIZER_DIR`."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    return decode(encode(spark.read.parquet(f"{folder}/documents.parquet"), model), model, keep_ids=True)

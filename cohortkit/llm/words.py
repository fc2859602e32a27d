"""Words of a batch of texts as numpy arrays.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. These are single bytes in UTF-8 and never part
of another character, so the work is done on bytes, for a whole Arrow column at
once. A null text has no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Keeps the first 0 to 8 bytes of a little-endian integer.
FIRST_BYTES = np.array([(1 << (8 * n)) - 1 for n in range(9)], np.uint64)
#: Longer words are hashed one by one instead of eight bytes at a time.
LONG_WORD = 64


def mixed(values: np.ndarray) -> np.ndarray:
    """A 64-bit finalizer: every input bit reaches every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


#: Odd multipliers for the positions of a window.
PLACES = mixed(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)


def joined(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and where each begins (and the last ends)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def release() -> None:
    """Give back the memory that Arrow keeps after use: an executor's idle Python workers would hold on to it."""
    pa.default_memory_pool().release_unused()


def slices(batch: pa.RecordBatch | pa.Table, column: str, most: int = 4_000_000) -> Iterator:
    """Consecutive rows of a batch with about `most` bytes of text at a time.

    A longer text comes alone, whole.
    """
    if not batch.num_rows:
        return
    ends = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0)), dtype=np.int64)
    first = 0
    while first < batch.num_rows:
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + most, "right")))
        yield batch.slice(first, last - first)
        first = last
    release()


@dataclass
class Words:
    """Words in order: byte range, and the row of the text that each belongs to."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    #: For each text, its first word and its first byte; one more entry ends the last text.
    first: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray, lower: bool = False, between: np.ndarray = SPACES) -> Words:
        """`between` tells for each byte whether it separates words."""
        data, offsets = joined(texts)
        if lower:
            data = LOWER[data]
        inside = ~between[data]
        begins, stops = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        stops[:-1] &= ~inside[1:]
        edges = offsets[(offsets > 0) & (offsets < len(data))]
        begins[edges] = inside[edges]
        stops[edges - 1] = inside[edges - 1]
        starts = np.flatnonzero(begins)
        first = np.searchsorted(starts, offsets)
        rows = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
        return cls(data, starts, np.flatnonzero(stops) + 1, rows, first, offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        if not len(self):
            return np.zeros(0, np.uint64)
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        eight = np.ndarray((len(self.data) + 1,), "<u8", padded, strides=(1,))
        sizes = self.ends - self.starts
        step = np.uint64(0x9E3779B97F4A7C15)
        out = (eight[self.starts] & FIRST_BYTES[np.minimum(sizes, 8)]) ^ (sizes.astype(np.uint64) * step)
        out = mixed(out)
        longer, at = np.flatnonzero((sizes > 8) & (sizes <= LONG_WORD)), 8
        while len(longer):
            part = eight[self.starts[longer] + at] & FIRST_BYTES[np.minimum(sizes[longer] - at, 8)]
            out[longer] = mixed((out[longer] + step) ^ part)
            at += 8
            longer = longer[sizes[longer] > at]
        for i in np.flatnonzero(sizes > LONG_WORD):
            out[i] = xxhash.xxh3_64_intdigest(self.data[self.starts[i]:self.ends[i]])
        return out

    def windows(self, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of `size` words of one text, and the index of each run's first word."""
        count = len(hashes) - size + 1
        if count <= 0:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        total = hashes[:count] * PLACES[0]
        for j in range(1, size):
            total += hashes[j:j + count] * PLACES[j]
        at = np.flatnonzero(self.rows[:count] == self.rows[size - 1:])
        return mixed(total[at]), at


def covered(count: int, at: np.ndarray, size: int | np.ndarray) -> np.ndarray:
    """Which of `count` words lie in a run of `size` words that begins at one of `at`."""
    change = np.zeros(count + 1, np.int64)
    np.add.at(change, at, 1)
    np.add.at(change, at + size, -1)
    return np.cumsum(change[:-1]) > 0


def selected(words: Words, kept: np.ndarray, tidy: bool) -> list[bytes]:
    """Each text with the words that are `kept`.

    With `tidy` the words are joined by single spaces. Else each word keeps the
    white space that follows it, and a text keeps what comes before its first word.
    """
    data, ends = words.data, words.ends
    change = np.zeros(len(data) + 1, np.int8)
    if tidy:
        left = np.flatnonzero(kept)
        inner = left[:-1][words.rows[left[:-1]] == words.rows[left[1:]]]
        data = data.copy()
        data[ends[inner]] = 32
        change[words.starts[left]] += 1
        ends = ends.copy()
        ends[inner] += 1
        np.subtract.at(change, ends[left], 1)
        taken = np.cumsum(change[:-1], dtype=np.int8) > 0
    else:
        gone = np.flatnonzero(~kept)
        stops = np.append(words.starts, len(data))[gone + 1]
        stops = np.minimum(stops, words.offsets[words.rows[gone] + 1])
        np.add.at(change, words.starts[gone], 1)
        np.subtract.at(change, stops, 1)
        taken = np.cumsum(change[:-1], dtype=np.int8) == 0
    at = np.concatenate([[0], np.cumsum(taken, dtype=np.int64)])[words.offsets].tolist()
    whole = data[taken].tobytes()
    return [whole[a:b] for a, b in zip(at[:-1], at[1:])]

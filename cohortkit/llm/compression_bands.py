"""Quality rules: compression ratios of whole texts and of fixed chunks.

Repetitive text compresses far better than prose, and encoded or random data
far worse. A text is rejected when its zstandard ratio (compressed bytes divided
by bytes) leaves the band for its length, or when too many of its fixed chunks
leave the band for chunks, which finds a repetitive or random part inside a
text. Chunks are smaller in shorter texts, and the last one ends with the text,
so every byte is in a chunk. Texts under 256 bytes are judged only as a whole:
random characters compress no worse there than Chinese prose does.

`fit` takes the bands from all texts labelled good: nearly all of them lie within,
for each length. Lengths of which too few are known keep the wide bands below.
Each task counts how often the ratios occur in its texts, so only counts are shuffled.

Before that, base rules count words, symbols, repeated lines and repeated
runs of words. All of it needs one text at a time, so the rows are never
shuffled. A null text has no words and fails the base rules. Rows with equal texts
are judged alike, and rows with the same id each on their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.words import SPACES, Words, covered, joined, slices
from cohortkit.operators.joins import KeySet

#: Texts of at least so many bytes must have a ratio from low to high. Short
#: texts barely compress, so they have a wide band.
LENGTH_BANDS = [(0, 0.0, 99.0), (64, 0.30, 1.25), (256, 0.25, 0.95), (1024, 0.20, 0.80), (8192, 0.15, 0.72)]
#: Texts of at least `least` and under `below` bytes are cut into chunks of `size` bytes with a ratio from low to high,
#: as (least, below, size, low, high). Long texts are cut twice: small chunks find encoded data, large ones repeated pages.
CHUNK_BANDS = [(256, 4096, 256, 0.15, 0.92), (4096, 8192, 512, 0.14, 0.82),
               (8192, np.inf, 1024, 0.13, 0.78), (8192, np.inf, 4096, 0.12, 0.80)]


@dataclass(frozen=True)
class CompressionLimits:
    """Bands by length; sizes and bands of chunks, and the share of chunks of a size that may leave theirs."""

    bands: tuple = tuple(LENGTH_BANDS)
    chunks: tuple = tuple(CHUNK_BANDS)
    bad_chunks: float = 0.3

    def ratios(self, text: bytes, size: int) -> np.ndarray:
        """Ratios of the text's chunks of `size` bytes."""
        pack, last = zstandard.ZstdCompressor(level=3).compress, len(text) - size
        return np.array([len(pack(text[at:at + size])) / size for at in (*range(0, last, size), last)])

    def by_length(self) -> tuple:
        """The bands of the texts' lengths, each cut where the length is 1.4 times the one before."""
        starts = [least for least, _, _ in self.bands]
        edges = sorted({*starts, *(int(2 ** (n / 2)) for n in range(12, 60))})
        return tuple((least, *self.bands[np.searchsorted(starts, least, "right") - 1][1:]) for least in edges)

    def counted(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """How often each ratio occurs in each band: distinct (band, ratio in `STEPS`), and their counts.

        The bands of chunks are numbered after those of lengths.
        """
        sizes = np.array([len(t) for t in texts], np.int64)
        ratio, _, _ = replace(self, chunks=()).verdicts(texts)
        found = [(np.searchsorted([least for least, _, _ in self.bands], sizes, "right") - 1, ratio)]
        for n, (least, below, size, _, _) in enumerate(self.chunks, len(self.bands)):
            own = np.concatenate([np.zeros(0), *(self.ratios(t, size) for t in texts if least <= len(t) < below)])
            found.append((np.full(len(own), n), own))
        bands, ratios = (np.concatenate(x) for x in zip(*found))
        return np.unique(np.column_stack([bands, np.rint(ratios * STEPS).astype(np.int64)]), axis=0, return_counts=True)

    def verdicts(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each text its ratio, the highest share of chunks of a size outside their band, and whether it passes."""
        pack = zstandard.ZstdCompressor(level=3).compress
        sizes = np.array([len(t) for t in texts], np.int64)
        ratio = np.array([len(pack(t)) / len(t) if t else 1.0 for t in texts])
        bad = np.zeros(len(texts))
        for least, below, size, low, high in self.chunks:
            for i in np.flatnonzero((sizes >= least) & (sizes < below)):
                ratios = self.ratios(texts[i], size)
                bad[i] = max(bad[i], np.mean((ratios < low) | (ratios > high)))
        least, low, high = (np.array(x) for x in zip(*self.bands))
        band = np.searchsorted(least, sizes, "right") - 1
        return ratio, bad, (ratio >= low[band]) & (ratio <= high[band]) & (bad <= self.bad_chunks)


#: Share of good texts, and of their chunks, beyond each end of a fitted band; how far it is widened; texts that it takes.
TAIL, SLACK, FEW = 0.002, 0.01, 30
#: Ratios are counted in steps of one in so many, which is exact for chunks.
STEPS = 1 << 16


def fit(documents: DataFrame, labels: DataFrame) -> CompressionLimits:
    """Bands from all texts that `labels` (doc_id, quality) call good."""
    limits = CompressionLimits()
    limits = replace(limits, bands=limits.by_length())

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text")):
            found, counts = limits.counted([t.encode() for t in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1]), pa.array(counts)], ["band", "step", "n"])

    texts = documents.select("doc_id", "text").where(F.octet_length("text") > 0)
    good = KeySet(labels.where("quality = 1"), "doc_id").rows_of(texts, "doc_id").select("text")
    counts = good.mapInArrow(rows, "band bigint, step bigint, n bigint").groupBy("band", "step").agg(F.sum("n").alias("n"))
    ends = counts.groupBy("band").agg(F.sum("n").alias("n"), F.percentile("step", [TAIL, 1 - TAIL], F.col("n")).alias("ends"))
    fitted = {row.band: (row.ends[0] / STEPS * (1 - SLACK), row.ends[1] / STEPS * (1 + SLACK)) for row in ends.where(F.col("n") >= FEW).collect()}
    return replace(
        limits, bands=tuple((least, *fitted.get(n, band)) for n, (least, *band) in enumerate(limits.bands)),
        chunks=tuple((least, below, size, *fitted.get(n, band))
                     for n, (least, below, size, *band) in enumerate(limits.chunks, len(limits.bands))))


SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
REPEAT_WINDOW = 5


def sums(flags: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """How many flags are set between each pair of neighbouring ends."""
    return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[ends])


def repeated_words(words: Words) -> np.ndarray:
    """Words of each text that lie in a run of five words which the text has more than once."""
    windows, at = words.windows(words.hashes(), REPEAT_WINDOW)
    order = np.lexsort((windows, words.rows[at]))
    same = (np.diff(windows[order]) == 0) & (np.diff(words.rows[at][order]) == 0)
    twice = np.zeros(len(order), bool)
    twice[1:] |= same
    twice[:-1] |= same
    return sums(covered(len(words), at[order[twice]], REPEAT_WINDOW), words.first)


def duplicate_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(" \t\n\v\f\r")]
    return len(lines) - len(set(lines))


COLUMNS = ("doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
           "n_repeat_words bigint, base_failed boolean, kept boolean, ratio double, bad_chunks double")


def judged(documents: DataFrame, limits: CompressionLimits = CompressionLimits()) -> DataFrame:
    """Counts, base rules and compression verdict of each row of `documents` (doc_id, text)."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text")):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            data, offsets = joined(batch.column("text"))
            words = Words.of(batch.column("text"))
            n_words, n_repeat = np.diff(words.first), repeated_words(words)
            failed = (n_words < 10) | (100 * n_repeat > 20 * n_words)
            ratio, bad, passed = limits.verdicts([t.encode() for t in texts])
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").cast(pa.int64()), pa.array(n_words),
                pa.array(sums(((data & 0xC0) != 0x80) & ~SPACES[data], offsets)), pa.array(sums(SYMBOLS[data], offsets)),
                pa.array([duplicate_lines(t) for t in texts], pa.int64()), pa.array(n_repeat), pa.array(failed),
                pa.array(~failed & passed), pa.array(ratio), pa.array(bad),
            ], [c.split()[0] for c in COLUMNS.split(", ")])

    return documents.select("doc_id", "text").mapInArrow(rows, COLUMNS)


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass the base rules and the compression bands of good texts, with the counts behind it."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    return judged(documents, fit(documents, spark.read.parquet(f"{folder}/labels.parquet")))

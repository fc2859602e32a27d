"""Language identification with one Bloom filter for all languages.

Each slot of the filter is a bit mask with one bit for each language, in as many
64-bit words as the languages need, so looking up an n-gram returns all languages
that have it at once. A text's n-grams are
looked up, the bits are counted for each language, the counts are corrected for
false positives, and the language with the highest share wins.

N-grams are runs of four bytes of the lower-cased text. The filter is fitted on
a bounded sample of each language (about `texts` documents with `language_bytes`
bytes, whole) and has two megabytes for every 64 languages, whatever the input.
Every row is predicted from its whole text and none is shuffled. Rows with equal
texts have equal predictions; of languages with equal scores, the most common wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.samples import per_value, remainder, within_bytes
from cohortkit.llm.words import joined, mixed, slices
from cohortkit.sources.stores import materialize

GRAM = 4
#: The filter has two to the power of this many slots.
BITS = 18
UNKNOWN = "und"


def grams(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each byte at which a run of four bytes begins, and where each text begins."""
    data, offsets = joined(pc.utf8_lower(texts))
    padded = np.concatenate([data, np.zeros(GRAM, np.uint8)])
    return mixed(np.ndarray((len(data),), "<u4", padded, strides=(1,)).astype(np.uint64)), offsets


def places(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two slots of each n-gram."""
    return hashes >> np.uint64(64 - BITS), hashes & np.uint64((1 << BITS) - 1)


def filled(texts: pa.Array | pa.ChunkedArray, least: float = 2e-5) -> bytes:
    """A bit for each slot: set for the n-grams that make up at least the share `least` of a language's text."""
    found, counts = np.unique(grams(texts)[0], return_counts=True)
    own = np.zeros(1 << BITS, bool)
    for place in places(found[counts >= max(2, least * counts.sum())]):
        own[place] = True
    return np.packbits(own).tobytes()


@dataclass(frozen=True)
class LanguageFilter:
    """Languages, most common first; for every 64 of them a row of slots with their masks; each one's false-positive rate."""

    languages: tuple[str, ...]
    slots: np.ndarray
    chance: np.ndarray

    @classmethod
    def of(cls, languages: dict[str, bytes]) -> LanguageFilter:
        """Join the `filled` slots of each language."""
        slots = np.zeros((-(-len(languages) // 64), 1 << BITS), np.uint64)
        chance = np.zeros(len(languages))
        for n, own in enumerate(languages.values()):
            bits = np.unpackbits(np.frombuffer(own, np.uint8))
            slots[n // 64] |= bits.astype(np.uint64) << np.uint64(n % 64)
            chance[n] = np.mean(bits) ** 2
        return cls(tuple(languages), slots, chance)

    def shares(self, texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """For each text and language, the share of n-grams that the language has."""
        hashes, offsets = grams(texts)
        first, second = places(hashes)
        begins, ends = offsets[:-1], np.maximum(offsets[:-1], offsets[1:] - GRAM + 1)
        total = np.maximum(ends - begins, 1)
        out = np.zeros((len(begins), len(self.languages)))
        for n, chance in enumerate(self.chance):
            if n % 64 == 0:
                masks = self.slots[n // 64][first] & self.slots[n // 64][second]
            hits = np.concatenate([[0], np.cumsum((masks >> np.uint64(n % 64)) & np.uint64(1), dtype=np.int64)])
            out[:, n] = ((hits[ends] - hits[begins]) / total - chance) / max(1 - chance, 1e-9)
        return np.clip(out, 0, 1)


def fit(documents: DataFrame, texts: int = 1000, language_bytes: int = 8_000_000) -> LanguageFilter:
    """Learn every language of the rows of `documents` (doc_id, text, lang) that have one.

    A text of more than `language_bytes` is not learned from. Each language is
    learned in a task of its own; only its slots, 32 kilobytes, are collected.
    """

    def learned(key: tuple, rows: pa.Table) -> pa.Table:
        return pa.table({"lang": pa.array([key[0].as_py()], pa.string()), "slots": pa.array([filled(rows.column("text"))], pa.binary())})

    known = documents.where(F.octet_length("text") <= language_bytes).select("doc_id", "text", "lang")
    sample, counts = per_value(known, "lang", "doc_id", texts)
    sample = within_bytes(materialize(sample), "lang", "doc_id", language_bytes)
    found = dict(sample.select("lang", "text").groupBy("lang").applyInArrow(learned, "lang string, slots binary").collect()) if counts else {}
    return LanguageFilter.of({lang: bytes(found.get(lang, bytes((1 << BITS) // 8))) for lang in counts})


def predicted(documents: DataFrame, model: LanguageFilter) -> DataFrame:
    """Language and score of each row of `documents` (doc_id, text).

    The language is `und` if the text is null or has no letter. If no n-gram is
    known, it is the most common language, with a score of 0.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text")):
            texts = batch.column("text")
            letters = np.array([bool(model.languages) and any(map(str.isalpha, t or "")) for t in texts.to_pylist()])
            shares = model.shares(texts) if model.languages else np.zeros((len(texts), 1))
            names = np.array([*model.languages, UNKNOWN], object)
            best = np.where(letters, shares.argmax(1), len(names) - 1)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").cast(pa.int64()), pa.array(names[best], pa.string()),
                pa.array(np.where(letters, shares.max(1), 0.0)),
            ], ["doc_id", "lang_pred", "score"])

    return documents.select("doc_id", "text").mapInArrow(rows, "doc_id bigint, lang_pred string, score double")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of those that name theirs."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    model = fit(documents.where(remainder("doc_id", 4) != 2))
    return predicted(documents, model).select(
        "doc_id", (remainder("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")

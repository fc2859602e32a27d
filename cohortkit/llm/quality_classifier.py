"""Quality scores from compression.

Two zstandard dictionaries are built, one from texts labelled good and one from
texts labelled bad. A text that compresses better with the good dictionary
resembles the good texts. The difference between the two compressed sizes,
divided by the text's own size, is turned into a probability by a logistic curve
that is fitted on labelled texts the dictionaries have not seen.

The whole text is compressed in chunks of `CHUNK` bytes, each on its own.
Otherwise the later parts of a text would be matched with its earlier parts
rather than with the dictionaries, and a text that repeats itself would look
the same to both.

Only the model is fitted on a bounded sample (`TrainingLimits`); every row of
the input is scored, over its whole text. Null and empty texts get the score
of a size difference of zero. Rows with equal texts have equal scores, and rows
with the same id are scored each on their own. Nothing is shuffled, since the
model is a closure of about two hundred kilobytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.samples import per_value, remainder, within_bytes
from cohortkit.llm.words import slices
from cohortkit.sources.stores import materialize

CHUNK = 512


@dataclass(frozen=True)
class TrainingLimits:
    """Bounds of the labelled sample: texts of each class, bytes of one text and of a class, bytes of a dictionary."""

    per_class: int = 3000
    text_bytes: int = 1_000_000
    class_bytes: int = 32_000_000
    dictionary_bytes: int = 65_536


@dataclass(frozen=True)
class CompressionModel:
    """Dictionaries for bad and good text, and the logistic curve over the size difference."""

    bad: bytes
    good: bytes
    intercept: float = 0.0
    slope: float = 0.0

    def differences(self, texts: list[bytes]) -> np.ndarray:
        """(bad size - good size) / text size of each text; 0 for an empty one."""
        bad, good = (zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(d))
                     if d else zstandard.ZstdCompressor(level=3) for d in (self.bad, self.good))
        saved = [sum(len(bad.compress(c)) - len(good.compress(c))
                     for c in (t[i:i + CHUNK] for i in range(0, len(t), CHUNK))) / max(len(t), 1) for t in texts]
        return np.array(saved, float)

    def scores(self, texts: list[bytes]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.intercept + self.slope * self.differences(texts), -30, 30)))

    def scored(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        """The rows of the batches in slices of bounded size, with their scores."""
        for batch in (part for whole in batches for part in slices(whole, "text")):
            yield batch, self.scores([(t or "").encode() for t in batch.column("text").to_pylist()])


def dictionary(texts: list[bytes], size: int) -> bytes:
    """A trained zstandard dictionary, or plain text as one where there is too little to train on."""
    pieces = [t[i:i + 8192] for t in texts for i in range(0, len(t), 8192)]
    size = min(size, sum(map(len, pieces)) // 8)
    try:
        return zstandard.train_dictionary(size, pieces).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"".join(pieces)[:size]


def logistic_fit(x: np.ndarray, y: np.ndarray, weights: np.ndarray) -> tuple[float, float]:
    """Intercept and slope of a weighted logistic regression, by Newton's method with a small ridge."""
    design, beta = np.column_stack([np.ones_like(x), x]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        slope = design.T @ (weights * (y - p)) - 1e-4 * beta
        curve = (design * (weights * p * (1 - p))[:, None]).T @ design + 1e-4 * np.eye(2)
        step = np.linalg.solve(curve, slope)
        beta += np.clip(step, -20, 20)
        if np.abs(step).max() < 1e-9:
            break
    return float(beta[0]), float(beta[1])


def fit(documents: DataFrame, labels: DataFrame, limits: TrainingLimits = TrainingLimits()) -> CompressionModel:
    """Learn from `labels` (doc_id, quality 0 or 1) and the texts they name.

    A bounded sample of the labels is broadcast to find its texts. Every third
    text calibrates the curve, the others build the dictionaries. Classes are
    weighted by how common they are. If one class has no text, every score is
    that of the class that has.
    """
    known = labels.where(F.col("quality").isin(0, 1)).select("doc_id", "quality")
    sample, counts = per_value(known, "quality", "doc_id", limits.per_class)
    texts = documents.select("doc_id", "text").where(F.octet_length("text") <= limits.text_bytes)
    found = within_bytes(materialize(texts.join(F.broadcast(sample), "doc_id")), "quality", "doc_id", limits.class_bytes)
    rows = sorted((r.doc_id, r.quality, r.text.encode()) for r in found.collect())
    classes = [[t for _, q, t in rows if q == c] for c in (0, 1)]
    if not all(classes):
        return CompressionModel(b"", b"", intercept=5.0 if classes[1] else -5.0 if classes[0] else 0.0)
    build = [[t for i, t in enumerate(own) if i % 3 or len(own) < 3] for own in classes]
    check = [[t for i, t in enumerate(own) if i % 3 == 0] for own in classes]
    model = CompressionModel(*(dictionary(own, limits.dictionary_bytes) for own in build))
    x = np.concatenate([model.differences(own) for own in check])
    y = np.repeat([0.0, 1.0], [len(own) for own in check])
    weights = np.repeat([counts[c] / len(check[c]) for c in (0, 1)], [len(own) for own in check])
    return CompressionModel(model.bad, model.good, *logistic_fit(x, y, weights * len(x) / weights.sum()))


def with_quality(documents: DataFrame, model: CompressionModel, score: str = "score") -> DataFrame:
    """`documents` with a column of quality scores between 0 and 1."""
    names = [c for c in documents.columns if c != score]
    schema = documents.select(names).withColumn(score, F.lit(0.0)).schema

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, scores in model.scored(batches):
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], schema.names)

    return documents.select(names).mapInArrow(scored, schema)


def good(documents: DataFrame, model: CompressionModel, least: float = 0.5) -> DataFrame:
    """The rows of `documents` that score at least `least`, with their columns as they are."""

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, scores in model.scored(batches):
            yield batch.filter(pa.array(scores >= least))

    return documents.mapInArrow(kept, documents.schema)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from two thirds of the labels.

    Labels of documents whose id falls into the held-out third are never seen
    in training, so they measure the scores.
    """
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = fit(documents, labels.where(remainder("doc_id", 3) != 1))
    return with_quality(documents.select("doc_id", "text"), model).select(
        "doc_id", (remainder("doc_id", 3) == 1).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))

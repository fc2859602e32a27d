"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept, with all their columns,
and is written before the next one reads it. `run` applies them in order:

1. quality: documents that the compression classifier scores below one half go;
2. exact copies: one document of each group of equal texts stays;
3. near copies: one document of each group of similar texts stays;
4. repeated passages: words that a document with a smaller id has too are cut;
5. packing: what is left is tokenized and packed into sequences; each piece comes with its token ids.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm import exact_duplicates, near_duplicates, quality_classifier, repeated_spans, sequence_packing
from cohortkit.sources.stores import store_path


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Learns from all labels in the folder."""
    model = quality_classifier.fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality_classifier.good(docs, model)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return exact_duplicates.without_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return near_duplicates.without_near_copies(docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Also brings the number of characters up to date."""
    left = repeated_spans.without_repeats(docs)
    return left.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else left


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return sequence_packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), keep_ids=True)


STAGES = [
    ("quality classifier", good_documents),
    ("exact dedup", without_copies),
    ("near-duplicate join", without_near_copies),
    ("substring dedup", without_repeated_passages),
    ("best-fit packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Packed pieces of the documents in the folder, with their ids; each run writes its stages to a folder of its own."""
    folder = store_path(spark, f"corpus_pipeline/{uuid.uuid4().hex}")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for n, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{n}")
        docs = spark.read.parquet(f"{folder}/{n}")
    return docs

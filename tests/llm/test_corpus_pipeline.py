import re
import zlib
from collections import Counter

import corpus_pipeline
from cohortkit.llm.near_duplicates import components
from cohortkit.llm.sequence_packing import sequences
from tests.llm import odd_rows


EXTRA = ["quality_score", "kept_id", "kept_text", "gone", "score", "component_id", "block"]


def test_stages_hand_on_documents_and_pack_the_rest(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").cache()
    before, after = docs.count(), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, sf001).cache()
        assert left.schema == docs.schema, name
        after.append(left.count())
        docs = left
    assert before * 0.6 < after[-1] <= after[-2] < after[-3] < after[-4] < before
    windows = Counter()
    for row in docs.collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", row.text or "")
        assert row.n_chars == len(row.text or "")
        windows.update({tuple(words[i:i + 13]) for i in range(len(words) - 12)})
    assert sum(n > 1 for n in windows.values()) < 0.001 * len(windows)
    assert components(docs).where("doc_id <> component_id").count() < 0.01 * after[-1]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, sf001)
    assert packed.select("doc_id").distinct().count() == after[-1]


def test_odd_rows_pass_through(spark, sf0001):
    for docs in (odd_rows.documents(spark), odd_rows.empty(spark)):
        for name, stage in corpus_pipeline.STAGES:
            before = {str(tuple(r[c] for c in EXTRA)) for r in docs.collect()} if name != "best-fit packing" else set()
            docs = stage(spark, docs, sf0001).cache()
            rows = docs.collect()
            if before:
                assert {str(tuple(r[c] for c in EXTRA)) for r in rows} <= before, name


def test_run_returns_the_packed_pieces(spark, sf0001):
    placed = corpus_pipeline.run(spark, sf0001)
    assert {"doc_id", "sequence_id", "offset", "length"} <= set(placed.columns)
    sizes = Counter()
    for row in placed.collect():
        assert len(row.ids) == 4 * row.length and zlib.crc32(row.ids) == row.ids_crc32
        sizes[row.sequence_id] += len(row.ids)
    assert sizes and {r.sequence_id: len(r.ids) for r in sequences(placed).collect()} == sizes

import os
import subprocess
import sys
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from cohortkit.llm import sequence_packing as packing
from tests.llm import odd_rows

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def check(df, placed):
    """Every document comes back from its pieces, sequences have no gaps, and few are not full."""
    rows = df.select("doc_id", "text").collect()
    encoder = Tokenizer.from_file(PATH)
    want = []
    for row in rows:
        ids = encoder.encode(row.text or "", add_special_tokens=False).ids + [1]
        for n, start in enumerate(range(0, len(ids), 4096)):
            own = np.array(ids[start:start + 4096], "<u4").tobytes()
            want.append((row.doc_id, n, start, len(own) // 4, zlib.crc32(own)))
    got = placed.collect()
    assert sorted(((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in got), key=str) == sorted(want, key=str)
    filled = defaultdict(list)
    for r in got:
        filled[r.sequence_id].append((r.offset, r.length))
    for own in filled.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= 4096
    return len(filled), -(-sum(w[3] for w in want) // 4096)


def test_documents_are_packed_whole(spark, sf001):
    count, least = check(spark.read.parquet(f"{sf001}/documents.parquet"), packing.packed_documents(spark, sf001))
    assert count <= 1.01 * least + 1


def test_odd_rows_in_small_cells(spark):
    words = [(50, "it's İstanbul été <|endoftext|> a<|startoftext|>b 12,5 ΑΣ Σ ... don't!! «x» naïve…")]
    docs = odd_rows.documents(spark, words)
    placed = packing.pack(docs, PATH, keep_ids=True, breeding=packing.Breeding(cell=10))
    check(docs, placed)
    rows = packing.sequences(placed).collect()
    assert sum(len(r.ids) for r in rows) == 4 * sum(r.length for r in placed.collect())
    assert packing.pack(odd_rows.empty(spark), PATH).count() == 0


def test_breeding_improves_on_a_hard_case():
    draw = np.random.default_rng(5)
    parts = np.sort(draw.integers(200, 3896, (60, 2)), axis=1)
    lengths = np.concatenate([parts[:, 0], parts[:, 1] - parts[:, 0] + 1, 4095 - parts[:, 1]])
    first = packing.bred(lengths, [], 0, 1)[0]
    last = packing.bred(lengths, [], 300, 1)[0]
    assert last.max() <= first.max() and packing.fitness(lengths, last) > packing.fitness(lengths, first)
    assert (np.bincount(last, lengths) <= 4096).all()


def test_words_are_encoded_without_further_threads():
    code = """
import os, sys
import pyarrow as pa
from cohortkit.llm.word_tokens import word_tokens
from cohortkit.llm.words import Words
encoder, before = word_tokens(open(sys.argv[1]).read()), len(os.listdir("/proc/self/task"))
encoder.ids(Words.of(pa.array([" ".join(f"word{n}" for n in range(5000))])))
print(len(os.listdir("/proc/self/task")) - before)
"""
    env = {k: v for k, v in os.environ.items() if k != "TOKENIZERS_PARALLELISM"}
    assert subprocess.run([sys.executable, "-c", code, PATH], env=env, capture_output=True, text=True, check=True).stdout == "0\n"

import hashlib
import re

from cohortkit.llm import blocks
from cohortkit.llm import repeated_spans as spans
from tests.llm import odd_rows

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def removed_words(rows):
    """Brute force over (doc_id, words): for each row the places of the words that go."""
    first = {}
    for doc_id, words in rows:
        for i in range(len(words) - 12):
            run = tuple(words[i:i + 13])
            first[run] = min(first.get(run, float("inf")), float("inf") if doc_id is None else doc_id)
    for doc_id, words in rows:
        gone = set()
        for i in range(len(words) - 12):
            if first[tuple(words[i:i + 13])] < (float("inf") if doc_id is None else doc_id):
                gone |= set(range(i, i + 13))
        yield gone


def check(df):
    rows = [(r.doc_id, WORD.findall(r.text or "")) for r in df.select("doc_id", "text").collect()]
    want = []
    for (doc_id, words), gone in zip(rows, removed_words(rows)):
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        want.append((doc_id, len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    assert sorted(map(tuple, spans.removal_report(df).collect()), key=str) == sorted(want, key=str)


def variations(spark, monkeypatch):
    """Documents that share passages from, to and across each other's, in several blocks."""
    text = odd_rows.prose(120, 9).split()
    rows = [(100 + i, " ".join(text[i:i + 20 + 3 * i] + [f"w{i}"] + text[2 * i:2 * i + 15])) for i in range(30)]
    rows += [(200 + i, " ".join((text[:7] * 9)[i:] + text[i:i + 14])) for i in range(12)]
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 60_000)
    monkeypatch.setattr(blocks, "PART_BYTES", 90_000)
    return odd_rows.documents(spark, rows)


def test_removed_words_match_brute_force(spark, sf001, monkeypatch):
    check(spark.read.parquet(f"{sf001}/documents.parquet"))
    check(variations(spark, monkeypatch))
    assert spans.removal_report(odd_rows.empty(spark)).count() == 0


def test_texts_lose_the_repeated_words_and_keep_their_columns(spark, monkeypatch):
    docs = variations(spark, monkeypatch)
    rows = docs.collect()
    words = [WORD.findall(r.text or "") for r in rows]
    want = []
    for row, own, gone in zip(rows, words, removed_words([(r.doc_id, w) for r, w in zip(rows, words)])):
        if not own or len(gone) < len(own):
            want.append((row.doc_id, row.lang, row.component_id, [w for i, w in enumerate(own) if i not in gone]))
    kept = spans.without_repeats(docs)
    assert kept.columns == docs.columns
    got = kept.collect()
    assert sorted(((r.doc_id, r.lang, r.component_id, WORD.findall(r.text or "")) for r in got), key=str) == sorted(want, key=str)
    first = next(r.text for r in rows if r.doc_id == 1)
    assert [r.text for r in got if r.doc_id == 1] == [first]


def test_the_blocks_are_shuffled_once(spark, sf001):
    report = spans.removal_report(spark.read.parquet(f"{sf001}/documents.parquet"))
    report.collect()
    plan = report._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert plan.count("ReusedExchange") >= 3

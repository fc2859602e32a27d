import re

import numpy as np
import pytest

from cohortkit.llm import blocks
from cohortkit.llm import near_duplicates as near
from tests.llm import odd_rows

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def runs(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def check(df, cell=near.CELL):
    rows = [(r.doc_id, runs(r.text)) for r in df.select("doc_id", "text").collect()]
    group = {i: i for i, _ in rows if i is not None}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for n, (a, one) in enumerate(rows):
        for b, two in rows[:n]:
            if a is None or b is None or not one or not two or 3 * len(one) > 4 * len(two) or 3 * len(two) > 4 * len(one):
                continue
            if 100 * len(one & two) >= 75 * len(one | two):
                low, high = sorted((root(a), root(b)))
                group[high] = low
    want = [(i, len(s), None if i is None else root(i)) for i, s in rows]
    assert sorted(map(tuple, near.components(df, cell).collect()), key=str) == sorted(want, key=str)


def edited(text, words, seed):
    """`text` with a few words replaced."""
    own, draw = text.split(), odd_rows.random.Random(seed)
    for _ in range(words):
        own[draw.randrange(len(own))] = f"new{draw.random()}"
    return " ".join(own)


def test_groups_match_brute_force_on_documents(spark, sf001):
    check(spark.read.parquet(f"{sf001}/documents.parquet"))


@pytest.mark.parametrize("cell", [near.CELL, 5])
def test_groups_match_brute_force_on_odd_rows(spark, monkeypatch, cell):
    text = odd_rows.prose(150, 30)
    rows = [(100 + i, edited(text, i % 6, i)) for i in range(40)]
    rows += [(200 + i, text[:300 + 25 * i]) for i in range(20)] + [(300, "a b c"), (301, "A B c"), (2, "a b c"), (302, "a b")]
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 60_000)
    monkeypatch.setattr(blocks, "PART_BYTES", 90_000)
    check(odd_rows.documents(spark, rows), cell)


def test_no_documents(spark):
    assert near.components(odd_rows.empty(spark)).count() == 0


def test_one_document_of_each_group_stays(spark):
    docs = odd_rows.documents(spark)
    kept = near.without_near_copies(docs)
    groups = near.components(docs).collect()
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {r.component_id for r in groups}


def test_the_tree_rules_out_no_similar_point():
    draw = np.random.default_rng(1)
    counts = draw.poisson(3, (700, near.GROUPS)).astype(np.uint32)
    counts[350:] = counts[:350] + (draw.random((350, near.GROUPS)) < 0.2)
    tree, every = near.CountTree(counts), np.ones(700, bool)
    for i in range(0, 700, 50):
        shared = np.minimum(counts, counts[i]).sum(1)
        want = np.flatnonzero(175 * shared >= 75 * (counts.sum(1) + counts[i].sum()))
        assert tree.near(i, every).tolist() == want.tolist() and len(want) > 1

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from cohortkit.llm import ranked_search as search
from tests.llm import odd_rows

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return [t.translate(LOWER) for t in TERM.findall(text or "")]


def brute_force(docs, items, most):
    counted = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    filled = [c for _, c in counted if c]
    length, holders = sum(sum(c.values()) for c in filled), Counter(t for c in filled for t in c)
    texts = {}
    for item, text in items:
        texts.setdefault(item, []).extend(terms(text))
    for item, own in texts.items():
        scores = []
        for doc_id, counts in counted:
            size = 100 - 75 + (75 * sum(counts.values()) * len(filled)) // max(length, 1)
            score = sum(math.floor(1000 * math.log((2 * len(filled) + 2) / (2 * holders[t] + 1)))
                        * ((1_000_000_000 * counts[t]) // (1000 * counts[t] + 8 * size)) for t in own if counts[t])
            if score > 0:
                scores.append((-score, doc_id is not None, doc_id or 0))
        for rank, (score, known, doc_id) in enumerate(sorted(scores)[:most], 1):
            yield item, rank, doc_id if known else None, -score


def check(docs, items, most=10):
    want = brute_force(docs.select("doc_id", "text").collect(), items.select("item_id", "text").collect(), most)
    got = search.ranked(docs, items, most).collect()
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_ranking_matches_brute_force(spark, sf0001, monkeypatch):
    docs, items = (spark.read.parquet(f"{sf0001}/{name}.parquet") for name in ("documents", "benchmark"))
    monkeypatch.setattr(search, "LEAF", 4)
    check(docs, items)
    monkeypatch.setattr(search, "ITEM_BYTES", 4000)
    check(docs, items, most=3)


def test_odd_rows(spark):
    text = odd_rows.prose(30, 1)
    items = spark.createDataFrame(
        [(1, text), (1, "ONE one"), (2, None), (3, ""), (None, "kara lora"), (4, "absent"), (5, "É # lines, LINE"), (6, "kara"), (6, "kara")],
        "item_id int, text string")
    docs = odd_rows.documents(spark)
    check(docs, items)
    assert search.ranked(odd_rows.empty(spark), items).count() == 0
    assert search.ranked(docs, items.limit(0)).count() == 0


def test_bounds_hold_and_nodes_are_skipped(monkeypatch):
    draw = np.random.default_rng(1)
    monkeypatch.setattr(search, "LEAF", 8)
    # Documents of forty topics with ten terms each, and some terms of any topic. A few have all terms of theirs.
    rows = [np.unique(np.concatenate([10 * (n % 40) + draw.choice(10, 10 if n < 320 else 6, replace=False), draw.choice(400, 1)]))
            for n in range(2000)]
    values = draw.integers(8 * 10**8, 10**9, sum(map(len, rows)))
    tree = search.BallTree(np.concatenate(rows), values, np.cumsum([len(r) for r in rows]), 400)
    dense = np.zeros((2000, 400), np.int64)
    dense[np.repeat(np.arange(2000), [len(r) for r in rows]), np.concatenate(rows)] = values
    seen = []
    monkeypatch.setattr(search.BallTree, "scores", lambda self, node, item, own=search.BallTree.scores: seen.append(node) or own(self, node, item))
    for topic in range(40):
        terms, counts = np.arange(10 * topic, 10 * topic + 10), np.ones(10, np.int64)
        exact, bounds = dense[:, terms].sum(1), tree.bounds(terms, counts)
        assert all(bounds[n] >= exact[tree.order[a:b]].max() for n, (a, b) in enumerate(tree.nodes))
        heap = []
        search.search(tree, list(range(2000)), terms, counts, heap, 5)
        want = sorted(((int(s), -i) for i, s in enumerate(exact)), reverse=True)[:5]
        assert [(s, i) for s, _, i in sorted(heap, reverse=True)] == want
    leaves = sum(not children for children in tree.children)
    assert len(seen) < 0.7 * 40 * leaves

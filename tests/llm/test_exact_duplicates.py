import hashlib
from collections import defaultdict

import numpy as np
import pytest

from cohortkit.llm import exact_duplicates as exact
from tests.llm import odd_rows


def lower(text):
    return (text or "").translate(str.maketrans(exact.UPPER, exact.PLAIN))


def check(df):
    groups = defaultdict(list)
    rows = df.select("doc_id", "text").collect()
    for row in rows:
        groups[lower(row.text)].append(row.doc_id)
    want = sorted(((d, max(own, key=lambda i: (i is not None, i or 0)), len(own), hashlib.sha256(t.encode()).hexdigest())
                   for t, own in groups.items() for d in own), key=str)
    got = exact.grouped(df).collect()
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got), key=str) == want
    kept = [r for r in got if r.kept]
    assert len(kept) == len(groups) and all(r.doc_id == r.keep_id for r in kept)


def test_groups_match_brute_force(spark, sf001):
    check(spark.read.parquet(f"{sf001}/documents.parquet"))
    check(odd_rows.documents(spark))
    assert exact.grouped(odd_rows.empty(spark)).count() == 0


def test_one_row_of_each_group_stays_with_its_columns(spark):
    docs = odd_rows.documents(spark)
    kept = exact.without_copies(docs)
    assert kept.columns == docs.columns
    texts = [lower(r.text) for r in kept.collect()]
    assert sorted(texts) == sorted({lower(r.text) for r in docs.collect()})


def test_equal_passages_give_equal_chunks():
    passage, before = odd_rows.prose(5000, 1).encode(), odd_rows.prose(700, 2).encode()

    def parts(text):
        return list(exact.chunks(text, exact.cuts(np.frombuffer(text, np.uint8))))

    one, two = parts(passage), parts(before + passage)
    assert b"".join(two) == before + passage
    assert len(set(one) & set(two)) > 0.8 * len(one)


def test_two_chunks_with_one_name_are_found(spark):
    listed = spark.createDataFrame([(bytearray(16), bytearray(16)), (bytearray(16), bytearray(15) + b"x")],
                                   "recipe binary, checks binary")
    with pytest.raises(ValueError, match="same name"):
        exact.verify_names(listed)

"""Connected components and document link groups, against a union-find over the same rows."""

from __future__ import annotations

import os

import duckdb
import pytest

from cohortkit.operators.components import connected_components
from cohortkit.plans.document_links import document_link_components


def union_find(nodes, edges) -> dict:
    parent = {n: n for n in nodes}
    for a, b in edges:
        parent.setdefault(a, a)
        parent.setdefault(b, b)

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in parent}


def test_long_chain_star_and_isolated_nodes(spark):
    chain = [(i, i + 1) for i in range(1, 60)]
    star = [(1000, 1000 + i) for i in range(1, 40)]
    zigzag = [(500, 30_000), (30_000, 200), (200, 40_000), (40_000, 100)]
    edges = chain + star + zigzag + [(7, 7), (61, 60)]
    nodes = [1, 5, 999_999, 123_456]
    got = connected_components(
        spark.createDataFrame([(n,) for n in nodes], "n bigint"), "n",
        spark.createDataFrame(edges, "a bigint, b bigint"), "a", "b",
    ).collect()
    want = union_find(nodes + [7], [e for e in edges if e[0] != e[1]])
    assert {r["n"]: r["ComponentId"] for r in got} == want
    assert len(got) == len(want)


def test_no_edges(spark):
    got = connected_components(
        spark.createDataFrame([(3,), (3,), (1,)], "n bigint"), "n",
        spark.createDataFrame([], "a bigint, b bigint"), "a", "b",
    ).collect()
    assert sorted(tuple(r) for r in got) == [(1, 1), (3, 3)]


def test_document_groups_follow_shared_readings(spark):
    # Made-up reading ids. R1 ties 10, 20 and 30 (a line in 10, links in 20 and 30);
    # R2 is a line in 40 and 50 that no link names, so it ties nothing; R3 is only
    # linked from 60 with a non-vitals data type; R4 ties 50 and 70 through links.
    lines = spark.createDataFrame(
        [(10, "R1"), (40, "R2"), (50, "R2"), (60, "R3"), (50, None), (80, "R9")],
        "DOCUMENT_ID bigint, VTL_REF_ID string")
    links = spark.createDataFrame(
        [(20, "R1", 7), (30, "R1", 7), (60, "R3", 3), (50, "R4", 7), (70, "R4", 7), (90, None, 7),
         (95, "r1", 7)],
        "DOCUMENT_ID bigint, LOG_LNK_DDUP_REFIDS string, LOG_LNK_DATA_TYPE_C int")
    got = {r["DOCUMENT_ID"]: r["ComponentId"] for r in document_link_components(lines, links).collect()}
    assert got == {10: 10, 20: 10, 30: 10, 40: 40, 50: 50, 70: 50, 60: 60, 80: 80, 95: 95}


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_document_groups_on_generated_tables(spark, request, folder):
    root = request.getfixturevalue(folder)
    con = duckdb.connect()
    lines = con.execute(
        f"SELECT DOCUMENT_ID, VTL_REF_ID FROM read_parquet('{os.path.join(root, 'docs_rcvd_vtls.parquet')}')"
    ).fetchall()
    links = con.execute(
        "SELECT DOCUMENT_ID, LOG_LNK_DDUP_REFIDS FROM "
        f"read_parquet('{os.path.join(root, 'docs_rcvd_dedup_lnk.parquet')}') "
        "WHERE LOG_LNK_DDUP_REFIDS IS NOT NULL AND LOG_LNK_DATA_TYPE_C = 7"
    ).fetchall()
    docs_of = {}
    for doc, reading in links:
        docs_of.setdefault(reading, set()).add(doc)
    for doc, reading in lines:
        if reading in docs_of:
            docs_of[reading].add(doc)
    edges = [(min(d), x) for d in docs_of.values() for x in d]
    want = union_find([d for d, _ in lines] + [d for d, _ in links], edges)

    from cohortkit import jobs
    got = jobs.document_link_components(spark, root).collect()
    assert len(got) == len(want)
    assert {r["DOCUMENT_ID"]: r["ComponentId"] for r in got} == want

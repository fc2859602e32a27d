"""Sender outages: the boundary of 30 days, open spells, and late rows in the stream."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime, timedelta

from cohortkit.plans.outages import delivery_days, silent_spells
from cohortkit.sources.schemas import table_schema
from cohortkit.sources.stores import run_numbers
from cohortkit.streaming.deliveries import run_sender_outages
from tests.compare import bag

START = datetime(2023, 1, 1, 23, 30)


def deliveries(spark, *rows):
    """Made-up deliveries: (organisation, days after the start)."""
    return spark.createDataFrame(
        [(n, None if days is None else START + timedelta(days=days), org) for n, (org, days) in enumerate(rows)],
        table_schema("docs_rcvd_delivery"))


def at(days):
    return START + timedelta(days=days)


def test_only_more_than_thirty_days_are_an_outage(spark):
    second = 1 / 86400
    got = silent_spells(delivery_days(deliveries(
        spark, (1, 0), (1, 30), (1, 60 + second), (1, 60 + second), (2, 0), (2, 0.01), (2, 29), (3, 31), (None, 500), (4, None))))
    assert bag(got.collect()) == bag([(1, at(30), at(60 + second), 30), (2, at(29), None, 31)])


def test_late_deliveries_split_and_end_spells(spark):
    root, location = tempfile.mkdtemp(prefix="run-", dir="/tmp"), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    folder = os.path.join(root, "docs_rcvd_delivery.parquet")
    arrivals = [
        ([(1, 0), (1, 100), (2, 0)], [(1, at(0), at(100), 100), (2, at(0), None, 100)]),
        # A document from the middle of the first spell, and one that ends the second.
        ([(1, 50), (2, 90), (1, 0)], [(1, at(0), at(50), 50), (1, at(50), at(100), 50), (2, at(0), at(90), 90)]),
        ([(1, 25), (1, 75)], [(2, at(0), at(90), 90)]),
    ]
    for n, (rows, spells) in enumerate(arrivals):
        deliveries(spark, *rows).coalesce(1).write.mode("append").parquet(folder)
        assert bag(run_sender_outages(spark, root, location).collect()) == bag(spells)
        assert len(run_numbers(spark, f"{location}/table")) == n + 1
    # Nothing new has arrived: the table stays as it is.
    assert bag(run_sender_outages(spark, root, location).collect()) == bag(arrivals[-1][1])
    assert len(run_numbers(spark, f"{location}/table")) == len(arrivals)

"""The proportional-hazards fit against the partial likelihood written out patient by patient."""

from __future__ import annotations

import numpy as np
import pytest

from cohortkit.plans.hazards import fit_hazards

SCHEMA = "Day int, HadEvent boolean, A double, B double"


def brute_force(rows, b):
    """The logarithm of the partial likelihood, with every patient compared with everyone at risk."""
    total = 0.0
    for day, event, *x in rows:
        if event:
            at_risk = [np.exp(np.dot(b, z)) for other, _, *z in rows if other is None or other >= day]
            total += np.dot(b, x) - np.log(sum(at_risk))
    return total


def made_up_patients(n=120):
    """Random patients, made up for the test; a higher A brings events forward."""
    random = np.random.default_rng(5)
    rows = []
    for _ in range(n):
        a, b = float(random.normal()), float(random.integers(0, 2))
        day = int(random.exponential(40 * np.exp(-0.8 * a))) // 5
        rows.append((None, False, a, b) if day > 12 else (day, bool(random.random() < 0.8), a, b))
    return rows


def test_the_estimates_maximize_the_likelihood(spark):
    rows = made_up_patients()
    got = fit_hazards(spark.createDataFrame(rows, SCHEMA).repartition(5), ["A", "B"]).collect()
    b, step = np.array([r.Coefficient for r in got]), 1e-3
    moves = np.eye(2) * step
    second = np.array([[(brute_force(rows, b + i + j) - brute_force(rows, b + i - j) - brute_force(rows, b - i + j)
                         + brute_force(rows, b - i - j)) / (4 * step * step) for j in moves] for i in moves])
    slope = [(brute_force(rows, b + i) - brute_force(rows, b - i)) / (2 * step) for i in moves]
    assert np.allclose(slope, 0, atol=1e-4)
    assert np.allclose([r.StandardError for r in got], np.sqrt(np.diag(np.linalg.inv(-second))), rtol=1e-4)
    assert [r.HazardRatio for r in got] == pytest.approx(np.exp(b))
    assert b[0] > 0.4
    assert {(r.Patients, r.Events) for r in got} == {(len(rows), sum(event for _, event, *_ in rows))}


@pytest.mark.parametrize("rows", [
    [],
    [(None, False, 1.0, 0.0), (3, False, 2.0, 1.0)],
    [(day, event, a, 2 * a) for day, event, a, _ in made_up_patients(40)],
    [(day, event, a, 1.0) for day, event, a, _ in made_up_patients(40)],
    # Whoever has the greatest A of those left is always next.
    [(day, True, float(-day), float(day % 2)) for day in range(20)],
    [(1 + n % 7 if n % 3 == 0 else None, n % 3 == 0, float(n % 5), float(n % 3 == 0)) for n in range(60)],
], ids=["no patients", "no events", "one covariate twice the other", "constant covariate", "ordered", "only one group has events"])
def test_without_a_single_finite_maximum_there_are_no_estimates(spark, rows):
    got = fit_hazards(spark.createDataFrame(rows, SCHEMA), ["A", "B"]).collect()
    assert [r.Covariate for r in got] == ["A", "B"]
    assert {(r.Coefficient, r.StandardError, r.HazardRatio) for r in got} == {(None, None, None)}
    assert {(r.Patients, r.Events) for r in got} == {(len(rows), sum(event for _, event, *_ in rows))}

"""Proportional-hazards regression over patients who leave a study day by day.

Each step of the fit is one aggregation in Spark that ends with one row per day of
the study. Only those few hundred sums reach the driver, where they are added up from
the last day to the first, as the patients at risk on a day are all who leave on it or later.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.sources.stores import materialize

# A fit has converged when no standardized coefficient moves by more than this; it takes few steps if there is a maximum.
TOLERANCE, STEPS = 1e-9, 60
# Least information about a combination of standardized covariates, for each event, that counts as any.
LEAST_INFORMATION = 1e-9
SCHEMA = "Covariate string, Coefficient double, StandardError double, HazardRatio double, Patients bigint, Events bigint"


def fit_hazards(patients: DataFrame, covariates: list[str]) -> DataFrame:
    """One row per covariate: its coefficient, standard error and hazard ratio, and how many patients and events count.

    `patients` has a `Day` (NULL: stayed to the end), `HadEvent` and the covariates as
    doubles. The coefficients maximize the partial likelihood, with tied days after Breslow. They are NULL
    if there is no single finite maximum: without events, with covariates that determine each other,
    or if one order of the patients explains every event.
    """
    alike = materialize(patients.groupBy("Day", *covariates).agg(
        F.count(F.lit(1)).alias("Patients"), F.count_if("HadEvent").alias("Events")))
    n = F.col("Patients")
    size = alike.agg(F.sum(n).alias("n"), F.sum("Events").alias("events"),
                     *[F.try_divide(F.sum(n * F.col(c)), F.sum(n)).alias(f"mean_{i}") for i, c in enumerate(covariates)]).first()
    total, events = size["n"] or 0, size["events"] or 0
    fit = None
    if events:
        means = [size[f"mean_{i}"] for i in range(len(covariates))]
        squares = alike.agg(*[F.sum(n * (F.col(c) - m) ** 2) for c, m in zip(covariates, means)]).first()
        scales = np.sqrt(np.array(squares, dtype=float) / total)
        if (scales > 1e-12 * (1 + np.abs(means))).all():
            standard = [(F.col(c) - m) / float(s) for c, m, s in zip(covariates, means, scales)]
            fit = _maximum(alike, standard, events)
    rows = []
    for i, name in enumerate(covariates):
        estimate = (None, None, None)
        if fit is not None:
            b, error = fit[0][i] / scales[i], fit[1][i] / scales[i]
            estimate = (float(b), float(error), float(np.exp(b)))
        rows.append((name, *estimate, total, events))
    return patients.sparkSession.createDataFrame(rows, SCHEMA)


def _maximum(alike: DataFrame, standard: list, events: int) -> tuple[np.ndarray, np.ndarray] | None:
    """Newton's method with halved steps: the best coefficients and their standard errors, or None."""
    b, step, best = np.zeros(len(standard)), np.zeros(len(standard)), -np.inf
    for _ in range(STEPS):
        value, slope, information = _likelihood(alike, standard, b + step)
        if not value >= best - 1e-12 * abs(value):
            step = step / 2
            continue
        b, best = b + step, value
        if np.linalg.eigvalsh(information)[0] < LEAST_INFORMATION * events:
            return None
        step = np.linalg.solve(information, slope)
        if np.abs(step).max() < TOLERANCE:
            return b + step, np.sqrt(np.diag(np.linalg.inv(information)))
    return None


def _likelihood(alike: DataFrame, standard: list, b: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """The logarithm of the partial likelihood at `b`, its slope, and the negative matrix of second derivatives."""
    k = len(standard)
    pairs = [(i, j) for i in range(k) for j in range(i, k)]
    risk = F.col("Patients") * F.exp(sum((x * float(c) for x, c in zip(standard, b)), F.lit(0.0)))
    sums = [F.sum("Events"), *[F.sum(F.col("Events") * x) for x in standard],
            F.sum(risk), *[F.sum(risk * x) for x in standard], *[F.sum(risk * standard[i] * standard[j]) for i, j in pairs]]
    days = alike.groupBy("Day").agg(*[s.cast("double").alias(f"s{i}") for i, s in enumerate(sums)])
    rows = np.array(days.orderBy(F.col("Day").desc_nulls_first()).drop("Day").collect(), dtype=float)
    happened, of_events = rows[:, 0], rows[:, 1:k + 1].sum(axis=0)
    at_risk = np.cumsum(rows[:, k + 1:], axis=0)
    everyone, mean = at_risk[:, 0], at_risk[:, 1:k + 1] / at_risk[:, :1]
    information = np.zeros((k, k))
    for place, (i, j) in enumerate(pairs):
        spread = at_risk[:, k + 1 + place] / everyone - mean[:, i] * mean[:, j]
        information[i, j] = information[j, i] = happened @ spread
    return float(of_events @ b - happened @ np.log(everyone)), of_events - happened @ mean, information

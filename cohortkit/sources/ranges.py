"""Document-id slices.

A slice is the half-open range `lower < key <= upper`, as a scheduler hands
them out. Written as two plain comparisons, the range reaches the Parquet scan
as pushed filters, so row groups outside it are skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.sources.stores import materialize

# Quantiles are off by at most one in so many ranks.
QUANTILE_ACCURACY = 10_000


def in_key_range(key: str | Column, lower: int | None, upper: int | None) -> Column:
    """`lower < key <= upper`; a missing bound leaves that side open."""
    col = F.col(key) if isinstance(key, str) else key
    cond = F.lit(True)
    if lower is not None:
        cond = cond & (col > F.lit(lower))
    if upper is not None:
        cond = cond & (col <= F.lit(upper))
    return cond


def key_range_scan(df: DataFrame, key: str, lower: int | None, upper: int | None) -> DataFrame:
    """Rows of `df` in the slice `lower < key <= upper` (no rows when lower >= upper)."""
    if lower is None and upper is None:
        return df
    return df.where(in_key_range(key, lower, upper))


def kth_smallest_distinct(df: DataFrame, key: str, k: int | None = None) -> int | None:
    """The k-th smallest distinct non-NULL value of `key` (default: the lower median).

    With n distinct values the default k is ceil(n/2). The distinct values are
    written once. Approximate quantiles then name a narrow range that holds the k-th
    value; the values below it are counted and only those in it are sorted.
    """
    values = materialize(df.select(F.col(key).alias("v")).where(F.col("v").isNotNull()).distinct())
    n = values.count()
    if n == 0:
        return None
    if k is None:
        k = (n + 1) // 2
    if not 1 <= k <= n:
        raise ValueError(f"k={k} outside 1..{n}")
    margin = 2 / QUANTILE_ACCURACY
    around = [max(k / n - margin, 0.0), min(k / n + margin, 1.0)]
    low, high = values.agg(F.percentile_approx("v", around, QUANTILE_ACCURACY)).first()[0]
    below, inside = values.agg(F.count_if(F.col("v") < low), F.count_if(F.col("v").between(low, high))).first()
    part, place = values.where(F.col("v").between(low, high)), k - below
    if not 1 <= place <= inside:  # the quantiles were further off than promised
        part, place = values, k
    return part.orderBy("v").offset(place - 1).first()["v"]

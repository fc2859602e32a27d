"""Newest row per group.

`row_number() = 1` (or `<= n`) over a window partitioned by the group key is
planned by Spark as a `WindowGroupLimit` both before and after the shuffle, so
each map task forwards at most n rows per key. A key holding a large share of
the table (one patient with thousands of visits, one bulk document) therefore
costs no more shuffle than any other key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(order: Sequence[str | Column]) -> list[Column]:
    # Plain names mean "descending, NULLs last": newest first, unknown values last.
    return [F.col(o).desc_nulls_last() if isinstance(o, str) else o for o in order]


def rank_newest_first(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                      name: str = "rn") -> DataFrame:
    """Number the rows of each group newest first (1, 2, ...)."""
    w = Window.partitionBy(*keys).orderBy(*_order(order))
    return df.withColumn(name, F.row_number().over(w))


def latest_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                     n: int = 1, rank_column: str | None = None) -> DataFrame:
    """The first `n` whole rows of each group by `order`; the rank is kept as `rank_column`."""
    name = rank_column or "__rank"
    ranked = rank_newest_first(df, keys, order, name).where(F.col(name) <= n)
    return ranked if rank_column else ranked.drop(name)

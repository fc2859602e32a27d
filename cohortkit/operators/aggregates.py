"""Aggregate expressions used by the clinical jobs.

All are declarative aggregates with a fixed-width buffer, so Spark plans them
as hash aggregates with a partial (map-side) step: a hot key is combined in
every map task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def yes_no(any_true: Column) -> Column:
    """'Y' if the boolean aggregate is true, 'N' if false, NULL if it is NULL."""
    return F.when(any_true, F.lit("Y")).when(~any_true, F.lit("N"))


def any_match_flag(cond: Column) -> Column:
    """'Y' if any row of the group matches, else 'N' (NULL tests count as no match)."""
    return yes_no(F.bool_or(F.coalesce(cond, F.lit(False))))


def all_match(cond: Column) -> Column:
    """True when every row of the group matches; a NULL test counts as no match.

    Plain `bool_and` would skip NULL tests and call a group with one 400 link and
    one unknown link "all 400".
    """
    return F.min(F.when(cond, F.lit(1)).otherwise(F.lit(0))) == 1


def count_where(cond: Column) -> Column:
    """Number of rows for which `cond` is true."""
    return F.count(F.when(cond, F.lit(1)))


def null_counts(df: DataFrame, columns, total_name: str = "TotalRows") -> DataFrame:
    """One row per column: its name, how many rows have it NULL, and the row count.

    One pass over `df` computes every count; the wide result row is then turned
    into rows with `stack`.
    """
    aggs = [count_where(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(columns)]
    wide = df.agg(F.count(F.lit(1)).alias(total_name), *aggs)
    pairs = ", ".join(f"'{c}', n{i}" for i, c in enumerate(columns))
    return wide.selectExpr(f"stack({len(columns)}, {pairs}) as (ColumnName, NullRows)", total_name)

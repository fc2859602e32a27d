"""Wide-to-long reshaping."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unpivot_present(df: DataFrame, ids: Sequence[str], measures: Sequence[tuple[str, Column]],
                    name: str, value: str) -> DataFrame:
    """One (name, value) row per measure whose value is not NULL, keeping `ids`.

    The measure values are computed as columns first, then `unpivot` (an
    Expand node, no shuffle) and a NULL filter drop absent cells.
    """
    staged = df.select(*ids, *[expr.alias(label) for label, expr in measures])
    long = staged.unpivot(list(ids), [label for label, _ in measures], name, value)
    return long.where(F.col(value).isNotNull())

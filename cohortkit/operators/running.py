"""The state of each key at several dates, from one pass over its rows."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

AS_OF = "AsOfDateKey"


def first_counted(key: str, dates: Sequence[int], inclusive: bool = True) -> Column:
    """The first of the ascending `dates` at which a row keyed `key` counts; NULL when none does.

    A row counts from its own date on, or only after it when not `inclusive`.
    """
    return F.coalesce(*[
        F.when((F.col(key) <= d) if inclusive else (F.col(key) < d), F.lit(d)) for d in dates
    ])


def states_as_of(rows: DataFrame, key: str, since: Column, dates: Sequence[int],
                 values: Mapping[str, tuple[Callable, Column]]) -> DataFrame:
    """Per key and as-of date, the values over all rows that count by then.

    `since` is the date from which a row counts (see `first_counted`). `values`
    names a function (`F.max`, `F.min` or `F.sum`) and its argument for each
    output column. Rows are combined map-side per key and date first, so a key
    has at most as many rows as there are dates when its running values are
    taken. A key has no row for dates before its first one.
    """
    combined = rows.withColumn("From", since).where("From IS NOT NULL").groupBy(key, "From").agg(
        *[combine(value).alias(name) for name, (combine, value) in values.items()]
    )
    in_order = Window.partitionBy(key).orderBy("From")
    running = combined.select(
        key, "From", F.lead("From").over(in_order).alias("Until"),
        *[combine(name).over(in_order).alias(name) for name, (combine, _) in values.items()],
    )
    covered = F.filter(F.array(*[F.lit(d) for d in dates]),
                       lambda d: (d >= F.col("From")) & (F.col("Until").isNull() | (d < F.col("Until"))))
    return running.select(key, F.explode(covered).alias(AS_OF), *values)

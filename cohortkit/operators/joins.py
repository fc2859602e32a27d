"""Join helpers with explicit size checks.

Dimensions are broadcast only after their row count has been measured against
a bound; a dimension over the bound is joined by shuffle like any fact. Of
results that grow with the data (cohorts) only the keys are ever broadcast, as
a `KeySet`, and only within the bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension or key set, in rows, that is shipped to every task.
BROADCAST_ROW_LIMIT = 2_000_000
# Largest number of keys that is written into a query as a filter.
LISTED_KEYS = 1_000


def broadcast_if_small(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """`broadcast(df)` when it has at most `max_rows` rows (default `BROADCAST_ROW_LIMIT`), else `df` unchanged.

    The count is one small job over a (usually filtered) dimension; it stops
    early once the bound is exceeded.
    """
    if max_rows is None:
        max_rows = BROADCAST_ROW_LIMIT
    return F.broadcast(df) if _fits(df, max_rows) else df


def _fits(df: DataFrame, max_rows: int) -> bool:
    return df.limit(max_rows + 1).count() <= max_rows


def join_selected(table: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """`table` joined on `key` to the few rows selected from a dimension.

    Up to `LISTED_KEYS` keys are also written out as a filter on `table`. It
    reaches the scan, and it tells Spark that few rows of `table` are left, so
    that Spark can build a Bloom filter from them for a join that follows.
    """
    keys = [row[0] for row in dimension.select(key).limit(LISTED_KEYS + 1).collect()]
    if len(keys) > LISTED_KEYS:
        return table.join(broadcast_if_small(dimension), key)
    small = F.broadcast(dimension) if len(keys) <= BROADCAST_ROW_LIMIT else dimension
    return table.where(F.col(key).isin(keys)).join(small, key)


class KeySet:
    """The integer keys of a written table, to keep the rows of other tables that have one of them.

    Up to `BROADCAST_ROW_LIMIT` keys are broadcast. More keys are packed: a row
    (word, bits) stands for 64 neighbouring keys, so keys that are handed out one
    after the other take a fraction of the rows, and a hundred million of them
    can still be broadcast. The answer is exact in each form. Keys that are too
    many and too far apart are shuffled with the rows.
    """

    def __init__(self, members: DataFrame, key: str, small: bool | None = None):
        """`small` says whether the keys are within the bound, where that is known without counting them."""
        self.keys = members.select(F.col(key).cast("bigint").alias("key"))
        self.words: DataFrame | None = None
        self.small = _fits(self.keys, BROADCAST_ROW_LIMIT) if small is None else small
        if not self.small:
            words = self.keys.where("key is not null").groupBy(F.expr("shiftright(key, 6)").alias("word")).agg(
                F.expr("bit_or(shiftleft(1L, cast(key & 63 as int)))").alias("bits"))
            if _fits(words, BROADCAST_ROW_LIMIT):
                self.words = words

    def rows_of(self, table: DataFrame, key: str) -> DataFrame:
        """The rows of `table` whose `key` is in the set; NULL is never in it."""
        own = table[key].cast("bigint")
        if self.words is None:
            keys = F.broadcast(self.keys) if self.small else self.keys
            return table.join(keys, own == keys["key"], "left_semi")
        words = F.broadcast(self.words)
        bit = F.getbit(words["bits"], own.bitwiseAND(F.lit(63)).cast("int"))
        return table.join(words, (F.shiftright(own, 6) == words["word"]) & (bit == 1), "left_semi")

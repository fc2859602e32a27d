"""Deterministic samples and splits of rows by a hash of their key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hash values are dealt into this many equal parts.
PARTS = 1 << 30


def remainder(key: str, parts: int) -> Column:
    """CRC-32 of the key written as text, modulo `parts`; a null key counts as empty text."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit(""))) % parts


def share_of(rows: DataFrame, column: str, key: str, shares: dict, seed: int) -> DataFrame:
    """The rows whose hashed key falls below the share of their value of `column`."""
    if not shares:
        return rows.where(F.lit(False))
    part, kind = F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(PARTS)), rows.schema[column].dataType
    limits = F.create_map(*[x for value, share in shares.items()
                            for x in (F.lit(value).cast(kind), F.lit(int(PARTS * min(1.0, share))))])
    return rows.where(part < F.try_element_at(limits, F.col(column)))


def within_bytes(rows: DataFrame, column: str, key: str, most: int) -> DataFrame:
    """The rows with about `most` bytes of `text` for each value of `column`; texts stay whole.

    `rows` are read twice, so they should be a written sample.
    """
    sizes = rows.groupBy(column).agg(F.sum(F.octet_length("text"))).collect()
    return share_of(rows, column, key, {value: most / max(size or 0, 1) for value, size in sizes if value is not None}, seed=8)


def per_value(rows: DataFrame, column: str, key: str, most: int) -> tuple[DataFrame, dict]:
    """About `most` rows of each value of `column`, and how many rows each value has.

    One aggregate counts the rows of each value; then a row belongs to the
    sample when the hash of its key falls below its value's share. So the
    sample is bounded whatever the size of the input, is the same on every
    run, and needs no sort or shuffle of the rows. The most frequent values come
    first; nulls are left out.
    """
    counted = rows.where(F.col(column).isNotNull()).groupBy(column).count().orderBy(F.desc("count"), column).collect()
    counts = {row[0]: row[1] for row in counted}
    return share_of(rows, column, key, {value: most / count for value, count in counts.items()}, seed=7), counts

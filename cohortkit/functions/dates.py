"""Integer date keys (yyyyMMdd)."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_date_key(c: str | Column) -> Column:
    """True when the key is NULL or reads as yyyyMMdd of a real day, years 1000 to 9999.

    Pure integer arithmetic plus `last_day` of the month's first day, so no
    string parsing and no failure under ANSI mode: `make_date` is only reached
    for months 1 to 12.
    """
    k = _col(c)
    year = F.floor(k / 10000).cast("int")
    month = (F.floor(k / 100) % 100).cast("int")
    day = (k % 100).cast("int")
    in_range = (k >= 10000101) & (k <= 99991231) & month.between(1, 12) & (day >= 1)
    month_days = F.dayofmonth(F.last_day(F.make_date(year, month, F.lit(1))))
    return k.isNull() | F.when(in_range, day <= month_days).otherwise(F.lit(False))


def month_of(c: str | Column) -> Column:
    """yyyyMM of a yyyyMMdd key."""
    return F.floor(_col(c) / 100).cast("int")


def date_of(c: str | Column) -> Column:
    """The calendar day of a yyyyMMdd key; NULL when the key is NULL or no real day."""
    k = _col(c)
    day = F.make_date(F.floor(k / 10000).cast("int"), (F.floor(k / 100) % 100).cast("int"), (k % 100).cast("int"))
    return F.when(k.isNotNull() & is_valid_date_key(k), day)


def key_of(c: str | Column) -> Column:
    """The yyyyMMdd key of a calendar day."""
    d = _col(c)
    return F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)


def backwards(end: int, months: int = 3, rounds: int = 4) -> Iterator[tuple[int | None, int]]:
    """Ranges of date keys that lie next to each other, from `end` to the beginning of time.

    The first ends with `end` and begins `months` - 1 months before; each next one has twice as many months, and the last no start. Ranges
    begin at day 0 of a month, so keys that are no real day lie in exactly one of them too.
    """
    first = end // 10000 * 12 + end // 100 % 100 - 1
    for n in range(rounds):
        first -= months * 2 ** n - (n == 0)
        start = (first // 12 * 100 + first % 12 + 1) * 100
        yield start, end
        end = start - 1
    yield None, end

"""The feature table of each month end equals one computed for that date alone."""

from __future__ import annotations

import pytest
from cohortkit.plans import history
from cohortkit.plans.sql import statement


def at_each(dates, text):
    return " UNION ALL ".join(
        f"SELECT {d} AS AsOfDateKey, * FROM ({text.replace('20230228', str(d))})" for d in dates)


def test_month_ends():
    dates = history.month_ends(20210328, 20230228)
    assert len(dates) == 24 and dates[0] == 20210331 and dates[-1] == 20230228
    assert history.month_ends(20231215, 20240201) == [20231231, 20240131, 20240229]

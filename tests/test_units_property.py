"""Unit conversions round once, half away from zero, to the exact two-decimal result, for any stored value."""

from __future__ import annotations

from decimal import Decimal
from fractions import Fraction

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cohortkit.functions.units import celsius_to_fahrenheit, cm_to_inches, fixed_text, kg_to_ounces


def exact_text(q: Fraction) -> str:
    """q rounded half away from zero to two decimals, written like '-12.30'."""
    cents = (abs(q) * 100 + Fraction(1, 2)).__floor__()
    sign = "-" if q < 0 and cents else ""
    return f"{sign}{cents // 100}.{cents % 100:02d}"


CONVERSIONS = {
    "inches": (cm_to_inches, lambda v: v / Fraction("2.54")),
    "ounces": (kg_to_ounces, lambda v: v / Fraction("0.02834952")),
    "fahrenheit": (celsius_to_fahrenheit, lambda v: v * Fraction("1.8") + 32),
}

# Stored measures are decimal(18,4); ten-thousandths near rounding halves are the interesting ones.
values = st.one_of(
    st.integers(min_value=-10**12, max_value=10**12),
    st.integers(min_value=0, max_value=10**6).map(lambda n: n * 127),
    st.integers(min_value=0, max_value=10**6).map(lambda n: n * 1417476),
)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(values, min_size=1, max_size=60))
def test_conversions_are_exact(spark, scaled):
    stored = [Decimal(n).scaleb(-4) for n in scaled]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(stored)], "i int, v decimal(18,4)")
    out = df.select("i", *[fixed_text(fn("v")).alias(name) for name, (fn, _) in CONVERSIONS.items()]).collect()
    for row in out:
        v = Fraction(stored[row["i"]])
        for name, (_, exact) in CONVERSIONS.items():
            assert row[name] == exact_text(exact(v)), (name, stored[row["i"]], row[name])

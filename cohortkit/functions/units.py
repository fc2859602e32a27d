"""Unit conversions and fixed-scale formatting of vital signs.

Arithmetic is done in exact decimals (literals are `Decimal`, never floats, so
the result stays a decimal) and rounded once, half away from zero, by the cast
to decimal(18,2). The divisions keep 8 or more fractional digits before that
cast; for these divisors a value can only land on a rounding half when it is
exactly a half, so the double rounding never changes a result.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MEASURE_TYPE = "decimal(18,2)"

# Conversion constants: centimetres per inch, kilograms per ounce, and the
# Celsius-to-Fahrenheit factor and offset.
CM_PER_INCH = Decimal("2.54")
KG_PER_OUNCE = Decimal("0.02834952")
FAHRENHEIT_FACTOR = Decimal("1.8")
FAHRENHEIT_OFFSET = Decimal("32")
GRAMS_PER_KG = Decimal("1000")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_measure(c: str | Column) -> Column:
    """Cast to decimal(18,2); an overflow fails the job (ANSI cast)."""
    return _col(c).cast(MEASURE_TYPE)


def safe_measure(c: Column) -> Column:
    """Cast to decimal(18,2); an overflow gives NULL."""
    return c.try_cast(MEASURE_TYPE)


def cm_to_inches(c: str | Column) -> Column:
    return safe_measure(_col(c) / F.lit(CM_PER_INCH))


def kg_to_ounces(c: str | Column) -> Column:
    return safe_measure(_col(c) / F.lit(KG_PER_OUNCE))


def celsius_to_fahrenheit(c: str | Column) -> Column:
    return safe_measure(_col(c) * F.lit(FAHRENHEIT_FACTOR) + F.lit(FAHRENHEIT_OFFSET))


def grams_to_kg(c: str | Column) -> Column:
    """Whole grams to kilograms, exact: decimal(18,3)."""
    return (_col(c).cast("decimal(18,0)") / F.lit(GRAMS_PER_KG)).cast("decimal(18,3)")


def blood_pressure(systolic: str | Column, diastolic: str | Column) -> Column:
    """'120/80' with both pressures, '*Unspecified' with one, NULL with neither."""
    s, d = _col(systolic), _col(diastolic)
    return (
        F.when(s.isNotNull() & d.isNotNull(), F.concat(s.cast("string"), F.lit("/"), d.cast("string")))
        .when(s.isNotNull() | d.isNotNull(), F.lit("*Unspecified"))
    )


def fixed_text(c: Column) -> Column:
    """A decimal(18,2) written as plain text with two decimals ('72.00')."""
    return c.cast("string")

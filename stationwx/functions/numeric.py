"""Exact arithmetic on decimal measurements, and rounding rules.

Readings mostly carry one decimal, and may carry up to six.  Summing them as doubles makes band edges and
totals depend on summation order (47.6625 against 47.662499999999994), so
sums go through a decimal type and are turned into doubles once, at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Wide enough for any reading the network can deliver, exact to six decimals; still held in one machine word.
MEASURE_DECIMAL = T.DecimalType(18, 6)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact(value: str | Column) -> Column:
    """A measurement of up to six decimals as an exact decimal."""
    return _col(value).cast(MEASURE_DECIMAL)


def exact_sum(value: str | Column) -> Column:
    """Exact sum of measurements, returned as a double."""
    return F.sum(exact(value)).cast("double")


def exact_midrange(low: str | Column, high: str | Column) -> Column:
    """``(low + high) / 2``, correctly rounded to a double."""
    return ((exact(low) + exact(high)) / F.lit(2)).cast("double")


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """Double division that gives null, not an error, for a zero denominator."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def round_half_away(value: str | Column, digits: int, settle: int | None = None) -> Column:
    """Round halves away from zero and report a negative zero as zero.

    Means of one-decimal readings are often exact halves (-0.795 = -159/200)
    that binary doubles carry as -0.7949999999999999.  With ``settle`` the
    value is first rounded to that many decimals, which removes such noise
    (about 1e-14 here) while leaving genuine non-halves, which lie much
    farther from a half, on their side.
    """
    col = _col(value)
    if settle is not None:
        col = F.round(col, settle)
    return no_negative_zero(F.round(col, digits))


def no_negative_zero(value: str | Column) -> Column:
    """Turn ``-0.0`` into ``0.0``; every other value is unchanged."""
    return _col(value) + F.lit(0.0)


def python_float_text(value: str | Column) -> Column:
    """A double as the shortest decimal text that reads back exactly, with a point.

    Matches Python's ``repr`` of a float for the magnitudes readings take
    (``36.1``, ``-5.0``); Java's text form agrees with it there.
    """
    return _col(value).cast("double").cast("string")

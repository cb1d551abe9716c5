"""Gaussian kernels of the temperature forecast and where they vanish."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Forecast defaults: the target place and day, the hours 4, 6, ..., 24, and the
# kernel widths of 150 km, 10 days and 14400 s (4 hours).
DEFAULT_LAT = 58.4274
DEFAULT_LON = 14.826
DEFAULT_DATE = "2013-07-24"
DEFAULT_HOURS = tuple(range(4, 25, 2))
DEFAULT_WIDTH_KM = 150.0
DEFAULT_WIDTH_DAYS = 10.0
DEFAULT_WIDTH_S = 14400.0

# exp(-x) is exactly 0.0 in double precision for every x above ~745.13.
_UNDERFLOW_EXPONENT = 746.0


def gaussian(x: Column, width: Column | float) -> Column:
    """``exp(-(x / width)^2)``: no factor one half, as the forecast defines it."""
    w = width if isinstance(width, Column) else F.lit(float(width))
    return F.exp(-F.pow(x.cast("double") / w, 2))


def vanishing_gap(width: float) -> int:
    """A whole gap from which on the kernel is exactly 0.0 in double precision.

    A product of kernels can skip those rows without changing any result.
    """
    return int(math.ceil(width * math.sqrt(_UNDERFLOW_EXPONENT))) + 1

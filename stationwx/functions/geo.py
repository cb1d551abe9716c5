"""Great-circle distance on a spherical Earth."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# Earth radius in km used by the forecast's distance kernel.
EARTH_RADIUS_KM = 6367.0


def _col(c: str | Column | float) -> Column:
    if isinstance(c, Column):
        return c
    return F.col(c) if isinstance(c, str) else F.lit(float(c))


def haversine_km(lat1, lon1, lat2, lon2, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Haversine distance in km between two points given in decimal degrees.

    ``a`` is clamped to 1 where rounding pushes it over, which would make
    ``asin`` return NaN; a null coordinate still gives a null distance.
    """
    phi1, phi2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dphi = phi2 - phi1
    dlmb = F.radians(_col(lon2)) - F.radians(_col(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(dlmb / 2), 2)
    a = F.when(a > 1, F.lit(1.0)).otherwise(a)
    return F.lit(2 * radius_km) * F.asin(F.sqrt(a))


def distances_km(lat1: np.ndarray, lon1: np.ndarray, lat2: np.ndarray, lon2: np.ndarray, radius_km: float = EARTH_RADIUS_KM) -> np.ndarray:
    """The same distance for arrays, inside a task."""
    phi1, phi2, lmb1, lmb2 = map(np.radians, (lat1, lat2, lon1, lon2))
    a = np.sin((phi2 - phi1) / 2) ** 2 + np.cos(phi1) * np.cos(phi2) * np.sin((lmb2 - lmb1) / 2) ** 2
    return 2 * radius_km * np.arcsin(np.sqrt(np.minimum(a, 1.0)))


def has_coordinates(lat: str = "lat", lon: str = "lon") -> Column:
    return F.col(lat).isNotNull() & F.col(lon).isNotNull()

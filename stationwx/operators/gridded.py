"""Monthly temperature maps: station means spread over the grid cells around each station.

Which cells a station reaches follows from its coordinates alone, so each
station lists its own cells and none is compared with all others.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationwx.functions.geo import EARTH_RADIUS_KM, haversine_km
from stationwx.functions.kernels import gaussian
from stationwx.operators.neighbours import RADIUS_KM, placeable_stations

CELL_DEGREES = 0.5


def cells_around(places: DataFrame, radius_km: float = RADIUS_KM, degrees: float = CELL_DEGREES) -> DataFrame:
    """``places`` with every grid cell whose centre is at most ``radius_km`` away: ``cell_lat, cell_lon, distance_km``.

    Cells have their edges at multiples of ``degrees``, which must divide 180, and are named by their centre.
    Those across the date line or a pole are found as well.
    """
    rows, columns = round(180 / degrees), round(360 / degrees)
    centre = lambda number: (number + 0.5) * degrees
    number = lambda angle: F.floor(angle / degrees)
    # A little wider than the radius, so that rounding can't lose a cell; the exact distance decides below.
    angle = radius_km * 1.001 / EARTH_RADIUS_KM
    reach = math.degrees(angle)
    lat_numbers = F.sequence(F.greatest(number(F.col("lat") - reach), F.lit(-rows // 2)), F.least(number(F.col("lat") + reach), F.lit(rows // 2 - 1)))
    found = places.withColumn("cell_lat", F.explode(lat_numbers)).withColumn("cell_lat", centre(F.col("cell_lat")))
    # The widest difference in longitude that the radius allows between the two latitudes; near a pole, any.
    across = math.sin(min(angle, math.pi) / 2) / F.sqrt(F.greatest(F.cos(F.radians("lat")) * F.cos(F.radians("cell_lat")), F.lit(1e-12)))
    wide = F.degrees(2 * F.asin(F.least(across, F.lit(1.0))))
    first = number(F.col("lon") - wide)
    lon_numbers = F.sequence(first, F.least(number(F.col("lon") + wide), first + (columns - 1)))
    found = found.withColumn("cell_lon", F.explode(lon_numbers))
    found = found.withColumn("cell_lon", centre(F.pmod(F.col("cell_lon") + columns // 2, F.lit(columns)) - columns // 2))
    return found.withColumn("distance_km", haversine_km("lat", "lon", "cell_lat", "cell_lon")).where(F.col("distance_km") <= radius_km)


def gridded_means(means: DataFrame, stations: DataFrame, radius_km: float = RADIUS_KM) -> DataFrame:
    """One value for each month and cell near a station with a mean that month: the stations' mean, weighted by distance.

    ``means`` has ``year, month, station, mean_temp``.  Stations that can't be placed are left out.
    """
    cells = cells_around(placeable_stations(stations), radius_km).select("station", "cell_lat", "cell_lon", gaussian(F.col("distance_km"), radius_km).alias("weight"))
    value = F.col("mean_temp")
    weighted = F.sum(F.col("weight") * value) / F.sum("weight")
    return (means.where(value.isNotNull()).join(cells, "station").groupBy("year", "month", "cell_lat", "cell_lon")
            # Rounding could push the mean of equal values just past them.
            .agg(F.count(F.lit(1)).alias("n_stations"), F.least(F.greatest(weighted, F.min(value)), F.max(value)).alias("mean_temp")))

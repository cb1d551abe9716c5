"""Grid cells around stations against all cells of the globe, and the bulletin's rerun."""

import math

from pyspark.sql import functions as F

from compare import compare
from stationwx.operators import gridded
from stationwx.plans import jobs
from stationwx.plans.reference_sql import reference_sql

PLACES = [(1, 58.4, 14.8), (2, 0.0, 179.9), (3, -17.2, -180.0), (4, 89.9, 20.0), (5, -90.0, 0.0), (6, 88.6, -100.0), (7, 60.25, 180.0)]


def distance(lat, lon, other_lat, other_lon):
    a, b, c, d = map(math.radians, (lat, lon, other_lat, other_lon))
    h = math.sin((c - a) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((d - b) / 2) ** 2
    return 2 * 6367 * math.asin(math.sqrt(min(1, h)))


def test_cells_are_those_within_the_radius(spark):
    rows = gridded.cells_around(spark.createDataFrame(PLACES, "station long, lat double, lon double")).collect()
    found = [(r.station, r.cell_lat, r.cell_lon) for r in rows]
    cells = [(i / 2 + 0.25, j / 2 + 0.25) for i in range(-180, 180) for j in range(-360, 360)]
    assert len(set(found)) == len(found)
    assert set(found) == {(s, *cell) for s, lat, lon in PLACES for cell in cells if abs(cell[0] - lat) < 2 and distance(lat, lon, *cell) <= 150}


def test_gridded_mean_stays_within_the_stations_means(spark):
    stations = spark.createDataFrame([*PLACES, (8, 58.9, 15.1), (9, None, 3.0), (10, 0.0, 0.0)], "station long, lat double, lon double").withColumn(
        "station_name", F.lit("any"))
    means = spark.createDataFrame([(2000, 1, s, 0.1) for s in range(1, 12)] + [(2000, 2, 1, None)], "year int, month int, station long, mean_temp double")
    rows = gridded.gridded_means(means, stations).collect()
    assert rows and {(r.month, r.mean_temp) for r in rows} == {(1, 0.1)} and {r.n_stations for r in rows} == {1, 2}


def test_bulletin_is_replaced_by_a_rerun(spark, data_dir, tmp_path):
    for _ in range(2):
        bulletin = jobs.county_climate_bulletin(spark, f"{data_dir}/odd", str(tmp_path))
        assert compare(bulletin, f"{data_dir}/odd", reference_sql("county_climate_bulletin")) is None

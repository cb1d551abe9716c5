"""Small tables built by the tests from ``;``-separated text.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from stationwx.sources.tables import READINGS_SCHEMA, REGION_STATIONS_SCHEMA, STATIONS_SCHEMA

LOADED = dt.datetime(2020, 1, 1, 12, 0, 0)


def readings(spark, text: str, loaded_at=LOADED):
    rows = []
    for line in text.strip().splitlines():
        f = line.strip().split(";")
        rows.append((int(f[0]), dt.date.fromisoformat(f[1]), f[2], float(f[3]), "G", loaded_at))
    return spark.createDataFrame(rows, READINGS_SCHEMA)


def stations(spark, rows):
    full = [(s, f"station {s}", 2.0, lat, lon, 100.0, dt.date(1900, 1, 1), None) for s, lat, lon in rows]
    return spark.createDataFrame(full, STATIONS_SCHEMA)


def region(spark, county, ids):
    return spark.createDataFrame([(county, s, f"station {s}") for s in ids], REGION_STATIONS_SCHEMA)

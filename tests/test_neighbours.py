"""Neighbours found by the grid, and what is told from them.  All series are made up for the tests."""

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from builders import LOADED, readings, stations
from stationwx.operators import neighbours
from stationwx.sources.tables import READINGS_SCHEMA


def distance(a, b):
    (p, x), (q, y) = (map(math.radians, place) for place in (a, b))
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin((y - x) / 2) ** 2
    return 2 * 6367 * math.asin(math.sqrt(min(1, h)))


@pytest.mark.parametrize("radius", [150.0, 900.0])
def test_pairs_equal_comparing_all_stations(spark, radius):
    rnd = random.Random(3)
    around = [(58, 15), (0, 180), (-40, -179.9), (89.7, 0), (-90, 12)]  # inland, at the date line and at the poles
    places = [(max(-90.0, min(90.0, lat + rnd.uniform(-2, 2))), (lon + rnd.uniform(-2, 2) * (30 if abs(lat) > 85 else 1) + 180) % 360 - 180)
              for lat, lon in around for _ in range(40)]
    places += [places[0], (90.0, 50.0), (90.0, -120.0)]
    found = neighbours.neighbour_pairs(stations(spark, [(i, *place) for i, place in enumerate(places)]), radius).collect()
    expected = {(i, j): distance(a, b) for i, a in enumerate(places) for j, b in enumerate(places) if i != j and distance(a, b) <= radius}
    assert {(r.station, r.neighbour) for r in found} == set(expected) and len(found) == len(expected)
    assert all(math.isclose(r.distance_km, expected[r.station, r.neighbour], abs_tol=1e-6) for r in found)
    crossing = [1 for i, j in expected if places[i][1] > 170 and places[j][1] < -170]
    assert crossing


def test_stations_without_a_place_have_no_neighbours(spark):
    rows = [(1, 58.0, 15.0), (2, 58.1, 15.0), (3, None, 15.0), (4, 0.0, 0.0), (5, 99.0, 15.0)]
    assert {(r.station, r.neighbour) for r in neighbours.neighbour_pairs(stations(spark, rows)).collect()} == {(1, 2), (2, 1)}
    temps = readings(spark, "1;2001-01-01;06:00:00;2.0\n1;2001-01-02;06:00:00;2.0\n2;2001-01-01;06:00:00;4.0\n2;2001-01-01;18:00:00;7.0\n3;2001-01-01;06:00:00;9.0")
    found = neighbours.neighbour_check(temps, stations(spark, rows)).select("station", "n_neighbours", "neighbour_temp").collect()
    assert sorted(map(tuple, found)) == [(1, 1, 5.5), (2, 1, 2.0)]


def test_means_weighed_in_blocks_equal_comparing_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "STATIONS_AT_ONCE", 7)
    rnd = random.Random(6)
    places = sorted((rnd.uniform(56, 60), rnd.uniform(12, 17)) for _ in range(40))
    places[5] = places[4]
    values = np.array([[rnd.choice([math.nan, rnd.uniform(-20, 20)]) for _ in range(9)] for _ in places])

    def expected(i, day):
        near = [(distance(places[i], place), values[j, day]) for j, place in enumerate(places) if j != i and not math.isnan(values[j, day])]
        weights = [(math.exp(-(d / 150) ** 2), v) for d, v in near if d <= 150]
        return len(weights), sum(w * v for w, v in weights) / sum(w for w, _ in weights) if weights else math.nan

    counts, means = neighbours.means_around(*map(np.array, zip(*places)), values, 150.0, 150.0)
    wanted = np.array([[expected(i, day) for day in range(9)] for i in range(40)])
    assert (counts == wanted[:, :, 0]).all() and np.allclose(means, wanted[:, :, 1], rtol=1e-12, equal_nan=True)

    # The same from a table, of which a task holds few rows at once.
    monkeypatch.setattr(neighbours, "ROWS_AT_ONCE", 5)
    monkeypatch.setattr(neighbours, "VALUES_AT_ONCE", 100)
    rows = [(i, dt.date(2001, 1, 1 + day), *places[i], None if math.isnan(values[i, day]) else float(values[i, day])) for i in range(40) for day in range(9)]
    table = spark.createDataFrame(rows, "station long, obs_date date, lat double, lon double, v double")
    found = neighbours.neighbour_means(table, "v").collect()
    assert len(found) == len(rows)
    for r in found:
        n, mean = wanted[r.station, r.obs_date.day - 1]
        assert r.n_neighbours == n and (r.neighbour_mean is None if n == 0 else math.isclose(r.neighbour_mean, mean, rel_tol=1e-9, abs_tol=1e-12))


def daily(spark, value_of, ids, first=dt.date(1980, 1, 1), n_days=15 * 365, missing=lambda station, day: False):
    rows = [(s, first + dt.timedelta(d), "06:00:00", round(value_of(s, d), 1), "G", LOADED)
            for s in ids for d in range(n_days) if not missing(s, first + dt.timedelta(d))]
    return spark.createDataFrame(rows, READINGS_SCHEMA)


def weather(seed, n_days=15 * 365):
    rnd, series, now = random.Random(seed), [], 0.0
    for day in range(n_days):
        now = 0.8 * now + rnd.gauss(0, 2)
        series.append(now - 10 * math.cos(day / 58.1))
    return series


NEAR = [(1, 58.0, 15.0), (2, 58.3, 15.2), (3, 57.8, 14.7)]


def test_breaks_are_found_where_they_were_planted(spark):
    shared, noise = weather(1), random.Random(2)
    moved = daily(spark, lambda s, d: shared[d] + noise.gauss(0, 1) + (2.5 if s == 2 and d >= 9 * 365 + 3 else 0), (1, 2, 3))
    found = {r.station: r for r in neighbours.record_breaks(moved, stations(spark, NEAR)).collect()}
    assert found[2].break_year == 1989 and 2.0 < found[2].shift < 3.0
    steady = daily(spark, lambda s, d: shared[d] + noise.gauss(0, 1), (1, 2, 3))
    assert all(abs(r.shift) < 0.2 for r in neighbours.record_breaks(steady, stations(spark, NEAR)).collect())


def test_constant_and_short_series_have_no_break(spark):
    rows = [(1, 2000 + i, 0.1 + 0.2) for i in range(12)] + [(2, 2000 + i, float(i)) for i in range(9)] + [(3, 2000 + i, float(i > 4)) for i in range(10)]
    found = neighbours.most_likely_breaks(spark.createDataFrame(rows, "station long, year int, v double")).collect()
    assert [(r.station, r.n_years, r.break_year, r["shift"]) for r in found] == [(3, 10, 2005, 1.0)]


def test_hidden_days_are_estimated_better_than_by_the_monthly_mean(spark):
    shared, noise = weather(4), random.Random(5)
    values = {(s, d): shared[d] + noise.gauss(0, 0.5) for s in (1, 2, 3) for d in range(len(shared))}
    hidden = lambda s, day: s == 1 and day.year > 1980 and day.day in (10, 11, 12)
    temps = daily(spark, lambda s, d: values[s, d], (1, 2, 3), missing=hidden)
    filled = neighbours.gap_filled_daily(temps, stations(spark, NEAR)).where("station = 1").toPandas().set_index("obs_date")
    days = [dt.date(1980, 1, 1) + dt.timedelta(d) for d in range(len(shared))]
    assert list(filled.sort_index().index) == days
    gaps = [d for d, day in enumerate(days) if hidden(1, day)]
    assert set(filled.source[[days[d] for d in gaps]]) == {"neighbours"}
    error = sum(abs(filled.temp[days[d]] - values[1, d]) for d in gaps)
    means = filled[filled.source == "observed"].groupby(lambda day: day.month).temp.mean()
    assert error < 0.4 * sum(abs(means[days[d].month] - values[1, d]) for d in gaps)
    assert neighbours.gap_filled_daily(temps.where(F.lit(False)), stations(spark, NEAR)).count() == 0


def test_missing_days_are_added_after_the_days_are_dealt_out(spark):
    rows = "1;2001-01-01;06:00:00;2.0\n1;2001-01-04;06:00:00;4.0\n2;2001-01-01;06:00:00;1.0\n2;2001-01-02;06:00:00;2.0\n2;2001-01-04;06:00:00;6.0"
    daily, normals = neighbours.daily_midranges(readings(spark, rows), stations(spark, NEAR))
    found = neighbours.neighbour_anomalies(daily, normals, unbroken=True)
    rounded = found.select("station", F.day("obs_date"), "midrange", F.round("anomaly", 9), F.round("neighbour_mean", 9))
    # Nobody has data on the third.
    assert sorted(map(tuple, rounded.collect())) == [
        (1, 1, 2.0, -1.0, -2.0), (1, 2, None, None, -1.0), (1, 3, None, None, None), (1, 4, 4.0, 1.0, 3.0),
        (2, 1, 1.0, -2.0, -1.0), (2, 2, 2.0, -1.0, None), (2, 3, None, None, None), (2, 4, 6.0, 3.0, 1.0)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "rangepartitioning(obs_date" in plan and "hashpartitioning(station" not in plan

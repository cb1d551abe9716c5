"""Small cases with known answers: ties, year edges, nested means, bands, forecasts."""

import pytest
from pyspark.sql import functions as F

from builders import readings, region, stations
from stationwx.operators import forecast, precipitation, regional, temperature

F1 = """
95130;2008-07-26;12:00:00;32.2
82090;2008-07-26;12:00:00;32.2
82090;2008-07-26;15:00:00;32.2
102390;2008-07-27;12:00:00;32.2
179960;2008-02-01;06:00:00;-39.3
99001;2008-02-01;06:00:00;-39.3
1;1949-12-31;12:00:00;40.0
1;1950-01-01;12:00:00;10.0
1;2014-12-31;12:00:00;10.1
1;2015-01-01;12:00:00;40.0
"""

F2 = """
1;1950-01-01;00:00:00;0.0
1;1950-01-01;06:00:00;1.0
1;1950-01-01;12:00:00;8.0
1;1950-01-02;12:00:00;2.5
2;1950-01-01;12:00:00;9.0
3;1950-01-01;12:00:00;30.0
1;1980-01-01;12:00:00;12.0
1;1981-01-01;12:00:00;5.0
1;1981-02-01;12:00:00;7.0
"""

F3_TEMP = """
1;2000-07-01;12:00:00;25.0
1;2000-07-01;15:00:00;30.0
2;2000-07-01;12:00:00;27.0
2;2000-07-02;12:00:00;30.1
3;2000-07-01;12:00:00;26.0
"""

F3_PRECIP = """
1;2000-07-01;06:00:00;60.0
1;2000-07-01;18:00:00;40.0
2;2000-07-01;06:00:00;150.0
3;2000-07-05;06:00:00;200.0
3;2000-08-01;06:00:00;0.0
"""

F4_TEMP = """
1;2013-07-23;04:59:00;10.0
2;2013-07-14;12:00:00;20.0
1;2013-07-22;00:00:00;5.0
1;2012-07-24;12:00:00;30.0
1;2013-07-24;04:00:00;99.0
9;2013-07-23;04:00:00;99.0
"""


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_yearly_extremes_break_ties_on_station_text(spark):
    t = readings(spark, F1)
    ext = temperature.yearly_extremes(t)
    assert rows(ext.where("kind = 'max'"), "year", "station", "value") == [
        (1950, 1, 10.0), (2008, 95130, 32.2), (2014, 1, 10.1)]
    assert rows(ext.where("kind = 'min'"), "year", "station", "value") == [
        (1950, 1, 10.0), (2008, 179960, -39.3), (2014, 1, 10.1)]


def test_extreme_readings_keep_ties_and_repeats(spark):
    got = temperature.yearly_extreme_readings(readings(spark, F1)).where("kind = 'max'")
    assert got.count() == 6
    assert got.where("station = 82090").count() == 2


def test_threshold_counts(spark):
    t = readings(spark, F1)
    assert rows(temperature.monthly_count_above(t), "year", "month", "n_readings") == [(2008, 7, 4), (2014, 12, 1)]
    assert rows(temperature.monthly_count_above(t, first_year=None, last_year=None),
                "year", "month", "n_readings") == [(1949, 12, 1), (2008, 7, 4), (2014, 12, 1), (2015, 1, 1)]
    assert rows(temperature.station_monthly_count_above(t), "year", "month", "station", "n_readings") == [
        (2008, 7, 82090, 2), (2008, 7, 95130, 1), (2008, 7, 102390, 1), (2014, 12, 1, 1)]
    assert rows(temperature.monthly_stations_above(t), "year", "month", "n_stations") == [(2008, 7, 3), (2014, 12, 1)]


def test_yearly_range_has_no_placeholder_years(spark):
    got = rows(temperature.yearly_range(readings(spark, F1)), "year", "min_temp", "max_temp")
    assert got == [(1950, 10.0, 10.0), (2008, -39.3, 32.2), (2014, 10.1, 10.1)]


def test_nested_means_and_baselines(spark):
    t = readings(spark, F2)
    members = region(spark, "R", [1, 2])
    smm = temperature.station_monthly_mean(t, None, None).where("station = 1 AND year = 1950")
    assert smm.collect()[0]["mean_temp"] == pytest.approx(3.25)
    smr = temperature.station_monthly_mean(t, None, None, digits=1).where("station = 1 AND year = 1950")
    assert smr.collect()[0]["mean_temp"] == 3.3
    rm = regional.regional_monthly_mean(t, members, "R")
    assert rows(rm, "year", "month", "mean_temp") == [(1950, 1, 6.125), (1980, 1, 12.0), (1981, 1, 5.0),
                                                      (1981, 2, 7.0)]
    assert rows(regional.regional_climatology(t, members, "R"), "month", "baseline_temp") == [(1, 9.0625)]
    assert rows(regional.regional_climatology(t, members, "R", fixed_divisor=30), "month", "baseline_temp") == [
        (1, 1.0)]
    an = regional.monthly_anomaly(t, members, "R")
    assert rows(an, "year", "month", "anomaly") == [(1950, 1, -2.9375), (1980, 1, 2.9375), (1981, 1, -4.0625)]
    an30 = regional.monthly_anomaly(t, members, "R", fixed_divisor=30, digits=2)
    assert rows(an30, "year", "month", "anomaly") == [(1950, 1, 5.13), (1980, 1, 11.0), (1981, 1, 4.0)]


def test_rounding_sends_halves_away_from_zero(spark):
    t = readings(spark, """
        5;1990-01-01;12:00:00;0.2
        5;1990-01-01;13:00:00;0.3
        6;1990-01-01;12:00:00;-0.2
        6;1990-01-01;13:00:00;-0.3
    """)
    got = rows(temperature.station_monthly_mean(t, None, None, digits=1), "station", "mean_temp")
    assert got == [(5, 0.3), (6, -0.3)]


def test_bands_screens_and_regional_precipitation(spark):
    t, p = readings(spark, F3_TEMP), readings(spark, F3_PRECIP)
    assert rows(precipitation.hot_wet_stations(t, p), "station", "max_temp", "max_daily_precip") == [
        (1, 30.0, 100.0), (3, 26.0, 200.0)]
    got = precipitation.hot_wet_readings(t, p)
    assert rows(got, "station", "temp", "daily_precip") == [(1, 25.0, 100.0), (1, 30.0, 100.0), (2, 27.0, 150.0)]
    members = region(spark, "R", [1, 1, 3])
    assert rows(regional.regional_monthly_precip(p, members, "R", 1993, 2016), "year", "month", "mean_precip") == [
        (2000, 7, 150.0), (2000, 8, 0.0)]


def test_forecast_known_values(spark):
    t = readings(spark, F4_TEMP)
    s = stations(spark, [(1, 58.4274, 14.826), (2, 59.4274, 14.826)])
    dist = rows(forecast.station_distances(s), "station", "distance_km")
    assert dist[0] == (1, 0.0) and dist[1][1] == pytest.approx(111.125113, abs=1e-6)
    k4 = dict(rows(forecast.kernel_forecast(t, s), "hour", "temp"))
    assert [k4[h] for h in (4, 12, 24)] == pytest.approx([8.717264, 19.206437, 19.999995], abs=1e-6)
    k5 = dict(rows(forecast.kernel_forecast(t, s, combine="sum"), "hour", "temp"))
    assert [k5[h] for h in (4, 12, 24)] == pytest.approx([12.514931, 16.273131, 13.333245], abs=1e-6)
    zero = forecast.kernel_forecast(t, s, date="2013-07-01")
    assert zero.count() == 11 and zero.where(F.col("temp").isNotNull()).count() == 0
    assert forecast.kernel_forecast(t, s, date="2012-07-24").count() == 0
    report = rows(forecast.forecast_report(forecast.kernel_forecast(t, s)), "label", "temp")
    assert report[0] == ("2013-07-24 04:00", 8.72) and report[-1][0] == "2013-07-24 24:00"

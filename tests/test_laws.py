"""Cross-checks between jobs that must agree."""

import pytest
from pyspark.sql import functions as F

from builders import readings
from stationwx.operators import precipitation, regional, temperature
from stationwx.plans import sql
from stationwx.sources.tables import WeatherTables


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    return WeatherTables(spark, f"{data_dir}/odd")


def _bag(df):
    return sorted(tuple(r) for r in df.collect())


def test_sql_statement_equals_dataframe_job(spark, tables):
    via_sql = sql.monthly_warm_station_count_sql(spark, tables.temperature)
    via_df = temperature.monthly_stations_above(tables.temperature)
    assert _bag(via_sql) == _bag(via_df.select("year", "month", "n_stations"))


def test_extremes_are_among_extreme_readings(tables):
    ext = temperature.yearly_extremes(tables.temperature).select("year", "kind", "station", "value")
    readings = temperature.yearly_extreme_readings(tables.temperature).select("year", "kind", "station", "value")
    assert ext.exceptAll(readings.distinct()).count() == 0


def test_station_counts_sum_to_monthly_counts(tables):
    per_station = temperature.station_monthly_count_above(tables.temperature).groupBy("year", "month").agg(
        F.sum("n_readings").alias("n_readings"))
    monthly = temperature.monthly_count_above(tables.temperature)
    assert _bag(per_station) == _bag(monthly.select("year", "month", "n_readings"))


def test_distinct_counts_equal_station_rows(tables):
    rows = temperature.station_monthly_count_above(tables.temperature).groupBy("year", "month").count()
    counts = temperature.monthly_stations_above(tables.temperature)
    assert _bag(rows) == _bag(counts.select("year", "month", "n_stations"))


def test_baseline_anomalies_average_zero(tables):
    an = regional.monthly_anomaly(tables.temperature, tables.region_stations)
    means = an.where("year BETWEEN 1950 AND 1980").groupBy("month").agg(F.avg("anomaly").alias("m")).collect()
    assert means and all(abs(r.m) < 1e-9 for r in means)


def test_range_equals_extremes_by_year(tables):
    ext = temperature.yearly_extremes(tables.temperature).groupBy("year").agg(
        F.min("value").alias("min_temp"), F.max("value").alias("max_temp"))
    assert _bag(ext) == _bag(temperature.yearly_range(tables.temperature))


def test_county_equals_single_region(tables):
    county = regional.county_monthly_precip(tables.precipitation, tables.region_stations).where(
        F.col("county") == regional.DEFAULT_REGION).select("year", "month", "mean_precip")
    single = regional.regional_monthly_precip(tables.precipitation, tables.region_stations)
    assert _bag(county) == _bag(single)


def test_finer_values_are_summed_exactly(spark):
    fine = readings(spark, """
        1;2000-01-01;06:00:00;0.25
        1;2000-01-01;18:00:00;0.125
        1;2000-01-02;06:00:00;-0.000001""")
    assert {str(r.obs_date): r.daily_precip for r in precipitation.daily_total(fine).collect()} == {"2000-01-01": 0.375, "2000-01-02": -0.000001}
    assert {str(r.obs_date): r.midrange for r in temperature.daily_extremes(fine).collect()} == {"2000-01-01": 0.1875, "2000-01-02": -0.000001}

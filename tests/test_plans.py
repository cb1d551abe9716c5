"""Physical plans: no Python evaluation, filters and columns pushed to the scan, bounded broadcasts."""

import pytest

from stationwx.operators import regional, temperature
from stationwx.plans import jobs
from stationwx.sources.tables import WeatherTables


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

PURE_JOBS = [
    "yearly_temperature_range", "monthly_readings_above_threshold", "monthly_warm_station_count",
    "station_monthly_mean_temperature", "top_station_monthly_means", "station_temperature_records",
    "station_monthly_climate", "station_yearly_summary", "regional_monthly_temperature", "regional_climatology",
    "county_temperature_anomaly", "yearly_extremes_by_county", "kernel_forecast_product",
    "kernel_forecast_additive", "batch_kernel_forecast", "kernel_width_grid_search", "parse_temperature_lines",
    "duplicate_reading_groups", "orphan_readings",
]


@pytest.mark.parametrize("name", PURE_JOBS)
def test_no_python_in_plans(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    assert not any(node in plan for node in PYTHON_NODES)


def test_year_range_reaches_the_scan(spark, data_dir):
    plan = _plan(jobs.monthly_readings_above_threshold(spark, f"{data_dir}/sf0.001"))
    assert "PushedFilters: [IsNotNull(obs_date), IsNotNull(value), GreaterThanOrEqual(obs_date" in plan \
        or ("GreaterThanOrEqual(obs_date,1950-01-01)" in plan and "LessThan(obs_date,2015-01-01)" in plan)


def test_scan_reads_only_needed_columns(spark, data_dir):
    plan = _plan(jobs.station_max_temperature(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<station:bigint,value:double>" in plan


def test_extreme_readings_broadcast_the_yearly_extremes(spark, data_dir):
    plan = _plan(temperature.yearly_extreme_readings(WeatherTables(spark, f"{data_dir}/sf0.001").temperature))
    assert "BroadcastHashJoin" in plan


@pytest.mark.parametrize("build", [
    lambda t: regional.monthly_anomaly(t.temperature, t.region_stations),
    lambda t: regional.county_anomaly(t.temperature, t.region_stations),
    lambda t: temperature.daily_extremes(t.temperature),
    lambda t: temperature.station_monthly_mean(t.temperature),
])
def test_readings_scanned_once(spark, data_dir, build):
    plan = _plan(build(WeatherTables(spark, f"{data_dir}/sf0.001")))
    assert plan.count("temperature_readings.parquet") == 1

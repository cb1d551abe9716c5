"""Laws of the data-quality jobs."""

from pyspark.sql import functions as F

from stationwx.operators import quality, temperature
from stationwx.sources.tables import WeatherTables


def test_current_readings_one_row_per_key(spark, data_dir):
    t = WeatherTables(spark, f"{data_dir}/odd").temperature
    cur = quality.current_readings(t)
    assert cur.count() == t.select("station", "obs_date", "obs_time").distinct().count()
    assert cur.agg(F.sum("n_versions")).collect()[0][0] == t.count()


def test_duplicate_groups_laws(spark, data_dir):
    groups = quality.duplicate_reading_groups(WeatherTables(spark, f"{data_dir}/odd").temperature)
    bad = groups.where("n_rows <= 1 OR n_distinct_rows > n_rows OR n_values > n_distinct_rows")
    assert groups.count() > 0 and bad.count() == 0


def test_coverage_laws(spark, data_dir):
    cov = temperature.station_data_coverage(WeatherTables(spark, f"{data_dir}/odd").temperature)
    assert cov.where("coverage <= 0 OR coverage > 1 OR n_days > n_readings").count() == 0


def test_records_agree_with_station_max(spark, data_dir):
    t = WeatherTables(spark, f"{data_dir}/odd").temperature
    rec = temperature.station_temperature_records(t).where("kind = 'max'").select("station", "value")
    mx = temperature.station_max(t).withColumnRenamed("max_temp", "value")
    assert rec.exceptAll(mx).count() == 0 and mx.exceptAll(rec).count() == 0


def test_approx_counts_within_bound(spark, data_dir):
    t = WeatherTables(spark, f"{data_dir}/odd").temperature
    exact = temperature.monthly_stations_above(t).withColumnRenamed("n_stations", "c")
    approx = temperature.approx_monthly_stations_above(t)
    joined = exact.join(approx, ["year", "month"], "full")
    assert joined.where("c IS NULL OR n_stations IS NULL").count() == 0
    assert joined.where("abs(n_stations - c) > greatest(1, 0.05 * c) OR n_stations < 1").count() == 0

"""Merges of deliveries, register lines and list files; the year-partitioned table."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from builders import region
from stationwx.operators import maintenance, quality
from stationwx.sources.tables import DELIVERY_LINES_SCHEMA, STATIONS_SCHEMA, WeatherTables

KEY = ["station", "obs_date", "obs_time"]


def _bag(df):
    return sorted(tuple(r) for r in df.select(*quality.READING_COLUMNS).collect())


def test_delivery_merge_is_latest_wins_and_idempotent(spark, data_dir, tmp_path):
    t = WeatherTables(spark, f"{data_dir}/odd")
    root = str(tmp_path)
    table, ledger, quarantine = f"{root}/readings", f"{root}/ledger", f"{root}/quarantine"
    merged = maintenance.apply_deliveries(spark, t.delivery_lines, table, ledger, quarantine,
                                          initial_readings=t.temperature)
    expected = maintenance.merge_versions(t.temperature, maintenance.delivery_versions(t.delivery_lines))
    first = _bag(merged)
    assert first == _bag(expected)
    assert merged.count() == merged.select(*KEY).distinct().count()
    # A second run finds every delivery in the ledger and leaves the table as it is.
    again = maintenance.apply_deliveries(spark, t.delivery_lines, table, ledger, quarantine)
    assert _bag(again) == first
    n_deliveries = t.delivery_lines.where("file_kind = 'temperature'").select("delivery_id").distinct().count()
    assert spark.read.parquet(ledger).count() == n_deliveries
    assert spark.read.parquet(quarantine).count() > 0


def test_readings_by_year_keeps_every_row_and_replaces(spark, data_dir, tmp_path):
    t = WeatherTables(spark, f"{data_dir}/sf0.001")
    path = str(tmp_path / "by_year")
    stats = maintenance.write_readings_by_year(t.temperature, path)
    assert stats.agg(F.sum("n_rows")).collect()[0][0] == t.temperature.count()
    maintenance.write_readings_by_year(t.temperature, path)
    assert spark.read.parquet(path).count() == t.temperature.count()
    assert any(name.startswith("year=") for name in os.listdir(path))


def _delivered(spark, rows):
    return spark.createDataFrame(rows, DELIVERY_LINES_SCHEMA)


def test_register_upsert(spark):
    # Made-up register and delivered register lines.
    stations = spark.createDataFrame([
        (1, "One", 2.0, 58.0, 15.0, 90.0, dt.date(1950, 1, 1), None),
        (2, "Two", 2.0, 59.0, 16.0, 80.0, dt.date(1960, 1, 1), None)], STATIONS_SCHEMA)
    early, late = dt.datetime(2016, 1, 1), dt.datetime(2016, 2, 1)
    lines = _delivered(spark, [
        (10, "stations-A.csv", "stations", 1, "2;Two old;2.0;59.5;16.5;1960-01-01;;81.0", early),
        (11, "stations-A.csv", "stations", 1, "2;Two new;2.5;59.6;16.6;1960-01-01;2015-12-31;x", late),
        (11, "stations-A.csv", "stations", 2, "3;Three;;60.0;17.0;bad;;", late),
        (11, "stations-A.csv", "stations", 3, "station;name;height;lat;lon;from;to;elevation", late)])
    got = {r.station: r for r in maintenance.register_upsert(stations, lines).collect()}
    assert sorted(got) == [1, 2, 3]
    assert got[1].updated_at is None and got[1].station_name == "One"
    assert got[2].station_name == "Two new" and got[2].lat == 59.6 and got[2].elevation_m is None
    assert got[2].active_to == dt.date(2015, 12, 31) and got[2].updated_at == late
    assert got[3].height_m is None and got[3].active_from is None
    assert maintenance.register_rejects(lines).count() == 1


def test_region_list_refresh(spark):
    stored = region(spark, "A", [1, 2, 3]).unionByName(region(spark, "B", [4, 4]))
    early, late = dt.datetime(2016, 1, 1), dt.datetime(2016, 2, 1)
    lines = _delivered(spark, [
        (20, "stations-A.csv", "region", 1, "1;One;x", early),
        (20, "stations-A.csv", "region", 2, "2;Two;x", early),
        (21, "stations-A.csv", "region", 1, "5;Five", late),
        (21, "stations-A.csv", "region", 2, "bad", late)])
    got = sorted(tuple(r) for r in maintenance.region_list_refresh(stored, lines).collect())
    assert got == [("A", 5, "Five"), ("B", 4, "station 4")]


@pytest.mark.parametrize("stopped_at", ["write_table", "_publish"])
def test_stopped_merge_loses_nothing(spark, data_dir, tmp_path, monkeypatch, stopped_at):
    t = WeatherTables(spark, f"{data_dir}/sf0.001")
    paths = lambda name: [str(tmp_path / name / p) for p in ("table", "ledger", "quarantine")]
    whole = maintenance.apply_deliveries(spark, t.delivery_lines, *paths("whole"), t.temperature)

    def stop(df, path, *rest):
        # What a stopped write leaves: a few files, and no mark of a finished write.
        if stopped_at == "write_table":
            df.limit(5).write.partitionBy("year").parquet(path)
            os.remove(f"{path}/_SUCCESS")
        raise InterruptedError

    for part in (0, 1):
        lines = t.delivery_lines.where(f"delivery_id % 2 = {part}")
        with monkeypatch.context() as patch:
            patch.setattr(maintenance, stopped_at, stop)
            with pytest.raises(InterruptedError):
                maintenance.apply_deliveries(spark, lines, *paths("stopped"), t.temperature)
        merged = maintenance.apply_deliveries(spark, lines, *paths("stopped"), t.temperature)
    assert _bag(merged) == _bag(whole)


def test_delivery_in_two_parts_equals_one(spark, data_dir, tmp_path):
    t = WeatherTables(spark, f"{data_dir}/sf0.001")
    paths = lambda name: [str(tmp_path / name / p) for p in ("table", "ledger", "quarantine")]
    whole = maintenance.apply_deliveries(spark, t.delivery_lines, *paths("whole"), t.temperature)
    for part in (0, 1):
        lines = t.delivery_lines.where(f"line_no % 2 = {part}")
        parts = maintenance.apply_deliveries(spark, lines, *paths("parts"), t.temperature)
    assert _bag(parts) == _bag(whole)
    rejected = [sorted(spark.read.parquet(paths(n)[2]).select("delivery_id", "line_no", "reason").collect()) for n in ("whole", "parts")]
    assert rejected[0] == rejected[1]

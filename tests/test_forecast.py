"""The factorised forecasts against brute force over every (reading, hour) pair."""

import re

import pytest
from pyspark.sql import functions as F

from builders import readings, stations
from stationwx.operators import forecast
from stationwx.sources.tables import WeatherTables


def _brute(weights, combine):
    k = (F.col("k_distance") * F.col("k_date") * F.col("k_time") if combine == "product"
         else F.col("k_distance") + F.col("k_date") + F.col("k_time"))
    agg = weights.groupBy("hour").agg(F.sum(k * F.col("value")).alias("num"), F.sum(k).alias("den"))
    return {r.hour: (None if r.den == 0 else r.num / r.den) for r in agg.collect()}


@pytest.mark.parametrize("combine", ["product", "sum"])
def test_single_place_equals_brute_force(spark, data_dir, combine):
    t = WeatherTables(spark, f"{data_dir}/sf0.01")
    weights = forecast.reading_weights(t.temperature, t.stations)
    expected = _brute(weights, combine)
    got = {r.hour: r.temp for r in forecast.kernel_forecast(t.temperature, t.stations, combine=combine).collect()}
    assert set(got) == set(expected)
    for h, v in expected.items():
        assert got[h] == pytest.approx(v, rel=1e-9)


def test_batch_targets_are_independent(spark, data_dir):
    t = WeatherTables(spark, f"{data_dir}/sf0.01")
    targets = t.forecast_targets.collect()
    batch = forecast.forecast_targets(t.temperature, t.stations, t.forecast_targets)
    for tg in targets:
        one = {r.hour: r.temp for r in forecast.kernel_forecast(
            t.temperature, t.stations, tg.lat, tg.lon, tg.target_date).collect()}
        many = {r.hour: r.temp for r in batch.where(F.col("target_id") == tg.target_id).collect()}
        assert set(one) == set(many)
        for h in one:
            assert many[h] == pytest.approx(one[h], rel=1e-9)


def test_forecast_lies_within_history_range(spark, data_dir):
    t = WeatherTables(spark, f"{data_dir}/sf0.01")
    hist = t.temperature.where("value IS NOT NULL AND obs_date < DATE '2013-07-24'").agg(
        F.min("value").alias("lo"), F.max("value").alias("hi")).collect()[0]
    for r in forecast.kernel_forecast(t.temperature, t.stations).collect():
        assert hist.lo - 1e-9 <= r.temp <= hist.hi + 1e-9


def test_grid_search_matches_single_width_backtest(spark, data_dir):
    t = WeatherTables(spark, f"{data_dir}/sf0.01")
    grid = forecast.width_grid_search(t.temperature, t.stations, t.forecast_targets)
    assert grid.count() == 36
    row = grid.where("width_km = 150 AND width_days = 10 AND width_s = 14400").collect()[0]
    bt = forecast.forecast_backtest(t.temperature, t.stations, t.forecast_targets)
    pairs = bt.collect()
    assert row.n_pairs == len(pairs)
    if pairs:
        assert row.mae == pytest.approx(sum(abs(p.error) for p in pairs) / len(pairs), rel=1e-9)
    best = forecast.best_widths(grid).collect()
    scored = [r for r in grid.collect() if r.mae is not None]
    assert len(best) == (1 if scored else 0)
    if scored:
        assert best[0].mae == min(r.mae for r in scored)


def test_far_and_old_readings_keep_their_share(spark):
    # Made-up history: an old reading far away and a slightly older one at the place itself.
    t = readings(spark, """
        1;2013-05-20;12:00:00;-20.0
        2;2013-05-13;12:00:00;10.0
    """)
    s = stations(spark, [(1, 67.3, 14.826), (2, 58.4274, 14.826)])
    for r in forecast.kernel_forecast(t, s).collect():
        assert r.temp == pytest.approx(10.0, rel=1e-4)


def test_history_without_weight_gives_nulls_and_none_gives_no_rows(spark):
    old = readings(spark, "1;1990-01-01;12:00:00;10.0")
    s = stations(spark, [(1, 58.4274, 14.826)])
    targets = forecast.place_targets(spark, 58.4274, 14.826, "2013-07-24")
    for got in (forecast.kernel_forecast(old, s), forecast.forecast_targets(old, s, targets)):
        assert [r.temp for r in got.collect()] == [None] * 11
    for day in ("1990-01-01", "1980-01-01"):
        for combine in ("product", "sum"):
            assert forecast.kernel_forecast(old, s, date=day, combine=combine).count() == 0


@pytest.mark.parametrize("combine", ["product", "sum"])
def test_single_place_reads_the_readings_once(spark, data_dir, combine):
    t = WeatherTables(spark, f"{data_dir}/sf0.001")
    plan = forecast.kernel_forecast(t.temperature, t.stations, combine=combine)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("temperature_readings.parquet") == 1
    assert "LessThan(obs_date,2013-07-24)" in plan


@pytest.mark.parametrize("combine", ["product", "sum"])
def test_no_sums_are_kept_for_each_station_and_target(spark, data_dir, combine):
    t = WeatherTables(spark, f"{data_dir}/sf0.001")
    plan = forecast.forecast_targets(t.temperature, t.stations, t.forecast_targets, combine=combine)._jdf.queryExecution().executedPlan().toString()
    keys = [set(re.findall(r"(\w+)#", found)) for found in re.findall(r"HashAggregate\(keys=\[([^\]]*)\]", plan)]
    assert keys and not any(k & {"station", "id"} and k & {"target_date", "obs_hour"} for k in keys)


def test_only_readings_that_matter_are_dealt_out(spark, data_dir):
    t = WeatherTables(spark, f"{data_dir}/sf0.001")
    plan = forecast.forecast_targets(t.temperature, t.stations, t.forecast_targets)._jdf.queryExecution().executedPlan().toString()
    # By month and hour, of which a target meets few.
    assert re.search(r"hashpartitioning\(month_start#\d+, obs_hour#\d+", plan) and not re.search(r"hashpartitioning\(station#\d+L?, obs_date", plan)
    assert "LeftSemi" in plan[plan.index("hashpartitioning(month_start"):]


def test_single_days_of_a_station_are_kept_in_target_months_only(spark, data_dir, monkeypatch):
    written, write = [], forecast.materialize
    monkeypatch.setattr(forecast, "materialize", lambda *args: written.append(write(*args)) or written[-1])
    t = WeatherTables(spark, f"{data_dir}/sf0.01")
    forecast.forecast_targets(t.temperature, t.stations, t.forecast_targets, combine="sum")
    months = {(r.target_date.year, r.target_date.month) for r in t.forecast_targets.collect()}
    days = [r.obs_date for r in written[0].where("series = 'station'").collect()]
    assert days and all(day.day == 1 or (day.year, day.month) in months for day in days)


def test_tasks_do_not_hold_the_readings_that_they_deal_out(spark, data_dir):
    t = WeatherTables(spark, f"{data_dir}/sf0.001")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "400")
    try:
        plan = forecast.forecast_targets(t.temperature, t.stations, t.forecast_targets)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    # With more than 200 partitions, Spark holds and sorts rows before it writes them.
    assert int(re.search(r"hashpartitioning\(month_start#\d+, obs_hour#\d+, (\d+)\)", plan)[1]) <= 200


def test_running_totals_are_read_off_once_for_each_target_day(spark):
    daily = spark.sql("""select * from values ('station', 1L, date'2000-01-01', 5.0D, 2L), ('station', 1L, date'2000-03-04', 7.0D, 1L),
        ('station', 1L, date'2000-03-05', 1.0D, 1L), ('station', 2L, date'2000-03-09', 4.0D, 1L) as t(series, id, obs_date, v_sum, n)""")
    days = spark.sql("select explode(array(date'2000-03-05', date'2000-03-08', date'2000-03-20')) as target_date")
    found = forecast._before_totals(daily, ["series", "id"], days, F.lit("2000-01-01").cast("date")).collect()
    assert sorted((r.id, r.target_date.day, r.v_before, r.n_before) for r in found) == [
        (1, 5, 12.0, 3), (1, 8, 13.0, 4), (1, 20, 13.0, 4), (2, 20, 4.0, 1)]


def test_additive_targets_count_a_first_month_that_starts_late(spark):
    t = readings(spark, """
        1;2013-02-20;12:00:00;-20.0
        2;2013-05-13;06:00:00;10.0
        1;2013-07-02;12:00:00;15.0
        1;2013-07-24;12:00:00;99.0
    """)
    s = stations(spark, [(1, 58.5, 14.9), (2, 59.4274, 14.826)])
    many = forecast.forecast_targets(t, s, forecast.place_targets(spark, 58.4274, 14.826, ("2013-07-01", "2013-07-24")), combine="sum").collect()
    for day, target in (("2013-07-01", 0), ("2013-07-03", 2), ("2013-07-24", 23)):
        one = {r.hour: r.temp for r in forecast.kernel_forecast(t, s, date=day, combine="sum").collect()}
        assert {r.hour: r.temp for r in many if r.target_id == target} == pytest.approx(one)

"""Spells, return levels and the history of readings, on made-up series."""

import datetime as dt
import math
import random

import numpy as np
from pyspark.sql import functions as F

from builders import readings
from stationwx.operators import climate, maintenance, precipitation, quality, summary
from stationwx.sources.tables import READINGS_SCHEMA, WeatherTables


def test_spells_run_across_the_turn_of_the_year(spark):
    rnd = random.Random(6)
    days = sorted({(s, kind, dt.date(1999, 12, 1) + dt.timedelta(rnd.randrange(120))) for s in (1, 2) for kind in ("hot", "dry") for _ in range(110)})
    expected, run = [], None
    for station, kind, day in days:
        if run and run[:2] == (station, kind) and day - run[3] == dt.timedelta(1):
            run = (*run[:3], day)
            expected[-1] = run
        else:
            run = (station, kind, day, day)
            expected.append(run)
    found = climate.spells(spark.createDataFrame(days, "station long, kind string, obs_date date").repartition(5)).collect()
    assert sorted(map(tuple, found)) == [(*e, (e[3] - e[2]).days + 1) for e in expected]
    assert any(first.year < last.year for _, _, first, last in expected)


def test_return_levels_recover_known_parameters(spark):
    drawn = np.random.default_rng(8).gumbel(30, 9, 20_000)
    fitted = climate.gumbel_fit(spark.createDataFrame([(1, float(x)) for x in drawn] + [(2, 4.0)], "station long, maximum double"))
    found = {r.station: r for r in fitted.collect()}
    assert abs(found[1].location - 30) < 0.3 and abs(found[1].scale - 9) < 0.3 and found[2].scale is None
    rain = spark.createDataFrame([(1, dt.date(1990 + i, 7, 1), None, float(i % 7 + 20), None, dt.datetime(2020, 1, 1)) for i in range(12)], READINGS_SCHEMA)
    levels, doubled = ([r.level_mm for r in climate.rainfall_return_levels(p).orderBy("return_years").collect()]
                       for p in (rain, rain.withColumn("value", F.col("value") * 2)))
    assert levels == sorted(levels) and all(math.isclose(2 * a, b) for a, b in zip(levels, doubled, strict=True))


def test_history_tells_what_was_known_at_any_time(spark, data_dir):
    temps = WeatherTables(spark, f"{data_dir}/odd").temperature
    history = quality.reading_history(temps).persist()
    times = [r.loaded_at for r in temps.select("loaded_at").distinct().orderBy("loaded_at").collect()]
    for time in (times[0], times[len(times) // 2], times[-1], times[0] - dt.timedelta(1)):
        then = quality.current_readings(temps.where(F.col("loaded_at") <= F.lit(time))).drop("n_versions")
        known = quality.readings_as_of(history, time)
        assert sorted(map(str, known.collect())) == sorted(map(str, then.select(known.columns).collect()))


def test_delivered_precipitation_changes_nothing_twice(spark, data_dir):
    t = WeatherTables(spark, f"{data_dir}/odd")
    delivered = maintenance.delivery_versions(t.delivery_lines, "precipitation")
    revisions = maintenance.revised_months(t.precipitation, delivered)
    merged = maintenance.merge_versions(t.precipitation, delivered)
    assert revisions.count() > 0 and maintenance.revised_months(merged, delivered).count() == 0
    totals = precipitation.station_monthly_total
    published = maintenance.republished_totals(totals(quality.current_readings(t.precipitation)), revisions)
    assert sorted(map(str, published.collect())) == sorted(map(str, totals(merged).select(published.columns).collect()))


def test_summaries_add_finer_values_exactly(spark):
    precip = readings(spark, "1;2001-05-01;06:00:00;0.25\n1;2001-05-02;06:00:00;0.25")
    none = precip.where("false")
    assert summary.station_monthly_climate(none, precip).collect()[0].monthly_precip == 0.5
    assert summary.station_yearly_summary(none, precip).collect()[0].total_precip == 0.5

"""Kernel-regression (Nadaraya-Watson) temperature forecasts.

For a target place, day and hour ``h``, every earlier reading at a station
with coordinates is weighted by Gaussian kernels of its great-circle
distance, its day gap and its hour gap, and the forecast is the weighted
mean of the values.  The kernels are multiplied (the default) or added.

How it runs on Spark, for any number of targets:

* Product kernels: ``exp(-(g / w)^2)`` is exactly 0.0 in double precision
  from ``g = w * sqrt(746)`` on, so a reading older than that adds nothing.
  Readings in the months before a target are dealt out by month and hour, meet the targets
  that they can matter to, and are added up in the same task per (target, hour of reading), with a
  column for each combination of widths.  Only those sums are shuffled, whose number does not
  depend on the stations.  The hour kernel follows per forecast hour.
* Additive kernels: every reading counts, but the sum splits into three
  one-kernel sums.  The station and reading-hour terms are as-of sums (one
  running total per station or hour, read off at the target days), added up
  per target without keeping a total for each station and target.  The day term expands each target day into the days before it.
"""

from __future__ import annotations

import datetime as dt
import itertools

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationwx.functions.calendar import as_date, before_date, obs_hour
from stationwx.functions.geo import has_coordinates, haversine_km
from stationwx.functions.kernels import (DEFAULT_DATE, DEFAULT_HOURS, DEFAULT_LAT, DEFAULT_LON,
                                         DEFAULT_WIDTH_DAYS, DEFAULT_WIDTH_KM, DEFAULT_WIDTH_S,
                                         gaussian, vanishing_gap)
from stationwx.functions.numeric import round_half_away
from stationwx.sources.lines import parse_temperature_lines
from stationwx.sources.sinks import materialize

# The width grid searched by the backtest: 4 distance, 3 day and 3 time widths.
GRID_WIDTH_KM = (50.0, 100.0, 150.0, 300.0)
GRID_WIDTH_DAYS = (5.0, 10.0, 20.0)
GRID_WIDTH_S = (7200.0, 14400.0, 28800.0)

BACKTEST_HOURS = tuple(range(4, 23, 2))

# Spark writes rows straight to the files of up to so many partitions; for more, a task first holds and sorts all that it deals out.
UNSORTED_PARTITIONS = 200


def _doubles(values) -> Column:
    return F.array(*[F.lit(float(v)) for v in values])


def _ints(values) -> Column:
    return F.array(*[F.lit(int(v)) for v in values])


# --- inputs -----------------------------------------------------------------------

def station_coordinates(stations: DataFrame) -> DataFrame:
    """Stations that can be placed: ``station, lat, lon`` with both coordinates set."""
    return stations.where(has_coordinates()).select("station", "lat", "lon")


def station_distances(stations: DataFrame, lat: float = DEFAULT_LAT, lon: float = DEFAULT_LON) -> DataFrame:
    """Great-circle distance in km from every station with coordinates to a place."""
    return station_coordinates(stations).select(
        "station", haversine_km(F.lit(float(lat)), F.lit(float(lon)), "lat", "lon").alias("distance_km"))


def hourly_history(temps: DataFrame, stations: DataFrame, since=None, before=None) -> DataFrame:
    """Readings with a value at placeable stations: ``station, obs_date, obs_hour, value``.

    Few share an hour, so they aren't folded by it: that would hold a whole file split in memory to save little.
    ``since`` and ``before`` bound ``obs_date`` (inclusive, exclusive) with
    literal dates, so the Parquet scan skips row groups outside them.
    """
    rows = temps.where(F.col("value").isNotNull())
    if since is not None:
        rows = rows.where(F.col("obs_date") >= F.lit(since))
    if before is not None:
        rows = rows.where(F.col("obs_date") < F.lit(before))
    placed = rows.join(station_coordinates(stations).select("station"), "station", "left_semi")
    return placed.select("station", "obs_date", _hour(temps).alias("obs_hour"), "value")


def _hour(temps: DataFrame) -> Column:
    """The hour of readings from a table (``obs_time``) or from text (``obs_hour``)."""
    return F.col("obs_hour") if "obs_hour" in temps.columns else obs_hour("obs_time")


def first_history_date(temps: DataFrame, stations: DataFrame) -> Column:
    """The earliest day with a placeable reading, as a scalar subquery.

    Readings fold to one row per station before the semi-join, and only
    two columns are read.
    """
    per_station = (temps.where(F.col("value").isNotNull())
                   .groupBy("station").agg(F.min("obs_date").alias("first_date"))
                   .join(station_coordinates(stations).select("station"), "station", "left_semi"))
    return per_station.agg(F.min("first_date")).scalar()


def _target_span(targets: DataFrame) -> tuple[dt.date, dt.date] | None:
    """First and last target day: one row, brought to the driver to bound the scans."""
    row = targets.agg(F.min("target_date").alias("lo"), F.max("target_date").alias("hi")).collect()[0]
    return None if row.lo is None else (row.lo, row.hi)


def place_targets(spark: SparkSession, lat: float, lon: float, dates) -> DataFrame:
    """Forecast targets for one place on given days: ``target_id, lat, lon, target_date``.

    ``dates`` is a date, or a (first, last) pair of an inclusive range; the id
    of a day is its position in the range.
    """
    if isinstance(dates, (tuple, list)):
        first, last = as_date(dates[0]), as_date(dates[1])
    else:
        first = last = as_date(dates)
    days = spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("target_date"))
    return days.select(
        F.datediff("target_date", F.lit(first)).cast("bigint").alias("target_id"),
        F.lit(float(lat)).alias("lat"), F.lit(float(lon)).alias("lon"), "target_date")


def _has_history(temps: DataFrame, stations: DataFrame, since: dt.date | None, before: dt.date) -> bool:
    """Whether any placeable reading lies in a span of days (``before`` excluded); stops at the first one found."""
    rows = before_date(temps.where(F.col("value").isNotNull()), before)
    if since is not None:
        rows = rows.where(F.col("obs_date") >= F.lit(since))
    return not rows.select("station").join(station_coordinates(stations), "station", "left_semi").isEmpty()


def _with_history(targets: DataFrame, temps: DataFrame, stations: DataFrame, since: dt.date | None,
                  first: dt.date | None) -> DataFrame:
    """Targets that have at least one placeable reading strictly before their day.

    A reading between ``since`` and the first target day settles it for all;
    only without one is the whole history searched for its first day.
    """
    if first is not None and _has_history(temps, stations, since, first):
        return targets.where(F.col("target_date").isNotNull())
    return targets.where(F.col("target_date") > first_history_date(temps, stations))


def _earlier_days(target_days: DataFrame, max_gap: int) -> DataFrame:
    """Each target day with the ``max_gap`` days before it: ``target_date, day_gap, obs_date``."""
    return (target_days
            .select("target_date", F.explode(F.sequence(F.lit(1), F.lit(max_gap))).alias("day_gap"))
            .withColumn("obs_date", F.date_sub("target_date", F.col("day_gap"))))


# --- product kernels ----------------------------------------------------------------

def forecast_grid(temps: DataFrame, stations: DataFrame, targets: DataFrame, hours=DEFAULT_HOURS,
                  width_km=(DEFAULT_WIDTH_KM,), width_days=(DEFAULT_WIDTH_DAYS,),
                  width_s=(DEFAULT_WIDTH_S,)) -> DataFrame:
    """Product-kernel forecasts for every target, hour and combination of widths.

    Returns ``target_id, width_km, width_days, width_s, hour, temp``; ``temp``
    is null where all weights are 0, and targets without any earlier reading
    have no rows.
    """
    coords = station_coordinates(stations)
    max_gap = max(vanishing_gap(w) for w in width_days)
    first, before = _target_span(targets) or (None, None)
    since = first and first - dt.timedelta(days=max_gap)
    tgt = _with_history(targets.select("target_id", F.col("lat").alias("t_lat"), F.col("lon").alias("t_lon"),
                                       "target_date"), temps, stations, since, first)
    history = hourly_history(temps, stations, since, before)
    months = F.sequence(F.trunc(F.date_sub("target_date", max_gap), "month"), F.trunc("target_date", "month"), F.expr("INTERVAL 1 MONTH"))
    day_gap = F.datediff("target_date", "obs_date")
    tgt_months = tgt.withColumn("month_start", F.explode(months))
    near = history.withColumn("month_start", F.trunc("obs_date", "month")).join(tgt_months.select("month_start").distinct(), "month_start", "left_semi")
    # A target meets few pairs of month and hour, so it has few partial sums, whatever the number of tasks.
    met = (near.repartition(UNSORTED_PARTITIONS, "month_start", "obs_hour").join(coords, "station")
           .join(tgt_months, "month_start").where(day_gap.between(1, max_gap))
           .withColumns({"day_gap": day_gap, "distance_km": haversine_km("t_lat", "t_lon", "lat", "lon")})
           .withColumns({f"k_km_{i}": gaussian(F.col("distance_km"), w) for i, w in enumerate(width_km)}
                        | {f"k_day_{j}": gaussian(F.col("day_gap"), w) for j, w in enumerate(width_days)}))
    pairs = [(i, j) for i in range(len(width_km)) for j in range(len(width_days))]
    weight = {(i, j): F.col(f"k_km_{i}") * F.col(f"k_day_{j}") for i, j in pairs}
    sums = met.groupBy("target_id", "obs_hour").agg(*[
        F.sum(x).alias(f"{name}_{i}_{j}") for (i, j), k in weight.items() for name, x in (("v", k * F.col("value")), ("n", k))])
    # All hours of a target lie together before they are spread over the forecast hours and added up.
    sums = sums.repartition("target_id")
    per_hour = sums.select("target_id", "obs_hour", F.inline(F.array(*[
        F.struct(F.lit(float(width_km[i])).alias("width_km"), F.lit(float(width_days[j])).alias("width_days"),
                 F.col(f"v_{i}_{j}").alias("b_v"), F.col(f"n_{i}_{j}").alias("b_n")) for i, j in pairs])))

    spread = (per_hour.select("*", F.explode(_ints(hours)).alias("hour"))
              .select("*", F.explode(_doubles(width_s)).alias("width_s")))
    k_time = gaussian(F.abs(F.col("hour") - F.col("obs_hour")) * 3600, F.col("width_s"))
    sums = (spread.groupBy("target_id", "width_km", "width_days", "width_s", "hour")
            .agg(F.sum(k_time * F.col("b_v")).alias("num"), F.sum(k_time * F.col("b_n")).alias("den")))

    grid = (tgt.select("target_id")
            .select("target_id", F.explode(_doubles(width_km)).alias("width_km"))
            .select("*", F.explode(_doubles(width_days)).alias("width_days"))
            .select("*", F.explode(_doubles(width_s)).alias("width_s"))
            .select("*", F.explode(_ints(hours)).alias("hour")))
    out = grid.join(sums, ["target_id", "width_km", "width_days", "width_s", "hour"], "left")
    temp = F.when(F.col("den") != 0, F.col("num") / F.col("den"))
    return out.select("target_id", "width_km", "width_days", "width_s",
                      F.col("hour").cast("int").alias("hour"), temp.alias("temp"))


def forecast_targets(temps: DataFrame, stations: DataFrame, targets: DataFrame, hours=DEFAULT_HOURS,
                     width_km: float = DEFAULT_WIDTH_KM, width_days: float = DEFAULT_WIDTH_DAYS,
                     width_s: float = DEFAULT_WIDTH_S, combine: str = "product") -> DataFrame:
    """Forecasts for every target: ``target_id, hour, temp``."""
    if combine == "sum":
        return forecast_targets_additive(temps, stations, targets, hours, width_km, width_days, width_s)
    if combine != "product":
        raise ValueError("combine must be 'product' or 'sum'")
    return forecast_grid(temps, stations, targets, hours, (width_km,), (width_days,), (width_s,)).select(
        "target_id", "hour", "temp")


# --- additive kernels ---------------------------------------------------------------

def _before_totals(daily: DataFrame, keys: list[str], target_days: DataFrame, first_date: Column) -> DataFrame:
    """The totals of ``v_sum`` and ``n`` strictly before each target day, per key: ``v_before`` and ``n_before``.

    Target days are numbered, and every earlier day knows the next of them, so that a key's rows are
    summed up in order once.  The total so far is that of all target days up to the key's next row;
    only then does a key get a row for each.  No row of ``daily`` is older than ``first_date``.
    """
    # One row for each target day, and then for each day before the last: bounded by the calendar.
    in_order = Window.orderBy("target_date")
    numbered = target_days.select("target_date", F.row_number().over(in_order).alias("next_target"),
                                  F.coalesce(F.lag("target_date").over(in_order), first_date).alias("since"))
    calendar = numbered.select("next_target", F.explode(F.sequence("since", F.date_sub("target_date", 1))).alias("obs_date"))
    last = numbered.agg(F.max("next_target")).scalar()
    of_key = Window.partitionBy(*keys).orderBy("obs_date")
    so_far = of_key.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = daily.join(F.broadcast(calendar), "obs_date").select(
        *keys, F.sum("v_sum").over(so_far).alias("v_before"), F.sum("n").over(so_far).alias("n_before"),
        "next_target", F.coalesce(F.lead("next_target").over(of_key) - 1, last).alias("last_target"))
    reached = totals.where(F.col("last_target") >= F.col("next_target")).select(
        *keys, "v_before", "n_before", F.explode(F.sequence("next_target", "last_target")).alias("next_target"))
    return reached.join(F.broadcast(numbered.select("next_target", "target_date")), "next_target").drop("next_target")


def forecast_targets_additive(temps: DataFrame, stations: DataFrame, targets: DataFrame, hours=DEFAULT_HOURS,
                              width_km: float = DEFAULT_WIDTH_KM, width_days: float = DEFAULT_WIDTH_DAYS,
                              width_s: float = DEFAULT_WIDTH_S) -> DataFrame:
    """Additive-kernel forecasts: weight = k(distance) + k(day gap) + k(hour gap).

    Every earlier reading keeps weight, so the sum is split into three terms
    that each need one kernel only (see the module notes).  The three
    series (per station, per reading hour, all stations) come from one
    aggregation of the readings, tagged by series and written once;
    the two as-of series share one running-total pass.
    """
    coords = station_coordinates(stations)
    span = _target_span(targets)
    history = hourly_history(temps, stations, before=span[1] if span else None)
    # Only in the month of a target are the single days of a station or hour told apart; elsewhere its months are enough.
    month = F.trunc("obs_date", "month")
    target_months = targets.select(F.trunc("target_date", "month").alias("target_month")).where("target_month is not null").distinct()
    history = history.join(target_months, month == F.col("target_month"), "left").withColumn(
        "known_date", F.when(F.col("target_month").isNull(), month).otherwise(F.col("obs_date")))
    series = F.explode(F.array(
        F.struct(F.lit("station").alias("series"), F.col("station").alias("id"), F.col("known_date").alias("obs_date")),
        F.struct(F.lit("hour").alias("series"), F.col("obs_hour").cast("bigint").alias("id"), F.col("known_date").alias("obs_date")),
        F.struct(F.lit("day").alias("series"), F.lit(0).cast("bigint").alias("id"), F.col("obs_date").alias("obs_date"))))
    # Every earlier reading counts, and every term reads these series:
    # fold them once and write them to the shared work folder, so the
    # readings are scanned once and no branch recomputes the fold.
    daily = materialize(
        history.select(series.alias("k"), "value")
        .groupBy(F.col("k.series").alias("series"), F.col("k.id").alias("id"), F.col("k.obs_date").alias("obs_date"))
        .agg(F.sum("value").alias("v_sum"), F.count("*").alias("n")), "forecast_daily_series", ["series"])
    first_date = daily.where(F.col("series") == "day").agg(F.min("obs_date")).scalar()
    tgt = (targets.select("target_id", F.col("lat").alias("t_lat"), F.col("lon").alias("t_lon"), "target_date")
           .where(F.col("target_date") > first_date))
    target_days = tgt.select("target_date").distinct()

    before = _before_totals(daily.where(F.col("series") != "day"), ["series", "id"], target_days, F.trunc(first_date, "month"))

    # Distance term: per station, everything it read before the target day.
    k_dist = gaussian(haversine_km("t_lat", "t_lon", "lat", "lon"), width_km)
    dist_term = (before.where(F.col("series") == "station").withColumnRenamed("id", "station")
                 .join(coords, "station").join(tgt, "target_date")
                 .groupBy("target_id")
                 .agg(F.sum(k_dist * F.col("v_before")).alias("d_v"), F.sum(k_dist * F.col("n_before")).alias("d_n")))

    # Day term: only the days where the day kernel is not exactly zero.
    k_day = gaussian(F.col("day_gap"), width_days)
    day_term = (daily.where(F.col("series") == "day")
                .join(_earlier_days(target_days, vanishing_gap(width_days)), "obs_date")
                .groupBy("target_date")
                .agg(F.sum(k_day * F.col("v_sum")).alias("g_v"), F.sum(k_day * F.col("n")).alias("g_n")))

    # Hour term: per reading hour, everything read before the target day.
    spread = (before.where(F.col("series") == "hour").withColumnRenamed("id", "obs_hour")
              .select("*", F.explode(_ints(hours)).alias("hour")))
    k_time = gaussian(F.abs(F.col("hour") - F.col("obs_hour")) * 3600, width_s)
    hour_term = (spread.groupBy("target_date", "hour")
                 .agg(F.sum(k_time * F.col("v_before")).alias("t_v"), F.sum(k_time * F.col("n_before")).alias("t_n")))

    base = tgt.select("target_id", "target_date", F.explode(_ints(hours)).alias("hour"))
    out = (base.join(dist_term, "target_id", "left").join(day_term, "target_date", "left")
           .join(hour_term, ["target_date", "hour"], "left"))
    num = F.coalesce("d_v", F.lit(0.0)) + F.coalesce("g_v", F.lit(0.0)) + F.coalesce("t_v", F.lit(0.0))
    den = F.coalesce("d_n", F.lit(0.0)) + F.coalesce("g_n", F.lit(0.0)) + F.coalesce("t_n", F.lit(0.0))
    return out.select("target_id", F.col("hour").cast("int"), F.when(den != 0, num / den).alias("temp"))


# --- one place ----------------------------------------------------------------------

def kernel_forecast(temps: DataFrame, stations: DataFrame, lat: float = DEFAULT_LAT, lon: float = DEFAULT_LON,
                    date=DEFAULT_DATE, hours=DEFAULT_HOURS, width_km: float = DEFAULT_WIDTH_KM,
                    width_days: float = DEFAULT_WIDTH_DAYS, width_s: float = DEFAULT_WIDTH_S,
                    combine: str = "product") -> DataFrame:
    """Forecast for one place and day, ``hour, temp``, in one pass over the readings.

    Readings fold to one row per station and reading hour before they meet
    the stations' distances, then to one row per reading hour.  Product
    kernels read only the days whose kernel isn't exactly 0.0.  If no reading
    with a place is among them, a look further back tells a history without
    weight (``temp`` null) from none at all (no rows).
    """
    if combine not in ("product", "sum"):
        raise ValueError("combine must be 'product' or 'sum'")
    day = as_date(date)
    rows = before_date(temps.where(F.col("value").isNotNull()), day)
    if combine == "product":
        since = day - dt.timedelta(days=vanishing_gap(width_days))
        if not _has_history(temps, stations, since, day):
            found = int(_has_history(temps, stations, None, since))
            return temps.sparkSession.range(found).select(F.explode(_ints(hours)).alias("hour")).select(
                F.col("hour").cast("int"), F.lit(None).cast("double").alias("temp"))
        rows = rows.where(F.col("obs_date") >= F.lit(since))

    k_day = gaussian(F.datediff(F.lit(day), F.col("obs_date")), width_days)
    per_station = (rows.select("station", _hour(temps).alias("obs_hour"), "value", k_day.alias("k_day"))
                   .groupBy("station", "obs_hour")
                   .agg(F.sum("value").alias("v"), F.count(F.lit(1)).alias("n"),
                        F.sum(F.col("k_day") * F.col("value")).alias("day_v"), F.sum("k_day").alias("day_n")))
    k_place = gaussian(F.col("distance_km"), width_km)
    placed = with_distance(per_station, station_distances(stations, lat, lon))
    k_time = gaussian(F.abs(F.col("hour") - F.col("obs_hour")) * 3600, width_s)
    if combine == "product":
        sums = {x: F.sum(k_place * F.col(f"day_{x}")) for x in "vn"}
        weighted = {x: k_time * F.col(x) for x in "vn"}
    else:
        sums = {x: F.sum(x) for x in "vn"} | {f"near_{x}": F.sum(k_place * F.col(x) + F.col(f"day_{x}")) for x in "vn"}
        weighted = {x: F.col(f"near_{x}") + k_time * F.col(x) for x in "vn"}
    per_hour = placed.groupBy("obs_hour").agg(*[total.alias(name) for name, total in sums.items()])
    out = (per_hour.select("*", F.explode(_ints(hours)).alias("hour"))
           .groupBy("hour").agg(F.sum(weighted["v"]).alias("num"), F.sum(weighted["n"]).alias("den")))
    return out.select(F.col("hour").cast("int"), F.when(F.col("den") != 0, F.col("num") / F.col("den")).alias("temp"))


def kernel_forecast_dates(temps: DataFrame, stations: DataFrame, lat: float = DEFAULT_LAT,
                          lon: float = DEFAULT_LON, first_date="2013-07-01", last_date="2013-07-31",
                          hours=DEFAULT_HOURS, width_km: float = DEFAULT_WIDTH_KM,
                          width_days: float = DEFAULT_WIDTH_DAYS, width_s: float = DEFAULT_WIDTH_S) -> DataFrame:
    """Product-kernel forecasts for one place on every day of a range: ``forecast_date, hour, temp``."""
    targets = place_targets(temps.sparkSession, lat, lon, (first_date, last_date))
    fc = forecast_targets(temps, stations, targets, hours, width_km, width_days, width_s)
    return fc.join(targets.select("target_id", "target_date"), "target_id").select(
        F.col("target_date").alias("forecast_date"), "hour", "temp")


def forecast_report(forecast: DataFrame, lat: float = DEFAULT_LAT, lon: float = DEFAULT_LON,
                    date=DEFAULT_DATE) -> DataFrame:
    """The report table: ``yyyy-MM-dd HH:00`` labels (24:00 stays on the day), place, temperature."""
    label = F.format_string("%s %02d:00", F.lit(as_date(date).isoformat()), F.col("hour"))
    return forecast.select(label.alias("label"), F.lit(float(lat)).alias("lat"), F.lit(float(lon)).alias("lon"),
                           round_half_away("temp", 2).alias("temp"))


def with_distance(readings: DataFrame, distances: DataFrame) -> DataFrame:
    """Give each reading its station's ``distance_km``; readings of unknown stations are dropped.

    The distances hold one row per station and are computed before the join,
    once per station rather than once per reading.
    """
    return readings.join(distances.select("station", "distance_km"), "station")


def reading_gaps(readings: DataFrame, date=DEFAULT_DATE, hours=DEFAULT_HOURS) -> DataFrame:
    """Pair each reading dated before ``date`` with each forecast hour and measure both gaps.

    Adds ``obs_hour`` (from ``obs_time`` when missing), ``hour``, ``day_gap``
    in days and ``time_gap_s`` in seconds; the hour gap does not wrap at
    midnight.  The pairing is a bounded fan-out: one row per reading and hour.
    """
    day = as_date(date)
    rows = before_date(readings, day)
    if "obs_hour" not in rows.columns:
        rows = rows.withColumn("obs_hour", obs_hour("obs_time"))
    rows = rows.select("*", F.explode(_ints(hours)).alias("hour"))
    return rows.withColumns({
        "hour": F.col("hour").cast("int"),
        "day_gap": F.abs(F.datediff(F.lit(day), F.col("obs_date"))).cast("int"),
        "time_gap_s": (F.abs(F.col("hour") - F.col("obs_hour")) * 3600).cast("int"),
    })


def kernel_weights(gaps: DataFrame, width_km: float = DEFAULT_WIDTH_KM, width_days: float = DEFAULT_WIDTH_DAYS,
                   width_s: float = DEFAULT_WIDTH_S) -> DataFrame:
    """Score each row of ``reading_gaps`` joined with distances with the three Gaussian kernels."""
    return gaps.withColumns({
        "k_distance": gaussian(F.col("distance_km"), width_km),
        "k_date": gaussian(F.col("day_gap"), width_days),
        "k_time": gaussian(F.col("time_gap_s"), width_s),
    })


def reading_weights(temps: DataFrame, stations: DataFrame, lat: float = DEFAULT_LAT, lon: float = DEFAULT_LON,
                    date=DEFAULT_DATE, hours=DEFAULT_HOURS, width_km: float = DEFAULT_WIDTH_KM,
                    width_days: float = DEFAULT_WIDTH_DAYS, width_s: float = DEFAULT_WIDTH_S) -> DataFrame:
    """Each earlier reading paired with each forecast hour, with gaps and kernel values.

    This is the audit table of one forecast, one row per reading and hour.
    """
    readings = (before_date(temps.where(F.col("value").isNotNull()), date)
                .select("station", "obs_date", _hour(temps).alias("obs_hour"), "value"))
    placed = with_distance(readings, station_distances(stations, lat, lon))
    scored = kernel_weights(reading_gaps(placed, date, hours), width_km, width_days, width_s)
    return scored.select("station", "obs_date", "obs_hour", "value", "hour", "distance_km", "day_gap",
                         "time_gap_s", "k_distance", "k_date", "k_time")


# --- backtests ----------------------------------------------------------------------

def observed_at_targets(temps: DataFrame, targets: DataFrame) -> DataFrame:
    """Mean same-day reading of each target's station per hour: ``target_id, hour, observed``."""
    placed = targets.where(F.col("station").isNotNull()).select("target_id", "station",
                                                                F.col("target_date").alias("obs_date"))
    span = _target_span(placed.withColumnRenamed("obs_date", "target_date"))
    if span:
        temps = temps.where(F.col("obs_date").between(F.lit(span[0]), F.lit(span[1])))
    readings = (temps.where(F.col("value").isNotNull())
                .select("station", "obs_date", _hour(temps).alias("hour"), "value"))
    return (readings.join(placed, ["station", "obs_date"])
            .groupBy("target_id", "hour").agg(F.avg("value").alias("observed")))


def forecast_backtest(temps: DataFrame, stations: DataFrame, targets: DataFrame, hours=BACKTEST_HOURS,
                      width_km: float = DEFAULT_WIDTH_KM, width_days: float = DEFAULT_WIDTH_DAYS,
                      width_s: float = DEFAULT_WIDTH_S) -> DataFrame:
    """Forecasts at targets placed on stations against what the station read that hour."""
    placed = targets.where(F.col("station").isNotNull())
    fc = forecast_targets(temps, stations, placed, hours, width_km, width_days, width_s)
    pairs = fc.join(observed_at_targets(temps, placed), ["target_id", "hour"]).where(F.col("temp").isNotNull())
    return pairs.select("target_id", "hour", F.col("temp").alias("forecast"), "observed",
                        (F.col("temp") - F.col("observed")).alias("error"))


def width_grid_search(temps: DataFrame, stations: DataFrame, targets: DataFrame, hours=BACKTEST_HOURS,
                      width_km=GRID_WIDTH_KM, width_days=GRID_WIDTH_DAYS, width_s=GRID_WIDTH_S) -> DataFrame:
    """Backtest mean absolute error of every combination of widths in a grid.

    All combinations share one pass over the readings: each factor of the
    product is expanded over its own widths only where it is computed.
    """
    placed = targets.where(F.col("station").isNotNull())
    fc = forecast_grid(temps, stations, placed, hours, width_km, width_days, width_s)
    pairs = fc.join(observed_at_targets(temps, placed), ["target_id", "hour"]).where(F.col("temp").isNotNull())
    scores = pairs.groupBy("width_km", "width_days", "width_s").agg(
        F.count(F.lit(1)).alias("n_pairs"), F.avg(F.abs(F.col("temp") - F.col("observed"))).alias("mae"))
    combos = temps.sparkSession.createDataFrame(
        [tuple(map(float, c)) for c in itertools.product(width_km, width_days, width_s)],
        "width_km double, width_days double, width_s double")
    out = combos.join(scores, ["width_km", "width_days", "width_s"], "left")
    return out.select("width_km", "width_days", "width_s",
                      F.coalesce("n_pairs", F.lit(0)).cast("bigint").alias("n_pairs"), "mae")


def best_widths(grid: DataFrame) -> DataFrame:
    """The combination with the smallest error; ties go to the smaller widths."""
    return (grid.where(F.col("mae").isNotNull())
            .orderBy("mae", "width_km", "width_days", "width_s").limit(1)
            .select("width_km", "width_days", "width_s", "mae", "n_pairs"))


def compare_methods(temps: DataFrame, stations: DataFrame, targets: DataFrame, hours=BACKTEST_HOURS) -> DataFrame:
    """How far multiplied and added kernels miss what stations read, on the pairs that both can forecast.

    One row per method, 'product' and 'additive': ``n_pairs``, ``mae`` and
    ``bias`` (positive when too warm); both null without pairs.
    """
    placed = targets.where(F.col("station").isNotNull())
    product, added = (make(temps, stations, placed, hours).withColumnRenamed("temp", name)
                      for make, name in ((forecast_targets, "product"), (forecast_targets_additive, "additive")))
    pairs = product.join(added, ["target_id", "hour"]).join(observed_at_targets(temps, placed), ["target_id", "hour"]).dropna()
    # A single row, also without pairs.
    scores = pairs.agg(F.count("*").alias("n_pairs"), F.array(*[
        F.struct(F.lit(name).alias("method"), F.avg(F.abs(F.col(name) - F.col("observed"))).alias("mae"),
                 F.avg(F.col(name) - F.col("observed")).alias("bias")) for name in ("product", "additive")]).alias("scores"))
    return scores.select("n_pairs", F.explode("scores").alias("s")).select("s.method", "n_pairs", "s.mae", "s.bias")


# --- straight from deliveries ---------------------------------------------------------

def forecast_from_deliveries(lines: DataFrame, stations: DataFrame, lat: float = DEFAULT_LAT, lon: float = DEFAULT_LON,
                             hours=DEFAULT_HOURS) -> DataFrame:
    """Forecast the day after the latest temperature delivery from the delivered lines alone: ``forecast_date, hour, temp``.

    ``stations`` is the register with the delivered lines merged in.  There are
    no rows without a usable reading.
    """
    arrived = F.floor(F.unix_micros(F.max("received_at")) / 86_400_000_000).cast("int")
    last = lines.where(F.col("file_kind") == "temperature").agg(F.date_from_unix_date(arrived).alias("day")).collect()[0].day
    date = (last or dt.date(1970, 1, 1)) + dt.timedelta(days=1)
    found = kernel_forecast(parse_temperature_lines(lines), stations, lat, lon, date, hours)
    return found.select(F.lit(date).alias("forecast_date"), "hour", "temp")

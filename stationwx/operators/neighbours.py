"""Stations beside their neighbours: daily comparison, filled gaps and breaks in a record.

Neighbours are the stations within a radius, found by a grid and not by
comparing all pairs.  The grid lies in space, not on the map: stations are points on a
sphere, cut into cubes as wide as the radius.  Two stations
within the radius are no farther apart in a straight line, so they lie in the same cube
or in two that touch.  The date line and the poles need no rule of their own.

Means over neighbours gather one row per station and day by day.  The pairs grow with
the square of the number of stations, and so do not leave the tasks: each has
whole days, and weighs a block of stations against another at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationwx.functions.geo import EARTH_RADIUS_KM, distances_km, haversine_km
from stationwx.functions.numeric import exact, ratio
from stationwx.operators.quality import station_coordinate_issues
from stationwx.operators.temperature import daily_extremes
from stationwx.sources.sinks import materialize

RADIUS_KM = 150.0
# What a task holds at once: rows of whole days, values of a table of stations by days, and stations weighed against as many others.
ROWS_AT_ONCE, VALUES_AT_ONCE, STATIONS_AT_ONCE = 1_000_000, 4_000_000, 1024
# Rows for each station and month that are sent to every task: some 100 MB in all.
BROADCAST_ROWS = 2_000_000
# A station's regression on its neighbours needs this many days with both.
MIN_FITTED_DAYS = 30
# Yearly differences needed to look for a break, and the spread under which they count as equal.
MIN_BREAK_YEARS, EQUAL_SPREAD = 10, 1e-9


def placeable_stations(stations: DataFrame) -> DataFrame:
    """Stations whose coordinates show where they are: ``station, lat, lon``."""
    return stations.join(station_coordinate_issues(stations).select("station"), "station", "left_anti").select("station", "lat", "lon")


def _cubes(places: DataFrame, edge_km: float, touching: bool) -> DataFrame:
    """``places`` with the cube that each lies in as ``x, y, z``, or all cubes that touch it."""
    lat, lon = F.radians("lat"), F.radians("lon")
    at = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    found = places.select("*", *[F.floor(c * (EARTH_RADIUS_KM / edge_km)).alias(name) for name, c in at.items()])
    for name in at if touching else ():
        found = found.withColumn(name, F.explode(F.array(*[F.col(name) + step for step in (-1, 0, 1)])))
    return found


def places_within(places: DataFrame, others: DataFrame, radius_km: float = RADIUS_KM) -> DataFrame:
    """All pairs of a place and one of ``others`` at most ``radius_km`` apart, with ``distance_km``.

    Both have ``lat`` and ``lon``; the other's columns come with the prefix ``other_``.
    """
    # A little wider than the radius, so that rounding can't part two places that are just within it.
    edge = radius_km * 1.001
    near = _cubes(others, edge, touching=True)
    near = near.select("x", "y", "z", *[F.col(c).alias(f"other_{c}") for c in others.columns])
    met = _cubes(places, edge, touching=False).join(near, ["x", "y", "z"]).drop("x", "y", "z")
    return met.withColumn("distance_km", haversine_km("lat", "lon", "other_lat", "other_lon")).where(F.col("distance_km") <= radius_km)


def neighbour_pairs(stations: DataFrame, radius_km: float = RADIUS_KM) -> DataFrame:
    """Each placeable station with every other one within the radius: ``station, neighbour, distance_km``."""
    places = placeable_stations(stations)
    pairs = places_within(places, places, radius_km).where("station != other_station")
    return pairs.select("station", F.col("other_station").alias("neighbour"), "distance_km")


def means_around(lat: np.ndarray, lon: np.ndarray, values: np.ndarray, radius_km: float, width_km: float) -> tuple[np.ndarray, np.ndarray]:
    """For stations (rows) and days (columns): how many others within the radius have a value, and their weighted mean.

    ``values`` is NaN where a station has none.  ``lat`` ascends: stations within the
    radius are no farther apart in latitude, so the others are not looked at.
    """
    n_days, reach = values.shape[1], np.degrees(radius_km / EARTH_RADIUS_KM) * 1.001
    present = ~np.isnan(values)
    both = np.hstack([np.where(present, values, 0.0), present])
    counts, sums = np.zeros(values.shape), np.zeros(both.shape)
    for start in range(0, len(lat), STATIONS_AT_ONCE):
        own = slice(start, min(start + STATIONS_AT_ONCE, len(lat)))
        first, last = np.searchsorted(lat, [lat[own][0] - reach, lat[own][-1] + reach])
        for other_start in range(first, last, STATIONS_AT_ONCE):
            others = slice(other_start, min(other_start + STATIONS_AT_ONCE, last))
            distance = distances_km(lat[own, None], lon[own, None], lat[None, others], lon[None, others])
            near = (distance <= radius_km) & (np.arange(own.start, own.stop)[:, None] != np.arange(others.start, others.stop))
            counts[own] += near.astype(float) @ both[others, n_days:]
            sums[own] += np.where(near, np.exp(-(distance / width_km) ** 2), 0.0) @ both[others]
    return counts, np.divide(sums[:, :n_days], sums[:, n_days:], out=np.full(values.shape, np.nan), where=counts > 0)


def whole_days(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows in order of ``obs_date``, many at once, without parting those of a day."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.num_rows
        if size >= ROWS_AT_ONCE:
            rows = pa.Table.from_batches(held)
            dates = rows.column("obs_date").to_numpy()
            # The last day may go on in the next batch.
            whole = int(np.searchsorted(dates, dates[-1]))
            if whole:
                yield rows.slice(0, whole)
                held = rows.slice(whole).to_batches()
                size -= whole
    if size:
        yield pa.Table.from_batches(held)


def neighbour_means(daily: DataFrame, value: str, radius_km: float = RADIUS_KM, width_km: float | None = None) -> DataFrame:
    """``daily`` with the number of neighbours that have a value on that day, and their mean, weighted by distance.

    ``daily`` has at most one row per station and day, with the station's ``lat`` and
    ``lon``; where ``value`` is null, the row only asks for its neighbours.  It's dealt out by day, so each
    task has whole days.  Adds ``n_neighbours`` and ``neighbour_mean`` (null without neighbours), and drops the place.
    """
    kept = [c for c in daily.columns if c not in ("lat", "lon")]

    def weigh(days: pa.Table) -> pa.Table:
        column = lambda name: days.column(name).to_numpy()
        _, firsts, station = np.unique(column("station"), return_index=True, return_inverse=True)
        lat, lon = column("lat")[firsts], column("lon")[firsts]
        order = np.argsort(lat, kind="stable")
        station = np.argsort(order)[station]
        dates, day = np.unique(column("obs_date"), return_inverse=True)
        values = column(value).astype(float)
        counts, means = np.zeros(len(day)), np.zeros(len(day))
        # The rows lie in order of the day.
        step = max(1, VALUES_AT_ONCE // len(order))
        for first in range(0, len(dates), step):
            rows = slice(*np.searchsorted(day, [first, first + step]))
            table = np.full((len(order), min(step, len(dates) - first)), np.nan)
            at = station[rows], day[rows] - first
            table[at] = values[rows]
            found = means_around(lat[order], lon[order], table, radius_km, width_km or radius_km)
            counts[rows], means[rows] = (side[at] for side in found)
        return days.select(kept).append_column("n_neighbours", pa.array(counts.astype(np.int64))).append_column(
            "neighbour_mean", pa.array(means, from_pandas=True))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for days in whole_days(batches):
            yield from weigh(days).to_batches()

    schema = daily.select(kept).schema.add("n_neighbours", "long").add("neighbour_mean", "double")
    return daily.repartition("obs_date").sortWithinPartitions("obs_date").mapInArrow(run, schema)


def placed_daily_midranges(temps: DataFrame, stations: DataFrame) -> DataFrame:
    """Daily extremes and midranges of the stations that can be placed, with their ``lat`` and ``lon``."""
    return daily_extremes(temps).join(placeable_stations(stations), "station")


def neighbour_check(temps: DataFrame, stations: DataFrame, radius_km: float = RADIUS_KM) -> DataFrame:
    """Each station's daily midrange beside the weighted mean of its neighbours' on that day.

    A day on which no neighbour has data is left out.
    """
    daily = placed_daily_midranges(temps, stations).select("station", "obs_date", "midrange", "lat", "lon")
    return neighbour_means(daily, "midrange", radius_km).where("n_neighbours > 0").withColumnRenamed("neighbour_mean", "neighbour_temp")


def daily_midranges(temps: DataFrame, stations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Daily midranges of the stations that can be placed, and each station's ``normal`` for every calendar month that it observed.

    The normal is the mean over all days of that month in all years.  Its rows also
    have the place, and the ``first`` and ``last`` day of the month's data.
    """
    places = placeable_stations(stations)
    daily = materialize(daily_extremes(temps).join(places.select("station").distinct(), "station").select("station", "obs_date", "midrange"), "daily-midranges")
    # Twice the midrange is the sum of two readings, which is exact.
    monthly = daily.groupBy("station", F.month("obs_date").alias("month")).agg(
        ratio(F.sum(exact(F.col("midrange") * 2)), F.count("*") * 2).alias("normal"), F.min("obs_date").alias("first"), F.max("obs_date").alias("last"))
    return daily, materialize(monthly.join(places.dropDuplicates(["station"]), "station"), "monthly-normals")


class Network:
    """All stations with data in order of latitude, with their normals: a few numbers each, which every task looks up."""

    def __init__(self, normals: pa.Table) -> None:
        column = lambda name: normals.column(name).to_numpy()
        self.station, rows, which = np.unique(column("station"), return_index=True, return_inverse=True)
        self.lat, self.lon = column("lat")[rows], column("lon")[rows]
        self.normal = np.full((len(rows), 12), np.nan)
        self.normal[which, column("month") - 1] = column("normal")
        self.first, self.last = np.full(len(rows), np.datetime64("9999-12-31")), np.full(len(rows), np.datetime64("0001-01-01"))
        np.minimum.at(self.first, which, column("first"))
        np.maximum.at(self.last, which, column("last"))
        self.by_lat = np.argsort(self.lat, kind="stable")

    def beside_neighbours(self, station: np.ndarray, day: np.ndarray, midrange: np.ndarray, dates: np.ndarray, radius_km: float, unbroken: bool) -> pa.RecordBatch:
        """The anomalies of some days, given by their place in ``dates``, with the mean of the neighbours' on that day."""
        values = np.full((len(self.station), len(dates)), np.nan)
        values[np.searchsorted(self.station, station), day] = midrange
        values, order = values[self.by_lat], self.by_lat
        anomalies = values - self.normal[order][:, dates.astype("datetime64[M]").astype(int) % 12]
        _, means = means_around(self.lat[order], self.lon[order], anomalies, radius_km, radius_km)
        wanted = (self.first[order, None] <= dates) & (dates <= self.last[order, None]) if unbroken else ~np.isnan(anomalies + means)
        at_day, at = np.nonzero(wanted.T)
        return pa.RecordBatch.from_arrays(
            [pa.array(self.station[order[at]]), pa.array(dates[at_day]), *[pa.array(x[at, at_day], from_pandas=True) for x in (values, anomalies, means)]],
            ["station", "obs_date", "midrange", "anomaly", "neighbour_mean"])


def neighbour_anomalies(daily: DataFrame, normals: DataFrame, radius_km: float = RADIUS_KM, unbroken: bool = False) -> DataFrame:
    """Daily midranges with their ``anomaly`` against the normal, and ``neighbour_mean``, that of the neighbours on the same day.

    Days on which a station or all its neighbours have no data are left out; or, if
    ``unbroken``, each station has all days from its first to its last, with nulls.
    Only the midranges are dealt out, by ranges of days: places, normals
    and missing days are added in the tasks, whose sums by year or station then are few.
    """
    network = daily.sparkSession.sparkContext.broadcast(Network(normals.toArrow()))
    if unbroken:
        # Days without any data at all have a row as well.
        every = normals.agg(F.explode(F.sequence(F.min("first"), F.max("last"))).alias("obs_date"))
        daily = daily.union(every.select(F.lit(None).cast("long"), "obs_date", F.lit(None).cast("double")))

    def weigh(days: pa.Table) -> Iterator[pa.RecordBatch]:
        dates, day = np.unique(days.column("obs_date").to_numpy(), return_inverse=True)
        known = days.column("station").is_valid().to_numpy()
        station, midrange = (days.column(c).fill_null(0).to_numpy() for c in ("station", "midrange"))
        # The rows lie in order of the day.
        step = max(1, VALUES_AT_ONCE // len(network.value.station))
        for first in range(0, len(dates), step):
            rows = slice(*np.searchsorted(day, [first, first + step]))
            held = known[rows]
            yield network.value.beside_neighbours(
                station[rows][held], day[rows][held] - first, midrange[rows][held], dates[first:first + step], radius_km, unbroken)

    return daily.repartitionByRange("obs_date").sortWithinPartitions("obs_date").mapInArrow(
        lambda batches: (found for days in whole_days(batches) for found in weigh(days)),
        "station long, obs_date date, midrange double, anomaly double, neighbour_mean double")


def sent_if_small(table: DataFrame) -> DataFrame:
    """A written table, sent to all tasks if it has few enough rows, so that what it is joined with stays where it is."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def fitted_slopes(beside: DataFrame) -> DataFrame:
    """How far each station's anomaly follows that of its neighbours: the least-squares line through zero.

    0 where too few days have both, or the neighbours never deviate.
    """
    a, b = F.col("anomaly"), F.col("neighbour_mean")
    enough = (F.count("*") >= MIN_FITTED_DAYS) & (F.sum(b * b) > 0)
    return beside.where(a.isNotNull() & b.isNotNull()).groupBy("station").agg(
        F.when(enough, ratio(F.sum(a * b), F.sum(b * b))).otherwise(0.0).alias("slope"))


def gap_filled_daily(temps: DataFrame, stations: DataFrame, radius_km: float = RADIUS_KM) -> DataFrame:
    """An unbroken daily series for each station, from its first day with data to its last.

    ``source`` tells where ``temp`` comes from: ``observed``, ``neighbours`` (the
    normal and what the neighbours' anomaly suggests), ``normal`` where they
    have no data either, or ``none`` in a calendar month that the station never observed.
    """
    daily, normals = daily_midranges(temps, stations)
    beside = materialize(neighbour_anomalies(daily, normals, radius_km, unbroken=True).drop("anomaly"), "neighbour-anomalies")
    every = beside.withColumn("month", F.month("obs_date")).join(sent_if_small(normals.select("station", "month", "normal")), ["station", "month"], "left")
    slopes = materialize(fitted_slopes(every.withColumn("anomaly", F.col("midrange") - F.col("normal"))), "slopes")
    every = every.join(sent_if_small(slopes), "station", "left")
    estimate = F.col("normal") + F.coalesce("slope", F.lit(0.0)) * F.coalesce("neighbour_mean", F.lit(0.0))
    source = (F.when(F.col("midrange").isNotNull(), "observed").when(F.col("normal").isNull(), "none")
              .when(F.col("neighbour_mean").isNotNull(), "neighbours").otherwise("normal"))
    return every.select("station", "obs_date", F.coalesce("midrange", estimate).alias("temp"), source.alias("source"))


def record_breaks(temps: DataFrame, stations: DataFrame, radius_km: float = RADIUS_KM) -> DataFrame:
    """The year in which each station's record most likely jumps against its neighbours.

    The yearly means of the difference to the neighbours are standardised.  Of all ways to
    cut them in two, the statistic is largest where both parts stay farthest from the common
    mean.  A station has one row a year here, so its windows are bounded by the calendar.
    """
    beside = neighbour_anomalies(*daily_midranges(temps, stations), radius_km)
    yearly = beside.groupBy("station", F.year("obs_date").alias("year")).agg(
        F.avg(F.col("anomaly") - F.col("neighbour_mean")).alias("v"))
    return most_likely_breaks(yearly)


def most_likely_breaks(yearly: DataFrame) -> DataFrame:
    """The break of each station's series ``station, year, v``; short or constant series have none."""
    station = Window.partitionBy("station")
    so_far = station.orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    n, k = F.col("n_years"), F.col("k")
    series = yearly.withColumns({"n_years": F.count("*").over(station), "mean": F.avg("v").over(station), "spread": F.stddev_samp("v").over(station)})
    series = series.where((n >= MIN_BREAK_YEARS) & (F.col("spread") > EQUAL_SPREAD)).withColumn("z", (F.col("v") - F.col("mean")) / F.col("spread"))
    # Each year against those before it, which are k.
    cut = series.withColumns({"k": F.count("*").over(so_far), "z_before": F.sum("z").over(so_far), "z_all": F.sum("z").over(station),
                              "v_before": F.sum("v").over(so_far), "v_all": F.sum("v").over(station)}).where(k > 0)
    mean_before, mean_after = F.col("z_before") / k, (F.col("z_all") - F.col("z_before")) / (n - k)
    scored = cut.select("station", n, F.col("year").alias("break_year"), (k * mean_before**2 + (n - k) * mean_after**2).alias("statistic"),
                        ((F.col("v_all") - F.col("v_before")) / (n - k) - F.col("v_before") / k).alias("shift"))
    # Of equal statistics, up to rounding, the first year counts.
    best = F.max_by(F.struct("n_years", "break_year", "statistic", "shift"), F.struct(F.round("statistic", 9), -F.col("break_year")))
    return scored.groupBy("station").agg(best.alias("best")).select(
        "station", "best.n_years", F.col("best.break_year").cast("int").alias("break_year"), "best.statistic", "best.shift")

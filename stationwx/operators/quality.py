"""Data-quality jobs: current versions of readings, repeat reports, orphans, bad coordinates.

Readings are a bag: a station, date and time can arrive several times, as
exact repeats or as corrections with another value and a later load time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

READING_KEY = ("station", "obs_date", "obs_time")
READING_COLUMNS = ("station", "obs_date", "obs_time", "value", "quality", "loaded_at")


def version_preference(arrival: str = "loaded_at") -> Column:
    """An ordered struct whose minimum is the preferred version of a key.

    Latest arrival first, then the largest value (null lowest), then quality
    in text order (null last); the version's own fields follow as payload.
    """
    return F.struct(
        (-F.unix_micros(arrival)).alias("arrival_rank"),
        F.col("value").isNull().alias("value_missing"),
        (-F.col("value")).alias("value_rank"),
        F.col("quality").isNull().alias("quality_missing"),
        F.col("quality").alias("quality_rank"),
        F.col("value").alias("value"),
        F.col("quality").alias("quality"),
        F.col(arrival).alias(arrival))


def latest_versions(versions: DataFrame, key=READING_KEY, arrival: str = "loaded_at",
                    count_as: str | None = None) -> DataFrame:
    """One row per key: the preferred version, optionally with the number of versions.

    An aggregation, not a window: the partial step before the shuffle keeps
    one version per key and task, so a key repeated millions of times never
    lands whole in one task.  Nulls in a key form one key value.
    """
    aggs = [F.min(version_preference(arrival)).alias("_best")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    best = versions.groupBy(*key).agg(*aggs)
    extra = [count_as] if count_as else []
    return best.select(*key, "_best.value", "_best.quality", f"_best.{arrival}", *extra)


def current_readings(readings: DataFrame) -> DataFrame:
    """The current reading of each station, date and time, with its number of versions."""
    return latest_versions(readings.select(*READING_COLUMNS), count_as="n_versions").select(
        *READING_COLUMNS, F.col("n_versions").cast("bigint"))


def reading_history(readings: DataFrame) -> DataFrame:
    """Every version of each reading with the time it was valid: ``valid_from`` its arrival, ``valid_to`` the next one's.

    ``valid_to`` is null for the current version.  Versions that arrived
    together leave one, the preferred.  Repeats fold before the versions of a key are put in order.
    """
    versions = latest_versions(readings.withColumn("valid_from", F.col("loaded_at")), (*READING_KEY, "valid_from"))
    later = Window.partitionBy(*READING_KEY).orderBy("valid_from")
    return versions.select(*READING_KEY, "value", "quality", "valid_from", F.lead("valid_from").over(later).alias("valid_to"))


def readings_as_of(history: DataFrame, time: dt.datetime | Column) -> DataFrame:
    """The readings as they were known at a time, from ``reading_history``."""
    at = time if isinstance(time, Column) else F.lit(time)
    known = (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    return history.where(known).select(*READING_KEY, "value", "quality", F.col("valid_from").alias("loaded_at"))


def duplicate_reading_groups(readings: DataFrame) -> DataFrame:
    """Keys read more than once: exact repeats told apart from conflicting values.

    Two aggregations, each with a partial step before its shuffle: exact
    repeats fold into one row with a count, then rows fold per key.
    """
    distinct_rows = readings.groupBy(*READING_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    groups = distinct_rows.groupBy(*READING_KEY).agg(
        F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct_rows"),
        F.count_distinct("value").alias("n_values"),
        F.min("loaded_at").alias("first_loaded"), F.max("loaded_at").alias("last_loaded"))
    return groups.where(F.col("n_rows") > 1).select(
        *READING_KEY, F.col("n_rows").cast("bigint"), F.col("n_distinct_rows").cast("bigint"),
        F.col("n_values").cast("bigint"), "first_loaded", "last_loaded")


def orphan_readings(temps: DataFrame, precip: DataFrame, stations: DataFrame) -> DataFrame:
    """Readings whose station is missing from the register, per kind and station.

    Readings are folded per station before the anti-join, so the join sees
    one row per station and kind instead of every reading.
    """
    def per_station(readings: DataFrame, kind: str) -> DataFrame:
        return readings.groupBy("station").agg(
            F.count(F.lit(1)).alias("n_rows"), F.min("obs_date").alias("first_date"),
            F.max("obs_date").alias("last_date")).withColumn("kind", F.lit(kind))

    folded = per_station(temps, "temperature").unionByName(per_station(precip, "precipitation"))
    orphans = folded.join(stations.select("station"), "station", "left_anti")
    return orphans.select("kind", "station", "n_rows", "first_date", "last_date")


def station_coordinate_issues(stations: DataFrame) -> DataFrame:
    """Stations that cannot be placed: missing, placeholder zeros, or out of range."""
    lat, lon = F.col("lat"), F.col("lon")
    issue = (F.when(lat.isNull() | lon.isNull(), F.lit("missing"))
             .when((lat == 0) & (lon == 0), F.lit("placeholder_zero"))
             .when(F.isnan(lat) | F.isnan(lon) | ~lat.between(-90, 90) | ~lon.between(-180, 180),
                   F.lit("out_of_range")))
    return (stations.withColumn("issue", issue).where(F.col("issue").isNotNull())
            .select("station", "station_name", "lat", "lon", "issue"))

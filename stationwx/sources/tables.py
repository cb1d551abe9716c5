"""Declared schemas and readers of the loaded weather tables.

Every reader applies a declared schema instead of inferring one, so that a
file with a drifted type fails at the scan rather than deep inside a job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

STATIONS_SCHEMA = T.StructType([
    T.StructField("station", T.LongType()),
    T.StructField("station_name", T.StringType()),
    T.StructField("height_m", T.DoubleType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("elevation_m", T.DoubleType()),
    T.StructField("active_from", T.DateType()),
    T.StructField("active_to", T.DateType()),
])

REGION_STATIONS_SCHEMA = T.StructType([
    T.StructField("county", T.StringType()),
    T.StructField("station", T.LongType()),
    T.StructField("station_name", T.StringType()),
])

READINGS_SCHEMA = T.StructType([
    T.StructField("station", T.LongType()),
    T.StructField("obs_date", T.DateType()),
    T.StructField("obs_time", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("quality", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])

DELIVERY_LINES_SCHEMA = T.StructType([
    T.StructField("delivery_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("file_kind", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

FORECAST_TARGETS_SCHEMA = T.StructType([
    T.StructField("target_id", T.LongType()),
    T.StructField("place_name", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("target_date", T.DateType()),
    T.StructField("station", T.LongType()),
])

SCHEMAS = {
    "stations": STATIONS_SCHEMA,
    "region_stations": REGION_STATIONS_SCHEMA,
    "temperature_readings": READINGS_SCHEMA,
    "precipitation_readings": READINGS_SCHEMA,
    "delivery_lines": DELIVERY_LINES_SCHEMA,
    "forecast_targets": FORECAST_TARGETS_SCHEMA,
}


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one Parquet table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


class WeatherTables:
    """The weather tables of one folder holding ``<name>.parquet`` tables."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path(name), name)

    @property
    def stations(self) -> DataFrame:
        return self.table("stations")

    @property
    def region_stations(self) -> DataFrame:
        return self.table("region_stations")

    @property
    def temperature(self) -> DataFrame:
        return self.table("temperature_readings")

    @property
    def precipitation(self) -> DataFrame:
        return self.table("precipitation_readings")

    @property
    def delivery_lines(self) -> DataFrame:
        return self.table("delivery_lines")

    @property
    def forecast_targets(self) -> DataFrame:
        return self.table("forecast_targets")

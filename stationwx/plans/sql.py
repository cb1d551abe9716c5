"""The SQL surface: the weather tables as named views, and parameterised statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

VIEW_NAMES = ("temperature_readings", "precipitation_readings", "stations", "region_stations")

# Distinct stations with a reading above a threshold, per month of a range of
# years.  The year bounds become date bounds so the filter reaches the scan.
WARM_STATION_COUNT_STATEMENT = """
SELECT year(obs_date) AS year,
       month(obs_date) AS month,
       COUNT(DISTINCT station) AS n_stations
FROM temperature_readings
WHERE value > :threshold
  AND obs_date >= make_date(:first_year, 1, 1)
  AND obs_date < make_date(:last_year + 1, 1, 1)
GROUP BY year(obs_date), month(obs_date)
ORDER BY n_stations DESC, year, month
"""

# An example of a question users ask over the views: each county's stations
# with their number of readings and first and last day.  Readings are folded
# per station before they meet the (small) station and list views.
STATION_ACTIVITY_STATEMENT = """
WITH per_station AS (
  SELECT station, COUNT(*) AS n_readings, MIN(obs_date) AS first_date, MAX(obs_date) AS last_date
  FROM temperature_readings
  GROUP BY station
), members AS (
  SELECT DISTINCT county, station FROM region_stations
)
SELECT m.county, p.station, s.station_name, p.n_readings, p.first_date, p.last_date
FROM per_station p
JOIN members m ON m.station = p.station
LEFT JOIN stations s ON s.station = p.station
"""


def register_views(spark: SparkSession, **tables: DataFrame) -> None:
    """Expose DataFrames to SQL under the given names."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def run_sql(spark: SparkSession, statement: str, args: dict | None = None) -> DataFrame:
    """Run a statement with named parameters (``:name``) bound as values, not pasted text."""
    return spark.sql(statement, args=args or {})


def monthly_warm_station_count_sql(spark: SparkSession, readings: DataFrame, threshold: float = 10.0,
                                   first_year: int = 1950, last_year: int = 2014) -> DataFrame:
    """The monthly distinct warm-station count, answered in SQL over a named view."""
    register_views(spark, temperature_readings=readings)
    return run_sql(spark, WARM_STATION_COUNT_STATEMENT,
                   {"threshold": float(threshold), "first_year": int(first_year), "last_year": int(last_year)})

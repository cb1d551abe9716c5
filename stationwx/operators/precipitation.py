"""Precipitation jobs: daily and monthly totals, wettest days, hot-and-wet screens.

Totals are exact sums of one-decimal values (see ``functions.numeric``); a
day or month whose readings are all 0.0 has total 0.0 and is present.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationwx.functions.calendar import in_years, with_calendar
from stationwx.functions.numeric import exact_sum
from stationwx.operators.temperature import station_max, valued, within


def daily_total(precip: DataFrame) -> DataFrame:
    """Precipitation per station and day: ``station, obs_date, daily_precip``."""
    return valued(precip).groupBy("station", "obs_date").agg(exact_sum("value").alias("daily_precip"))


def station_max_daily_total(precip: DataFrame) -> DataFrame:
    """Each station's wettest day total."""
    return daily_total(precip).groupBy("station").agg(F.max("daily_precip").alias("max_daily_precip"))


def station_monthly_total(precip: DataFrame, first_year: int | None = 1993,
                          last_year: int | None = 2016) -> DataFrame:
    """Precipitation per station and month within a range of years."""
    return (with_calendar(valued(in_years(precip, first_year, last_year)))
            .groupBy("year", "month", "station")
            .agg(exact_sum("value").alias("monthly_precip")))


def hot_wet_stations(temps: DataFrame, precip: DataFrame, temp_band=(25.0, 30.0),
                     precip_band=(100.0, 200.0)) -> DataFrame:
    """Stations whose all-time maximum and wettest day both lie in their bands.

    Both sides are reduced to one row per station and screened before they
    meet, so the join sees only the few stations that pass both screens.
    """
    hot = within(station_max(temps), "max_temp", *temp_band)
    wet = within(station_max_daily_total(precip), "max_daily_precip", *precip_band)
    return hot.join(wet, "station").select("station", "max_temp", "max_daily_precip")


def hot_wet_readings(temps: DataFrame, precip: DataFrame, temp_band=(25.0, 30.0),
                     precip_band=(100.0, 200.0)) -> DataFrame:
    """Each in-band temperature reading taken on a station-day whose precipitation is in band.

    The precipitation side is aggregated per station-day and screened first;
    repeated temperature readings stay repeated.
    """
    wet_days = within(daily_total(precip), "daily_precip", *precip_band)
    hot = within(valued(temps), "value", *temp_band).select("station", "obs_date", F.col("value").alias("temp"))
    return hot.join(wet_days, ["station", "obs_date"]).select("station", "obs_date", "temp", "daily_precip")

"""Station summaries that combine temperature and precipitation.

Both sides are aggregated to the same key before they meet in a full outer
join, so the join works on one row per key and side; a missing side has
null values and zero days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationwx.functions.calendar import with_calendar
from stationwx.functions.numeric import exact_sum
from stationwx.operators.precipitation import daily_total
from stationwx.operators.temperature import monthly_mean_column, station_month_days


def station_monthly_climate(temps: DataFrame, precip: DataFrame) -> DataFrame:
    """Per station and month: mean temperature and its days, precipitation total and its days."""
    temp = station_month_days(temps).select(
        "year", "month", "station", monthly_mean_column().alias("mean_temp"),
        F.col("n_days").alias("n_temp_days"))
    wet = (with_calendar(daily_total(precip)).groupBy("year", "month", "station")
           .agg(exact_sum("daily_precip").alias("monthly_precip"),
                F.count(F.lit(1)).alias("n_precip_days")))
    out = temp.join(wet, ["year", "month", "station"], "full")
    return out.select(F.col("year").cast("int"), F.col("month").cast("int"), "station", "mean_temp",
                      F.coalesce("n_temp_days", F.lit(0)).cast("bigint").alias("n_temp_days"),
                      "monthly_precip",
                      F.coalesce("n_precip_days", F.lit(0)).cast("bigint").alias("n_precip_days"))


def covered_monthly_means(temps: DataFrame, min_coverage: float = 0.8) -> DataFrame:
    """Station monthly mean temperatures of months with data on at least a share of their days."""
    days = F.dayofmonth(F.last_day(F.make_date("year", "month", F.lit(1))))
    months = station_month_days(temps).withColumn("coverage", F.col("n_days") / days)
    return months.where(F.col("coverage") >= min_coverage).select(
        F.col("year").cast("int"), F.col("month").cast("int"), "station", monthly_mean_column().alias("mean_temp"),
        F.col("n_days").alias("n_temp_days"), "coverage")


def station_yearly_summary(temps: DataFrame, precip: DataFrame) -> DataFrame:
    """Per station and year: extremes, mean of monthly means, days with data, precipitation."""
    months = station_month_days(temps).withColumn("mean_temp", monthly_mean_column())
    temp = months.groupBy("station", "year").agg(
        F.min("min_temp").alias("min_temp"), F.max("max_temp").alias("max_temp"),
        F.avg("mean_temp").alias("mean_temp"), F.sum("n_days").alias("n_temp_days"))
    wet = (with_calendar(daily_total(precip)).groupBy("station", "year")
           .agg(exact_sum("daily_precip").alias("total_precip"),
                F.count(F.lit(1)).alias("n_precip_days")))
    out = temp.join(wet, ["station", "year"], "full")
    return out.select("station", F.col("year").cast("int"), "min_temp", "max_temp", "mean_temp",
                      F.coalesce("n_temp_days", F.lit(0)).cast("bigint").alias("n_temp_days"),
                      "total_precip",
                      F.coalesce("n_precip_days", F.lit(0)).cast("bigint").alias("n_precip_days"))

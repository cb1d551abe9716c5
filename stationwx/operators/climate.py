"""Climate statistics of single stations: spells of hot or dry days, rainfall return levels, normal ranges.

Readings first fold to one row per station and day or year.  What a window
or array then holds is bounded by the calendar, however busy the station.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationwx.functions.calendar import in_years
from stationwx.operators.precipitation import daily_total
from stationwx.operators.temperature import daily_extremes, valued

HOT_DAY, DRY_DAY_BELOW = 25.0, 1.0
RETURN_YEARS = (2, 10, 50, 100)
MIN_YEARS = 10
EULER = 0.5772156649
DAYS = 366  # calendar days, numbered as in a leap year


def spells(days: DataFrame) -> DataFrame:
    """Runs of consecutive days that can't be extended, from one row per ``station``, ``kind`` and ``obs_date``.

    Within a run, the date and the row's number in the series grow together,
    so their difference names the run.
    """
    number = F.row_number().over(Window.partitionBy("station", "kind").orderBy("obs_date"))
    runs = days.withColumn("run", F.date_sub("obs_date", number))
    return runs.groupBy("station", "kind", "run").agg(
        F.min("obs_date").alias("first_date"), F.max("obs_date").alias("last_date"), F.count("*").alias("n_days")).drop("run")


def hot_and_dry_spells(temps: DataFrame, precip: DataFrame, hot_day: float = HOT_DAY, dry_day_below: float = DRY_DAY_BELOW) -> DataFrame:
    """Every run of hot days and of dry days of each station: ``station, kind, first_date, last_date, n_days``."""
    hot = valued(temps).groupBy("station", "obs_date").agg(F.max("value").alias("high")).where(F.col("high") >= hot_day)
    dry = daily_total(precip).where(F.col("daily_precip") < dry_day_below)
    kind = lambda days, name: days.select("station", F.lit(name).alias("kind"), "obs_date")
    return spells(kind(hot, "hot").union(kind(dry, "dry")))


def gumbel_fit(maxima: DataFrame) -> DataFrame:
    """Location and scale of a Gumbel distribution for each station's ``maximum`` values, by their order-weighted sums.

    Weighting each value with its rank tells how far large values stand out,
    without being led by a single one as the variance would be.
    """
    rank = F.row_number().over(Window.partitionBy("station").orderBy("maximum"))
    n = F.count("*")
    moments = maxima.withColumn("rank", rank).groupBy("station").agg(
        n.alias("n_years"), F.avg("maximum").alias("m"), (F.sum(F.col("maximum") * (F.col("rank") - 1)) / (n * F.nullif(n - 1, F.lit(0)))).alias("b"))
    scale = (2 * F.col("b") - F.col("m")) / math.log(2)
    return moments.select("station", "n_years", (F.col("m") - EULER * scale).alias("location"), scale.alias("scale"))


def rainfall_return_levels(precip: DataFrame, return_years: tuple[int, ...] = RETURN_YEARS, min_years: int = MIN_YEARS) -> DataFrame:
    """The daily rainfall that each station should reach once in so many years: ``station, return_years, n_years, level_mm``."""
    maxima = daily_total(precip).groupBy("station", F.year("obs_date").alias("year")).agg(F.max("daily_precip").alias("maximum"))
    fitted = gumbel_fit(maxima).where(F.col("n_years") >= min_years)
    factors = F.array(*[F.struct(F.lit(years).alias("years"), F.lit(-math.log(-math.log(1 - 1 / years))).alias("factor")) for years in return_years])
    return fitted.withColumn("level", F.explode(factors)).select(
        "station", F.col("level.years").cast("int").alias("return_years"), "n_years",
        (F.col("location") + F.col("scale") * F.col("level.factor")).alias("level_mm"))


def quantile(ordered: Column, share: float) -> Column:
    """The smallest value of a sorted array that at least ``share`` of its values don't exceed."""
    return F.element_at(ordered, F.greatest(F.ceil(F.size(ordered) * share), F.lit(1)).cast("int"))


def calendar_day_ranges(temps: DataFrame, first_year: int = 1950, last_year: int = 1980, days_around: int = 7) -> DataFrame:
    """The low, middle and high midrange that is normal at each station on each day of the year.

    A day's values are those of all the years, also of the days around it; the
    year is a circle.  They are the exact 10th, 50th and 90th percentiles.
    """
    number = F.dayofyear(F.make_date(F.lit(2000), F.month("obs_date"), F.dayofmonth("obs_date")))
    values = daily_extremes(in_years(temps, first_year, last_year)).groupBy("station", number.alias("number")).agg(
        F.collect_list("midrange").alias("own"))
    # Every day of the year, as neighbours may have values where the day itself has none.
    days = values.select("station").distinct().select("station", F.explode(F.sequence(F.lit(1), F.lit(DAYS))).alias("number"))
    every = days.join(values, ["station", "number"], "left")
    # The ends of the year once more on the other side.
    turns = F.filter(F.array(*[F.col("number") + turn for turn in (-DAYS, 0, DAYS)]), lambda place: place.between(1 - days_around, DAYS + days_around))
    near = Window.partitionBy("station").orderBy("place").rangeBetween(-days_around, days_around)
    found = (every.withColumn("place", F.explode(turns)).withColumn("values", F.array_sort(F.flatten(F.collect_list("own").over(near))))
             .where((F.col("place") == F.col("number")) & (F.size("values") > 0)))
    date = F.date_add(F.make_date(F.lit(2000), F.lit(1), F.lit(1)), F.col("number") - 1)
    return found.select("station", F.month(date).alias("month"), F.dayofmonth(date).alias("day"), F.size("values").cast("long").alias("n_values"),
                        *[quantile(F.col("values"), share).alias(name) for name, share in (("p10", 0.1), ("p50", 0.5), ("p90", 0.9))])

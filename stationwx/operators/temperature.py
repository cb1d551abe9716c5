"""Temperature jobs: yearly extremes, threshold counts, daily and monthly statistics.

All of them take the readings table (``station, obs_date, obs_time, value,
quality, loaded_at``) as it was loaded: a bag in which repeats and
corrections count as readings.  Null values are left out.  Results are
unsorted unless ordering is the point; ``ordered`` and ``top`` sort last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationwx.functions.calendar import days_in_month, in_years, with_calendar
from stationwx.functions.numeric import exact, exact_midrange, ratio


def valued(readings: DataFrame) -> DataFrame:
    """Readings with a value."""
    return readings.where(F.col("value").isNotNull())


def above(readings: DataFrame, threshold: float) -> DataFrame:
    """Readings strictly above a threshold (null values never pass)."""
    return readings.where(F.col("value") > F.lit(float(threshold)))


def within(df: DataFrame, column: str, low: float, high: float) -> DataFrame:
    """Rows whose column lies in an inclusive band."""
    return df.where(F.col(column).between(float(low), float(high)))


def ordered(df: DataFrame, keys: list[str], descending: bool = False) -> DataFrame:
    """Sort a whole result on keys, the remaining columns breaking ties."""
    rest = [c for c in df.columns if c not in keys]
    key_cols = [F.col(k).desc() if descending else F.col(k).asc() for k in keys]
    return df.orderBy(*key_cols, *[F.col(c).asc() for c in rest])


def top(df: DataFrame, keys: list[str], descending: bool = True, n: int = 20) -> DataFrame:
    """The first n rows of a sorted result, planned as a bounded top-k."""
    return ordered(df, keys, descending).limit(n)


def _station_text_struct(value: str = "value") -> Column:
    # Ties between stations are broken on the station id as text: for maxima
    # the id that sorts last wins, for minima the one that sorts first.
    return F.struct(F.col(value).alias("v"), F.col("station").cast("string").alias("s"))


def yearly_extremes(temps: DataFrame, first_year: int | None = 1950, last_year: int | None = 2014) -> DataFrame:
    """One row per year and kind ('max', 'min'): the extreme value and its station.

    Readings fold to one row per year and station by plain extremes, which
    needs no sort; only those rows are compared together with their station.
    """
    per_station = (with_calendar(valued(in_years(temps, first_year, last_year)))
                   .groupBy("year", "station").agg(F.max("value").alias("hi"), F.min("value").alias("lo")))
    per_year = per_station.groupBy("year").agg(
        F.max(_station_text_struct("hi")).alias("hi"), F.min(_station_text_struct("lo")).alias("lo"))
    stacked = per_year.select("year", F.explode(F.array(
        F.struct(F.lit("max").alias("kind"), F.col("hi").alias("x")),
        F.struct(F.lit("min").alias("kind"), F.col("lo").alias("x")))).alias("e"))
    return stacked.select(
        F.col("year").cast("int").alias("year"),
        F.col("e.kind").alias("kind"),
        F.col("e.x.s").cast("bigint").alias("station"),
        F.col("e.x.v").cast("double").alias("value"))


def yearly_extreme(temps: DataFrame, kind: str, first_year: int | None = 1950,
                   last_year: int | None = 2014) -> DataFrame:
    """One kind of the yearly extremes: ``year, station, value``."""
    return (yearly_extremes(temps, first_year, last_year)
            .where(F.col("kind") == kind).select("year", "station", "value"))


def yearly_range(temps: DataFrame, first_year: int | None = 1950, last_year: int | None = 2014) -> DataFrame:
    """Lowest and highest value of each year with data, without stations."""
    return (with_calendar(valued(in_years(temps, first_year, last_year)))
            .groupBy("year")
            .agg(F.min("value").alias("min_temp"), F.max("value").alias("max_temp"))
            .select(F.col("year").cast("int"), "min_temp", "max_temp"))


def yearly_extreme_readings(temps: DataFrame, first_year: int | None = 1950,
                            last_year: int | None = 2014) -> DataFrame:
    """Every reading equal to its year's highest or lowest value, ties and repeats kept.

    The per-year extremes hold one row per year of the range, a proven bound,
    so they are broadcast and joined back to the readings map-side: no window
    over a whole year's readings, and no shuffle of the readings at all.
    """
    readings = with_calendar(valued(in_years(temps, first_year, last_year)))
    extremes = readings.groupBy("year").agg(F.max("value").alias("hi"), F.min("value").alias("lo"))
    joined = readings.join(F.broadcast(extremes), "year")
    joined = joined.where((F.col("value") == F.col("hi")) | (F.col("value") == F.col("lo")))
    kinds = F.filter(F.array(F.when(F.col("value") == F.col("hi"), F.lit("max")),
                             F.when(F.col("value") == F.col("lo"), F.lit("min"))),
                     lambda k: k.isNotNull())
    return joined.select(
        F.col("year").cast("int").alias("year"), F.explode(kinds).alias("kind"),
        "station", F.col("value").cast("double"))


def monthly_count_above(temps: DataFrame, threshold: float = 10.0, first_year: int | None = 1950,
                        last_year: int | None = 2014) -> DataFrame:
    """Readings above the threshold per year and month; months without any are absent."""
    return (with_calendar(above(in_years(temps, first_year, last_year), threshold))
            .groupBy("year", "month").agg(F.count(F.lit(1)).alias("n_readings")))


def station_monthly_count_above(temps: DataFrame, threshold: float = 10.0, first_year: int | None = 1950,
                                last_year: int | None = 2014) -> DataFrame:
    """Readings above the threshold per year, month and station."""
    return (with_calendar(above(in_years(temps, first_year, last_year), threshold))
            .groupBy("year", "month", "station").agg(F.count(F.lit(1)).alias("n_readings")))


def monthly_stations_above(temps: DataFrame, threshold: float = 10.0, first_year: int | None = 1950,
                           last_year: int | None = 2014) -> DataFrame:
    """Exact number of distinct stations with a reading above the threshold, per month."""
    per_station = (with_calendar(above(in_years(temps, first_year, last_year), threshold))
                   .select("year", "month", "station").distinct())
    return per_station.groupBy("year", "month").agg(F.count(F.lit(1)).alias("n_stations"))


def approx_monthly_stations_above(temps: DataFrame, threshold: float = 10.0, first_year: int | None = 1950,
                                  last_year: int | None = 2014, relative_error: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the distinct stations above the threshold, per month.

    One aggregation with fixed-size sketches as buffers: memory per month does
    not grow with the data.  At ``relative_error=0.01`` the 5% bound is five
    standard errors away; small counts are exact through the sparse encoding.
    """
    return (with_calendar(above(in_years(temps, first_year, last_year), threshold))
            .groupBy("year", "month")
            .agg(F.greatest(F.lit(1), F.approx_count_distinct("station", relative_error))
                 .cast("bigint").alias("n_stations")))


def daily_extremes(temps: DataFrame) -> DataFrame:
    """Lowest and highest value of each station and day with data, and their midpoint."""
    return (valued(temps).groupBy("station", "obs_date")
            .agg(F.min("value").alias("min_temp"), F.max("value").alias("max_temp"))
            .withColumn("midrange", exact_midrange("min_temp", "max_temp")))


def station_month_days(temps: DataFrame) -> DataFrame:
    """Per station and month: the exact sum of daily (min + max) and the number of days.

    The mean of daily midranges is ``sum / (2 * days)``: readings of one day
    weigh as one day, and a day is only counted when it has data.
    """
    daily = valued(temps).groupBy("station", "obs_date").agg(
        F.min("value").alias("lo"), F.max("value").alias("hi"),
        F.count(F.lit(1)).alias("n_readings"))
    return (with_calendar(daily)
            .groupBy("year", "month", "station")
            .agg(F.sum(exact("lo") + exact("hi")).alias("midrange_sum2"),
                 F.count(F.lit(1)).alias("n_days"),
                 F.min("lo").alias("min_temp"), F.max("hi").alias("max_temp"),
                 F.sum("n_readings").alias("n_readings")))


def monthly_mean_column(digits: int | None = None) -> Column:
    """Mean of daily midranges from ``station_month_days`` columns.

    Unrounded, a double division of the exact sum.  Rounded, an exact decimal
    quotient rounded half away from zero, so 0.25 gives 0.3 and -0.25 gives -0.3.
    """
    if digits is None:
        return ratio(F.col("midrange_sum2"), F.col("n_days") * 2)
    quotient = F.col("midrange_sum2") / (F.col("n_days") * 2).cast("decimal(20,0)")
    return F.round(quotient, digits).cast("double") + F.lit(0.0)


def station_monthly_mean(temps: DataFrame, first_year: int | None = 1960, last_year: int | None = 2014,
                         digits: int | None = None) -> DataFrame:
    """Mean monthly temperature per station: the average of the days' midranges."""
    return (station_month_days(in_years(temps, first_year, last_year))
            .select(F.col("year").cast("int"), F.col("month").cast("int"), "station",
                    monthly_mean_column(digits).alias("mean_temp")))


def top_station_monthly_means(temps: DataFrame, n: int = 20, first_year: int | None = 1960,
                              last_year: int | None = 2014) -> DataFrame:
    """The n warmest station-months, numbered from 1.

    Each task keeps its n best rows and only those cross the shuffle; numbering
    the n rows is trivial.
    """
    best = top(station_monthly_mean(temps, first_year, last_year), ["mean_temp"], n=n)
    order = [F.desc("mean_temp"), "year", "month", "station"]
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
                       "year", "month", "station", "mean_temp")


def station_max(temps: DataFrame) -> DataFrame:
    """The highest value ever read at each station."""
    return valued(temps).groupBy("station").agg(F.max("value").alias("max_temp"))


def station_temperature_records(temps: DataFrame) -> DataFrame:
    """Each station's highest and lowest value, its first and last date and how often.

    Readings are first folded per (station, value): one-decimal values give
    at most a few thousand distinct values per station, so the per-station
    step works on a small table however skewed the stations are.
    """
    per_value = valued(temps).groupBy("station", "value").agg(
        F.count(F.lit(1)).alias("n"), F.min("obs_date").alias("first_date"),
        F.max("obs_date").alias("last_date"))
    rec = F.struct("value", "first_date", "last_date", "n")
    per_station = per_value.groupBy("station").agg(F.max(rec).alias("hi"), F.min(rec).alias("lo"))
    stacked = per_station.select("station", F.explode(F.array(
        F.struct(F.lit("max").alias("kind"), F.col("hi").alias("r")),
        F.struct(F.lit("min").alias("kind"), F.col("lo").alias("r")))).alias("e"))
    return stacked.select("station", F.col("e.kind").alias("kind"), F.col("e.r.value").alias("value"),
                          F.col("e.r.first_date").alias("first_date"), F.col("e.r.last_date").alias("last_date"),
                          F.col("e.r.n").alias("n_readings"))


def station_data_coverage(temps: DataFrame) -> DataFrame:
    """Per station and month: readings, days with data and the share of calendar days covered."""
    months = station_month_days(temps)
    dim = days_in_month("year", "month")
    return months.select(
        F.col("year").cast("int"), F.col("month").cast("int"), "station",
        F.col("n_readings").cast("bigint").alias("n_readings"),
        F.col("n_days").cast("int").alias("n_days"),
        dim.alias("days_in_month"),
        ratio(F.col("n_days"), dim).alias("coverage"))

"""Regional climate: means over a region's stations, baselines and anomalies.

A region is a county of the regional station lists.  Its members are the
stations listed for it, each counted once however often it is listed; a
station listed for two counties belongs to both.  Means are nested and
unweighted: daily midrange, then the station's monthly mean, then the
plain average over the members that have data that month.

Single-region jobs filter the readings to the members with a semi-join
(the member list is small; Spark broadcasts it when its measured size
allows).  Jobs over every county at once aggregate per station first and
join the memberships to those station-level rows, so the readings
themselves never cross a join, and a station on two lists is not read twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationwx.functions.calendar import in_years, with_calendar
from stationwx.functions.numeric import exact, ratio, round_half_away
from stationwx.operators.temperature import monthly_mean_column, station_month_days, valued

DEFAULT_REGION = "Östmark"

# Decimals kept before rounding a mean to whole degrees or hundredths, so that
# exact halves carried with binary noise round away from zero (see numeric).
SETTLE_DIGITS = 10


def region_members(region_stations: DataFrame, region: str = DEFAULT_REGION) -> DataFrame:
    """The distinct stations listed for one region."""
    return region_stations.where(F.col("county") == region).select("station").distinct()


def county_members(region_stations: DataFrame) -> DataFrame:
    """Distinct (county, station) memberships of every region."""
    return region_stations.select("county", "station").distinct()


def in_region(readings: DataFrame, members: DataFrame) -> DataFrame:
    """Readings of the member stations, each reading once (a semi-join, never multiplying)."""
    return readings.join(members, "station", "left_semi")


def _year_span(*ranges):
    firsts = [r[0] for r in ranges]
    lasts = [r[1] for r in ranges]
    first = None if any(f is None for f in firsts) else min(firsts)
    last = None if any(v is None for v in lasts) else max(lasts)
    return first, last


# --- one region ----------------------------------------------------------------

def regional_monthly_precip(precip: DataFrame, region_stations: DataFrame, region: str = DEFAULT_REGION,
                            first_year: int | None = 1993, last_year: int | None = 2016) -> DataFrame:
    """Mean of the monthly totals of the region's stations that reported that month."""
    readings = valued(in_region(in_years(precip, first_year, last_year), region_members(region_stations, region)))
    per_station = (with_calendar(readings).groupBy("year", "month", "station")
                   .agg(F.sum(exact("value")).alias("total")))
    return (per_station.groupBy("year", "month")
            .agg(ratio(F.sum("total"), F.count(F.lit(1))).alias("mean_precip"))
            .select(F.col("year").cast("int"), F.col("month").cast("int"), "mean_precip"))


def station_monthly_means(temps: DataFrame, first_year: int | None, last_year: int | None) -> DataFrame:
    """Unrounded station monthly means: ``year, month, station, mean_temp``."""
    return (station_month_days(in_years(temps, first_year, last_year))
            .select(F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"),
                    "station", monthly_mean_column().alias("mean_temp")))


def regional_monthly_mean(temps: DataFrame, region_stations: DataFrame, region: str = DEFAULT_REGION,
                          first_year: int | None = 1950, last_year: int | None = 2014) -> DataFrame:
    """Unweighted mean of the members' monthly means, per year and month."""
    members = region_members(region_stations, region)
    means = station_monthly_means(in_region(temps, members), first_year, last_year)
    return means.groupBy("year", "month").agg(F.avg("mean_temp").alias("mean_temp"))


def climatology(monthly: DataFrame, baseline=(1950, 1980), fixed_divisor: int | None = None,
                keys: tuple[str, ...] = ()) -> DataFrame:
    """Long-term mean of monthly means per calendar month over the baseline years.

    With ``fixed_divisor`` the baseline is the sum divided by that number and
    rounded to whole degrees, halves away from zero.
    """
    first, last = baseline
    base = monthly.where(F.col("year").between(first, last))
    agg = base.groupBy(*keys, "month")
    if fixed_divisor is None:
        return agg.agg(F.avg("mean_temp").alias("baseline_temp"), F.count(F.lit(1)).alias("n_years"))
    return agg.agg(round_half_away(F.sum("mean_temp") / F.lit(float(fixed_divisor)), 0, settle=SETTLE_DIGITS).alias("baseline_temp"),
                   F.count(F.lit(1)).alias("n_years"))


def regional_climatology(temps: DataFrame, region_stations: DataFrame, region: str = DEFAULT_REGION,
                         baseline=(1950, 1980), fixed_divisor: int | None = None) -> DataFrame:
    """A region's baseline temperature of each calendar month."""
    monthly = regional_monthly_mean(temps, region_stations, region, *baseline)
    return climatology(monthly, baseline, fixed_divisor).select("month", "baseline_temp")


def with_baseline(monthly: DataFrame, baseline=(1950, 1980), fixed_divisor: int | None = None,
                  keys: tuple[str, ...] = ()) -> DataFrame:
    """Add each row's calendar-month baseline (null where the month has none).

    A window over the monthly table, partitioned by region and calendar
    month, so the readings behind ``monthly`` are scanned once for both the
    baseline and the values compared with it.  Each window partition holds
    one row per year.
    """
    first, last = baseline
    in_base = F.col("year").between(first, last)
    w = Window.partitionBy(*keys, "month")
    if fixed_divisor is None:
        base = F.avg(F.when(in_base, F.col("mean_temp"))).over(w)
    else:
        base = round_half_away(F.sum(F.when(in_base, F.col("mean_temp"))).over(w) / F.lit(float(fixed_divisor)),
                               0, settle=SETTLE_DIGITS)
    return monthly.withColumn("baseline_temp", base)


def monthly_anomaly(temps: DataFrame, region_stations: DataFrame, region: str = DEFAULT_REGION,
                    years=(1950, 2014), baseline=(1950, 1980), fixed_divisor: int | None = None,
                    digits: int | None = None) -> DataFrame:
    """Regional monthly mean minus the baseline of its calendar month.

    The monthly means are computed once over the union of both ranges and
    feed both the baseline and the anomalies.  Months without a baseline are
    dropped.
    """
    monthly = regional_monthly_mean(temps, region_stations, region, *_year_span(years, baseline))
    out = with_baseline(monthly, baseline, fixed_divisor).where(
        _between_years(years) & F.col("baseline_temp").isNotNull())
    anomaly = F.col("mean_temp") - F.col("baseline_temp")
    if digits is not None:
        anomaly = round_half_away(anomaly, digits, settle=SETTLE_DIGITS)
    return out.select("year", "month", anomaly.alias("anomaly"))


def _between_years(years):
    first, last = years
    cond = F.lit(True)
    if first is not None:
        cond = cond & (F.col("year") >= first)
    if last is not None:
        cond = cond & (F.col("year") <= last)
    return cond


# --- every county at once --------------------------------------------------------

def county_monthly_precip(precip: DataFrame, region_stations: DataFrame, first_year: int | None = 1993,
                          last_year: int | None = 2016) -> DataFrame:
    """Mean monthly precipitation of every county's reporting members."""
    per_station = (with_calendar(valued(in_years(precip, first_year, last_year)))
                   .groupBy("year", "month", "station").agg(F.sum(exact("value")).alias("total")))
    joined = per_station.join(county_members(region_stations), "station")
    return (joined.groupBy("county", "year", "month")
            .agg(ratio(F.sum("total"), F.count(F.lit(1))).alias("mean_precip"),
                 F.count(F.lit(1)).alias("n_stations"))
            .select("county", F.col("year").cast("int"), F.col("month").cast("int"), "mean_precip", "n_stations"))


def county_precip_anomaly(precip: DataFrame, region_stations: DataFrame, first_year: int | None = 1993,
                          last_year: int | None = 2016) -> DataFrame:
    """Every county's monthly precipitation against its own mean for that calendar month over the same years."""
    monthly = county_monthly_precip(precip, region_stations, first_year, last_year)
    out = monthly.withColumn("baseline_precip", F.avg("mean_precip").over(Window.partitionBy("county", "month")))
    return out.select("county", "year", "month", "mean_precip", "baseline_precip",
                      (F.col("mean_precip") - F.col("baseline_precip")).alias("anomaly"))


def county_monthly_mean(temps: DataFrame, region_stations: DataFrame, first_year: int | None = 1950,
                        last_year: int | None = 2014) -> DataFrame:
    """Every county's unweighted mean of its members' monthly means."""
    means = station_monthly_means(temps, first_year, last_year)
    joined = means.join(county_members(region_stations), "station")
    return joined.groupBy("county", "year", "month").agg(F.avg("mean_temp").alias("mean_temp"))


def county_climatology(temps: DataFrame, region_stations: DataFrame, baseline=(1950, 1980)) -> DataFrame:
    """Every county's baseline temperature per calendar month, with the years behind it."""
    monthly = county_monthly_mean(temps, region_stations, *baseline)
    return climatology(monthly, baseline, keys=("county",)).select("county", "month", "baseline_temp", "n_years")


def county_anomaly(temps: DataFrame, region_stations: DataFrame, years=(1950, 2014),
                   baseline=(1950, 1980)) -> DataFrame:
    """Every county's monthly mean and its anomaly against that county's baseline."""
    monthly = county_monthly_mean(temps, region_stations, *_year_span(years, baseline))
    out = with_baseline(monthly, baseline, keys=("county",)).where(
        _between_years(years) & F.col("baseline_temp").isNotNull())
    return out.select("county", "year", "month", "mean_temp",
                      (F.col("mean_temp") - F.col("baseline_temp")).alias("anomaly"))


def county_bulletin(temps: DataFrame, precip: DataFrame, region_stations: DataFrame, years=(1950, 2016), temp_normal=(1950, 1980),
                    precip_normal=(1993, 2016)) -> DataFrame:
    """Every county's month: mean temperature and precipitation, each with its difference from what is normal for that calendar month.

    A month is given if either has data; precipitation starts with the years of its normal.
    """
    monthly = county_monthly_mean(temps, region_stations, *years).join(
        county_monthly_precip(precip, region_stations, *precip_normal).drop("n_stations"), ["county", "year", "month"], "full")

    def anomaly(value: str, normal: tuple[int, int]) -> Column:
        in_normal = F.when(F.col("year").between(*normal), F.col(value))
        return F.col(value) - F.avg(in_normal).over(Window.partitionBy("county", "month"))

    return monthly.select("county", F.col("year").cast("int"), F.col("month").cast("int"), "mean_temp", anomaly("mean_temp", temp_normal).alias("temp_anomaly"),
                          "mean_precip", anomaly("mean_precip", precip_normal).alias("precip_anomaly"))


def county_trend(temps: DataFrame, region_stations: DataFrame, years=(1950, 2014), baseline=(1950, 1980)) -> DataFrame:
    """Degrees per decade by which each county warmed: the least-squares slope of its monthly anomalies.

    Every month with an anomaly counts the same; counties with fewer than two are left out.
    """
    decades = (F.col("year") + (F.col("month") - 1) / 12) / 10
    return (county_anomaly(temps, region_stations, years, baseline)
            .groupBy("county").agg(F.count("anomaly").alias("n_months"), F.regr_slope("anomaly", decades).alias("trend_per_decade"))
            .where("n_months > 1"))


def county_yearly_extremes(temps: DataFrame, region_stations: DataFrame, first_year: int | None = 1950,
                           last_year: int | None = 2014) -> DataFrame:
    """Each county's highest and lowest value of every year, with the station holding it.

    Readings fold to one row per station and year first; ties between
    stations go to the id whose text sorts last (max) or first (min).
    """
    readings = with_calendar(valued(in_years(temps, first_year, last_year)))
    per_station = readings.groupBy("year", "station").agg(F.max("value").alias("hi"), F.min("value").alias("lo"))
    joined = per_station.join(county_members(region_stations), "station")
    sid = F.col("station").cast("string")
    agg = joined.groupBy("county", "year").agg(
        F.max(F.struct(F.col("hi").alias("v"), sid.alias("s"))).alias("mx"),
        F.min(F.struct(F.col("lo").alias("v"), sid.alias("s"))).alias("mn"))
    stacked = agg.select("county", "year", F.explode(F.array(
        F.struct(F.lit("max").alias("kind"), F.col("mx").alias("x")),
        F.struct(F.lit("min").alias("kind"), F.col("mn").alias("x")))).alias("e"))
    return stacked.select("county", F.col("year").cast("int"), F.col("e.kind").alias("kind"),
                          F.col("e.x.s").cast("bigint").alias("station"), F.col("e.x.v").alias("value"))

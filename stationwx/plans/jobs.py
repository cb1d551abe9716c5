"""One entry function per job: ``job(spark, folder) -> DataFrame``.

``folder`` holds the weather tables as ``<name>.parquet``.  Jobs that write
tables or text folders put them in a new run folder under the session's
work root (``spark.checkpoint.dir``) and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationwx.operators import climate, forecast, gridded, maintenance, neighbours, precipitation, quality, regional, summary, temperature
from stationwx.plans import exports, sql
from stationwx.session import run_folder
from stationwx.sources import lines
from stationwx.sources.sinks import write_table
from stationwx.sources.tables import WeatherTables


def _t(spark: SparkSession, folder: str) -> WeatherTables:
    return WeatherTables(spark, folder)


# --- yearly extremes and threshold counts ---------------------------------------------

def yearly_temperature_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Highest and lowest reading of each year 1950-2014 with its station.

    Also written as a table and one sorted text folder per kind.
    """
    out = run_folder(spark, "yearly_temperature_extremes")
    return exports.yearly_extremes_folders(_t(spark, folder).temperature, out).select(
        "year", "kind", "station", "value")


def yearly_extreme_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Every reading equal to its year's highest or lowest value, ties and repeats kept.

    The 'max' rows are also written as a text folder.
    """
    out = run_folder(spark, "yearly_extreme_readings")
    return exports.extreme_readings_folder(_t(spark, folder).temperature, out).select(
        "year", "kind", "station", "value")


def yearly_extremes_text_export(spark: SparkSession, folder: str) -> DataFrame:
    """The yearly extremes as text lines in the tuple and named-row layouts, one folder per kind and layout."""
    return exports.yearly_extremes_lines(_t(spark, folder).temperature, run_folder(spark, "yearly_extremes_text"))


def yearly_temperature_range(spark: SparkSession, folder: str) -> DataFrame:
    """Lowest and highest value of each year 1950-2014, without stations."""
    return temperature.yearly_range(_t(spark, folder).temperature)


def monthly_readings_above_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Readings above 10 degrees per month of 1950-2014."""
    return temperature.monthly_count_above(_t(spark, folder).temperature)


def station_monthly_readings_above_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Readings above 10 degrees per station and month of 1950-2014."""
    return temperature.station_monthly_count_above(_t(spark, folder).temperature)


def monthly_readings_above_threshold_all_years(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly counts over every year present in the readings (no year range)."""
    return temperature.monthly_count_above(_t(spark, folder).temperature, first_year=None, last_year=None)


def station_monthly_readings_above_threshold_all_years(spark: SparkSession, folder: str) -> DataFrame:
    """The per-station monthly counts over every year present in the readings (no year range)."""
    return temperature.station_monthly_count_above(_t(spark, folder).temperature, first_year=None, last_year=None)


def monthly_warm_station_count(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct stations with a reading above 10 degrees per month of 1950-2014, largest first."""
    result = temperature.monthly_stations_above(_t(spark, folder).temperature)
    return temperature.ordered(result, ["n_stations"], descending=True)


def monthly_warm_station_count_sql(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct warm-station count answered by one parameterised SQL statement over a named view."""
    return sql.monthly_warm_station_count_sql(spark, _t(spark, folder).temperature)


def approx_monthly_warm_station_count(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog estimate of the distinct warm stations per month, for very large inputs."""
    result = temperature.approx_monthly_stations_above(_t(spark, folder).temperature)
    return temperature.ordered(result, ["n_stations"], descending=True)


# --- daily and monthly statistics --------------------------------------------------------

def daily_temperature_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Each station's lowest and highest value per day and their midpoint, written as a daily table."""
    result = temperature.daily_extremes(_t(spark, folder).temperature)
    return write_table(result, run_folder(spark, "daily_temperature_extremes"))


def station_monthly_mean_temperature(spark: SparkSession, folder: str) -> DataFrame:
    """Mean of daily midranges per station and month of 1960-2014."""
    return temperature.station_monthly_mean(_t(spark, folder).temperature)


def station_monthly_mean_temperature_rounded(spark: SparkSession, folder: str) -> DataFrame:
    """The station monthly means rounded to one decimal, also written as sorted text."""
    out = run_folder(spark, "station_monthly_mean_rounded")
    return exports.station_monthly_means_rounded(_t(spark, folder).temperature, out)


def gridded_monthly_temperature(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly temperature maps of 1960-2014: a value for every half-degree cell within 150 km of a station."""
    t = _t(spark, folder)
    return gridded.gridded_means(temperature.station_monthly_mean(t.temperature), t.stations)


def top_station_monthly_means(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 warmest station-months of 1960-2014."""
    return temperature.top_station_monthly_means(_t(spark, folder).temperature)


def station_max_temperature(spark: SparkSession, folder: str) -> DataFrame:
    """The highest value ever read at each station."""
    return temperature.station_max(_t(spark, folder).temperature)


def station_temperature_records(spark: SparkSession, folder: str) -> DataFrame:
    """Each station's all-time highest and lowest value, first and last day reached, and how often."""
    return temperature.station_temperature_records(_t(spark, folder).temperature)


def station_data_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Readings, days with data and share of calendar days covered per station and month."""
    return temperature.station_data_coverage(_t(spark, folder).temperature)


def station_daily_precipitation(spark: SparkSession, folder: str) -> DataFrame:
    """Exact precipitation total per station and day."""
    return precipitation.daily_total(_t(spark, folder).precipitation)


def station_max_daily_precipitation(spark: SparkSession, folder: str) -> DataFrame:
    """Each station's wettest day total."""
    return precipitation.station_max_daily_total(_t(spark, folder).precipitation)


def station_monthly_precipitation(spark: SparkSession, folder: str) -> DataFrame:
    """Exact precipitation total per station and month of 1993-2016."""
    return precipitation.station_monthly_total(_t(spark, folder).precipitation)


def station_monthly_climate(spark: SparkSession, folder: str) -> DataFrame:
    """Station months with mean temperature and precipitation total, where either exists."""
    t = _t(spark, folder)
    return summary.station_monthly_climate(t.temperature, t.precipitation)


def station_monthly_climate_min_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Station monthly mean temperatures, without months that have data on fewer than 80 % of their days."""
    return summary.covered_monthly_means(_t(spark, folder).temperature)


def station_yearly_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per station and year: extremes, mean of monthly means, days with data, precipitation."""
    t = _t(spark, folder)
    return summary.station_yearly_summary(t.temperature, t.precipitation)


def hot_wet_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Stations whose all-time maximum lies in 25-30 degrees and wettest day in 100-200 mm; also as text."""
    t = _t(spark, folder)
    return exports.hot_wet_stations(t.temperature, t.precipitation, run_folder(spark, "hot_wet_stations"))


def hot_wet_readings(spark: SparkSession, folder: str) -> DataFrame:
    """In-band temperature readings taken on in-band precipitation days of the same station; also as text."""
    t = _t(spark, folder)
    return exports.hot_wet_readings(t.temperature, t.precipitation, run_folder(spark, "hot_wet_readings"))


# --- regions ---------------------------------------------------------------------------

def region_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The readings of the default region's listed stations, each reading once."""
    t = _t(spark, folder)
    return regional.in_region(t.temperature, regional.region_members(t.region_stations))


def regional_monthly_precipitation(spark: SparkSession, folder: str) -> DataFrame:
    """Mean monthly precipitation of the default region's reporting stations, 1993-2016; also as text."""
    t = _t(spark, folder)
    return exports.regional_precipitation(t.precipitation, t.region_stations,
                                          run_folder(spark, "regional_monthly_precipitation"))


def regional_monthly_temperature(spark: SparkSession, folder: str) -> DataFrame:
    """Unweighted mean of the default region's station monthly means, 1950-2014."""
    t = _t(spark, folder)
    return regional.regional_monthly_mean(t.temperature, t.region_stations)


def regional_climatology(spark: SparkSession, folder: str) -> DataFrame:
    """The default region's 1950-1980 mean per calendar month."""
    t = _t(spark, folder)
    return regional.regional_climatology(t.temperature, t.region_stations)


def regional_climatology_fixed_divisor(spark: SparkSession, folder: str) -> DataFrame:
    """The default region's baseline as baseline sums divided by 30, in whole degrees."""
    t = _t(spark, folder)
    return regional.regional_climatology(t.temperature, t.region_stations, fixed_divisor=30)


def regional_temperature_anomaly(spark: SparkSession, folder: str) -> DataFrame:
    """The default region's monthly mean minus its calendar-month baseline, 1950-2014; also as text."""
    t = _t(spark, folder)
    return exports.regional_anomaly(t.temperature, t.region_stations,
                                    run_folder(spark, "regional_temperature_anomaly"))


def regional_temperature_anomaly_fixed_divisor(spark: SparkSession, folder: str) -> DataFrame:
    """The anomaly against the whole-degree divided-by-30 baseline, to two decimals; also as text."""
    t = _t(spark, folder)
    return exports.regional_anomaly(t.temperature, t.region_stations,
                                    run_folder(spark, "regional_temperature_anomaly_fixed"),
                                    fixed_divisor=30, digits=2)


def county_monthly_precipitation(spark: SparkSession, folder: str) -> DataFrame:
    """Mean monthly precipitation of every county's reporting members, 1993-2016."""
    t = _t(spark, folder)
    return regional.county_monthly_precip(t.precipitation, t.region_stations)


def county_precipitation_anomaly(spark: SparkSession, folder: str) -> DataFrame:
    """Every county's monthly precipitation against its 1993-2016 mean for that calendar month."""
    t = _t(spark, folder)
    return regional.county_precip_anomaly(t.precipitation, t.region_stations)


def county_climatology(spark: SparkSession, folder: str) -> DataFrame:
    """Every county's 1950-1980 baseline per calendar month, with the years behind it."""
    t = _t(spark, folder)
    return regional.county_climatology(t.temperature, t.region_stations)


def county_temperature_anomaly(spark: SparkSession, folder: str) -> DataFrame:
    """Every county's monthly mean and anomaly against its own baseline, 1950-2014."""
    t = _t(spark, folder)
    return regional.county_anomaly(t.temperature, t.region_stations)


def county_temperature_trend(spark: SparkSession, folder: str) -> DataFrame:
    """How fast each county warmed or cooled in 1950-2014, in degrees per decade."""
    t = _t(spark, folder)
    return regional.county_trend(t.temperature, t.region_stations)


def yearly_extremes_by_county(spark: SparkSession, folder: str) -> DataFrame:
    """Every county's highest and lowest value per year with its station, 1950-2014."""
    t = _t(spark, folder)
    return regional.county_yearly_extremes(t.temperature, t.region_stations)


# --- forecasts -------------------------------------------------------------------------

def station_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Great-circle distance from every placeable station to the default forecast place."""
    return forecast.station_distances(_t(spark, folder).stations)


def forecast_reading_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Audit table of one forecast: each earlier reading per hour with its gaps and kernel values."""
    t = _t(spark, folder)
    return forecast.reading_weights(t.temperature, t.stations)


def kernel_forecast_product(spark: SparkSession, folder: str) -> DataFrame:
    """Product-kernel forecast for the default place and day at hours 4-24."""
    t = _t(spark, folder)
    return forecast.kernel_forecast(t.temperature, t.stations)


def kernel_forecast_additive(spark: SparkSession, folder: str) -> DataFrame:
    """Additive-kernel forecast for the default place and day at hours 4-24."""
    t = _t(spark, folder)
    return forecast.kernel_forecast(t.temperature, t.stations, combine="sum")


def truncated_kernel_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """The product-kernel forecast without the readings so old that their weight is zero in double precision.

    Nothing with any weight is skipped, so it equals the exact forecast.
    """
    t = _t(spark, folder)
    return forecast.kernel_forecast(t.temperature, t.stations)


def forecast_report(spark: SparkSession, folder: str) -> DataFrame:
    """The forecast as labelled report lines, temperatures to two decimals."""
    t = _t(spark, folder)
    return forecast.forecast_report(forecast.kernel_forecast(t.temperature, t.stations))


def kernel_forecast_date_range(spark: SparkSession, folder: str) -> DataFrame:
    """Product-kernel forecasts for the default place on every day of July 2013."""
    t = _t(spark, folder)
    return forecast.kernel_forecast_dates(t.temperature, t.stations)


def batch_kernel_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Product-kernel forecasts for every row of the forecast targets table."""
    t = _t(spark, folder)
    return forecast.forecast_targets(t.temperature, t.stations, t.forecast_targets)


def batch_kernel_forecast_additive(spark: SparkSession, folder: str) -> DataFrame:
    """Additive-kernel forecasts for every row of the forecast targets table."""
    t = _t(spark, folder)
    return forecast.forecast_targets(t.temperature, t.stations, t.forecast_targets, combine="sum")


def forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Forecasts at targets on stations against what the station read at that hour."""
    t = _t(spark, folder)
    return forecast.forecast_backtest(t.temperature, t.stations, t.forecast_targets)


def kernel_width_grid_search(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest mean absolute error for each of 36 kernel width combinations."""
    t = _t(spark, folder)
    return forecast.width_grid_search(t.temperature, t.stations, t.forecast_targets)


def kernel_width_selection(spark: SparkSession, folder: str) -> DataFrame:
    """The kernel widths with the smallest backtest error."""
    t = _t(spark, folder)
    return forecast.best_widths(forecast.width_grid_search(t.temperature, t.stations, t.forecast_targets))


def forecast_method_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Error and bias of multiplied and of added kernels at targets on stations, on the same pairs."""
    t = _t(spark, folder)
    return forecast.compare_methods(t.temperature, t.stations, t.forecast_targets)


def forecast_from_delivered_files(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast for the default place on the day after the latest delivery, from the delivered files alone."""
    t = _t(spark, folder)
    return forecast.forecast_from_deliveries(t.delivery_lines, maintenance.register_upsert(t.stations, t.delivery_lines))


# --- stations beside their neighbours, and climate statistics -------------------------------

def station_neighbour_check(spark: SparkSession, folder: str) -> DataFrame:
    """Each station's daily temperature beside the weighted mean of its neighbours within 150 km."""
    t = _t(spark, folder)
    return neighbours.neighbour_check(t.temperature, t.stations)


def gap_filled_daily_temperature(spark: SparkSession, folder: str) -> DataFrame:
    """An unbroken daily series for each station, missing days estimated from neighbours and marked."""
    t = _t(spark, folder)
    return neighbours.gap_filled_daily(t.temperature, t.stations)


def station_record_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """The year in which each station's record most likely jumps against its neighbours."""
    t = _t(spark, folder)
    return neighbours.record_breaks(t.temperature, t.stations)


def hot_and_dry_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Every unbroken run of hot days and of dry days at each station."""
    t = _t(spark, folder)
    return climate.hot_and_dry_spells(t.temperature, t.precipitation)


def rainfall_return_levels(spark: SparkSession, folder: str) -> DataFrame:
    """The daily rainfall that each station should reach once in 2, 10, 50 and 100 years."""
    return climate.rainfall_return_levels(_t(spark, folder).precipitation)


def calendar_day_normal_range(spark: SparkSession, folder: str) -> DataFrame:
    """Low, middle and high normal temperature of each station and calendar day, 1950-1980."""
    return climate.calendar_day_ranges(_t(spark, folder).temperature)


# --- delivered lines and data quality ------------------------------------------------------

def _parse_with_quarantine(spark: SparkSession, folder: str, kind: str, columns: list[str]) -> DataFrame:
    """Judge one kind's lines once; write the rejected ones to a quarantine table, return the accepted."""
    judges = {
        "temperature": lambda df: lines.judge_reading_lines(df, time_required=True),
        "precipitation": lambda df: lines.judge_reading_lines(df, time_required=False),
        "stations": lines.judge_station_lines,
        "region": lines.judge_region_lines,
    }
    out = run_folder(spark, f"parse_{kind}_lines")
    of_kind = _t(spark, folder).delivery_lines.where(F.col("file_kind") == kind)
    judged = write_table(judges[kind](of_kind), f"{out}/judged")
    write_table(judged.where(F.col("reason").isNotNull()).select(
        "delivery_id", "line_no", "file_kind", "line", "reason"), f"{out}/rejected_delivery_lines")
    return judged.where(F.col("reason").isNull()).select(*columns)


def parse_temperature_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Valid delivered temperature lines as typed readings; rejected lines go to a quarantine table."""
    return _parse_with_quarantine(spark, folder, "temperature",
                                  ["delivery_id", "line_no", "station", "obs_date", "obs_hour", "value"])


def parse_precipitation_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Valid delivered precipitation lines as typed readings; the hour may be missing."""
    return _parse_with_quarantine(spark, folder, "precipitation",
                                  ["delivery_id", "line_no", "station", "obs_date", "obs_hour", "value"])


def parse_station_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Valid delivered station-register lines as coordinates; rejected lines go to a quarantine table."""
    return _parse_with_quarantine(spark, folder, "stations", ["delivery_id", "line_no", "station", "lat", "lon"])


def parse_region_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Valid delivered regional-list lines as (region, station) pairs."""
    return _parse_with_quarantine(spark, folder, "region", ["delivery_id", "line_no", "county", "station"])


def rejected_delivery_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivered line its kind's reader rejects, with the first failed check, as a table.

    Written beside the accepted readings of both reading kinds.
    """
    delivered = _t(spark, folder).delivery_lines
    out = run_folder(spark, "delivery_lines")
    write_table(lines.parse_temperature_lines(delivered), f"{out}/temperature_readings")
    write_table(lines.parse_precipitation_lines(delivered), f"{out}/precipitation_readings")
    return write_table(lines.rejected_delivery_lines(delivered), f"{out}/rejected_delivery_lines")


def current_temperature_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The current version of each temperature reading key, with its number of versions, as a table."""
    result = quality.current_readings(_t(spark, folder).temperature)
    return write_table(result, run_folder(spark, "current_temperature_readings"))


def current_precipitation_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The current version of each precipitation reading key, with its number of versions, as a table."""
    result = quality.current_readings(_t(spark, folder).precipitation)
    return write_table(result, run_folder(spark, "current_precipitation_readings"))


def temperature_reading_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each temperature reading with the time it was valid, written as a table.

    ``operators.quality.readings_as_of`` reads from it what was known at a time.
    """
    history = quality.reading_history(_t(spark, folder).temperature)
    return write_table(history, run_folder(spark, "temperature_reading_history"))


def duplicate_reading_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Reading keys that occur more than once, exact repeats told from conflicting values."""
    return quality.duplicate_reading_groups(_t(spark, folder).temperature)


def orphan_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings of stations missing from the register, per kind and station."""
    t = _t(spark, folder)
    return quality.orphan_readings(t.temperature, t.precipitation, t.stations)


def station_coordinate_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Stations whose coordinates are missing, placeholder zeros or out of range."""
    return quality.station_coordinate_issues(_t(spark, folder).stations)


# --- table maintenance -----------------------------------------------------------------

def readings_by_year_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """The readings written as a year-partitioned table, with per-year counts."""
    out = run_folder(spark, "readings_by_year")
    return maintenance.write_readings_by_year(_t(spark, folder).temperature, f"{out}/temperature_readings")


def delivery_ingest_upsert(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Delivered temperature lines merged into a year-partitioned readings table, latest version winning.

    The tables lie in ``out``, a new folder by default; give the same folder
    again to go on after a stop or to merge later deliveries.
    """
    t = _t(spark, folder)
    out = out or run_folder(spark, "delivery_ingest")
    return maintenance.apply_deliveries(spark, t.delivery_lines, f"{out}/temperature_readings",
                                        f"{out}/applied_deliveries", f"{out}/rejected_lines",
                                        initial_readings=t.temperature)


def precipitation_delivery_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """The station months that delivered precipitation changes, with their totals before and after.

    Also writes the merged readings, the rejected lines and all monthly totals as they now stand.
    """
    t = _t(spark, folder)
    out = run_folder(spark, "precipitation_revisions")
    maintenance.apply_deliveries(spark, t.delivery_lines, f"{out}/precipitation_readings", f"{out}/applied_deliveries",
                                 f"{out}/rejected_lines", initial_readings=t.precipitation, kind="precipitation")
    revisions = write_table(maintenance.revised_months(
        t.precipitation, maintenance.delivery_versions(t.delivery_lines, "precipitation")), f"{out}/revisions")
    published = precipitation.station_monthly_total(quality.current_readings(t.precipitation))
    write_table(maintenance.republished_totals(published, revisions), f"{out}/station_monthly_totals")
    return revisions


def county_climate_bulletin(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Every county's month beside its normals, after deliveries and corrections of both kinds are merged.

    The merged readings, rejected lines and the bulletin lie in ``out``, a new
    folder by default; given the same folder again, later deliveries are merged and the bulletin is replaced.
    """
    t = _t(spark, folder)
    out = out or run_folder(spark, "county_bulletin")
    merged = [maintenance.apply_deliveries(spark, t.delivery_lines, f"{out}/{kind}_readings", f"{out}/applied_{kind}_deliveries",
                                           f"{out}/rejected_{kind}_lines", initial_readings=readings, kind=kind)
              for kind, readings in (("temperature", t.temperature), ("precipitation", t.precipitation))]
    return write_table(regional.county_bulletin(*merged, t.region_stations), f"{out}/bulletin", replace=True)


def station_register_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered register lines merged into the station table."""
    t = _t(spark, folder)
    out = run_folder(spark, "station_register")
    write_table(maintenance.register_rejects(t.delivery_lines), f"{out}/rejected_lines")
    merged = maintenance.register_upsert(t.stations, t.delivery_lines)
    return write_table(merged, f"{out}/stations")


def region_list_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Each county's list replaced by its latest delivered list file."""
    t = _t(spark, folder)
    out = run_folder(spark, "region_lists")
    write_table(maintenance.region_rejects(t.delivery_lines), f"{out}/rejected_lines")
    return write_table(maintenance.region_list_refresh(t.region_stations, t.delivery_lines),
                       f"{out}/region_stations")


def ad_hoc_sql_over_views(spark: SparkSession, folder: str) -> DataFrame:
    """An example question in SQL over the tables registered as views."""
    t = _t(spark, folder)
    sql.register_views(spark, temperature_readings=t.temperature, precipitation_readings=t.precipitation,
                       stations=t.stations, region_stations=t.region_stations)
    return sql.run_sql(spark, sql.STATION_ACTIVITY_STATEMENT)

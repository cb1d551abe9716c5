"""Jobs that publish results: a Parquet table plus text folders in sort order.

Each result is computed once and written as a table; the text folders are
written from that table, so a second layout costs a read of the small
result, not another pass over the readings.  Text folders must not exist.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationwx.sources.sinks import plain_line, row_line, tuple_line, write_table, write_text
from stationwx.operators import precipitation, regional, temperature


def _table(df: DataFrame, folder: str) -> DataFrame:
    return write_table(df, f"{folder}/table")


def yearly_extremes_folders(temps: DataFrame, folder: str, first_year=1950, last_year=2014) -> DataFrame:
    """Yearly extremes, with one text folder per kind of ``('YEAR', (V, 'STATION'))`` lines."""
    result = _table(temperature.yearly_extremes(temps, first_year, last_year), folder)
    for kind in ("max", "min"):
        # One line per year of the range.
        write_text(result.where(F.col("kind") == kind), f"{folder}/{kind}",
                   tuple_line("year", "value", "station"), [F.col("value").desc(), F.col("year").asc()],
                   bounded=True)
    return result


def extreme_readings_folder(temps: DataFrame, folder: str, first_year=1950, last_year=2014) -> DataFrame:
    """Every extreme reading; the 'max' rows as ``Row(year=.., station=.., value=..)`` lines."""
    result = _table(temperature.yearly_extreme_readings(temps, first_year, last_year), folder)
    write_text(result.where(F.col("kind") == "max"), f"{folder}/max",
               row_line([("year", "int"), ("station", "int"), ("value", "float")]),
               [F.col("value").desc(), F.col("year").asc(), F.col("station").asc()])
    return result


def yearly_extremes_lines(temps: DataFrame, folder: str, first_year=1950, last_year=2014) -> DataFrame:
    """Both text layouts of the yearly extremes, per kind: ``kind, layout, line``.

    'tuple' lines come from the one-per-year extremes, 'row' lines from every
    extreme reading (repeats repeat).  Each (kind, layout) is also written
    as its own text folder, ordered by value descending.
    """
    tuples = temperature.yearly_extremes(temps, first_year, last_year).select(
        "kind", F.lit("tuple").alias("layout"), "value", "year", "station",
        tuple_line("year", "value", "station").alias("line"))
    rows = temperature.yearly_extreme_readings(temps, first_year, last_year).select(
        "kind", F.lit("row").alias("layout"), "value", "year", "station",
        row_line([("year", "int"), ("station", "int"), ("value", "float")]).alias("line"))
    result = _table(tuples.unionByName(rows), folder)
    for kind in ("max", "min"):
        for layout in ("tuple", "row"):
            part = result.where((F.col("kind") == kind) & (F.col("layout") == layout))
            write_text(part, f"{folder}/{kind}-{layout}", F.col("line"),
                       [F.col("value").desc(), F.col("year").asc(), F.col("station").asc()])
    return result.select("kind", "layout", "line")


def sorted_text_folder(result: DataFrame, folder: str, order_by, columns=None, bounded: bool = False) -> DataFrame:
    """Write a result as a table and as ``;``-separated text lines in the given order."""
    table = _table(result, folder)
    write_text(table, f"{folder}/text", plain_line(columns or table.columns), order_by, bounded)
    return table


def station_monthly_means_rounded(temps: DataFrame, folder: str) -> DataFrame:
    result = temperature.station_monthly_mean(temps, 1960, 2014, digits=1)
    return sorted_text_folder(result, folder, [F.col("year"), F.col("month"), F.col("station")])


def hot_wet_stations(temps: DataFrame, precip: DataFrame, folder: str) -> DataFrame:
    result = precipitation.hot_wet_stations(temps, precip)
    return sorted_text_folder(result, folder, [F.col("station").desc()])


def hot_wet_readings(temps: DataFrame, precip: DataFrame, folder: str) -> DataFrame:
    result = precipitation.hot_wet_readings(temps, precip)
    return sorted_text_folder(result, folder, [F.col("station"), F.col("obs_date"), F.col("temp")])


def regional_precipitation(precip: DataFrame, region_stations: DataFrame, folder: str,
                           region: str = regional.DEFAULT_REGION) -> DataFrame:
    result = regional.regional_monthly_precip(precip, region_stations, region)
    # One row per month of the range.
    return sorted_text_folder(result, folder, [F.col("year"), F.col("month")], bounded=True)


def regional_anomaly(temps: DataFrame, region_stations: DataFrame, folder: str,
                     region: str = regional.DEFAULT_REGION, fixed_divisor=None, digits=None) -> DataFrame:
    result = regional.monthly_anomaly(temps, region_stations, region, fixed_divisor=fixed_divisor, digits=digits)
    # One row per month of the range.
    return sorted_text_folder(result, folder, [F.col("year"), F.col("month")], bounded=True)

"""Calendar keys and date-range predicates.

Year ranges are turned into plain date bounds so that the predicate reaches
the Parquet scan as a pushed filter; ``year(obs_date) BETWEEN ..`` would not.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def year_range_predicate(date_col: str | Column, first_year: int | None, last_year: int | None) -> Column:
    """True for dates in ``first_year``..``last_year`` inclusive; either end may be open."""
    col = F.col(date_col) if isinstance(date_col, str) else date_col
    cond = F.lit(True)
    if first_year is not None:
        cond = cond & (col >= F.lit(dt.date(first_year, 1, 1)))
    if last_year is not None:
        cond = cond & (col < F.lit(dt.date(last_year + 1, 1, 1)))
    return cond


def in_years(df: DataFrame, first_year: int | None, last_year: int | None, date_col: str = "obs_date") -> DataFrame:
    """Keep rows dated within a range of years (both ends included)."""
    if first_year is None and last_year is None:
        return df
    return df.where(year_range_predicate(date_col, first_year, last_year))


def before_date(df: DataFrame, date: dt.date | str, date_col: str = "obs_date") -> DataFrame:
    """Keep rows dated strictly before a date."""
    return df.where(F.col(date_col) < F.lit(as_date(date)))


def as_date(value: dt.date | str) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def with_calendar(df: DataFrame, date_col: str = "obs_date", full: bool = False) -> DataFrame:
    """Add the integer ``year`` and ``month`` grouping keys of a date column.

    With ``full`` also ``day`` (day of month) and ``year_month`` (``yyyy-MM``).
    """
    cols = {
        "year": F.year(date_col).cast("int"),
        "month": F.month(date_col).cast("int"),
    }
    if full:
        cols["day"] = F.dayofmonth(date_col).cast("int")
        cols["year_month"] = F.date_format(date_col, "yyyy-MM")
    return df.withColumns(cols)


def days_in_month(year: str | Column, month: str | Column) -> Column:
    """Number of calendar days of a month, leap years included."""
    return F.dayofmonth(F.last_day(F.make_date(year, month, F.lit(1)))).cast("int")


def obs_hour(time_col: str | Column = "obs_time") -> Column:
    """The integer hour before the first ``:`` of a time text, null when it is not a number."""
    col = F.col(time_col) if isinstance(time_col, str) else time_col
    return _hour_text_to_int(F.substring_index(col, ":", 1))


def _hour_text_to_int(text: Column) -> Column:
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(r"^[0-9]{1,9}$"), trimmed.cast("int"))

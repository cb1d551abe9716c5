"""Writers: text folders in fixed line layouts, and written tables.

Text folders are written in sort order (a range-partitioned sort, so part
files follow one another) and never over an existing folder.  Tables are
Parquet; reading a written table back cuts the lineage of what produced it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationwx.functions.numeric import python_float_text


def _quoted(col: Column) -> Column:
    return F.concat(F.lit("'"), col.cast("string"), F.lit("'"))


def tuple_line(key: str | Column, value: str | Column, station: str | Column) -> Column:
    """``('KEY', (V, 'STATION'))``: the nested-tuple layout of the yearly extremes."""
    k = F.col(key) if isinstance(key, str) else key
    v = F.col(value) if isinstance(value, str) else value
    s = F.col(station) if isinstance(station, str) else station
    return F.concat(F.lit("("), _quoted(k), F.lit(", ("), python_float_text(v), F.lit(", "),
                    _quoted(s), F.lit("))"))


def row_line(fields: list[tuple[str, str]]) -> Column:
    """``Row(a=1, b=2.5)``: the named-row layout.  ``fields`` are (name, kind) with
    kind ``int`` (plain digits), ``float`` (shortest text with a point) or ``str`` (quoted)."""
    parts = []
    for i, (name, kind) in enumerate(fields):
        col = F.col(name)
        text = (python_float_text(col) if kind == "float"
                else _quoted(col) if kind == "str" else col.cast("string"))
        parts += [F.lit(("" if i == 0 else ", ") + name + "="), text]
    return F.concat(F.lit("Row("), *parts, F.lit(")"))


def plain_line(columns: list[str], separator: str = ";") -> Column:
    """Columns joined by a separator, nulls written as empty fields."""
    return F.concat_ws(separator, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns])


def write_text(df: DataFrame, path: str, line: Column, order_by: list[Column], bounded: bool = False) -> None:
    """Write one text line per row, in order, into a folder that must not exist yet.

    By default the rows are range-partitioned and sorted, so part files
    follow one another in order.  ``bounded`` is for results with a proven
    small size (one row per year or per month of a range): they are sorted
    in a single task into one file, which skips the sampling pass.
    """
    ordered = df.coalesce(1).sortWithinPartitions(*order_by) if bounded else df.orderBy(*order_by)
    ordered.select(line.alias("value")).write.mode("errorifexists").text(path)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, replace: bool = False,
                compression: str = "snappy", rows_per_file: int = 0) -> DataFrame:
    """Write a Parquet table and return it read back.

    The path must not exist yet, unless ``replace`` says to replace an existing table as a whole.
    Writers and readers hold many rows of a file at once, so ``rows_per_file`` (0: any number) bounds their memory where rows are large.
    """
    writer = df.write.mode("overwrite" if replace else "errorifexists").option("compression", compression).option("maxRecordsPerFile", rows_per_file)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def materialize(df: DataFrame, name: str, partition_by: list[str] | None = None, rows_per_file: int = 0) -> DataFrame:
    """Write ``df`` once as Parquet in a new folder under the work root and read it back.

    Cuts the lineage: later stages read the written files, which survive the
    loss of the executors that computed them, and several branches of a plan
    can read one result without computing it again.  They are compressed more
    tightly than tables to keep, as they share the disk with all else of the run.
    """
    from stationwx.session import run_folder
    return write_table(df, run_folder(df.sparkSession, name), partition_by, compression="zstd", rows_per_file=rows_per_file)

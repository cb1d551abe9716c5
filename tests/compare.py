"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("stations", "region_stations", "temperature_readings", "precipitation_readings", "delivery_lines",
          "forecast_targets")


def duck_rows(folder: str, statement: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(statement)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "is_finite") and not isinstance(v, float):  # Decimal
        return float(v)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, round(v, 4) + 0.0))
        elif isinstance(v, (int,)):
            out.append((1, float(v)))
        else:
            out.append((2, str(v)))
    return out


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=rel)
    return a == b


def compare(spark_df, folder: str, statement: str, rel: float = 1e-9) -> str | None:
    """None when both give the same bag of rows (columns matched by name), else a message."""
    cols, drows = duck_rows(folder, statement)
    scols = spark_df.columns
    if sorted(cols) != sorted(scols):
        return f"columns differ: spark {scols} duckdb {cols}"
    srows = [tuple(_norm(r[c]) for c in cols) for r in spark_df.collect()]
    drows = [tuple(_norm(v) for v in r) for r in drows]
    if len(srows) != len(drows):
        return f"row counts differ: spark {len(srows)} duckdb {len(drows)}"
    srows.sort(key=_sort_key)
    drows.sort(key=_sort_key)
    for a, b in zip(srows, drows):
        if not all(_close(x, y, rel) for x, y in zip(a, b)):
            return f"rows differ: spark {a} duckdb {b}"
    return None

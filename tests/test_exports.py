"""Text exports read back: exact round trips, order, and refusal to overwrite."""

import ast
import glob
import os
import re

import pytest
from pyspark.errors import AnalysisException

from stationwx.operators import temperature
from stationwx.plans import exports
from stationwx.sources.tables import WeatherTables

ROW = re.compile(r"^Row\(year=(\d+), station=(\d+), value=(-?[0-9.]+)\)$")


def _lines(spark, folder):
    # One part file per range of the sort; part names follow the order.
    out = []
    for path in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(path, encoding="utf-8") as fh:
            out += fh.read().splitlines()
    return out


def test_yearly_extremes_round_trip(spark, data_dir, tmp_path):
    t = WeatherTables(spark, f"{data_dir}/odd").temperature
    folder = str(tmp_path / "export")
    result = exports.yearly_extremes_lines(t, folder)
    for kind in ("max", "min"):
        tuples = [ast.literal_eval(line) for line in _lines(spark, f"{folder}/{kind}-tuple")]
        got = sorted((int(y), s, v) for y, (v, s) in ((y, (v, int(s))) for y, (v, s) in tuples))
        want = sorted((r.year, r.station, r.value)
                      for r in temperature.yearly_extremes(t).where(f"kind = '{kind}'").collect())
        assert got == want
        values = [v for _, (v, _) in tuples]
        assert values == sorted(values, reverse=True)
        rows = [ROW.match(line).groups() for line in _lines(spark, f"{folder}/{kind}-row")]
        got_rows = sorted((int(y), int(s), float(v)) for y, s, v in rows)
        want_rows = sorted((r.year, r.station, r.value)
                           for r in temperature.yearly_extreme_readings(t).where(f"kind = '{kind}'").collect())
        assert got_rows == want_rows
    assert result.count() == sum(len(_lines(spark, f"{folder}/{k}-{l}"))
                                 for k in ("max", "min") for l in ("tuple", "row"))
    with pytest.raises(AnalysisException):
        exports.yearly_extremes_lines(t, folder)


def test_sorted_text_folder_order(spark, data_dir, tmp_path):
    t = WeatherTables(spark, f"{data_dir}/sf0.01")
    folder = str(tmp_path / "hot_wet")
    table = exports.hot_wet_stations(t.temperature, t.precipitation, folder)
    stations = [int(line.split(";")[0]) for line in _lines(spark, f"{folder}/text")]
    assert stations == sorted(stations, reverse=True)
    assert sorted(stations) == sorted(r.station for r in table.collect())

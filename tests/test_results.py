"""What the comparison with reference SQL leaves out: the order of ordered results, and SQL over views."""

import pytest

from compare import compare
from stationwx.plans import jobs, sql


@pytest.mark.parametrize("name", [
    "monthly_warm_station_count", "monthly_warm_station_count_sql", "approx_monthly_warm_station_count"])
def test_warm_station_counts_come_largest_first(spark, data_dir, name):
    counts = [r.n_stations for r in getattr(jobs, name)(spark, f"{data_dir}/sf0.01").collect()]
    assert len(set(counts)) > 1
    assert counts == sorted(counts, reverse=True)


def test_sql_over_views_gives_the_statement_s_rows(spark, data_dir):
    folder = f"{data_dir}/odd"
    assert compare(jobs.ad_hoc_sql_over_views(spark, folder), folder, sql.STATION_ACTIVITY_STATEMENT) is None

"""Each job against its reference SQL run by DuckDB over the same tables (the odd copy: nulls, repeats)."""

import pytest

from compare import compare
from stationwx.plans import jobs
from stationwx.plans.reference_sql import available, reference_sql

NAMES = [name for name in available() if hasattr(jobs, name)]

# Jobs whose output grows with every reading times every hour run on the smallest scale.
SMALLEST = {"forecast_reading_weights"}


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, data_dir, name):
    folder = f"{data_dir}/{'sf0.001' if name in SMALLEST else 'odd'}"
    message = compare(getattr(jobs, name)(spark, folder), folder, reference_sql(name))
    assert message is None, message

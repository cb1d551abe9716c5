"""Joins that spare a large side its shuffle when the other turns out small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of a few numbers each: some 100 MB in a task's memory.
MOST_SENT = 2_000_000


def sent_if_small(table: DataFrame) -> DataFrame:
    """A written table of small rows, sent to all tasks if it has few enough; else it is joined like any other."""
    return F.broadcast(table) if table.count() <= MOST_SENT else table

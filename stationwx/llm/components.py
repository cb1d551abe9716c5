"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationwx.sources.sinks import materialize


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has two bigint columns ``a`` and ``b``; direction, repeats and
    links of a node to itself don't matter.  Returns ``node`` and ``root``
    (both bigint) for every node that occurs in a link to another node.

    Each round points every node to its smallest neighbour, follows the pointers
    to their ends and lets the links run between those, until none is left.  Only nodes
    smaller than all their neighbours remain, at most half of those with links.
    Following doubles the steps each time, so a chain of n links takes about log2(n)
    of them.  All is written to the session's shared folder, so a lost
    executor costs nothing that was done before.
    """
    links = _merged(links, materialized_as="links")
    pointers = []
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        to = _followed(materialize(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
                                   .select("node", F.least("node", "least").alias("root")), "pointers"))
        pointers.append(to)
        a = to.select(F.col("node").alias("a"), F.col("root").alias("a_root"))
        b = to.select(F.col("node").alias("b"), F.col("root").alias("b_root"))
        links = _merged(links.join(a, "a").join(b, "b").select(F.col("a_root").alias("a"), F.col("b_root").alias("b")), "links")
    if not pointers:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    # Follow the pointers of each round on from where those of the round before lead.
    found = pointers.pop()
    while pointers:
        after = found.select(F.col("node").alias("root"), F.col("root").alias("last"))
        found = pointers.pop().join(after, "root", "left").select("node", F.coalesce("last", "root").alias("root"))
    return found


def _followed(pointers: DataFrame) -> DataFrame:
    """Each node with the end of the pointers that start there."""
    while True:
        after = pointers.select(F.col("node").alias("root"), F.col("root").alias("last"))
        longer = materialize(pointers.join(after, "root").select("node", F.col("last").alias("root"), (F.col("last") != F.col("root")).alias("moved")), "pointers")
        if longer.where("moved").isEmpty():
            return pointers
        pointers = longer.drop("moved")


def _merged(links: DataFrame, materialized_as: str) -> DataFrame:
    """Each link once, smaller node first, without those of a node to itself."""
    return materialize(links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(),
                       materialized_as)

"""Connected components of an edge table, as joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.stored import stored


def components(edges: DataFrame) -> DataFrame:
    """Smallest id reachable from every id that is not itself the smallest.

    ``edges`` has two long columns ``a`` and ``b``; their direction, repeats and
    self-links do not matter. Returns ``(a, b)`` with ``b`` the smallest id of
    ``a``'s component; the smallest ids themselves have no row.

    Each step points every id at its smallest neighbour's smallest neighbour,
    so paths halve; an id's other neighbours are linked to its smallest one, so
    no connection is lost. Steps stop when every id points at a component's
    smallest id.
    """
    links = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b")
    while True:
        links = stored(links.distinct(), "links")
        lowest = stored(links.groupBy("a").agg(F.min("b").alias("low")), "lowest")
        others = links.join(lowest, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        onward = lowest.select(F.col("a").alias("low"), F.col("low").alias("next"))
        hops = lowest.join(onward, "low", "left")
        jumps = hops.select("a", F.coalesce("next", "low").alias("b"))
        if others.isEmpty() and hops.where("next is not null").isEmpty():
            return jumps
        links = jumps.unionByName(others)

"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _point_to_minimum(edges: DataFrame, with_self: bool) -> DataFrame:
    """Link the neighbours of each ``u`` to the smallest node among them and ``u``."""
    lowest = edges.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    linked = edges.join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    if with_self:
        linked = linked.unionByName(lowest.select("u", F.col("m").alias("v")))
    return linked.filter("u > v").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges (u, v)`` but the roots themselves.

    ``root`` is the smallest node of the component.  Alternates two steps until
    nothing changes: link larger neighbours to the smallest one, then smaller
    neighbours.  The rounds grow with the logarithm of the longest path, and
    each is an aggregation and a join on node ids, so no component is ever
    gathered in one task.  Needs ``spark.checkpoint.dir``.
    """
    edges = edges.filter("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct().checkpoint()
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = both.filter("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        edges = _point_to_minimum(larger, with_self=True).checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if now == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        state = now

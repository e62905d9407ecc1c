"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.storage import stored


def components(edges: DataFrame) -> DataFrame:
    """``node`` and its ``component`` for every node of ``edges`` (``a``, ``b``: long).

    Each round merges every node into its smallest neighbour and keeps only the
    edges between nodes that are still apart, so the graph shrinks by a constant
    factor a round whatever its shape. ``component`` is one of the nodes.
    Ids should not follow the order of paths in the graph; ids given out by
    hash partition don't.
    """
    edges = stored(edges.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "edges")
    merged = None
    while True:
        both = edges.union(edges.select("b", "a"))
        step = stored(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")), "merged-nodes")
        if merged is None:
            merged = step
        else:
            later = step.select(F.col("node").alias("component"), F.col("component").alias("next"))
            merged = stored(merged.join(later, "component", "left").select("node", F.coalesce("next", "component").alias("component")), "components")
        to_a = step.select(F.col("node").alias("a"), F.col("component").alias("x"))
        to_b = step.select(F.col("node").alias("b"), F.col("component").alias("y"))
        apart = edges.join(to_a, "a").join(to_b, "b").where("x != y")
        edges = stored(apart.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "edges")
        if edges.isEmpty():
            return merged

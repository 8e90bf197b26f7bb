"""Connected components of a graph held as a distributed table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fulgur.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Maps every linked node to the smallest node it can reach.

    ``edges`` has two long columns ``a`` and ``b``; repeated edges, loops and nulls are harmless.
    Returns ``node, root``, one row per node that has an edge to another node.

    Alternates "large-star" and "small-star" steps, each a grouped minimum and a join on the edge
    table: every step links a node's neighbours to its smallest neighbour, so paths shrink by
    about half. A node's neighbours meet under one key of the join, which Spark splits if they are many.
    Each step's edges are written to the shared folder, so a lost executor costs one step at most.
    """
    hi, lo = F.greatest("a", "b"), F.least("a", "b")
    edges = edges.filter(F.col("a") != F.col("b")).select(hi.alias("u"), lo.alias("v")).distinct()
    seen = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        smallest = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = both.filter("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u").select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v"))
        edges = materialize(small.filter("u != v").distinct(), "component_edges")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        seen = state

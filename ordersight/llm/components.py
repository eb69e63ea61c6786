"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import stored


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node but the roots: root is the smallest
    node reachable. `links` has the columns a and b.

    Each pass points every node at the smallest neighbour (first the larger
    neighbours, then the smaller ones), until the stars no longer change. The
    minima combine before the shuffle and attach by joins that Spark can split,
    so a node with very many neighbours does not land in one task. No links:
    an empty table.
    """
    a, b = F.col("a"), F.col("b")
    edges = stored(links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
                   .distinct(), "components")
    seen = _digest(edges)
    while seen[0]:
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("least"))
        large = (both.join(least, "node").where(F.col("root") > F.col("node"))
                 .select(F.col("root").alias("node"), F.least("node", "least").alias("root")))
        # a node that is its own minimum keeps its link to the smaller neighbours
        large = stored(large.distinct(), "components")
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = (large.join(least, "node").where(F.col("root") > F.col("least"))
                 .select(F.col("root").alias("node"), F.col("least").alias("root")))
        edges = stored(small.unionByName(least.withColumnRenamed("least", "root")).distinct(), "components")
        now = _digest(edges)
        if now == seen:
            break
        seen = now
    return edges

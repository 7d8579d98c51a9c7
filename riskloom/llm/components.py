"""Connected components of an edge table that never leaves the executors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _toward_minimum(pairs: DataFrame) -> DataFrame:
    """Point each node's listed neighbours, and the node itself, at the least of them all."""
    least = pairs.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
    joined = pairs.join(least, "node")
    moved = joined.select(F.col("other").alias("a"), F.col("least").alias("b"))
    return moved.union(least.select(F.col("node").alias("a"), F.col("least").alias("b"))).where("a <> b").distinct()


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """One row ``(node, root)`` per node of the edges; ``root`` is the least node it can reach.

    Alternates two steps until nothing changes: neighbours above a node move to the least
    neighbour, then neighbours below it do.  The number of rounds grows with the logarithm of
    the longest path.  Rows with a null end and loops count as no edge; an edge table without
    edges gives an empty result.  Each round is a checkpoint in the session's shared folder.
    """
    current = (edges.where(F.col(a) != F.col(b))
               .select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct().checkpoint())
    before = None
    while True:
        both = current.select(F.col("a").alias("node"), F.col("b").alias("other")).union(
            current.select(F.col("b").alias("node"), F.col("a").alias("other")))
        least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
        upward = (both.where("other > node").join(least, "node")
                  .select(F.col("other").alias("node"), F.col("least").alias("other")).distinct())
        current = _toward_minimum(upward).checkpoint()
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = current.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("root"))
    return current.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)

"""Connected components of a large graph, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wareflow.session import checkpoint_root


def _unsettled(links: DataFrame) -> bool:
    """True while some node has two smaller neighbours, or neighbours on both sides."""
    ends = links.where("low < high").select(F.explode(F.array(
        F.struct(F.col("low").alias("id"), F.lit(0).alias("up")), F.struct(F.col("high").alias("id"), F.lit(1).alias("up")))).alias("end"))
    nodes = ends.select("end.*").groupBy("id").agg(F.sum("up").alias("up"), F.min("up").alias("least"))
    return not nodes.where((F.col("up") > 1) | ((F.col("up") == 1) & (F.col("least") == 0))).isEmpty()


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Smallest reachable id per node, for every node named by an edge.

    ``edges`` has two long columns; direction, repeats and self-loops don't
    matter.  Returns ``id`` and ``component``.  Each round moves every neighbour
    of a node to its smallest neighbour, so a hub costs one row per edge, chains
    shrink exponentially, and rounds end when every group is a star.  Every round is
    checkpointed, so a lost executor costs one round at most.
    """
    checkpoint_root(edges.sparkSession)
    nodes = edges.select(F.least(a, b).alias("low"), F.greatest(a, b).alias("high")).where("low is not null")
    links = nodes.distinct().checkpoint()
    loops = links.where("low = high").select(F.col("high").alias("id"), F.col("low").alias("component"))
    while _unsettled(links):
        both = links.select(F.col("low").alias("u"), F.col("high").alias("v")).union(
            links.select(F.col("high").alias("u"), F.col("low").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("m").alias("low"), F.col("v").alias("high")).distinct()
        least = large.groupBy("high").agg(F.min("low").alias("m"))
        small = large.join(least, "high").select(F.explode(F.array("low", "high")).alias("high"), F.col("m").alias("low"))
        links = small.where("low < high").select("low", "high").distinct().checkpoint()
    found = links.select(F.col("high").alias("id"), F.col("low").alias("component"))
    roots = links.select(F.col("low").alias("id"), F.col("low").alias("component"))
    return found.union(roots).union(loops).groupBy("id").agg(F.min("component").alias("component"))

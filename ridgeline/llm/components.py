"""Connected components of an edge table, as a few distributed rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ridgeline.plans.lineage import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Give each node of ``edges`` (columns ``a``, ``b``) the smallest node it is connected with.

    Returns ``node``, ``component``.  Nodes are longs; null ends and loops are left out.
    Each round hangs every node's larger neighbours, then its smaller ones, on the
    smallest node in sight, until the edges form stars.  The smallest node comes from a
    pre-aggregated minimum and goes back through a join, so a node with very many
    neighbours isn't gathered in one task.
    """
    edges = checkpoint(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    seen = None
    while True:
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        larger = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        # A node without larger neighbours keeps its edge to the smallest one.
        own = low.where("low < a").select("a", F.col("low").alias("b"))
        large = larger.union(own).where("a <> b").distinct()
        small = large.groupBy("a").agg(F.min("b").alias("low"))
        hung = large.join(small, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = checkpoint(hung.union(small).distinct())
        now = edges.agg(F.count("*"), F.sum(F.hash("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            break
        seen = now
    # Stars are left: each node has one edge, to its centre.
    centres = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(centres)

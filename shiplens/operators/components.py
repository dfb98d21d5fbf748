"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiplens.operators.materialize import checkpointed


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node with a link.

    Alternating stars: each node hangs its larger neighbours on the smallest node it knows, then its
    smaller ones, until every component is one star around its smallest node.  That takes a number of
    rounds that grows with the logarithm of the longest chain.  Loops and links with a null are ignored.
    """
    edges = checkpointed(
        links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to")).distinct()
    )
    before = None
    while (now := edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "to"))).first()) != before:
        before = now
        both = edges.union(edges.select("to", "node"))
        # Saved, so that Spark can split the join of a node with very many neighbours.
        least = checkpointed(both.groupBy("node").agg(F.min("to").alias("least")))
        hung = both.join(least, "node").where("to > node").select(
            F.col("to").alias("node"), F.least("least", "node").alias("to"))
        hung = checkpointed(hung.distinct())
        least = hung.groupBy("node").agg(F.min("to").alias("least"))
        lower = hung.join(least, "node").where("to > least").select(F.col("to").alias("node"), F.col("least").alias("to"))
        edges = checkpointed(lower.union(least).distinct())
    return edges.select("node", F.col("to").alias("component"))

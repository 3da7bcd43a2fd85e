"""Connected components of a graph that is spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarebal.workspace import checkpoint


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of each node to the smallest node around it."""
    both = edges.union(edges.select("v", "u"))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("least"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every smaller neighbour of each node, and the node, to the smallest of them."""
    least = edges.groupBy("u").agg(F.min("v").alias("least"))
    moved = edges.join(least, "u").where("v > least").select(F.col("v").alias("u"), F.col("least").alias("v"))
    return moved.union(least.select("u", "least")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(`node`, `component`) for every node with a link, `component` being its smallest node.

    `edges` has two columns of one orderable type. NULLs and links of a node to itself are ignored.
    Alternating star contraction (Kiveris and others, 2014) halves long chains in each round and
    never gathers a node's neighbours in one place: minima are combined before the shuffle, and the
    joins have one row per node on one side. Each round is stored in the checkpoint folder.
    """
    a, b = (F.col(f"`{c}`") for c in edges.columns)
    stars = checkpoint(
        edges.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct()
    )
    state = F.count("*"), F.bit_xor(F.xxhash64("u", "v"))
    before, after = None, stars.agg(*state).first()
    while before != after:
        stars = checkpoint(_small_star(_large_star(stars)))
        before, after = after, stars.agg(*state).first()
    roots = stars.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)

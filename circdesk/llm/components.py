"""Connected components of a graph given as edges, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of the edges (``a``, ``b``).

    Large-star and small-star steps alternate until no edge changes: each hangs
    a node's neighbours on the smallest of them, so paths shorten quickly. Every
    round is written to the checkpoint folder, where a lost executor's share can
    be read again. Self-loops and repeated edges are allowed.
    """
    links = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        # every larger neighbour moves to the least node around
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        large = both.join(least, "a").where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b"))
        # every node and its smaller neighbours move to the least of those
        large = large.distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        moved = large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        roots = least.select("a", F.col("least").alias("b"))
        links = moved.where(F.col("a") != F.col("b")).union(roots).distinct().checkpoint()
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    singles = edges.where(F.col("a") == F.col("b")).select(F.col("a").alias("node"), F.col("a").alias("component"))
    found = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    centres = links.select(F.col("b").alias("node"), F.col("b").alias("component"))
    return found.union(centres).union(singles).groupBy("node").agg(F.min("component").alias("component"))

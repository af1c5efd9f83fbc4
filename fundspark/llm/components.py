"""Connected components of a graph of 64-bit nodes, as repeated Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from fundspark.session import reliable_checkpoint


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node of its neighbourhood."""
    both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    linked = edges.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
    return linked.where("a > b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node ``root`` of every ``node`` that has a smaller one.

    ``edges`` has long columns ``a`` and ``b`` in any direction; loops and
    repeats are ignored, nodes that are the smallest of their component have
    no row. Each round (large star, then small star) is written to the shared
    checkpoint folder, so a lost executor costs one round at most.
    """
    edges = reliable_checkpoint(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    summary = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == summary or state[0] == 0:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        summary, edges = state, reliable_checkpoint(_small_star(_large_star(edges)))

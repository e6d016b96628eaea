"""Connected components of a graph that is held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))"), F.expr("sum(cast(xxhash64(b, a) % 1000003 as long))")).first())


def connected(edges: DataFrame) -> DataFrame:
    """The smallest reachable node of every node that has an edge: (node, component).

    ``edges`` has two long columns ``a`` and ``b``; direction, repeated rows and loops
    don't matter. Alternates two rewrites until the edges stay as they are: every node
    hands its larger neighbours, then its smaller ones, to the smallest node around it.
    Only minima are gathered per node, so a node with very many edges costs no memory.
    """
    now = (
        edges.where("a <> b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    )
    before, state = None, _state(now)
    while state != before:
        both = now.union(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        now = (
            large.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b")
            .union(lowest.select("a", F.col("low").alias("b"))).distinct().checkpoint()
        )
        before, state = state, _state(now)
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        now.select("b", "b").distinct())

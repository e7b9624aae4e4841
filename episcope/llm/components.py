"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from episcope.llm.stored import stored


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Point neighbours at the smallest vertex around: the larger ones, or the smaller ones and itself."""
    around = edges.select("a", "b")
    if large:
        around = around.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = around.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
    joined = around.join(least, "a")
    if large:
        return joined.filter(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("root").alias("b"))
    moved = joined.filter(F.col("b") != F.col("root")).select(F.col("b").alias("a"), F.col("root").alias("b"))
    return moved.unionByName(least.select("a", F.col("root").alias("b")))


def connected_components(edges: DataFrame) -> DataFrame:
    """``vertex``, ``root`` for every vertex of the edges ``a``, ``b``; the root is the smallest one reachable.

    Alternates the two star operations, which need about log(n) steps for any
    graph and never gather a component in one task. Each step is stored.
    """
    def oriented(e: DataFrame) -> DataFrame:
        return (e.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                .filter(F.col("a") != F.col("b")).distinct())

    edges = stored(oriented(edges), "component-edges")
    before = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38, 0)"))).first()
        if now == before or not now[0]:
            break
        before = now
        edges = stored(oriented(_star(oriented(_star(edges, large=True)), large=False)), "component-edges")
    roots = edges.select(F.col("a").alias("vertex"), F.col("b").alias("root"))
    return roots.unionByName(roots.select(F.col("root").alias("vertex"), "root").distinct())

"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatch.llm.tables import settled


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node in ``links(a, b)``; ``root`` is the smallest node reachable.

    Alternates two steps until nothing changes. The large-star step points
    every larger neighbour of a node at the smallest node next to it, the
    small-star step does the same for the smaller neighbours. Each step is an
    aggregation and a join on the links alone, so no component is ever held
    by one task. Self-links and repeated links are allowed; an empty table
    gives an empty result.
    """
    spread = F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    edges = settled(links.where("a != b").select(*spread).distinct())
    size = _summary(edges)
    while True:
        edges = settled(_small_star(_large_star(edges)))
        after = _summary(edges)
        if after == size:
            break
        size = after
    roots = edges.select(F.col("root").alias("node"), "root").distinct()
    return edges.unionByName(roots)


def _summary(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root")), F.sum(F.hash("node", "root"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
    least = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("least"))
    # each link (node, root) hangs its larger end below the smallest neighbour of its smaller end
    return edges.join(least.withColumnRenamed("node", "root"), "root").select("node", F.col("least").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("node").agg(F.min("root").alias("least"))
    moved = edges.join(least, "node").where("root != least").select(F.col("root").alias("node"), F.col("least").alias("root"))
    return least.select("node", F.col("least").alias("root")).unionByName(moved).distinct()

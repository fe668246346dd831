"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logscope.llm.common import stored


def _to_smallest(edges: DataFrame, larger: bool) -> DataFrame:
    """Link each node's neighbours to the smallest node of its neighbourhood.

    With ``larger`` the neighbours above the node move, otherwise the node
    and its neighbours below it; alternating both keeps every component
    connected and flattens it to a star.
    """
    if larger:
        around = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        around = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    smallest = around.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    moved = around.join(smallest, "a").select(
        F.when(F.lit(larger) & (F.col("b") <= F.col("a")), None).otherwise(F.col("b")).alias("a"),
        F.col("m").alias("b"))
    if not larger:
        moved = moved.union(smallest.select("a", F.col("m").alias("b")))
    return moved.where("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node on an edge ``(a, b)``.

    The component is its smallest node. Edges and labels stay distributed; only
    a count and a checksum of each pass reach the driver. Edges with a null end
    and loops link nothing, and repeated edges count once.
    """
    edges = stored(edges.select("a", "b").where("a != b").distinct())
    before = None
    while True:
        edges = stored(_to_smallest(_to_smallest(edges, larger=True), larger=False))
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or now[0] == 0:
            break
        before = now
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(edges.select("b", "b").distinct()))

"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Per node of ``links`` (a, b: two columns of integers) its component: (node, root),
    with the smallest node of the component as root.

    Alternates two steps until the links no longer change. The first links each node's
    larger neighbours to its smallest neighbour, the second links its smaller neighbours to
    the smallest of them. Both keep the components and flatten them into stars, in a number
    of rounds that grows with the logarithm of the longest path. Every round is stored, so
    a lost executor costs one round at most. Each step emits at most one row per link.
    """
    both = lambda e: e.select("a", "b").union(e.select(F.col("b").alias("a"), F.col("a").alias("b")))
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    for turn in range(200):
        around = both(edges)
        least = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        star = around.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        star = star.where("a <> b").distinct()
        below = star.groupBy("a").agg(F.min("b").alias("m"))
        edges = stored(
            star.join(below, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")).union(below.select("a", "m")).distinct(),
            f"round-{turn}",
        )
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    else:
        raise RuntimeError("the components did not settle")
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)

"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skygrid.llm.common import saved


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (a, b): the smallest node it reaches.

    Every round, all neighbours of a node and the node itself point to the smallest of
    them.  Links shorten until each component is a star around its smallest node.  Rounds go
    on until nothing changes, and each is saved, so a lost executor repeats one at most."""
    ends = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where(F.col("a") != F.col("b")).distinct()
    stars = saved(ends, "links")
    before = None
    while True:
        # Large star: neighbours above a node point to its smallest neighbour.
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        large = both.where(F.col("b") > F.col("a")).join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        # Small star: a node's smaller neighbours, and the node, point to the smallest of them.
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct(F.col("b").alias("a"), F.col("least").alias("b")), F.struct("a", F.col("least").alias("b")))).alias("l"))
        stars = saved(small.select("l.a", "l.b").where("a != b").distinct(), "links")
        now = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = stars.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.unionByName(stars.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())

"""Connected components of a graph held in a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.session import reliable_checkpoint


def _state(edges: DataFrame) -> tuple:
    return edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of the links ``a, b``; the root is the
    smallest node reachable.  Links with a null end or to itself are ignored.

    Every round hangs the neighbours of each node on the smallest of them,
    first those above the node, then those below.  Only minima are aggregated,
    so a node with many links costs one row per task in the shuffle.
    """
    hang = lambda df: df.where("u <> v").distinct()
    edges = reliable_checkpoint(hang(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                                     .where("u is not null and v is not null")))
    before = _state(edges)
    while before[0]:
        both = edges.union(edges.select("v", "u"))
        low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        above = hang(both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")))
        low = above.groupBy("u").agg(F.min("v").alias("m"))
        below = above.join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = reliable_checkpoint(hang(below.union(low)))
        after = _state(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
        edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())

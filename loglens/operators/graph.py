"""Ranking nodes of a weighted directed graph by a damped random walk."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.session import reliable_checkpoint


def pagerank(edges: DataFrame, src: str = "src", dst: str = "dst", weight: str = "weight",
             damping: float = 0.85, tol: float = 1e-10, max_iter: int = 300,
             checkpoint_every: int = 10) -> DataFrame:
    """``node, rank``: the stationary vector of a damped weighted random walk.

    ``rank(v) = (1-d)/N + d * (sum over edges u->v of rank(u) w(u,v)/W(u)
    + sum over dangling u of rank(u)/N)``, iterated from the uniform vector
    until the L1 change is below ``tol``.  Each iteration is one distributed
    join and aggregation; one small action per iteration returns the change
    and the dangling mass.  Ranks are checkpointed every
    ``checkpoint_every`` iterations to keep the lineage short; the edges are
    checkpointed first, so what they come from is read once.
    """
    e = reliable_checkpoint(
        edges.select(F.col(src).alias("src"), F.col(dst).alias("dst"), F.col(weight).alias("w")))
    nodes = reliable_checkpoint(
        e.select(F.col("src").alias("node")).union(e.select(F.col("dst").alias("node"))).distinct()
    )
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("rank", F.lit(0.0))
    out_w = e.groupBy("src").agg(F.sum("w").alias("out_w"))
    trans = reliable_checkpoint(
        e.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("p"))
    )
    flags = reliable_checkpoint(
        nodes.join(out_w.select(F.col("src").alias("node"), F.lit(False).alias("dangling")), "node",
                   "left")
        .select("node", F.coalesce("dangling", F.lit(True)).alias("dangling"))
    )
    rank = flags.withColumn("rank", F.lit(1.0 / n)).persist()
    dangling_mass = rank.where("dangling").agg(F.sum("rank")).first()[0] or 0.0
    for i in range(1, max_iter + 1):
        contrib = (
            trans.join(rank.select(F.col("node").alias("src"), "rank"), "src")
            .groupBy("dst").agg(F.sum(F.col("rank") * F.col("p")).alias("c"))
        )
        new = flags.join(contrib.withColumnRenamed("dst", "node"), "node", "left").select(
            "node", "dangling",
            (F.lit((1 - damping) / n)
             + F.lit(damping) * (F.coalesce("c", F.lit(0.0)) + F.lit(dangling_mass / n))).alias("rank"),
        )
        new = (reliable_checkpoint(new) if i % checkpoint_every == 0 else new).persist()
        stats = new.join(rank.select("node", F.col("rank").alias("old")), "node").agg(
            F.sum(F.abs(F.col("rank") - F.col("old"))).alias("delta"),
            F.sum(F.when(F.col("dangling"), F.col("rank")).otherwise(0.0)).alias("dm"),
        ).first()
        rank.unpersist()
        rank = new
        dangling_mass = stats["dm"] or 0.0
        if stats["delta"] < tol:
            break
    return rank.select("node", "rank")

"""Sessions: runs of activity separated by more than a gap."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sessionize(hits: DataFrame, key: str, ts: str, gap_seconds: int = 1800) -> DataFrame:
    """``key, session_start, session_end, hits``: maximal runs of a key's hits
    in which each hit follows the previous one by at most ``gap_seconds``.

    Hits are first reduced to one row per (key, gap-long time bucket): two
    hits in one bucket are less than a gap apart, so a bucket never splits a
    session.  Only these bucket summaries -- at most one per gap-long
    interval of a key's activity, however many hits it has -- are ordered per
    key to join neighbouring buckets, so a very busy key is never sorted
    whole in one task.
    """
    gap = gap_seconds * 1_000_000
    micros = F.unix_micros(F.col(ts))
    pieces = hits.where(F.col(ts).isNotNull()).groupBy(key, F.floor(micros / F.lit(gap)).alias("_b")).agg(
        F.min(ts).alias("_s"), F.max(ts).alias("_e"), F.count(F.lit(1)).alias("_n")
    )
    w = Window.partitionBy(key).orderBy("_s")
    prev_end = F.lag("_e").over(w)
    starts = prev_end.isNull() | ((F.unix_micros("_s") - F.unix_micros(prev_end)) > F.lit(gap))
    numbered = pieces.withColumn("_new", starts.cast("int")).withColumn(
        "_sid", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    return numbered.groupBy(key, "_sid").agg(
        F.min("_s").alias("session_start"), F.max("_e").alias("session_end"),
        F.sum("_n").alias("hits"),
    ).drop("_sid")

"""Behaviour features: automated web clients, traffic clusters and unusual
traffic windows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.operators.sizing import broadcast_if_small
from loglens.session import reliable_checkpoint

# Words with which automated agents name themselves in a User-Agent header.
BOT_AGENT_PATTERN = "(?i)(bot|crawl|spider|slurp|scraper|fetch)"


def client_activity(hits: DataFrame, flags: Sequence[str] = ()) -> DataFrame:
    """Per client: ``hits, distinct_urls, active_minutes, peak_minute_hits,
    error_share`` from typed hits (``hit_time, url, client, status``).

    ``flags`` are boolean columns of ``hits``; each is true for a client if it is
    for any of its hits.  Hits without a time count only for the flags, and a
    client without any other hit has no row.

    Hits are first counted per (client, minute, url), partially aggregated
    map-side, and these counts are checkpointed: the hits are read once, and
    a single very busy client never reaches one task as a whole.
    """
    counts = reliable_checkpoint(
        hits.where(F.col("client").isNotNull())
        .groupBy("client", F.date_trunc("minute", "hit_time").alias("m"), "url").agg(
            F.count(F.lit(1)).alias("n"),
            F.count(F.when(F.col("status").between(400, 599), 1)).alias("err"),
            *[F.max(f).alias(f) for f in flags]))
    timed = counts.where(F.col("m").isNotNull())
    minutes = timed.groupBy("client", "m").agg(F.sum("n").alias("n"), F.sum("err").alias("err")).groupBy("client").agg(
        F.sum("n").alias("hits"), F.count(F.lit(1)).alias("active_minutes"),
        F.max("n").alias("peak_minute_hits"), F.sum("err").alias("errors"),
    )
    urls = timed.groupBy("client", "url").agg(F.count(F.lit(1)).alias("_n")).groupBy("client").agg(
        F.count(F.lit(1)).alias("distinct_urls"))
    activity = minutes.join(urls, "client").withColumn(
        "error_share", F.col("errors") / F.col("hits")).drop("errors")
    if not flags:
        return activity
    return activity.join(counts.groupBy("client").agg(*[F.max(f).alias(f) for f in flags]), "client")


def flag_bots(activity: DataFrame, declared: DataFrame | None = None, min_hits: int = 50,
              rate_per_minute: float = 4.0, peak_per_minute: int = 20,
              total_hits: int | None = None, share: float = 0.02) -> DataFrame:
    """Add ``agent_says_bot, is_bot, reason``.

    ``declared`` lists the clients whose User-Agent names a program; without it
    ``activity`` has the column ``agent_says_bot`` already.  A client is flagged when its User-Agent says so, or when it is busy
    (``min_hits``) and sustains ``rate_per_minute`` hits per active minute,
    or bursts to ``peak_per_minute`` hits within one minute, or (given
    ``total_hits``) makes at least ``share`` of all hits.
    """
    if declared is not None:
        activity = activity.join(broadcast_if_small(declared.withColumn("agent_says_bot", F.lit(True))),
                                 "client", "left")
    j = activity.withColumn("agent_says_bot", F.coalesce("agent_says_bot", F.lit(False)))
    rate = F.col("hits") / F.col("active_minutes")
    reason = (
        F.when(F.col("agent_says_bot"), F.lit("user_agent"))
        .when((F.col("hits") >= min_hits) & (rate >= rate_per_minute), F.lit("sustained_rate"))
        .when(F.col("peak_minute_hits") >= peak_per_minute, F.lit("burst"))
    )
    if total_hits:
        reason = reason.when(
            (F.col("hits") >= min_hits) & (F.col("hits") >= F.lit(share * total_hits)),
            F.lit("volume_share"))
    return j.withColumn("reason", reason).withColumn("is_bot", F.col("reason").isNotNull())


def window_anomalies(per_window: DataFrame, key: str, z_limit: float = 3.0) -> DataFrame:
    """Score each (window, key) row against the key's other windows.

    ``per_window`` has ``window_start, window_end, <key>, volume,
    retrans_ratio``.  Count, sum and sum of squares per key come from one
    partially aggregated pass; each row's mean and standard deviation are
    then those of the key's *other* windows (leave-one-out), so one extreme
    window does not hide itself by inflating the spread it is measured
    against.  ``score`` is the larger absolute z of volume and
    retransmission ratio; rows at or beyond ``z_limit`` are flagged.  A key
    with a single window has no history and scores 0.
    """
    def sums(c: str):
        v = F.col(c).cast("double")
        return [F.count(v).alias(f"{c}_n"), F.sum(v).alias(f"{c}_s"), F.sum(v * v).alias(f"{c}_ss")]

    stats = per_window.groupBy(key).agg(F.count(F.lit(1)).alias("windows"), *sums("volume"),
                                        *sums("retrans_ratio"))
    j = per_window.join(stats, key)

    def loo_z(c: str):
        x = F.col(c).cast("double")
        n = F.col(f"{c}_n") - 1
        mean = (F.col(f"{c}_s") - x) / n
        var = F.greatest((F.col(f"{c}_ss") - x * x) / n - mean * mean, F.lit(0.0))
        sd = F.greatest(F.sqrt(var), F.lit(1e-9) + F.lit(1e-6) * F.abs(mean))
        return F.when(x.isNotNull() & (n >= 1), (x - mean) / sd).otherwise(F.lit(0.0))

    out = j.select(
        "window_start", "window_end", key, "volume", "retrans_ratio", "windows",
        loo_z("volume").alias("volume_z"), loo_z("retrans_ratio").alias("retrans_z"),
    )
    score = F.greatest(F.abs("volume_z"), F.abs("retrans_z"))
    return out.withColumn("score", score).withColumn("is_anomaly", F.col("score") >= F.lit(z_limit))

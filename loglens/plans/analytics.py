"""Analytics over the web log and the traffic feed: typed loading,
sessions, referral ranking, sketches, bot flags, clusters and anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions import field, parse_compact_time, split_fields, url_host, utc_date
from loglens.operators import behaviour as B
from loglens.operators import sketches as S
from loglens.operators import traffic as T
from loglens.operators import weblog as W
from loglens.operators.graph import pagerank
from loglens.operators.sessions import sessionize
from loglens.session import job_dir, reliable_checkpoint
from loglens.sinks.tables import replace_table
from loglens.tables import read_table
from loglens.plans.weblog import _DUCK_HOST, _DUCK_SPLIT_TABS, _DUCK_TIME

# DuckDB reference forms over view url_log.
CLIENT_SESSIONS_SQL = f"""
WITH lines AS (SELECT {_DUCK_SPLIT_TABS.format(c='value')} AS f FROM url_log),
h AS (SELECT f[3] AS client, {_DUCK_TIME.format(c='f[1]')} AS t FROM lines WHERE len(f) >= 3),
g AS (
  SELECT client, t,
         CASE WHEN lag(t) OVER w IS NULL OR epoch_us(t) - epoch_us(lag(t) OVER w) > 1800000000
              THEN 1 ELSE 0 END AS new
  FROM h WHERE t IS NOT NULL
  WINDOW w AS (PARTITION BY client ORDER BY t)
),
s AS (SELECT client, t, sum(new) OVER (PARTITION BY client ORDER BY t, new DESC
                                       ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT client, min(t) AS session_start, max(t) AS session_end, count(*)::BIGINT AS hits
FROM s GROUP BY client, sid"""

URL_LOG_TYPED_LOAD_SQL = f"""
WITH lines AS (
  SELECT {_DUCK_SPLIT_TABS.format(c="regexp_replace(value, '\\r$', '')")} AS f FROM url_log
),
t AS (SELECT f, {_DUCK_TIME.format(c='f[1]')} AS t FROM lines WHERE len(f) >= 5)
SELECT t AS hit_time, f[2] AS url, {_DUCK_HOST.format(c='f[2]')} AS host, f[3] AS client,
       CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN TRY_CAST(f[4] AS INTEGER) END AS status,
       CASE WHEN f[5] <> '-' THEN f[5] END AS referer
FROM t WHERE t IS NOT NULL"""


def _log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "url_log")


def url_log_typed_load(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the web log as typed hits partitioned by day; quarantine the rest.

    One pass writes good rows under ``outcome=good/day=...`` and rejected
    lines (with their reason) under ``outcome=quarantine``, in place of what the
    table held before: a day that is no longer in the log leaves the table too.
    Returns the good rows read back from the table.
    """
    out_dir = out_dir or job_dir(spark, "url_log_typed_load")
    typed = W.typed_hits(_log(spark, base_dir))
    rows = typed.select(
        "hit_time", "url", "host", "client", "status", "referer",
        F.when(F.col("reason").isNotNull(), F.col("value")).alias("value"), "reason",
        F.when(F.col("reason").isNull(), F.lit("good")).otherwise(F.lit("quarantine")).alias("outcome"),
        F.when(F.col("reason").isNull(), utc_date("hit_time")).alias("day"),
    )
    replace_table(rows, out_dir, ["outcome", "day"])
    good = spark.read.schema(rows.schema).parquet(out_dir).where(F.col("outcome") == "good")
    return good.select("hit_time", "url", "host", "client", "status", "referer")


def client_sessions(spark: SparkSession, base_dir: str, gap_seconds: int = 1800) -> DataFrame:
    """Each client's hits cut into sessions at gaps over ``gap_seconds``."""
    f = W.log_fields(_log(spark, base_dir))
    hits = f.where(F.size("fields") >= 3).select(
        field(F.col("fields"), 2).alias("client"),
        parse_compact_time(field(F.col("fields"), 0)).alias("t"),
    )
    s = sessionize(hits, "client", "t", gap_seconds)
    return s.select("client", "session_start", "session_end", "hits")


def host_referral_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """PageRank (damping 0.85) over the weighted referer-host to host graph."""
    edges = W.referral_host_edges(_log(spark, base_dir))
    r = pagerank(edges, "from_host", "to_host", "hits")
    return r.select(F.col("node").alias("host"), "rank")


def approx_distinct_clients_per_host(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct clients per host, estimated with one HLL sketch per host."""
    f = W.log_fields(_log(spark, base_dir)).where(F.size("fields") >= 3).select(
        url_host(field(F.col("fields"), 1)).alias("host"), field(F.col("fields"), 2).alias("client"))
    est = S.approx_distinct_per_group(f, "host", "client")
    return est.select("host", F.col("approx").cast("bigint").alias("approx_clients"))


def approx_url_heavy_hitters(spark: SparkSession, base_dir: str, share: float = 0.01,
                             slack: float = 0.005) -> DataFrame:
    """URLs taking at least ``share`` of all hits, found with Misra-Gries
    summaries and counted exactly."""
    urls = W.url_lines(_log(spark, base_dir))
    hh = S.heavy_hitters(urls, "url", share, slack)
    return hh.select("url", F.col("hits").alias("approx_hits"))


def bot_client_detection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Web-log clients whose request pattern looks automated.

    Activity per address combines the web log's hits with the access log's
    requests (host and path as the target, the stamp's first 14 digits as the
    time); the access log also contributes the User-Agent each address sent.
    Columns: ``client, hits, distinct_urls, active_minutes,
    peak_minute_hits, error_share, agent_says_bot, is_bot, reason``, one row
    per client of the web log.  Each log is read once; all else comes from
    checkpointed counts.
    """
    typed = W.typed_hits(_log(spark, base_dir)).where(F.col("reason").isNull()).select(
        "client", "hit_time", "url", "status", F.lit(True).alias("in_web_log"), F.lit(False).alias("agent_says_bot"))
    acc = read_table(spark, base_dir, "access_log").withColumn("_f", split_fields("value", "|"))
    requests = acc.select(
        field(F.col("_f"), 1).alias("client"),
        parse_compact_time(F.substring(field(F.col("_f"), 0), 1, 14)).alias("hit_time"),
        F.concat_ws("", field(F.col("_f"), 2), field(F.col("_f"), 3)).alias("url"),
        F.lit(None).cast("int").alias("status"),
        F.lit(False).alias("in_web_log"),
        field(F.col("_f"), 4).rlike(B.BOT_AGENT_PATTERN).alias("agent_says_bot"),
    )
    activity = reliable_checkpoint(
        B.client_activity(typed.unionByName(requests), flags=["in_web_log", "agent_says_bot"]))
    total = activity.agg(F.sum("hits")).first()[0] or 0
    flagged = B.flag_bots(activity.where("in_web_log"), total_hits=total)
    return flagged.select("client", "hits", "distinct_urls", "active_minutes", "peak_minute_hits",
                          "error_share", "agent_says_bot", "is_bot", "reason")


def traffic_ip_clusters(spark: SparkSession, base_dir: str, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster traffic addresses by their summed measures with k-means.

    Features per address are log-scaled sums (records, sessions, packets,
    bytes up and down) and the retransmission ratio, standardised; MLlib's
    distributed k-means assigns ``cluster``.  The features are checkpointed, as
    every pass of the fit reads them.  A feed without good records has no rows.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    good = T.good_records(read_table(spark, base_dir, "traffic_feed"), keep=[])
    sums = T.totals(good, ["ip"], ["session_count", "total_packets", "retrans_packets",
                                   "up_bytes", "down_bytes"])
    feats = reliable_checkpoint(sums.select(
        "ip", "records", "session_count", "total_packets", "up_bytes", "down_bytes",
        F.when(F.col("total_packets") > 0, F.col("retrans_packets") / F.col("total_packets"))
        .otherwise(0.0).alias("retrans_ratio"),
        *[F.log1p(F.greatest(F.col(c), F.lit(0)).cast("double")).alias(f"_l_{c}")
          for c in ["records", "session_count", "total_packets", "up_bytes", "down_bytes"]],
    ))
    cols = [c for c in feats.columns if c.startswith("_l_")] + ["retrans_ratio"]
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=cols, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True),
        KMeans(featuresCol="_x", predictionCol="cluster", k=k, seed=seed),
    ])
    out = feats.withColumn("cluster", F.lit(0)) if feats.isEmpty() else pipe.fit(feats).transform(feats)
    return out.select("ip", F.col("cluster").cast("int").alias("cluster"), "records", "session_count",
                      "total_packets", "up_bytes", "down_bytes", "retrans_ratio")


def traffic_anomaly_windows(spark: SparkSession, base_dir: str, z_limit: float = 3.0) -> DataFrame:
    """Each sliding window per address scored against the address's history
    for unusual byte volume or retransmission ratio."""
    good = T.good_records(read_table(spark, base_dir, "traffic_feed")).withColumn(
        "w", T.sliding_window("timestamp"))
    per = T.totals(good, ["w", "ip"], ["total_packets", "retrans_packets", "up_bytes", "down_bytes"],
                   with_records=False)
    # read twice below: for each address's history, and to score its windows
    per_window = reliable_checkpoint(per.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "ip",
        (F.col("up_bytes") + F.col("down_bytes")).alias("volume"),
        F.when(F.col("total_packets") > 0, F.col("retrans_packets") / F.col("total_packets"))
        .alias("retrans_ratio"),
    ))
    return B.window_anomalies(per_window, "ip", z_limit)

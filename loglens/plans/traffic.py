"""Traffic jobs over ``traffic_feed``: flow records carried in a message log.

Each job skips null values, takes every (topic, partition, offset) once and
keeps records with at least 18 fields whose eight measures are integers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators import messages as M
from loglens.operators import traffic as T
from loglens.operators.merging import reduce_by_key
from loglens.operators.ranking import top_n_per_group
from loglens.session import job_dir
from loglens.tables import read_table

# DuckDB form over view traffic_feed: rows sharing a record id are copies.
TRAFFIC_REDELIVERY_DEDUP_SQL = """
SELECT DISTINCT topic, "partition", "offset", "key", "value", "timestamp", "timestampType"
FROM traffic_feed"""


def feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "traffic_feed")


def traffic_record_parse(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed flow records; bad ones go to a quarantine with their reason.

    One pass parses and writes both outcomes, partitioned by outcome; the
    good rows are read back from what was written.
    """
    out_dir = out_dir or job_dir(spark, "traffic_record_parse")
    keep = ["topic", "partition", "offset", "timestamp", "value"]
    parsed = T.parse_records(M.dedup_records(feed(spark, base_dir)), keep).withColumn(
        "outcome", F.when(F.col("reason").isNull(), F.lit("good")).otherwise(F.lit("quarantine"))
    )
    parsed.write.mode("errorifexists").partitionBy("outcome").parquet(out_dir)
    good = spark.read.parquet(out_dir).where(F.col("outcome") == "good")
    return good.select("topic", "partition", "offset", "timestamp", "event", "ip", *T.MEASURE_NAMES)


def traffic_redelivery_dedup(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each (topic, partition, offset) once, written to a table and read back."""
    out_dir = out_dir or job_dir(spark, "traffic_redelivery_dedup")
    M.dedup_records(feed(spark, base_dir)).write.mode("errorifexists").parquet(out_dir)
    return spark.read.parquet(out_dir).select(
        "topic", "partition", "offset", "key", "value", "timestamp", "timestampType"
    )


def traffic_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sums of all eight measures and record counts per (event, address) over the whole feed."""
    good = T.good_records(feed(spark, base_dir), keep=[])
    return T.totals(good, ["event", "ip"])


def traffic_batch_totals(spark: SparkSession, base_dir: str, seconds: int = 30) -> DataFrame:
    """Record counts and four measure sums per (event, address) in each
    epoch-aligned interval (30 s by default)."""
    good = T.good_records(feed(spark, base_dir)).withColumn(
        "interval_start", T.batch_interval("timestamp", seconds))
    return T.totals(good, ["interval_start", "event", "ip"],
                    ["session_count", "total_packets", "up_bytes", "down_bytes"])


def traffic_event_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly records, distinct addresses and byte sums per event type."""
    good = T.good_records(feed(spark, base_dir)).withColumn(
        "hour_start", T.batch_interval("timestamp", 3600))
    return good.groupBy("hour_start", "event").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("ip").alias("distinct_ips"),
        *T.measure_sums(["up_bytes", "down_bytes"]),
    )


def traffic_retransmission_ratio(spark: SparkSession, base_dir: str) -> DataFrame:
    """Retransmitted over total packets per address (null when no packets)."""
    good = T.good_records(feed(spark, base_dir), keep=[])
    s = T.totals(good, ["ip"], ["total_packets", "retrans_packets"], with_records=False)
    return s.withColumn(
        "ratio",
        F.when(F.col("total_packets") != 0,
               F.col("retrans_packets").cast("double") / F.col("total_packets")),
    )


def traffic_sliding_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sliding-window sums computed over the whole feed as a batch."""
    good = T.good_records(feed(spark, base_dir)).withColumn("w", T.sliding_window("timestamp"))
    s = T.totals(good, ["w", "event", "ip"], with_records=False)
    return s.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "event", "ip", *T.MEASURE_NAMES)


def traffic_top_ips_per_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """In each 180 s window ending on a multiple of 150 s, the three
    addresses per event with the most downloaded bytes."""
    good = T.good_records(feed(spark, base_dir)).withColumn("w", T.sliding_window("timestamp"))
    s = T.totals(good, ["w", "event", "ip"], ["down_bytes"], with_records=False).withColumn(
        "window_start", F.col("w.start"))
    t = top_n_per_group(s, ["window_start", "event"], [F.desc("down_bytes"), F.asc("ip")], 3)
    return t.select("window_start", "event", F.col("rank").cast("int").alias("rank"), "ip",
                    "down_bytes")


def approx_resp_delay_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of response delay per event.

    ``percentile_approx`` keeps a mergeable quantile summary per event; its
    rank error is at most ``records / accuracy``.
    """
    good = T.good_records(feed(spark, base_dir), keep=[])
    q = F.percentile_approx("resp_delay", [0.5, 0.9, 0.99], accuracy)
    agg = good.groupBy("event").agg(F.count(F.lit(1)).alias("records"), q.alias("q"))
    return agg.select("event", "records", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                      F.col("q")[2].alias("p99"))


def traffic_quarantine_reasons(spark: SparkSession, base_dir: str) -> DataFrame:
    """``reason, records``: records of the feed (each id once) that the
    traffic jobs leave out, by reason (null value, too few fields, bad number)."""
    parsed = T.dedup_parsed(T.parse_records(feed(spark, base_dir), ["topic", "partition", "offset"]))
    return parsed.where(F.col("reason").isNotNull()).groupBy("reason").agg(
        F.count(F.lit(1)).alias("records"))


def newer_record(a: tuple, b: tuple) -> tuple:
    """The record with the later time; ties go to the greater topic, partition and offset."""
    return max(a, b, key=lambda r: (r.timestamp, r.topic, r.partition, r.offset))


def traffic_latest_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """The newest good record of each event and address, wherever it stands in the feed."""
    good = T.good_records(feed(spark, base_dir), ["timestamp", *M.RECORD_ID], dedup=False)
    return reduce_by_key(good, ["event", "ip"], newer_record).select(
        "event", "ip", "timestamp", *M.RECORD_ID, *T.MEASURE_NAMES)

"""Web-log and access-log streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from loglens.functions import url_host
from loglens.operators import geo as G
from loglens.operators import weblog as W
from loglens.operators.ranking import top_n_per_group
from loglens.session import job_dir
from loglens.sinks.keyed_store import KeyedStore, SnapshotStore
from loglens.streaming.runner import run_until_done, start
from loglens.tables import read_table, stream_table


def run_host_top_urls(lines: DataFrame, checkpoint_dir: str, out_dir: str, n: int = 3,
                      trigger: dict | None = None) -> StreamingQuery:
    """Keep each host's ``n`` most visited URLs up to date.

    The stream keeps a hit count per URL in its state and, in update mode,
    hands each micro-batch only the URLs whose counts changed.  Counts never
    fall, so a URL outside a host's previous top ``n`` that did not change
    cannot enter it: the new top ``n`` is taken from the previous snapshot
    plus the changed URLs, and the full result is rewritten as a new
    snapshot after every batch.  Each micro-batch reports its lines without a URL as
    ``lines_without_url`` (see :func:`~loglens.streaming.runner.batch_reports`).
    """
    urls = W.log_fields(lines).select(F.get("fields", 1).alias("url"))
    urls = urls.observe("url_lines", F.count_if(F.col("url").isNull()).alias("lines_without_url"))
    counts = urls.where(F.col("url").isNotNull()).groupBy("url").agg(F.count(F.lit(1)).alias("hits"))
    store = SnapshotStore(out_dir)

    def write(changed: DataFrame, batch_id: int) -> None:
        # the changed URLs are used twice; without this the state would be updated twice
        changed = changed.persist()
        try:
            keep(changed, batch_id)
        finally:
            changed.unpersist()

    def keep(changed: DataFrame, batch_id: int) -> None:
        spark = changed.sparkSession
        fresh = changed.withColumn("host", url_host("url")).where(F.col("host").isNotNull()).select(
            "host", "url", "hits")
        prev = store.read(spark, before=batch_id)
        if prev is not None:
            kept = prev.select("host", "url", "hits").join(fresh.select("url"), "url", "left_anti")
            fresh = fresh.unionByName(kept)
        top = top_n_per_group(fresh, ["host"], [F.desc("hits"), F.asc("url")], n)
        store.write_batch(top.select("host", F.col("rank").cast("int").alias("rank"), "url", "hits"),
                          batch_id)

    return start(counts, write, checkpoint_dir, "update", trigger)


def stream_host_top_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top three URLs per host kept up to date over the log read as a file stream."""
    d = job_dir(spark, "stream_host_top_urls")
    run_until_done(run_host_top_urls(stream_table(spark, base_dir, "url_log"), f"{d}/checkpoint",
                                     f"{d}/out"))
    return SnapshotStore(f"{d}/out").read(spark, schema=StructType().add("host", "string").add("rank", "integer").add("url", "string").add("hits", "long"))


def run_province_counts(access_lines: DataFrame, rules: DataFrame, checkpoint_dir: str, out_dir: str,
                        trigger: dict | None = None, validate: bool = False) -> StreamingQuery:
    """Running matched-request counts per province.

    The rule table is static: it is bucketed and broadcast once (and, with
    ``validate``, checked for malformed lines and overlaps first), and each
    micro-batch of log lines is joined to it without a shuffle of the
    stream.  A line held by several rules counts under each.  Counts per
    province live in the state store.
    """
    plan = G.validate_rules(rules, min_fields=7) if validate else G.plan_buckets(rules)
    acc = G.access_addresses(access_lines).where(F.col("status") == "ok").select("ip_num")
    matched = G.range_lookup(acc, rules.select("start_num", "end_num", "province"), "ip_num",
                             "inner", plan)
    counts = matched.groupBy("province").agg(F.count(F.lit(1)).alias("requests"))
    return start(counts, KeyedStore(out_dir, ["province"]).write_batch, checkpoint_dir, "update",
                 trigger)


def stream_province_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running matched-request counts per province over the access log read as a file stream."""
    d = job_dir(spark, "stream_province_counts")
    rules = G.rule_fields(read_table(spark, base_dir, "ip_rules"))
    run_until_done(run_province_counts(stream_table(spark, base_dir, "access_log"), rules,
                                       f"{d}/checkpoint", f"{d}/out"))
    schema = StructType().add("province", "string").add("requests", "long")
    return KeyedStore(f"{d}/out", ["province"]).read(spark, schema)

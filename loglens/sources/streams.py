"""Streaming sources: landing folders, line streams and message logs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def landing_folder(spark: SparkSession, path: str, schema, fmt: str = "parquet",
                   glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Files landing in ``path`` as a stream; each new file is read once.

    Progress (which files were read) is kept in the query's checkpoint.
    """
    r = spark.readStream.format(fmt).schema(schema)
    if glob:
        r = r.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.load(path)


def text_folder(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Text files landing in ``path``: one ``value`` row per line."""
    r = spark.readStream.format("text")
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.load(path)


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines from a TCP socket (``value``); for demos only, it cannot replay."""
    return spark.readStream.format("socket").option("host", host).option("port", port).load()


def kafka_records(spark: SparkSession, bootstrap_servers: str, topics: Sequence[str] | str,
                  starting_offsets: str = "earliest", options: dict[str, str] | None = None) -> DataFrame:
    """Records of Kafka topics with the message-log columns
    ``key, value, topic, partition, offset, timestamp, timestampType``.

    Offsets are tracked in the query's checkpoint.  Needs the Kafka connector
    on the classpath.
    """
    if not isinstance(topics, str):
        topics = ",".join(topics)
    r = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topics)
        .option("startingOffsets", starting_offsets)
    )
    for k, v in (options or {}).items():
        r = r.option(k, v)
    return r.load()

"""Message-log records (``key, value, topic, partition, offset, timestamp,
timestampType``) and log-collector events (``agent, landed_at, body``)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions import decode_utf8

RECORD_ID = ["topic", "partition", "offset"]


def dedup_records(records: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset): redelivered copies removed.

    Rows that share a record id are copies of one record, identical in every
    column (and so in every column derived from them), so removing duplicate
    rows leaves each id once.  Written as ``distinct`` it plans as a hash
    aggregate with a map-side pass that drops nearby copies before the
    shuffle; the rows spread over the shuffle by their whole content, which
    includes the evenly spread record id, whatever the skew of the payload.
    """
    return records.distinct()


def subscribed(records: DataFrame, topics: Sequence[str] | str | None) -> DataFrame:
    """Records of the listed topics (a list or a comma-separated string); all when None."""
    if topics is None:
        return records
    if isinstance(topics, str):
        topics = [t.strip() for t in topics.split(",") if t.strip()]
    return records.where(F.col("topic").isin(list(topics)))


def message_text(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """``keep + [text]``: non-null values decoded as UTF-8 (invalid bytes become U+FFFD)."""
    return records.where(F.col("value").isNotNull()).select(
        *keep, decode_utf8("value").alias("text")
    )


def event_text(events: DataFrame) -> DataFrame:
    """``agent, landed_at, text``: collector bodies decoded, one row per event."""
    return events.select("agent", "landed_at", decode_utf8("body").alias("text"))


def dedup_events(events: DataFrame) -> DataFrame:
    """Distinct (agent, landed_at, body); bodies compared byte for byte."""
    return events.select("agent", "landed_at", "body").distinct()

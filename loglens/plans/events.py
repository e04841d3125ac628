"""Jobs over ``collector_events``: events a log collector landed in storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loglens.operators import messages as M
from loglens.session import job_dir
from loglens.tables import read_table

# DuckDB form over view collector_events: copies are equal in every column.
COLLECTOR_EVENT_DEDUP_SQL = "SELECT DISTINCT agent, landed_at, body FROM collector_events"


def event_body_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """``agent, landed_at, text``: bodies decoded as UTF-8."""
    return M.event_text(read_table(spark, base_dir, "collector_events"))


def collector_event_dedup(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Events that landed more than once, kept once; written to a table and read back."""
    out_dir = out_dir or job_dir(spark, "collector_event_dedup")
    M.dedup_events(read_table(spark, base_dir, "collector_events")).write.mode(
        "errorifexists").parquet(out_dir)
    return spark.read.parquet(out_dir).select("agent", "landed_at", "body")

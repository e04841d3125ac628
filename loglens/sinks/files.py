"""File sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.session import reliable_checkpoint


def write_sorted_text(df: DataFrame, line: F.Column, out_dir: str) -> None:
    """Write one text line per row to a new folder (fails if it exists).

    The rows of ``df`` must be in order already, within and across partitions.
    Then the part files taken in name order hold the lines in order, written by
    many tasks in parallel.
    """
    df.select(line.alias("value")).write.mode("errorifexists").text(out_dir)


def write_json_new(df: DataFrame, out_dir: str) -> None:
    """Write JSON lines to a new folder; fails if the folder exists."""
    df.write.mode("errorifexists").json(out_dir)


def write_per_key_tuple_text(top: DataFrame, out_dir: str) -> DataFrame:
    """Write ``host, rank, url, hits`` rows as one file per host.

    Each host folder (``host=<name>``) holds one file whose lines are
    ``(host,(url,hits))`` in rank order.  The rows are checkpointed first so
    that the files and the returned rows come from one computation.
    """
    rows = reliable_checkpoint(top)
    line = F.format_string("(%s,(%s,%d))", F.col("host"), F.col("url"), F.col("hits"))
    (
        rows.select("host", "rank", line.alias("value"))
        .repartition("host")
        .sortWithinPartitions("host", "rank")
        .select("host", "value")
        .write.mode("errorifexists")
        .partitionBy("host")
        .text(out_dir)
    )
    return rows

"""Text inputs: files of lines, or a table whose ``value`` column holds lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text files under ``path`` as one ``value`` row per line.

    Lines are split at ``\\n`` only (``lineSep``), so a carriage return before
    it stays part of the line, as it does in the stored log tables.
    """
    return spark.read.option("lineSep", "\n").text(path)

"""Looking at results: the first rows of a table or of every stream batch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def preview(df: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` rows; with an ``orderBy`` before it, the top ``n``."""
    return df.limit(n)


def print_batches(stream: DataFrame, num_rows: int = 10, output_mode: str = "update",
                  processing_time: str | None = None) -> StreamingQuery:
    """Print the first ``num_rows`` rows of each micro-batch's result."""
    w = stream.writeStream.format("console").outputMode(output_mode).option("numRows", num_rows) \
        .option("truncate", "false")
    if processing_time:
        w = w.trigger(processingTime=processing_time)
    return w.start()

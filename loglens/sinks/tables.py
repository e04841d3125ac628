"""Table sinks: partitioned parquet with rerun-safe overwrites."""

from __future__ import annotations

from pyspark.sql import DataFrame


def replace_table(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Write ``df`` as the whole content of the table at ``path``, also if it has no rows."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(*partition_cols)
        .parquet(path)
    )

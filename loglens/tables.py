"""Access to a folder of tables stored as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Batch read of one table of the folder."""
    return spark.read.parquet(table_path(base_dir, name))


def stream_table(spark: SparkSession, base_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one table of the folder as a file stream.

    A table stored as a folder of part files is streamed from that folder,
    so files that land in it later are read by later micro-batches.  A table
    stored as one file is picked out of ``base_dir`` by its name.
    """
    batch = read_table(spark, base_dir, name)
    single = f"/{name}.parquet"
    is_file = all(f.rstrip("/").endswith(single) for f in batch.inputFiles())
    reader = spark.readStream.schema(batch.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_file:
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir)
    return reader.parquet(table_path(base_dir, name))

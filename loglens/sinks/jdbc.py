"""JDBC writes."""

from __future__ import annotations

from pyspark.sql import DataFrame


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Append rows to a database table; errors are raised, not swallowed.

    The writer opens one connection per partition and batches inserts.
    """
    df.write.jdbc(url, table, mode="append", properties=properties or {})

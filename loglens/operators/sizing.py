"""Size checks that guard broadcast joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bytes up to which a table is broadcast to every task.
MAX_BROADCAST_BYTES = 256 * 1024 * 1024
# Fixed cost of a row on top of its values.
ROW_OVERHEAD_BYTES = 64


def row_bytes(df: DataFrame, leave_out: tuple[str, ...] = ()) -> Column:
    """Bytes of a row's values: numbers and dates as 8, all else by its length as text."""
    total = F.lit(0).cast("long")
    for f in df.schema.fields:
        if f.name in leave_out:
            continue
        kind = f.dataType.typeName()
        if kind in ("string", "binary"):
            total = total + F.coalesce(F.octet_length(F.col(f.name)), F.lit(0))
        elif kind in ("array", "map", "struct"):
            total = total + F.coalesce(F.octet_length(F.col(f.name).cast("string")), F.lit(0))
        else:
            total = total + F.lit(8)
    return total


def broadcast_if_small(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Broadcast ``df`` only when its measured bytes prove it small; otherwise leave the
    join strategy to the planner (sort-merge or shuffled hash join, with AQE)."""
    size = df.agg(F.sum(row_bytes(df) + ROW_OVERHEAD_BYTES)).first()[0] or 0
    return F.broadcast(df) if size <= max_bytes else df

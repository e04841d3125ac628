"""Top-k per group, top-k overall and exact global positions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.operators.sizing import broadcast_if_small
from loglens.session import reliable_checkpoint


def top_n_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int,
                    rank_col: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows of each group in ``order``, numbered from 1.

    ``order`` must end in a unique key so that ties are deterministic.  The
    plan is a ``row_number`` filter, which Spark turns into a partial
    WindowGroupLimit before the shuffle: every map task forwards at most ``n``
    rows per group, so a hot group never reaches one task whole.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def top_n(df: DataFrame, order: Sequence[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows overall in ``order``, with their rank from 1.

    ``orderBy().limit()`` plans as TakeOrderedAndProject (a per-task top-n
    and a merge of at most n rows per task); numbering the n survivors is
    then trivial.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def with_global_position(df: DataFrame, order: Sequence[Column], name: str = "position",
                         group: Sequence[str] = ()) -> DataFrame:
    """Number every row of ``df`` from 1 in ``order`` (within each ``group``),
    without a single-task window.

    The rows are range-partitioned and sorted by ``group + order``; inside a
    sorted partition ``monotonically_increasing_id`` is consecutive, so a
    row's place is the number of rows of its group in earlier partitions plus
    its distance from the group's first row in its own partition.  Those
    per-partition figures form a table with one row per (partition, group)
    piece, which is broadcast: without groups it has a row per partition, with
    groups its size is measured first.  So the result keeps the order of the
    sort.  The sorted rows are checkpointed to the shared folder so that
    every pass sees the same partitions and a lost executor does not force a
    re-sort.  ``order`` must end in a unique key.
    """
    group = list(group)
    sorted_df = reliable_checkpoint(
        df.orderBy(*[F.asc(g) for g in group], *order)
        .withColumn("_rid", F.monotonically_increasing_id())
    )
    with_part = sorted_df.withColumn("_pid", F.shiftrightunsigned("_rid", 33))
    pieces = with_part.groupBy("_pid", *group).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_rid").alias("_first")
    )
    before = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = pieces.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).select(
        "_pid", *group, "_offset", "_first"
    )
    offsets = broadcast_if_small(reliable_checkpoint(offsets)) if group else F.broadcast(offsets)
    out = with_part.join(offsets, ["_pid", *group]).withColumn(
        name, F.col("_offset") + (F.col("_rid") - F.col("_first")) + F.lit(1)
    )
    return out.drop("_rid", "_pid", "_offset", "_first")

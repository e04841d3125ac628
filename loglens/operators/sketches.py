"""Approximate counting: distinct counts and heavy hitters."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.session import reliable_checkpoint


def misra_gries_candidates(values: DataFrame, col: str, capacity: int) -> DataFrame:
    """Per-partition Misra-Gries summaries, summed per value.

    Returns ``value, est`` (plus one row with a null value whose ``n`` is the
    partition's row count).  For every value the summed estimate is at most
    its true count and at least its true count minus ``rows / (capacity + 1)``.
    Each task keeps at most ``capacity`` counters, so only
    ``capacity x partitions`` rows are shuffled, whatever the data size.
    """
    k = capacity

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        rows = 0
        for pdf in batches:
            rows += len(pdf)
            counts = pdf[col].value_counts(dropna=True)
            summary = summary.add(counts, fill_value=0)
            if len(summary) > k:
                cut = summary.nlargest(k + 1).iloc[-1]
                summary = summary - cut
                summary = summary[summary > 0]
        out = pd.DataFrame({"value": summary.index.astype(object), "est": summary.values.astype("int64"),
                            "n": 0})
        yield pd.concat([out, pd.DataFrame({"value": [None], "est": [0], "n": [rows]})],
                        ignore_index=True)

    return values.select(col).mapInPandas(summarise, "value string, est long, n long")


def heavy_hitters(values: DataFrame, col: str, share: float, slack: float) -> DataFrame:
    """``value, hits`` for every value holding at least ``share`` of the rows.

    Pass 1 builds Misra-Gries summaries with capacity ``1/slack``; summed
    estimates then undercount by at most ``slack * rows``, so every value with
    ``share`` of the rows keeps an estimate of at least ``(share - slack)``
    of them, and at most ``1/(share - slack)`` values can -- a proven bound
    that allows broadcasting the candidates.  Pass 2 counts the candidates
    exactly with a broadcast semi-join.  Values below ``share`` are not
    reported.
    """
    cap = int(round(1.0 / slack))
    summaries = misra_gries_candidates(values, col, cap)
    # small, and read twice: for the number of rows and for the candidates
    per_value = reliable_checkpoint(
        summaries.groupBy("value").agg(F.sum("est").alias("est"), F.sum("n").alias("n")))
    total = per_value.agg(F.sum("n")).first()[0] or 0
    floor = (share - slack) * total
    cands = per_value.where(F.col("value").isNotNull() & (F.col("est") >= F.lit(floor))).select(
        F.col("value").alias(col))
    exact = values.select(col).join(F.broadcast(cands), col, "left_semi").groupBy(col).agg(
        F.count(F.lit(1)).alias("hits"))
    return exact.where(F.col("hits") >= F.lit(share * total))


def approx_distinct_per_group(df: DataFrame, group: str, item: str, lg_k: int = 14) -> DataFrame:
    """``group, approx``: distinct ``item`` per non-null ``group`` from HLL sketches.

    Every map task builds one sketch per group it meets and only sketches are
    shuffled, so a busy group costs no more than a quiet one.  Small sets are
    counted exactly by the sketch.
    """
    return df.where(F.col(group).isNotNull()).groupBy(group).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(item, lg_k)).alias("approx"))

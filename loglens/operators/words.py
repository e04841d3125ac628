"""Tokens and word counts of text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions import tokens
from loglens.operators.ranking import top_n, with_global_position


def line_tokens(lines: DataFrame, value_col: str = "value", keep: list[str] | None = None,
                with_index: bool = False) -> DataFrame:
    """One row per space-separated token (see :func:`loglens.functions.tokens`).

    ``keep`` columns are carried along; ``with_index`` adds ``idx``, the
    token's place in its line from 0.
    """
    keep = keep or []
    if with_index:
        return lines.select(*keep, F.posexplode(tokens(value_col)).alias("idx", "token")).select(
            *keep, F.col("idx").cast("int").alias("idx"), "token"
        )
    return lines.select(*keep, F.explode(tokens(value_col)).alias("token"))


def word_counts(lines: DataFrame, value_col: str = "value", keys: list[str] | None = None) -> DataFrame:
    """``keys + [word, count]``: occurrences of each token (partial aggregation
    happens map-side, so a frequent word never reaches one task whole)."""
    keys = keys or []
    t = line_tokens(lines, value_col, keys)
    return t.groupBy(*keys, F.col("token").alias("word")).agg(F.count(F.lit(1)).alias("count"))


def rarest_first(counts: DataFrame) -> DataFrame:
    """``word, count, position``: position from 1 by count, then word, ascending."""
    return with_global_position(counts, [F.asc("count"), F.asc("word")], "position")


def top_words(counts: DataFrame, n: int = 20) -> DataFrame:
    t = top_n(counts, [F.desc("count"), F.asc("word")], n)
    return t.select(F.col("rank").cast("int").alias("rank"), "word", "count")


def document_lines(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """One row per line of each document's text (cut at every line feed)."""
    return docs.where(F.col(text_col).isNotNull()).select(
        F.explode(F.split(F.col(text_col), "\n")).alias("value")
    )

"""JDBC reads in parallel slices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def slice_bounds(lo: int, hi: int, n: int) -> list[tuple[int, int]]:
    """Inclusive id bounds of ``n`` slices of ``lo..hi``: slice ``i`` runs from
    ``lo + i*len//n`` to ``lo + (i+1)*len//n - 1`` with ``len = hi - lo + 1``."""
    length = hi - lo + 1
    return [(lo + i * length // n, lo + (i + 1) * length // n - 1) for i in range(n)]


def slice_predicates(url: str, id_col: str, lo: int, hi: int, n: int) -> list[str]:
    """One ``BETWEEN`` condition a slice.  MySQL takes a name in double quotes for a
    text, so its kind of database gets back-quotes."""
    quote = "`" if url.startswith(("jdbc:mysql:", "jdbc:mariadb:")) else '"'
    return [f"{quote}{id_col}{quote} BETWEEN {a} AND {b}" for a, b in slice_bounds(lo, hi, n)]


def read_id_slices(spark: SparkSession, url: str, table: str, lo: int, hi: int, n: int,
                   properties: dict[str, str] | None = None, id_col: str = "id") -> DataFrame:
    """Read ``table`` over JDBC as ``n`` partitions, one ``BETWEEN`` query per slice.

    Unlike ``lowerBound``/``upperBound`` (which only set the stride and still
    return ids outside the range), each predicate selects exactly its slice.
    """
    return spark.read.jdbc(url, table, predicates=slice_predicates(url, id_col, lo, hi, n), properties=properties or {})

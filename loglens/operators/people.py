"""Person records loaded from space-separated ``id name age`` lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions import field, split_fields
from loglens.operators.records import load_delimited
from loglens.operators.ranking import with_global_position


# The person line layout: position, column, type.
PERSON_LAYOUT = [(0, "id", "bigint"), (1, "name", "trimmed"), (2, "age", "int")]


def parse_person_lines(lines: DataFrame) -> DataFrame:
    """``id bigint, name string, age int, value, reason``.

    Split on a single space (no trailing empty fields).  Good lines have
    fields 0 to 2 with ``id`` a 64-bit and ``age`` a 32-bit integer of ASCII
    digits and an optional sign; the name is trimmed of characters up to
    U+0020.  ``reason`` is null for good lines, else ``short_line``,
    ``bad_id`` or ``bad_age``.
    """
    parsed = load_delimited(lines, " ", PERSON_LAYOUT, keep=["value"])
    return parsed.select("id", "name", "age", "value", "reason")


def typed_people(lines: DataFrame) -> DataFrame:
    """Good lines only: ``id, name, age``."""
    return parse_person_lines(lines).where(F.col("reason").isNull()).select("id", "name", "age")


def text_people(lines: DataFrame) -> DataFrame:
    """All-text ``id, name, age`` from lines with at least three fields, as written."""
    f = lines.withColumn("_f", split_fields("value", " "))
    return f.where(F.size("_f") >= 3).select(
        field(F.col("_f"), 0).alias("id"), field(F.col("_f"), 1).alias("name"),
        field(F.col("_f"), 2).alias("age"),
    )


def duplicate_ids(people: DataFrame) -> DataFrame:
    """``id, lines, records`` for ids on two or more good lines."""
    return (
        people.groupBy("id")
        .agg(F.count(F.lit(1)).alias("lines"),
             F.count_distinct(F.struct("name", "age")).alias("records"))
        .where(F.col("lines") >= 2)
    )


def two_key_ranking(people: DataFrame) -> DataFrame:
    """Number all rows by score descending, age ascending, id ascending (nulls last)."""
    order = [F.desc_nulls_last("face_value"), F.asc_nulls_last("age"), F.asc("id")]
    return with_global_position(people, order, "position").select(
        "id", "position", "name", "face_value", "age"
    )


def id_range_slices(people: DataFrame, lo: int, hi: int, n: int) -> DataFrame:
    """``slice, position, id, name, age``: ids in ``lo..hi`` cut into ``n`` slices.

    Slice ``i`` covers ids ``lo + i*len//n`` to ``lo + (i+1)*len//n - 1`` with
    ``len = hi - lo + 1``; position is the place within the slice by age
    descending (nulls last), then id.
    """
    length = hi - lo + 1
    sliced = people.where(F.col("id").between(lo, hi)).withColumn(
        "slice",
        F.expr(f"int(((id - {lo} + 1) * {n} - 1) div {length})"),
    )
    ranked = with_global_position(sliced, [F.desc_nulls_last("age"), F.asc("id")], "position",
                                  group=["slice"])
    return ranked.select(
        "slice", F.col("position").cast("int").alias("position"), "id", "name", "age"
    )

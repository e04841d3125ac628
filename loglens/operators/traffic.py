"""Network flow records carried in a message log.

A record's value is a comma-separated line of at least 18 fields: 0 event,
1 address, and eight measures at fixed positions.  Sums are 64-bit, so the
32-bit wrap-around of a naive sum never happens.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.functions import decode_utf8, field, interval_start, parse_long, split_fields

# Measure columns and their field positions in a flow line.
MEASURES = [
    ("session_count", 5),
    ("retrans_count", 6),
    ("connect_time", 7),
    ("resp_delay", 10),
    ("total_packets", 11),
    ("retrans_packets", 12),
    ("up_bytes", 16),
    ("down_bytes", 17),
]
MEASURE_NAMES = [m for m, _ in MEASURES]
MIN_FIELDS = 18

# Sliding windows of the traffic report: 180 s long, one ending every 150 s
# (ends on multiples of 150 s since the epoch, hence starts offset by 120 s).
WINDOW_LENGTH = "180 seconds"
WINDOW_SLIDE = "150 seconds"
WINDOW_OFFSET = "120 seconds"


def parse_records(records: DataFrame, keep: Sequence[str] = ("topic", "partition", "offset", "timestamp")) -> DataFrame:
    """``keep + [event, ip, <measures>, reason]`` for every record.

    ``reason`` is null for good records, else ``null_value``,
    ``too_few_fields`` or ``bad_number``.
    """
    f = records.select(*keep, split_fields(decode_utf8("value"), ",").alias("_f"),
                       F.col("value").isNull().alias("_null"))
    measures = [parse_long(field(F.col("_f"), pos)).alias(name) for name, pos in MEASURES]
    parsed = f.select(
        *keep, "_null", F.size("_f").alias("_n"),
        field(F.col("_f"), 0).alias("event"), field(F.col("_f"), 1).alias("ip"), *measures,
    )
    bad_number = F.lit(False)
    for name in MEASURE_NAMES:
        bad_number = bad_number | F.col(name).isNull()
    reason = (
        F.when(F.col("_null"), F.lit("null_value"))
        .when(F.col("_n") < MIN_FIELDS, F.lit("too_few_fields"))
        .when(bad_number, F.lit("bad_number"))
    )
    return parsed.withColumn("reason", reason).drop("_null", "_n")


# Reasons a record is quarantined, in the order of their integer codes (1, 2, 3).
REASONS = ["null_value", "too_few_fields", "bad_number"]


def dedup_parsed(parsed: DataFrame) -> DataFrame:
    """Each parsed record once, with its ``reason`` kept as an aggregate output.

    Copies of a record id are identical, so grouping on every column but the
    reason leaves one row per id.  The reason travels as ``max`` of an
    integer code: a filter on it stays above the aggregate instead of being
    pushed below the parsing, where it would re-evaluate the parse for every
    field it reads; the integer code also keeps the aggregate hash-based.
    """
    names = F.array(*[F.lit(r) for r in REASONS])
    code = F.coalesce(F.array_position(names, F.col("reason")), F.lit(0)).cast("int")
    keys = [c for c in parsed.columns if c != "reason"]
    d = parsed.withColumn("_code", code).groupBy(*keys).agg(F.max("_code").alias("_code"))
    return d.withColumn("reason", F.when(F.col("_code") > 0, F.element_at(names, F.col("_code")))).drop(
        "_code")


def good_records(records: DataFrame, keep: Sequence[str] = ("timestamp",), dedup: bool = True) -> DataFrame:
    """Parsed good records, each (topic, partition, offset) once.

    Records are parsed once, deduplicated (see :func:`dedup_parsed`) and only
    then filtered on their outcome.  Only the columns needed downstream
    travel through the dedup shuffle.
    """
    cols = list(dict.fromkeys(["topic", "partition", "offset", *keep]))
    parsed = parse_records(records.where(F.col("value").isNotNull()), cols)
    if dedup:
        parsed = dedup_parsed(parsed)
    return parsed.where(F.col("reason").isNull()).select(*keep, "event", "ip", *MEASURE_NAMES)


def measure_sums(cols: Sequence[str] = MEASURE_NAMES) -> list[Column]:
    return [F.sum(c).cast("bigint").alias(c) for c in cols]


def totals(good: DataFrame, keys: Sequence[str], cols: Sequence[str] = MEASURE_NAMES,
           with_records: bool = True) -> DataFrame:
    aggs = ([F.count(F.lit(1)).alias("records")] if with_records else []) + measure_sums(cols)
    return good.groupBy(*keys).agg(*aggs)


def sliding_window(ts: Column | str = "timestamp") -> Column:
    """The two 180 s windows, ending on multiples of 150 s, that hold ``ts``."""
    return F.window(ts, WINDOW_LENGTH, WINDOW_SLIDE, WINDOW_OFFSET)


def batch_interval(ts: Column | str = "timestamp", seconds: int = 30) -> Column:
    return interval_start(ts, seconds)

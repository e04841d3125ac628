"""Timestamps written in logs and epoch-aligned intervals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loglens.functions.text import _col


def parse_compact_time(c: Column | str) -> Column:
    """UTC timestamp from ``yyyyMMddHHmmss`` (exactly 14 digits), else null.

    Impossible dates and times (month 13, 30 February, second 60) give null.
    The result does not depend on the session time zone.
    """
    c = _col(c)

    def part(pos: int, n: int) -> Column:
        return F.substring(c, pos, n).cast("int")

    sec = part(13, 2)
    ts = F.try_make_timestamp(
        part(1, 4), part(5, 2), part(7, 2), part(9, 2), part(11, 2),
        sec.cast("decimal(8,6)"), F.lit("UTC"),
    )
    return F.when(c.rlike("^[0-9]{14}\\z") & (sec < 60), ts)


def interval_start(ts: Column | str, seconds: int) -> Column:
    """Start of the ``seconds``-long interval, aligned to the epoch, holding ``ts``."""
    micros = F.unix_micros(_col(ts))
    step = seconds * 1_000_000
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int")
    )

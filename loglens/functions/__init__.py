"""Column-level building blocks shared by batch and streaming jobs."""

from loglens.functions.text import (
    decode_utf8,
    field,
    split_fields,
    strip_control,
    tokens,
    without_trailing_cr,
)
from loglens.functions.numbers import ip_to_long, parse_int, parse_long
from loglens.functions.urls import url_host
from loglens.functions.times import interval_start, parse_compact_time, utc_date

__all__ = [
    "decode_utf8",
    "field",
    "interval_start",
    "ip_to_long",
    "parse_compact_time",
    "parse_int",
    "parse_long",
    "split_fields",
    "strip_control",
    "tokens",
    "url_host",
    "utc_date",
    "without_trailing_cr",
]

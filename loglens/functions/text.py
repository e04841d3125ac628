"""Splitting, tokenising and decoding text columns.

Delimited logs are split the way ``java.lang.String.split`` does it: every
separator cuts, but empty fields at the end of a line do not exist.  That
matters for lines such as ``a|b||`` (two fields, not four) and for lines that
consist only of separators (no fields at all).
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(c: Column | str, sep: str) -> Column:
    """Split ``c`` on the literal separator ``sep``, dropping trailing empty fields.

    The empty string gives one empty field; a non-empty string made only of
    separators gives none.  ``\\z`` anchors at the true end of the text, so a
    trailing carriage return stays part of the last field.
    """
    c = _col(c)
    rx = re.escape(sep)
    if len(sep) == 1:
        trimmed = F.rtrim(c, F.lit(sep))
    else:
        trimmed = F.regexp_replace(c, f"(?:{rx})+\\z", "")
    return F.when((trimmed == "") & (c != ""), F.array().cast("array<string>")).otherwise(
        F.split(trimmed, rx)
    )


def field(fields: Column, i: int) -> Column:
    """Field ``i`` (from 0) of a split line, or null when the line is shorter."""
    return F.get(fields, i)


def without_trailing_cr(c: Column | str) -> Column:
    """Remove one carriage return at the very end of a line."""
    c = _col(c)
    return F.when(c.endswith("\r"), F.left(c, F.length(c) - 1)).otherwise(c)


def strip_control(c: Column | str) -> Column:
    """Trim every character up to U+0020 from both ends (Java ``String.trim``)."""
    return F.regexp_replace(_col(c), "^[\\x00-\\x20]+|[\\x00-\\x20]+\\z", "")


def tokens(c: Column | str) -> Column:
    """Space-separated tokens of a line, as an array.

    Trailing spaces are removed first, then the text is cut at every single
    space: doubled spaces give empty tokens, a leading space an empty first
    token, the empty line one empty token and a line of only spaces none.
    Tabs, carriage returns, punctuation and case stay inside tokens.
    """
    c = _col(c)
    t = F.rtrim(c)
    return F.when((c == "") | (t != ""), F.split(t, " ")).otherwise(
        F.array().cast("array<string>")
    )


def decode_utf8(c: Column | str) -> Column:
    """Decode bytes as UTF-8, each maximal invalid subpart becoming U+FFFD.

    Valid input comes back unchanged (a byte-order mark stays U+FEFF).
    """
    return F.make_valid_utf8(_col(c).cast("string"))

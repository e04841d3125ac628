"""Strict integer parsing and IPv4 address numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loglens.functions.text import _col

# An integer written as ASCII digits with an optional sign; \z so that a
# trailing line feed does not slip through.
SIGNED_DIGITS = "^[+-]?[0-9]+\\z"
DIGITS = "^[0-9]+\\z"


def parse_long(c: Column | str) -> Column:
    """64-bit integer from ASCII digits with an optional sign, else null.

    Spaces, points, exponents and values beyond 64 bits give null.
    """
    c = _col(c)
    return F.when(c.rlike(SIGNED_DIGITS), c.try_cast("bigint"))


def parse_int(c: Column | str) -> Column:
    """32-bit integer from ASCII digits with an optional sign, else null."""
    c = _col(c)
    return F.when(c.rlike(SIGNED_DIGITS), c.try_cast("int"))


def ip_to_long(c: Column | str, strict: bool = False) -> Column:
    """Number of a dotted address: parts folded as ``(previous << 8) | part``.

    Trailing dots and spaces are dropped, the rest is split on ``.`` or space.
    Part count and range are not checked (``1.2.3`` is 66051 and
    ``1.2.3.256`` is 16909056).  The result is null when a part is empty,
    holds anything but ASCII digits or exceeds 64 bits.  With ``strict`` the
    address must also have exactly four parts, each from 0 to 255.
    """
    c = _col(c)
    parts = F.split(F.rtrim(c, F.lit(". ")), "[. ]")
    nums = F.transform(parts, lambda p: F.when(p.rlike(DIGITS), p.try_cast("bigint")))
    folded = F.aggregate(
        nums, F.lit(0).cast("bigint"), lambda acc, x: F.shiftleft(acc, 8).bitwiseOR(x)
    )
    ok = c.isNotNull() & F.forall(nums, lambda x: x.isNotNull())
    if strict:
        ok = ok & (F.size(nums) == 4) & F.forall(nums, lambda x: x <= 255)
    return F.when(ok, folded)

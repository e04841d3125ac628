"""Host names of URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loglens.functions.text import _col

# 'scheme://' then an optional 'user@' (no '/', '?' or '#' inside), then the
# host, which ends before the first '/', '?', '#' or ':'.
SCHEME_PREFIX = "^[A-Za-z][A-Za-z0-9+.-]*://"
HOST_PATTERN = SCHEME_PREFIX + "(?:[^/?#]*@)?([^/?#:]*)"


def url_host(c: Column | str) -> Column:
    """Host of a URL, case kept; may be empty; null without a ``scheme://`` start."""
    c = _col(c)
    return F.when(c.rlike(SCHEME_PREFIX), F.regexp_extract(c, HOST_PATTERN, 1))

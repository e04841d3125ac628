"""The library's parsing rules as functions for SQL text.

The bodies state the same rules as the column expressions of this package.  They are
plain SQL, so a query that calls them is optimised as if they were written out.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

#: Name and arguments, type of the result, and body.
SQL_FUNCTIONS = [
    ("log_fields(line STRING, separator STRING)", "ARRAY<STRING>",
     "CASE WHEN rtrim(separator, line) = '' AND line <> '' THEN CAST(array() AS ARRAY<STRING>) "
     r"ELSE split(rtrim(separator, line), concat('\\Q', separator, '\\E')) END"),
    ("url_host(url STRING)", "STRING",
     "CASE WHEN url RLIKE '^[A-Za-z][A-Za-z0-9+.-]*://' "
     "THEN regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#]*@)?([^/?#:]*)', 1) END"),
    ("ip_number(address STRING)", "BIGINT",
     r"CASE WHEN forall(split(rtrim('. ', address), '[. ]'), x -> x RLIKE '^[0-9]+\\z' AND try_cast(x AS BIGINT) IS NOT NULL) "
     "THEN aggregate(split(rtrim('. ', address), '[. ]'), 0L, (n, x) -> shiftleft(n, 8) | try_cast(x AS BIGINT)) END"),
    ("line_tokens(line STRING)", "ARRAY<STRING>",
     "CASE WHEN line = '' OR rtrim(line) <> '' THEN split(rtrim(line), ' ') ELSE CAST(array() AS ARRAY<STRING>) END"),
]


def register_sql_functions(spark: SparkSession) -> None:
    """Make ``log_fields``, ``url_host``, ``ip_number`` and ``line_tokens`` known to
    the session's SQL.  ``log_fields`` takes a separator of one character."""
    for signature, kind, body in SQL_FUNCTIONS:
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURNS {kind} RETURN {body}")

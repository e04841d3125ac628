"""Geolocation jobs: access-log requests matched to the IP range table.

``access_log`` lines are ``stamp|ip|host|path|agent|referer|``; ``ip_rules``
lines are ``start|end|start_num|end_num|continent|country|province|city|
district|isp|...``.  Every function takes ``(spark, base_dir)``.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.sql import register_sql_functions
from loglens.operators import geo as G
from loglens.operators.ranking import top_n_per_group
from loglens.session import job_dir, reliable_checkpoint
from loglens.tables import read_table

log = logging.getLogger("loglens")

# DuckDB forms, over views access_log and ip_rules.  ``acc`` parses requests,
# ``rules`` the range table (integer bounds only).
_GEO_SQL = """
acc_f AS (
  SELECT value,
         CASE WHEN rtrim(value, '|') = '' AND value <> '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, '|'), '|') END AS f
  FROM access_log
),
acc_p AS (
  SELECT value, f[1] AS stamp, f[2] AS ip, f[3] AS host,
         regexp_split_to_array(regexp_replace(f[2], '[. ]+$', ''), '[. ]') AS parts
  FROM acc_f WHERE len(f) >= 2
),
acc AS (
  SELECT value, stamp, ip, host,
         CASE WHEN list_bool_and(list_transform(parts, lambda p: regexp_full_match(p, '[0-9]+')
                                                       AND TRY_CAST(p AS BIGINT) IS NOT NULL))
              THEN list_reduce(list_transform(parts, lambda p: TRY_CAST(p AS BIGINT)), lambda a, b: (a << 8) | b)
         END AS ip_num
  FROM acc_p
),
rule_f AS (
  SELECT value AS rule,
         CASE WHEN rtrim(value, '|') = '' AND value <> '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, '|'), '|') END AS f
  FROM ip_rules
),
rules AS (
  SELECT rule, TRY_CAST(f[3] AS BIGINT) AS s, TRY_CAST(f[4] AS BIGINT) AS e,
         f[7] AS province, f[8] AS city, f[10] AS isp
  FROM rule_f
  WHERE regexp_full_match(f[3], '[+-]?[0-9]+') AND regexp_full_match(f[4], '[+-]?[0-9]+')
),
matched AS (
  SELECT acc.*, rules.* FROM acc JOIN rules ON acc.ip_num BETWEEN rules.s AND rules.e
  WHERE acc.ip_num IS NOT NULL
)"""

#: Requests of each /16 network to each host, in Spark SQL over view access_log.
NETWORK_HOSTS = """
SELECT shiftright(ip_number(get(f, 1)), 16) AS network, get(f, 2) AS host, count(*) AS requests
FROM (SELECT log_fields(value, '|') AS f FROM access_log)
WHERE ip_number(get(f, 1)) IS NOT NULL
GROUP BY ALL HAVING count(*) >= :least"""

NETWORK_HOST_REQUESTS_SQL = "WITH " + _GEO_SQL + """
SELECT ip_num >> 16 AS network, host, count(*) AS requests FROM acc WHERE ip_num IS NOT NULL
GROUP BY ALL HAVING count(*) >= 2"""

ACCESS_ADDRESS_NUMBERS_SQL = "WITH " + _GEO_SQL + "\nSELECT ip, ip_num FROM acc"

ADDRESS_RULE_LOOKUP_SQL = "WITH " + _GEO_SQL + """
SELECT acc.ip, acc.ip_num, rules.rule
FROM acc LEFT JOIN rules ON acc.ip_num BETWEEN rules.s AND rules.e
WHERE acc.ip_num IS NOT NULL"""

PROVINCE_DISTINCT_CLIENTS_SQL = "WITH " + _GEO_SQL + """
SELECT province, count(*)::BIGINT AS requests, count(DISTINCT ip_num)::BIGINT AS distinct_addresses
FROM matched GROUP BY province"""

CITY_ISP_REQUESTS_SQL = "WITH " + _GEO_SQL + """
SELECT province, city, isp, count(*)::BIGINT AS requests FROM matched GROUP BY province, city, isp"""

PROVINCE_DAILY_REQUESTS_SQL = "WITH " + _GEO_SQL + """
SELECT CAST(try_strptime(substr(stamp, 1, 8), '%Y%m%d') AS DATE) AS day, province,
       count(*)::BIGINT AS requests
FROM matched GROUP BY ALL"""

PROVINCE_TOP_HOSTS_SQL = "WITH " + _GEO_SQL + """,
c AS (SELECT province, host, count(*)::BIGINT AS requests FROM matched WHERE host IS NOT NULL
      GROUP BY province, host)
SELECT province, rank::INTEGER AS rank, host, requests FROM (
  SELECT *, row_number() OVER (PARTITION BY province ORDER BY requests DESC, host) AS rank FROM c
) WHERE rank <= 3"""

UNMATCHED_ADDRESSES_SQL = "WITH " + _GEO_SQL + """
SELECT ip_num, count(*)::BIGINT AS requests FROM acc
WHERE ip_num IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM rules WHERE acc.ip_num BETWEEN rules.s AND rules.e)
GROUP BY ip_num"""

MALFORMED_ACCESS_LINES_SQL = """
WITH acc_f AS (
  SELECT value,
         CASE WHEN rtrim(value, '|') = '' AND value <> '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, '|'), '|') END AS f
  FROM access_log
),
parts AS (
  SELECT value, f, regexp_split_to_array(regexp_replace(f[2], '[. ]+$', ''), '[. ]') AS parts
  FROM acc_f
)
SELECT value,
       CASE WHEN len(f) < 2 THEN 'missing_address' ELSE 'malformed_address' END AS reason
FROM parts
WHERE len(f) < 2
   OR NOT list_bool_and(list_transform(parts, lambda p: regexp_full_match(p, '[0-9]+')
                                                AND TRY_CAST(p AS BIGINT) IS NOT NULL))"""

IP_RULE_OVERLAPS_SQL = """
WITH rule_f AS (
  SELECT row_number() OVER () AS id,
         CASE WHEN rtrim(value, '|') = '' AND value <> '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, '|'), '|') END AS f
  FROM ip_rules
),
r AS (
  SELECT id, TRY_CAST(f[3] AS BIGINT) AS s, TRY_CAST(f[4] AS BIGINT) AS e FROM rule_f
  WHERE regexp_full_match(f[3], '[+-]?[0-9]+') AND regexp_full_match(f[4], '[+-]?[0-9]+')
)
SELECT a.s AS a_start, a.e AS a_end, b.s AS b_start, b.e AS b_end
FROM r a JOIN r b ON a.s <= b.e AND b.s <= a.e
 AND (a.s < b.s OR (a.s = b.s AND a.e < b.e) OR (a.s = b.s AND a.e = b.e AND a.id < b.id))"""

IP_RULE_LOAD_SQL = "WITH " + _GEO_SQL + """
SELECT s AS start_num, e AS end_num, province, city, isp FROM rules"""

STREAM_PROVINCE_COUNTS_SQL = "WITH " + _GEO_SQL + """
SELECT province, count(*)::BIGINT AS requests FROM matched GROUP BY province"""

PROVINCE_COUNTS_SQL = "WITH " + _GEO_SQL + """
SELECT province AS location, count(*)::BIGINT AS counts, current_date AS access_date
FROM matched GROUP BY province"""


def _access(spark: SparkSession, base_dir: str) -> DataFrame:
    return G.access_addresses(read_table(spark, base_dir, "access_log"))


def _rules(spark: SparkSession, base_dir: str) -> DataFrame:
    return G.rule_fields(read_table(spark, base_dir, "ip_rules"))


def access_address_numbers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every access line's address and its number (null when malformed)."""
    return _access(spark, base_dir).where(F.col("ip").isNotNull()).select("ip", "ip_num")


def address_rule_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each well-formed address with the whole rule line holding it (or null)."""
    acc = _access(spark, base_dir).where(F.col("status") == "ok").select("ip", "ip_num")
    rules = _rules(spark, base_dir).select("rule", "start_num", "end_num")
    return G.range_lookup(acc, rules, "ip_num", "left").select("ip", "ip_num", "rule")


def ip_rule_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """The validated rule table as numeric bounds with province, city and isp.

    Raises :class:`RuleTableError` before returning anything if a line lacks
    field 9, has non-integer or reversed bounds, or overlaps another line.
    """
    rules = _rules(spark, base_dir)
    G.validate_rules(rules, min_fields=10)
    return rules.select("start_num", "end_num", "province", "city", "isp")


def ip_rule_overlaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every pair of rule lines whose ranges share an address."""
    return G.overlapping_pairs(_rules(spark, base_dir))


def province_distinct_clients(spark: SparkSession, base_dir: str) -> DataFrame:
    """Matched requests and distinct address numbers per province."""
    c = G.matched_counts(_access(spark, base_dir), _rules(spark, base_dir), ["province"])
    return c.select("province", "requests", "distinct_addresses")


def unmatched_addresses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Well-formed address numbers that no rule holds, with their request counts."""
    per_addr = (
        _access(spark, base_dir).groupBy("status", "ip_num").agg(F.count(F.lit(1)).alias("requests"))
        .where(F.col("status") == "ok")
    )
    rules = _rules(spark, base_dir).select("start_num", "end_num")
    return G.range_lookup(per_addr, rules, "ip_num", "left_anti").select("ip_num", "requests")


def malformed_access_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantine: lines without an address or with a malformed one."""
    return _access(spark, base_dir).where(F.col("status") != "ok").select(
        "value", F.col("status").alias("reason")
    )


def city_isp_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Matched requests per province, city and network provider of the rule lines."""
    c = G.matched_counts(_access(spark, base_dir), _rules(spark, base_dir),
                         ["province", "city", "isp"])
    return c.select("province", "city", "isp", "requests")


def province_daily_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Matched requests per province per request day (the date written in the request stamp)."""
    acc = _access(spark, base_dir).withColumn(
        "day", F.try_to_date(F.substring("stamp", 1, 8), "yyyyMMdd")
    )
    c = G.matched_counts(acc, _rules(spark, base_dir), ["province"], ["day"])
    return c.select("day", "province", "requests")


def province_top_hosts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each province's three most requested hosts among matched requests."""
    acc = _access(spark, base_dir).where(F.col("host").isNotNull())
    c = G.matched_counts(acc, _rules(spark, base_dir), ["province"], ["host"])
    t = top_n_per_group(c, ["province"], [F.desc("requests"), F.asc("host")], 3)
    return t.select("province", F.col("rank").cast("int").alias("rank"), "host", "requests")


def _load_counts(spark: SparkSession, base_dir: str, access_date,
                 keep_misses: bool = False) -> tuple[DataFrame, DataFrame]:
    """Validated rules, then one pass classifying every access line.

    Returns (per-province rows, line-status counts); both are small and
    checkpointed, so the log is scanned once.
    """
    rules = _rules(spark, base_dir)
    plan = G.validate_rules(rules, min_fields=7)
    acc = _access(spark, base_dir)
    per_addr = acc.groupBy("status", "ip_num").agg(F.count(F.lit(1)).alias("_n"))
    looked = G.range_lookup(per_addr, rules.select("start_num", "end_num", "province"),
                            "ip_num", "left", plan)
    classified = looked.withColumn(
        "kind",
        F.when(F.col("status") != "ok", F.col("status"))
        .when(F.col("province").isNull() & F.col("start_num").isNull(), F.lit("unmatched"))
        .otherwise(F.lit("matched")),
    )
    summary = reliable_checkpoint(
        classified.groupBy("kind", "province").agg(F.sum("_n").alias("counts"))
    )
    date_col = F.lit(access_date).cast("date") if access_date is not None else F.current_date()
    wanted = ["matched", "unmatched"] if keep_misses else ["matched"]
    rows = summary.where(F.col("kind").isin(wanted)).select(
        F.col("province").alias("location"), F.col("counts").cast("bigint").alias("counts"),
        date_col.alias("access_date"),
    )
    stats = summary.groupBy("kind").agg(F.sum("counts").alias("lines"))
    return rows, stats


def province_requests_load(spark: SparkSession, base_dir: str, table_path: str | None = None,
                           access_date: dt.date | str | None = None, on_miss: str = "drop") -> DataFrame:
    """The whole geolocation load: validated rules, per-province request
    counts stamped with the load date, appended to ``location_info``.

    Lines without an address, with a malformed address and unmatched lines
    are counted (see :func:`load_statistics`) but not loaded.  ``on_miss``
    decides what a well-formed address outside every rule does: ``drop``
    (count it, load nothing), ``keep`` (load a row with a null location) or
    ``fail`` (raise before loading anything).  Appending twice loads the
    rows twice; :func:`location_info_merge` is the rerunnable form.  Returns
    this run's rows.
    """
    if on_miss not in ("drop", "keep", "fail"):
        raise ValueError("on_miss must be 'drop', 'keep' or 'fail'")
    table_path = table_path or job_dir(spark, "location_info")
    rows, stats = _load_counts(spark, base_dir, access_date, keep_misses=on_miss == "keep")
    if on_miss == "fail":
        misses = stats.where(F.col("kind") == "unmatched").agg(F.sum("lines")).first()[0] or 0
        if misses:
            raise LookupError(f"{misses} access-log lines match no IP rule")
    rows.write.mode("append").partitionBy("access_date").parquet(table_path)
    log.info("location_info load, lines by kind: %s",
             {r["kind"]: int(r["lines"]) for r in stats.collect()})
    return rows


def load_statistics(spark: SparkSession, base_dir: str) -> dict[str, int]:
    """Line counts by kind: matched, unmatched, missing_address, malformed_address."""
    _, stats = _load_counts(spark, base_dir, None)
    return {r["kind"]: int(r["lines"]) for r in stats.collect()}


def location_info_merge(spark: SparkSession, base_dir: str, table_path: str | None = None,
                        access_date: dt.date | str | None = None) -> DataFrame:
    """Rerunnable load: the rows of ``access_date`` in ``location_info`` are
    replaced by this run's counts; other dates are untouched.

    The table is partitioned by ``access_date``, and the load replaces the date's
    partition, also by an empty one if no line matches any more.  Returns the
    table's rows for the load date.
    """
    table_path = table_path or job_dir(spark, "location_info")
    if access_date is None:
        day = spark.range(1).select(F.current_date()).first()[0]
    else:
        day = dt.date.fromisoformat(str(access_date))
    rows, _ = _load_counts(spark, base_dir, day)
    counts = rows.select("location", "counts")
    partition = f"{table_path}/access_date={day}"
    counts.write.mode("overwrite").parquet(partition)
    return spark.read.schema(counts.schema).parquet(partition).withColumn("access_date", F.lit(day))


ACCESS_LINE_STATUS_SQL = "WITH " + _GEO_SQL + """
SELECT kind, count(*)::BIGINT AS lines FROM (
  SELECT CASE WHEN len(f) < 2 THEN 'missing_address' ELSE 'x' END AS kind FROM acc_f WHERE len(f) < 2
  UNION ALL
  SELECT CASE WHEN ip_num IS NULL THEN 'malformed_address'
              WHEN EXISTS (SELECT 1 FROM rules WHERE acc.ip_num BETWEEN rules.s AND rules.e) THEN 'matched'
              ELSE 'unmatched' END FROM acc
) GROUP BY kind"""


def access_line_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """``kind, lines``: access-log lines that the geolocation load counts
    (``matched``) or leaves out (``unmatched``, ``missing_address``,
    ``malformed_address``), from the same single pass as the load."""
    _, stats = _load_counts(spark, base_dir, None)
    return stats.select("kind", F.col("lines").cast("bigint").alias("lines"))


def access_log_sql(spark: SparkSession, base_dir: str, sql: str, args: dict | None = None) -> DataFrame:
    """Run the caller's ``sql`` on view ``access_log`` (``value``), with the library's
    parsing rules as functions and ``args`` as the values of its ``:name`` parameters."""
    register_sql_functions(spark)
    read_table(spark, base_dir, "access_log").createOrReplaceTempView("access_log")
    return spark.sql(sql, args or {})


def network_host_requests(spark: SparkSession, base_dir: str, least: int = 2) -> DataFrame:
    """``network, host, requests``: hosts that a /16 address network asked for at least
    ``least`` times."""
    return access_log_sql(spark, base_dir, NETWORK_HOSTS, {"least": least})

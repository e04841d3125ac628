"""Web-log jobs over the ``url_log`` table (one tab-separated line per hit)
and the ``url_prefixes`` watch list.

Every function takes ``(spark, base_dir)``, where ``base_dir`` holds the
tables as ``<name>.parquet``, and returns a DataFrame.  Jobs that also write
files put them in a fresh folder under the session's checkpoint root.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from loglens.functions import url_host
from loglens.operators import weblog as W
from loglens.operators.ranking import top_n_per_group
from loglens.session import job_dir, reliable_checkpoint
from loglens.sinks.files import write_per_key_tuple_text
from loglens.tables import read_table

# DuckDB forms of the web-log reports, over a view named url_log.  The CTE
# ``lines`` splits like Java (no trailing empty fields); ``hosts`` adds the host.
_URL_LINES_SQL = """
lines AS (
  SELECT value,
         CASE WHEN rtrim(value, chr(9)) = '' AND value <> '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, chr(9)), chr(9)) END AS f
  FROM url_log
),
urls AS (SELECT f[2] AS url FROM lines WHERE len(f) >= 2),
hits AS (SELECT url, count(*) AS hits FROM urls GROUP BY url),
hosts AS (
  SELECT CASE WHEN regexp_matches(url, '^[A-Za-z][A-Za-z0-9+.-]*://')
              THEN regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#]*@)?([^/?#:]*)', 1) END AS host,
         url, hits
  FROM hits
)"""

URL_HITS_SQL = "WITH " + _URL_LINES_SQL + "\nSELECT url, hits FROM hits"

DISTINCT_HOSTS_SQL = "WITH " + _URL_LINES_SQL + "\nSELECT DISTINCT host FROM hosts WHERE host IS NOT NULL"

HOST_HIT_COUNTS_SQL = "WITH " + _URL_LINES_SQL + """
SELECT host, sum(hits)::BIGINT AS hits, count(*)::BIGINT AS distinct_urls
FROM hosts WHERE host IS NOT NULL GROUP BY host"""

TOP_URLS_PER_HOST_SQL = "WITH " + _URL_LINES_SQL + """,
ranked AS (
  SELECT host, url, hits,
         row_number() OVER (PARTITION BY host ORDER BY hits DESC, url) AS rank
  FROM hosts WHERE host IS NOT NULL
)
SELECT host, rank::INTEGER AS rank, url, hits FROM ranked WHERE rank <= 3"""

HOST_TOP_URL_LISTS_SQL = "WITH " + _URL_LINES_SQL + """,
ranked AS (
  SELECT host, url, hits,
         row_number() OVER (PARTITION BY host ORDER BY hits DESC, url) AS rank
  FROM hosts WHERE host IS NOT NULL
)
SELECT host,
       list({'rank': rank::INTEGER, 'url': url, 'hits': hits} ORDER BY rank) AS top_urls
FROM ranked WHERE rank <= 3 GROUP BY host"""

TOP_HOSTS_SQL = "WITH " + _URL_LINES_SQL + """,
h AS (SELECT host, sum(hits)::BIGINT AS hits FROM hosts WHERE host IS NOT NULL GROUP BY host)
SELECT rank::INTEGER AS rank, host, hits FROM (
  SELECT host, hits, row_number() OVER (ORDER BY hits DESC, host) AS rank FROM h
) WHERE rank <= 10"""

TOP_URLS_OVERALL_SQL = "WITH " + _URL_LINES_SQL + """
SELECT rank::INTEGER AS rank, url, hits FROM (
  SELECT url, hits, row_number() OVER (ORDER BY hits DESC, url) AS rank FROM hits
) WHERE rank <= 10"""

URL_HOST_PARSE_SQL = """
WITH lines AS (
  SELECT CASE WHEN rtrim(value, chr(9)) = '' AND value <> '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, chr(9)), chr(9)) END AS f
  FROM url_log
)
SELECT f[2] AS url,
       CASE WHEN regexp_matches(f[2], '^[A-Za-z][A-Za-z0-9+.-]*://')
            THEN regexp_extract(f[2], '^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#]*@)?([^/?#:]*)', 1) END AS host
FROM lines WHERE len(f) >= 2"""

_PREFIX_SQL = """,
p AS (SELECT DISTINCT prefix FROM url_prefixes WHERE prefix IS NOT NULL),
m AS (SELECT p.prefix, h.url, h.hits FROM p JOIN hits h ON starts_with(h.url, p.prefix))"""

PREFIX_TOP_URLS_SQL = "WITH " + _URL_LINES_SQL + _PREFIX_SQL + """
SELECT prefix, rank::INTEGER AS rank, url, hits FROM (
  SELECT prefix, url, hits,
         row_number() OVER (PARTITION BY prefix ORDER BY hits DESC, url) AS rank FROM m
) WHERE rank <= 3"""

PREFIX_URL_HITS_SQL = "WITH " + _URL_LINES_SQL + _PREFIX_SQL + """
SELECT p.prefix, coalesce(sum(m.hits), 0)::BIGINT AS hits, count(m.url)::BIGINT AS distinct_urls
FROM p LEFT JOIN m ON p.prefix = m.prefix GROUP BY p.prefix"""


log = logging.getLogger("loglens")


def url_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "url_log")


def counted_host_url_hits(lines: DataFrame) -> tuple[DataFrame, dict[str, int]]:
    """``host, url, hits`` plus the counts of lines skipped on the way.

    Lines are counted per URL field (null when a line has none) and the
    counts are checkpointed, so one scan of the log gives both the report's
    input and the numbers of lines without a URL and of lines whose URL has
    no host.
    """
    per_url = W.log_fields(lines).groupBy(F.get("fields", 1).alias("url")).agg(
        F.count(F.lit(1)).alias("hits"))
    counted = reliable_checkpoint(per_url.withColumn("host", url_host("url")))
    r = counted.agg(
        F.sum(F.when(F.col("url").isNull(), F.col("hits")).otherwise(0)).alias("no_url"),
        F.sum(F.when(F.col("url").isNotNull() & F.col("host").isNull(), F.col("hits")).otherwise(0))
        .alias("no_host"),
    ).first()
    stats = {"lines_without_url": int(r["no_url"] or 0), "urls_without_host": int(r["no_host"] or 0)}
    log.info("url report skipped lines: %s", stats)
    return counted.where(F.col("host").isNotNull()).select("host", "url", "hits"), stats


def url_hit_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hits per exact URL string."""
    return W.url_hits(url_log(spark, base_dir))


def distinct_hosts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The distinct hosts named by the log's URLs (case kept)."""
    return W.distinct_hosts(url_log(spark, base_dir))


def _skipped() -> list[Column]:
    url = F.col("url")
    return [F.count_if(url.isNull()).alias("lines_without_url"),
            F.count_if(url.isNotNull() & F.col("host").isNull()).alias("urls_without_host")]


def url_host_parse(spark: SparkSession, base_dir: str, skipped: Observation | None = None) -> DataFrame:
    """Every line's URL with its host (null when the URL has none).

    The same pass counts ``lines_without_url`` and ``urls_without_host``: once the
    result has been written or collected, ``skipped.get`` holds them.
    """
    urls = W.log_fields(url_log(spark, base_dir)).select(F.get("fields", 1).alias("url")).withColumn("host", url_host("url"))
    return urls.observe(skipped or Observation(), *_skipped()).where(F.col("url").isNotNull())


def url_host_parse_stats(spark: SparkSession, base_dir: str) -> dict[str, int]:
    """Lines without a URL field and lines whose URL has no host, without the URLs."""
    skipped = Observation()
    url_host_parse(spark, base_dir, skipped).write.format("noop").mode("overwrite").save()
    return skipped.get


def host_hit_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hits and distinct URLs per host."""
    return W.host_hit_counts(url_log(spark, base_dir))


def top_hosts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten hosts with the most hits, ties to the smaller host."""
    return W.top_hosts(url_log(spark, base_dir), 10)


def top_urls_overall(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten most visited exact URLs, ties to the smaller URL."""
    return W.top_urls_overall(url_log(spark, base_dir), 10)


def top_urls_per_host(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each host's three most visited URLs, one row per (host, rank)."""
    return W.top_urls_per_host(url_log(spark, base_dir), 3)


def host_top_url_report(spark: SparkSession, lines: DataFrame, n: int = 3) -> tuple[DataFrame, dict[str, int]]:
    """The whole URL report over a DataFrame of log lines (``value``): each
    host's ``n`` most visited URLs as an ordered list, and the counts of
    lines skipped for lacking a URL or a host."""
    hits, stats = counted_host_url_hits(lines)
    top = top_n_per_group(hits, ["host"], [F.desc("hits"), F.asc("url")], n)
    top = top.select("host", F.col("rank").cast("int").alias("rank"), "url", "hits")
    return W.host_url_lists(top), stats


def host_top_url_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each host with its three most visited URLs as an ordered list (lines
    without a URL or host are counted and logged)."""
    report, _ = host_top_url_report(spark, url_log(spark, base_dir), 3)
    return report


def host_top_url_files(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Top three URLs per host, also written as one text file per host.

    Each file holds that host's lines ``(host,(url,hits))`` in rank order.
    Returns the ranked rows read back from what was written.
    """
    out_dir = out_dir or job_dir(spark, "host_top_url_files")
    top = W.top_urls_per_host(url_log(spark, base_dir), 3)
    return write_per_key_tuple_text(top, out_dir)


def prefix_top_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each watched prefix's three most visited URLs (prefixes compared
    case-sensitively; a URL may match several)."""
    return W.prefix_top_urls(url_log(spark, base_dir), read_table(spark, base_dir, "url_prefixes"), 3)


def prefix_url_hits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hits and distinct URLs under every watched prefix, zero for prefixes that match nothing."""
    return W.prefix_url_hits(url_log(spark, base_dir), read_table(spark, base_dir, "url_prefixes"))


def daily_host_hits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hits per host per UTC day of each line's own time, so late lines count on their own day."""
    return W.daily_host_hits(url_log(spark, base_dir))


def host_error_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each host's hits whose status is 400 to 599."""
    return W.host_error_rates(url_log(spark, base_dir))


def referral_host_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hits per (referring host, visited host) pair, self-referrals included."""
    return W.referral_host_edges(url_log(spark, base_dir))


# A valid UTC time written yyyyMMddHHmmss, in DuckDB (null otherwise).
_DUCK_TIME = ("CASE WHEN regexp_full_match({c}, '[0-9]{{14}}') AND substr({c}, 13, 2) < '60' "
              "THEN try_strptime({c}, '%Y%m%d%H%M%S') END")
_DUCK_HOST = ("CASE WHEN regexp_matches({c}, '^[A-Za-z][A-Za-z0-9+.-]*://') THEN "
              "regexp_extract({c}, '^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#]*@)?([^/?#:]*)', 1) END")
_DUCK_SPLIT_TABS = ("CASE WHEN rtrim({c}, chr(9)) = '' AND {c} <> '' THEN []::VARCHAR[] "
                    "ELSE string_split(rtrim({c}, chr(9)), chr(9)) END")

DAILY_HOST_HITS_SQL = f"""
WITH lines AS (SELECT {_DUCK_SPLIT_TABS.format(c='value')} AS f FROM url_log),
t AS (SELECT {_DUCK_TIME.format(c='f[1]')} AS t, f[2] AS url FROM lines WHERE len(f) >= 2),
h AS (SELECT CAST(t AS DATE) AS day, {_DUCK_HOST.format(c='url')} AS host FROM t WHERE t IS NOT NULL)
SELECT day, host, count(*)::BIGINT AS hits FROM h WHERE host IS NOT NULL GROUP BY day, host"""

HOST_ERROR_RATES_SQL = f"""
WITH lines AS (SELECT {_DUCK_SPLIT_TABS.format(c='value')} AS f FROM url_log),
h AS (
  SELECT {_DUCK_HOST.format(c='f[2]')} AS host,
         CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN TRY_CAST(f[4] AS BIGINT) END AS status
  FROM lines WHERE len(f) >= 2
)
SELECT host, count(*)::BIGINT AS hits,
       count(*) FILTER (WHERE status BETWEEN 400 AND 599)::BIGINT AS errors,
       (count(*) FILTER (WHERE status BETWEEN 400 AND 599))::DOUBLE / count(*) AS error_rate
FROM h WHERE host IS NOT NULL GROUP BY host"""

REFERRAL_HOST_EDGES_SQL = f"""
WITH lines AS (
  SELECT {_DUCK_SPLIT_TABS.format(c="regexp_replace(value, '\\r$', '')")} AS f FROM url_log
),
p AS (SELECT {_DUCK_HOST.format(c='f[5]')} AS from_host, {_DUCK_HOST.format(c='f[2]')} AS to_host
      FROM lines)
SELECT from_host, to_host, count(*)::BIGINT AS hits FROM p
WHERE from_host IS NOT NULL AND to_host IS NOT NULL GROUP BY from_host, to_host"""

"""Reports over a tab-separated web log: hits per URL, host and prefix.

A log line is ``time \\t url \\t client \\t status \\t referer``.  Counting
happens on the exact URL string first and host parsing afterwards, once per
distinct URL instead of once per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions import (
    field,
    parse_compact_time,
    parse_int,
    parse_long,
    split_fields,
    url_host,
    utc_date,
    without_trailing_cr,
)
from loglens.operators.ranking import top_n, top_n_per_group
from loglens.operators.sizing import broadcast_if_small
from loglens.session import reliable_checkpoint

#: Distinct prefix lengths up to which URLs are cut to each of them.
MOST_CUTS = 8


def log_fields(lines: DataFrame, strip_cr: bool = False) -> DataFrame:
    """Add ``fields``: the tab-separated fields of ``value``."""
    v = without_trailing_cr("value") if strip_cr else F.col("value")
    return lines.withColumn("fields", split_fields(v, "\t"))


def url_lines(lines: DataFrame) -> DataFrame:
    """One row per line that has a URL field: ``url`` exactly as written."""
    return log_fields(lines).select(field(F.col("fields"), 1).alias("url")).where(
        F.col("url").isNotNull()
    )


def url_hits(lines: DataFrame) -> DataFrame:
    """``url, hits``: lines per exact URL string (repeated lines each time)."""
    return url_lines(lines).groupBy("url").agg(F.count(F.lit(1)).alias("hits"))


def host_url_hits(lines: DataFrame) -> DataFrame:
    """``host, url, hits`` for URLs that have a host."""
    return (
        url_hits(lines)
        .withColumn("host", url_host("url"))
        .where(F.col("host").isNotNull())
        .select("host", "url", "hits")
    )


def url_with_host(lines: DataFrame) -> DataFrame:
    """``url, host`` for every line with a URL; host null when it has none."""
    return url_lines(lines).withColumn("host", url_host("url"))


def distinct_hosts(lines: DataFrame) -> DataFrame:
    return host_url_hits(lines).select("host").distinct()


def host_hit_counts(lines: DataFrame) -> DataFrame:
    """``host, hits, distinct_urls``."""
    return host_url_hits(lines).groupBy("host").agg(
        F.sum("hits").alias("hits"), F.count(F.lit(1)).alias("distinct_urls")
    )


def top_urls_per_host(lines: DataFrame, n: int = 3) -> DataFrame:
    """``host, rank, url, hits``: each host's ``n`` most visited URLs.

    Ties go to the smaller URL in code-point order (Spark compares strings by
    their UTF-8 bytes, which is code-point order).
    """
    ranked = top_n_per_group(
        host_url_hits(lines), ["host"], [F.desc("hits"), F.asc("url")], n
    )
    return ranked.select("host", F.col("rank").cast("int").alias("rank"), "url", "hits")


def host_url_lists(top: DataFrame) -> DataFrame:
    """``host, top_urls``: the ranked rows of a host as an ordered array."""
    return top.groupBy("host").agg(
        F.sort_array(F.collect_list(F.struct("rank", "url", "hits"))).alias("top_urls")
    )


def top_hosts(lines: DataFrame, n: int = 10) -> DataFrame:
    hosts = host_url_hits(lines).groupBy("host").agg(F.sum("hits").alias("hits"))
    t = top_n(hosts, [F.desc("hits"), F.asc("host")], n)
    return t.select(F.col("rank").cast("int").alias("rank"), "host", "hits")


def top_urls_overall(lines: DataFrame, n: int = 10) -> DataFrame:
    t = top_n(url_hits(lines), [F.desc("hits"), F.asc("url")], n)
    return t.select(F.col("rank").cast("int").alias("rank"), "url", "hits")


def prefix_matches(hits: DataFrame, prefixes: DataFrame) -> DataFrame:
    """``prefix, url, hits`` for every URL of ``hits`` that starts with a prefix.

    A ``startswith`` condition would plan as a nested-loop join.  Prefixes of a few
    lengths are found by cutting each URL to each length and a hash join on what is
    left.  With more than ``MOST_CUTS`` lengths that would multiply the URLs, so each
    one is looked up once, in the tree that the prefixes form.
    """
    p = prefixes.select("prefix").where(F.col("prefix").isNotNull()).distinct()
    lengths = [r[0] for r in p.select(F.length("prefix")).distinct().limit(MOST_CUTS + 1).collect()]
    if not lengths:
        return hits.sparkSession.createDataFrame([], "prefix string, url string, hits bigint")
    if len(lengths) > MOST_CUTS:
        return tree_matches(hits, p)
    cut = (
        hits.withColumn("_plen", F.explode(F.array(*[F.lit(n) for n in lengths])))
        .where(F.length("url") >= F.col("_plen"))
        .withColumn("prefix", F.substring("url", 1, F.col("_plen")))
    )
    return cut.join(broadcast_if_small(p), "prefix").select("prefix", "url", "hits")


def enclosing_prefixes(prefixes: DataFrame) -> DataFrame:
    """``prefix, path``: each distinct prefix with those that it starts with, itself
    included, shortest first: its path from the root of the prefix tree."""
    cuts = prefixes.select(F.col("prefix").alias("_whole"), F.explode(F.sequence(F.lit(0), F.length("prefix"))).alias("_n"))
    return (cuts.withColumn("prefix", F.left("_whole", F.col("_n"))).join(prefixes, "prefix", "left_semi")
            .groupBy("_whole").agg(F.sort_array(F.collect_list("prefix")).alias("path"))
            .withColumnRenamed("_whole", "prefix"))


def tree_matches(hits: DataFrame, prefixes: DataFrame) -> DataFrame:
    """As :func:`prefix_matches`, for distinct prefixes of any number of lengths.

    URLs and prefixes are sorted together.  All prefixes of a URL lie on the tree path
    of the last prefix before it: whatever stands between a prefix and a URL that
    starts with it starts with it as well.  The last prefix is carried on within each
    partition, and from one to the next over one row for each partition.
    """
    tree = enclosing_prefixes(prefixes).select(
        F.col("prefix").alias("text"), F.lit(None).cast("bigint").alias("hits"), "path")
    urls = hits.where(F.col("url").isNotNull()).select(
        F.col("url").alias("text"), "hits", F.lit(None).cast("array<string>").alias("path"))
    placed = reliable_checkpoint(tree.union(urls).orderBy("text", F.col("path").isNull())
                                 .withColumn("_row", F.monotonically_increasing_id()))
    placed = placed.withColumn("_part", F.shiftrightunsigned("_row", 33))
    last = F.last("path", ignorenulls=True)
    carried = placed.groupBy("_part").agg(F.max_by("path", F.when(F.col("path").isNotNull(), F.col("_row"))).alias("path"))
    carried = carried.select("_part", last.over(
        Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)).alias("_carried"))
    found = placed.withColumn("path", last.over(Window.partitionBy("_part").orderBy("_row"))).where("hits is not null")
    return (found.join(F.broadcast(carried), "_part")
            .select(F.explode(F.coalesce("path", "_carried")).alias("prefix"), F.col("text").alias("url"), "hits")
            .where(F.col("url").startswith(F.col("prefix"))))


def prefix_top_urls(lines: DataFrame, prefixes: DataFrame, n: int = 3) -> DataFrame:
    """``prefix, rank, url, hits``: each prefix's ``n`` most visited URLs."""
    m = prefix_matches(url_hits(lines), prefixes)
    ranked = top_n_per_group(m, ["prefix"], [F.desc("hits"), F.asc("url")], n)
    return ranked.select("prefix", F.col("rank").cast("int").alias("rank"), "url", "hits")


def prefix_url_hits(lines: DataFrame, prefixes: DataFrame) -> DataFrame:
    """``prefix, hits, distinct_urls`` for every distinct prefix, zero when unmatched."""
    m = prefix_matches(url_hits(lines), prefixes)
    agg = m.groupBy("prefix").agg(F.sum("hits").alias("hits"), F.count(F.lit(1)).alias("distinct_urls"))
    allp = prefixes.select("prefix").where(F.col("prefix").isNotNull()).distinct()
    return allp.join(agg, "prefix", "left").select(
        "prefix",
        F.coalesce("hits", F.lit(0)).cast("bigint").alias("hits"),
        F.coalesce("distinct_urls", F.lit(0)).cast("bigint").alias("distinct_urls"),
    )


def typed_hits(lines: DataFrame) -> DataFrame:
    """Typed hits with a quarantine reason.

    Columns: ``hit_time, url, host, client, status, referer, value, reason``;
    ``reason`` is null for good lines, else ``missing_fields`` or ``bad_time``.
    """
    f = log_fields(lines, strip_cr=True)
    t = parse_compact_time(field(F.col("fields"), 0))
    referer = field(F.col("fields"), 4)
    return f.select(
        t.alias("hit_time"),
        field(F.col("fields"), 1).alias("url"),
        url_host(field(F.col("fields"), 1)).alias("host"),
        field(F.col("fields"), 2).alias("client"),
        parse_int(field(F.col("fields"), 3)).alias("status"),
        F.when(referer != "-", referer).alias("referer"),
        "value",
        F.when(F.size("fields") < 5, F.lit("missing_fields"))
        .when(t.isNull(), F.lit("bad_time"))
        .alias("reason"),
    )


def daily_host_hits(lines: DataFrame) -> DataFrame:
    """``day, host, hits``: the day is the UTC date of the line's own time."""
    f = log_fields(lines)
    t = parse_compact_time(field(F.col("fields"), 0))
    per_url = (
        f.select(utc_date(t).alias("day"), t.alias("t"), field(F.col("fields"), 1).alias("url"))
        .where(F.col("t").isNotNull() & F.col("url").isNotNull())
        .groupBy("day", "url").agg(F.count(F.lit(1)).alias("hits"))
    )
    return (
        per_url.withColumn("host", url_host("url")).where(F.col("host").isNotNull())
        .groupBy("day", "host").agg(F.sum("hits").alias("hits"))
    )


def host_error_rates(lines: DataFrame) -> DataFrame:
    """``host, hits, errors, error_rate``: errors are statuses 400 to 599."""
    f = log_fields(lines)
    status = parse_long(field(F.col("fields"), 3))
    per_url = (
        f.select(field(F.col("fields"), 1).alias("url"),
                 (status.between(400, 599)).alias("err"))
        .where(F.col("url").isNotNull())
        .groupBy("url").agg(F.count(F.lit(1)).alias("hits"),
                            F.count(F.when(F.col("err"), 1)).alias("errors"))
    )
    return (
        per_url.withColumn("host", url_host("url")).where(F.col("host").isNotNull())
        .groupBy("host").agg(F.sum("hits").alias("hits"), F.sum("errors").alias("errors"))
        .withColumn("error_rate", F.col("errors") / F.col("hits"))
    )


def referral_host_edges(lines: DataFrame) -> DataFrame:
    """``from_host, to_host, hits``: referer host to visited host."""
    f = log_fields(lines, strip_cr=True)
    pairs = f.select(field(F.col("fields"), 4).alias("ref"), field(F.col("fields"), 1).alias("url"))
    per_pair = pairs.where(F.col("ref").isNotNull() & F.col("url").isNotNull()).groupBy(
        "ref", "url").agg(F.count(F.lit(1)).alias("hits"))
    return (
        per_pair.select(url_host("ref").alias("from_host"), url_host("url").alias("to_host"), "hits")
        .where(F.col("from_host").isNotNull() & F.col("to_host").isNotNull())
        .groupBy("from_host", "to_host").agg(F.sum("hits").alias("hits"))
    )

"""Judging URLs by listed rules, and by templates learnt from labelled pages.

The paths of a host form a tree of segments.  From the root down, the branches of a
node are taken for values of one variable segment, written ``*``, but for those whose
labels differ from the others' by more than chance.  Of these, similar ones are merged.
The resulting templates are rejected if too few of their labelled pages are good.
"""

from __future__ import annotations

import math
import string
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators.sizing import broadcast_if_small
from loglens.session import reliable_checkpoint
from loglens.tables import read_table

#: How many times likelier, as a logarithm, a branch's labels must be with a share of
#: good pages of their own than with that of the whole node.
SURE = 7.0
#: Steps between no good page and good pages only, in which branches count as similar.
#: They are as wide as chance makes shares of equally many pages spread.
BANDS = 5
#: Rules of the page list: a host and path, for the host and its subdomains.
PAGE_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both empty without ``://``."""
    at = F.locate("://", url)
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, _, rest = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith("/" + rest)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _gain(good: Column, bad: Column, all_good: Column, all_bad: Column) -> Column:
    """Log-likelihood of labels by their own share of good pages, over that by the node's."""
    part = lambda k, whole: F.when(k > 0, k * F.log(k / (good + bad) * (all_good + all_bad) / whole)).otherwise(0.0)
    return part(good, all_good) + part(bad, all_bad)


def stands_out(good: Column, bad: Column, all_good: Column, all_bad: Column) -> Column:
    """Whether a branch's labels differ from those of the rest of its node.  How many
    branches the rest consists of makes no difference."""
    return _gain(good, bad, all_good, all_bad) + _gain(all_good - good, all_bad - bad, all_good, all_bad) > SURE


def distinct_branches(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """``host, template, _segment, _name`` of the branches that stand out in their node.
    Similar ones share the name of the first, with a ``+``."""
    key = ["host", "template"]
    good, bad = F.col("good"), F.col("bad")
    band = F.round(F.asin(F.sqrt(good / (good + bad))) * (2 * (BANDS - 1) / math.pi)).cast("int")
    apart = rows.join(broadcast_if_small(nodes), key).where(stands_out(good, bad, F.col("all_good"), F.col("all_bad"))).select(
        *key, "_segment", band.alias("band"))
    groups = apart.groupBy(*key, "band").agg(F.min("_segment").alias("first"), F.count("*").alias("n"))
    name = F.replace(F.replace("first", F.lit("*"), F.lit("%2A")), F.lit("+"), F.lit("%2B"))
    return apart.join(groups, [*key, "band"]).select(
        *key, "_segment", F.concat(name, F.when(F.col("n") > 1, "+").otherwise("")).alias("_name"))


def path_templates(pages: DataFrame) -> DataFrame:
    """``pages`` (``host, path, good``) with the ``template`` of each path.

    ``good`` is true, false, or null where there is no label.  Only counts for each
    branch are shuffled, so a host may hold any share of the rows.  A path is followed
    as long as the labels in its node could still be told apart; what is left of it
    then becomes one ``*``.
    """
    key = ["host", "template"]
    rows = pages.withColumn("_steps", F.filter(F.split("path", "/"), lambda x: x != "")).withColumn("template", F.lit(""))
    ready = []
    for depth in count():
        rows = reliable_checkpoint(rows.withColumn("_segment", F.get("_steps", F.lit(depth))))
        branches = reliable_checkpoint(rows.where("_segment is not null and good is not null").groupBy(*key, "_segment").agg(
            F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad")))
        nodes = branches.groupBy(*key).agg(F.sum("good").alias("all_good"), F.sum("bad").alias("all_bad"))
        # the most that a branch can stand out is by holding all good or all bad pages
        nodes = reliable_checkpoint(nodes.where(stands_out(F.col("all_good"), F.lit(0), F.col("all_good"), F.col("all_bad"))))
        rest = F.when(F.col("_segment").isNull(), F.col("template")).otherwise(F.concat("template", F.lit("/*")))
        if nodes.isEmpty():
            ready.append(rows.withColumn("template", rest))
            return reduce(DataFrame.union, ready).drop("_steps", "_segment")
        marked = rows.join(broadcast_if_small(nodes.select(*key, F.lit(True).alias("_open"))), key, "left").select(
            *rows.columns, (F.col("_open").isNotNull() & F.col("_segment").isNotNull()).alias("_open"))
        ready.append(marked.where("not _open").drop("_open").withColumn("template", rest))
        named = reliable_checkpoint(distinct_branches(branches, nodes))
        rows = marked.where("_open").join(broadcast_if_small(named), [*key, "_segment"], "left").withColumn(
            "template", F.concat("template", F.lit("/"), F.coalesce("_name", F.lit("*")))).select(
            *[c for c in rows.columns if c != "_segment"])


def judge_urls(pages: DataFrame, rules: dict[str, str], least: float = 0.5, prior_weight: float = 10.0) -> DataFrame:
    """Allow or block every URL of ``page_id, url, good``.

    Returns ``page_id, host, path, rule, verdict, template, purity``.  The longest
    rule that fits decides.  Without one, a template is blocked if its purity is
    below ``least``: the share of good pages among its labelled ones, smoothed by
    ``prior_weight`` pages of the overall share.  Without any label all is allowed.
    A null URL has an empty host and path.
    """
    host, path = host_and_path(F.coalesce("url", F.lit("")))
    rows = reliable_checkpoint(path_templates(
        pages.select("page_id", host.alias("host"), path.alias("path"), F.col("good").cast("boolean").alias("good"))))
    overall = rows.agg(F.avg(F.col("good").cast("int"))).first()[0]
    overall = 1.0 if overall is None else overall
    purity = rows.groupBy("host", "template").agg(
        ((F.count_if("good") + prior_weight * overall) / (F.count("good") + prior_weight)).alias("purity"))
    learnt = F.when(F.col("purity") < least, "block").otherwise("allow")
    listed = F.coalesce(*[F.when(F.col("rule") == r, v) for r, v in rules.items()], learnt) if rules else learnt
    return (rows.join(purity, ["host", "template"]).withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
            .select("page_id", "host", "path", "rule", listed.alias("verdict"), "template", "purity"))


def page_url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which pages to fetch, by URL alone.  A page is labelled through the document
    whose number its path holds."""
    labels = read_table(spark, sf_dir, "labels").where("quality is not null").groupBy("doc_id").agg(
        (F.min("quality") == 1).alias("good"))
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url").withColumn(
        "doc_id", F.expr("try_cast(regexp_extract(url, '/([0-9]+)', 1) as bigint)"))
    return judge_urls(pages.join(labels, "doc_id", "left"), PAGE_RULES)

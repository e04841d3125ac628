"""Functions for SQL text, prefix trees, and what streams report about themselves."""

import random

import pytest
from pyspark.sql import Observation

from loglens.functions import ip_to_long, split_fields, tokens, url_host
from loglens.functions.sql import register_sql_functions
from loglens.operators import weblog as W
from loglens.plans import people, weblog


def test_sql_functions_equal_the_column_expressions(spark):
    register_sql_functions(spark)
    texts = ["", "   ", "a b  c ", " a", "http://u@h.x:80/p", "HTTP://X/", "mailto:x", "1.2.3.4", "1.2.3. ", "1..2",
             "99999999999999999999.1", "x|y||", "||", "\t\t", "a\tb\t", None, "1.2.3.4\n"]
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = df.selectExpr("v", "log_fields(v, '|')", "log_fields(v, '\t')", "url_host(v)", "ip_number(v)", "line_tokens(v)")
    want = df.select("v", split_fields("v", "|"), split_fields("v", "\t"), url_host("v"), ip_to_long("v"), tokens("v"))
    assert [tuple(r) for r in got.collect()] == [tuple(r) for r in want.collect()]


def test_view_sql_takes_bound_values(spark, data_root):
    d = f"{data_root}/sf0.001"
    every = people.person_view_sql(spark, d, "SELECT age FROM person").collect()
    old = people.person_view_sql(spark, d, "SELECT age FROM person WHERE age > :age", args={"age": 40}).collect()
    assert sorted(old) == sorted(r for r in every if r.age > 40)


@pytest.mark.parametrize("cuts", [0, 100])
def test_prefixes_equal_brute_force(spark, monkeypatch, cuts):
    monkeypatch.setattr(W, "MOST_CUTS", cuts)
    r = random.Random(1)
    text = lambda letters, most: "".join(r.choice(letters) for _ in range(r.randrange(most)))
    prefixes = {text("ab", 14) for _ in range(60)} | {"", "é", "zz"}
    urls = sorted({text("abc", 20) for _ in range(400)} | prefixes | {"éa", "%_"})
    hits = spark.createDataFrame([(u, i) for i, u in enumerate(urls)] + [(None, 7)], "url string, hits bigint")
    table = spark.createDataFrame([(p,) for p in [*prefixes, "a", "a", None]], "prefix string")
    got = [tuple(x) for x in W.prefix_matches(hits.repartition(5), table).collect()]
    assert sorted(got) == sorted((p, u, i) for p in prefixes | {"a"} for i, u in enumerate(urls) if u.startswith(p))
    assert W.prefix_matches(hits, table.limit(0)).collect() == []


def test_skipped_lines_are_counted_in_the_same_pass(spark, data_root):
    skipped = Observation()
    rows = weblog.url_host_parse(spark, f"{data_root}/sf0.001", skipped).collect()
    every = weblog.url_log(spark, f"{data_root}/sf0.001").count()
    assert skipped.get == {"lines_without_url": every - len(rows), "urls_without_host": sum(r.host is None for r in rows)}

"""Merging records per key with a caller's function."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from loglens.operators import merging
from loglens.operators import traffic as T
from loglens.operators.merging import merge_in_tasks, reduce_by_key
from loglens.plans import traffic
from tests import brute
from tests.support import assert_same_bag


@pytest.fixture(params=["odd", "sf0.001"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_latest_records(spark, folder):
    newest = {}
    for r in brute.good_traffic(folder):
        rank = lambda x: (x["timestamp"], x["topic"], x["partition"], x["offset"])
        key = r["event"], r["ip"]
        if key not in newest or rank(r) > rank(newest[key]):
            newest[key] = r
    columns = ["event", "ip", "timestamp", "topic", "partition", "offset", *T.MEASURE_NAMES]
    got = traffic.traffic_latest_records(spark, folder)
    assert got.columns == columns
    assert_same_bag(got.collect(), [tuple(r[c] for c in columns) for r in newest.values()])


def test_sums_equal_the_built_in_ones(spark, folder, monkeypatch):
    monkeypatch.setattr(merging, "HELD_KEYS", 50)  # passes keys on again and again
    good = T.good_records(traffic.feed(spark, folder)).select("event", "ip", *T.MEASURE_NAMES)
    added = reduce_by_key(good, ["event", "ip"], lambda a, b: tuple(x + y for x, y in zip(a, b)))
    assert_same_bag(added.collect(), T.totals(good, ["event", "ip"], with_records=False).collect())


def test_a_hot_key_sends_one_row_from_each_task(spark):
    rows = spark.range(100_000, numPartitions=4).select(F.when(F.col("id") % 10 > 0, "hot").otherwise("cold").alias("k"), "id")
    merged = merge_in_tasks(rows, ["k"], lambda a, b: (max(a.id, b.id),))
    assert dict(merged.groupBy("k").count().collect()) == {"hot": 4, "cold": 4}


def test_types_nulls_and_names_are_kept(spark):
    schema = "a long, b string, count long, class decimal(20,2), at timestamp, many array<int>"
    big = (1 << 60) + 1
    rows = spark.createDataFrame([(None, "x", None, Decimal("1.50"), None, [1]), (None, "x", big, None, None, None),
                                  (big, None, 1, None, None, []), (big, "", 2, None, None, None)], schema).repartition(3)
    got = reduce_by_key(rows, ["b", "a"], lambda x, y: tuple(i if i is not None else j for i, j in zip(x, y)))
    assert got.schema == rows.schema
    assert_same_bag(got.collect(), [(None, "x", big, Decimal("1.50"), None, [1]), (big, None, 1, None, None, []),
                                    (big, "", 2, None, None, None)])
    assert reduce_by_key(rows.limit(0), ["a"], max).collect() == []

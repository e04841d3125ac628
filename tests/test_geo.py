"""Range-table lookups: hand cases, properties and plans."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loglens.operators import geo as G
from loglens.plans import geo
from tests.support import assert_same_bag

RULES = [
    "x|x|16777216|16777471|x|x|North",
    "x|x|16777728|16777983|x|x|South",
    "x|x|3722151936|3722152191|x|x|North",
]
ACCESS = ["s|1.0.0.0", "s|1.0.0.255", "s|1.0.2.7", "s|1.0.2.7", "s|221.219.136.188", "s|1.0.1.0",
          "s|1.2.3.x", "only-stamp"]


def frames(spark, rules, access):
    r = G.rule_fields(spark.createDataFrame([(v,) for v in rules], "value string"))
    a = G.access_addresses(spark.createDataFrame([(v,) for v in access], "value string"))
    return r, a


def test_province_counts_hand_case(spark):
    r, a = frames(spark, RULES, ACCESS)
    got = G.matched_counts(a, r, ["province"]).select("province", "requests").collect()
    assert sorted(got) == [("North", 3), ("South", 2)]
    status = sorted(a.groupBy("status").count().collect())
    assert status == [("malformed_address", 1), ("missing_address", 1), ("ok", 6)]
    miss = G.range_lookup(a.where("status = 'ok'"), r, "ip_num", "left_anti").select("ip").collect()
    assert [x.ip for x in miss] == ["1.0.1.0"]


def test_overlaps_are_found_and_rejected(spark):
    rules = RULES + ["x|x|16777400|16777800|x|x|Both", "x|x|16777216|16777471|x|x|North"]
    r, _ = frames(spark, rules, [])
    pairs = sorted(tuple(p) for p in G.overlapping_pairs(r).collect())
    assert pairs == [
        (16777216, 16777471, 16777216, 16777471),
        (16777216, 16777471, 16777400, 16777800),
        (16777216, 16777471, 16777400, 16777800),
        (16777400, 16777800, 16777728, 16777983),
    ]
    with pytest.raises(G.RuleTableError):
        G.validate_rules(r)


def test_malformed_rules_are_rejected(spark):
    r, _ = frames(spark, RULES + ["x|x|12|abc|x|x|Bad"], [])
    with pytest.raises(G.RuleTableError):
        G.validate_rules(r)
    r, _ = frames(spark, RULES + ["x|x|20|10|x|x|Reversed"], [])
    with pytest.raises(G.RuleTableError):
        G.validate_rules(r)


ranges = st.lists(
    st.tuples(st.integers(0, 2 ** 32), st.integers(0, 2 ** 20)).map(lambda t: (t[0], t[0] + t[1])),
    min_size=1, max_size=12,
)


@settings(max_examples=25, deadline=None)
@given(ranges, st.lists(st.integers(-5, 2 ** 32 + 2 ** 20), min_size=1, max_size=25))
def test_bucketed_lookup_equals_plain_between(spark, rs, points):
    rules = spark.createDataFrame([(i, s, e) for i, (s, e) in enumerate(rs)],
                                  "rid long, start_num long, end_num long")
    pts = spark.createDataFrame([(p,) for p in points], "ip_num long")
    got = G.range_lookup(pts, rules, "ip_num", "left").select("ip_num", "rid").collect()
    expected = []
    for p in points:
        hits = [i for i, (s, e) in enumerate(rs) if s <= p <= e]
        expected += [(p, i) for i in hits] or [(p, None)]
    assert_same_bag(got, expected)


@settings(max_examples=20, deadline=None)
@given(ranges)
def test_overlap_pairs_equal_all_pairs_check(spark, rs):
    lines = [f"x|x|{s}|{e}|x|x|p" for s, e in rs]
    r = G.rule_fields(spark.createDataFrame([(v,) for v in lines], "value string"))
    got = G.overlapping_pairs(r).collect()
    expected = []
    for i in range(len(rs)):
        for j in range(i + 1, len(rs)):
            a, b = sorted([rs[i], rs[j]])
            if a[0] <= b[1] and b[0] <= a[1]:
                expected.append((a[0], a[1], b[0], b[1]))
    assert_same_bag(got, expected)


def test_lookup_plans_as_hash_join(spark, data_root):
    df = geo.address_rule_lookup(spark, f"{data_root}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoopJoin" not in plan
    assert "BroadcastHashJoin" in plan or "SortMergeJoin" in plan


def test_wide_rules_pick_coarser_buckets(spark):
    rules = spark.createDataFrame([(0, 2 ** 40), (2 ** 40 + 1, 2 ** 41)], "start_num long, end_num long")
    plan = G.plan_buckets(rules)
    assert plan.rows <= 65536
    pts = spark.createDataFrame([(5,), (2 ** 40 + 7,), (2 ** 42,)], "ip_num long")
    got = G.range_lookup(pts, rules, "ip_num", "left").select("ip_num", "start_num").collect()
    assert sorted(got, key=lambda r: r[0]) == [(5, 0), (2 ** 40 + 7, 2 ** 40 + 1), (2 ** 42, None)]


def test_one_very_wide_rule_leaves_the_other_buckets_narrow(spark):
    small = [(16 * i, 16 * i + 7) for i in range(3000)]
    rules = spark.createDataFrame([*small, (0, 2 ** 62)], "start_num long, end_num long")
    assert G.plan_buckets(rules).shift == G.plan_buckets(rules.where("end_num < 1000000")).shift
    pts = spark.createDataFrame([(3,), (12,), (-1,), (None,)], "ip_num long")
    matched = [(3, 0, 7), (3, 0, 2 ** 62), (12, 0, 2 ** 62)]
    for how, expected in [("inner", matched), ("left", [*matched, (-1, None, None), (None, None, None)])]:
        got = G.range_lookup(pts, rules, "ip_num", how).select("ip_num", "start_num", "end_num").collect()
        assert_same_bag(got, expected)
    assert {r.ip_num for r in G.range_lookup(pts, rules, "ip_num", "left_anti").collect()} == {-1, None}


def test_merge_is_rerunnable(spark, data_root, scratch):
    d = f"{data_root}/sf0.001"
    table = f"{scratch}/location_info"
    first = sorted(geo.location_info_merge(spark, d, table, "2026-11-09").collect())
    geo.location_info_merge(spark, d, table, "2026-11-10")
    again = sorted(geo.location_info_merge(spark, d, table, "2026-11-09").collect())
    assert first == again
    whole = spark.read.parquet(table)
    assert whole.count() == 2 * len(first)
    assert whole.groupBy("location", "access_date").count().where(F.col("count") > 1).count() == 0


def test_append_load_appends(spark, data_root, scratch):
    d = f"{data_root}/sf0.001"
    table = f"{scratch}/location_info"
    rows = geo.province_requests_load(spark, d, table, "2026-11-09").collect()
    geo.province_requests_load(spark, d, table, "2026-11-09")
    assert spark.read.parquet(table).count() == 2 * len(rows)
    stats = geo.load_statistics(spark, d)
    assert stats["matched"] == sum(r.counts for r in rows)


def test_strict_addresses(spark):
    from loglens.functions import ip_to_long

    df = spark.createDataFrame([(v,) for v in ["1.2.3.4", "1.2.3", "1.2.3.256", "01.2.3.4"]], "ip string")
    got = [r[0] for r in df.select(ip_to_long("ip", strict=True)).collect()]
    assert got == [16909060, None, None, 16909060]


def test_load_on_miss(spark, data_root, scratch):
    d = f"{data_root}/sf0.001"
    stats = geo.load_statistics(spark, d)
    dropped = geo.province_requests_load(spark, d, f"{scratch}/a", "2026-11-09", on_miss="drop").collect()
    kept = geo.province_requests_load(spark, d, f"{scratch}/b", "2026-11-09", on_miss="keep").collect()
    nulls = [r.counts for r in kept if r.location is None]
    assert nulls == [stats["unmatched"]] and len(kept) == len(dropped) + 1
    with pytest.raises(LookupError):
        geo.province_requests_load(spark, d, f"{scratch}/c", "2026-11-09", on_miss="fail")


def test_narrow_bucket_path_keeps_every_rule_line(spark, monkeypatch):
    # Force the path that explodes distinct ranges and joins rule columns back.
    monkeypatch.setattr(G, "MAX_BROADCAST_BYTES", 0)
    rules = spark.createDataFrame([(1, 10, "a"), (1, 10, "a"), (5, 20, "b")],
                                  "start_num long, end_num long, province string")
    pts = spark.createDataFrame([(7,), (15,), (30,)], "ip_num long")
    got = sorted(G.range_lookup(pts, rules, "ip_num", "left").select("ip_num", "province").collect(),
                 key=lambda r: (r[0], r[1] or ""))
    assert [tuple(r) for r in got] == [(7, "a"), (7, "a"), (7, "b"), (15, "b"), (30, None)]
    bare = G.range_lookup(pts, rules.select("start_num", "end_num"), "ip_num", "inner").count()
    assert bare == 4
    anti = G.range_lookup(pts, rules, "ip_num", "left_anti").collect()
    assert [r.ip_num for r in anti] == [30]


@pytest.mark.parametrize("rules, overlap", [
    ([(10 * i, 10 * i + 9) for i in range(500)], False),
    ([(10 * i, 10 * i + 9) for i in range(500)] + [(0, 4999)], True),       # one covers all others
    ([(10 * i, 10 * i + 9) for i in range(500)] + [(4999, 6000)], True),    # they share one address
    ([(5, 5), (5, 5)], True), ([(5, 5), (6, 6), (None, 7), (9, 8)], False), ([], False)])
def test_any_overlap(spark, rules, overlap):
    df = spark.createDataFrame(rules, "start_num long, end_num long").repartition(5)
    assert G.any_overlap(df) is overlap
    assert (G.overlapping_pairs(df).count() > 0) is overlap

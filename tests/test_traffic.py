"""Traffic jobs against plain-Python references on small tables."""

from collections import defaultdict

import pytest

from loglens.plans import traffic
from loglens.streaming import traffic as stream_traffic
from tests import brute
from tests.support import assert_same_bag

FOLDERS = ["odd", "sf0.001"]
M4 = ["session_count", "total_packets", "up_bytes", "down_bytes"]
M8 = [m for m, _ in brute.MEASURES]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def good(folder):
    return brute.good_traffic(folder)


def test_record_parse(spark, folder, good):
    expected = [(r["topic"], r["partition"], r["offset"], r["timestamp"], r["event"], r["ip"],
                 *[r[m] for m in M8]) for r in good]
    assert_same_bag(traffic.traffic_record_parse(spark, folder).collect(), expected)


def test_redelivery_dedup_count(spark, folder):
    df = brute.read(folder, "traffic_feed")
    n = len(brute.dedup_ids(df))
    out = traffic.traffic_redelivery_dedup(spark, folder)
    assert out.count() == n
    assert out.select("topic", "partition", "offset").distinct().count() == n


def test_totals(spark, folder, good):
    expected = brute.sums(good, lambda r: (r["event"], r["ip"]), M8)
    assert_same_bag(traffic.traffic_totals(spark, folder).collect(), expected)


def test_batch_totals(spark, folder, good):
    expected = brute.sums(good, lambda r: (brute.floor_to(r["timestamp"], 30), r["event"], r["ip"]), M4)
    assert_same_bag(traffic.traffic_batch_totals(spark, folder).collect(), expected)


def test_event_totals(spark, folder, good):
    acc = defaultdict(lambda: [0, set(), 0, 0])
    for r in good:
        a = acc[(brute.floor_to(r["timestamp"], 3600), r["event"])]
        a[0] += 1
        a[1].add(r["ip"])
        a[2] += r["up_bytes"]
        a[3] += r["down_bytes"]
    expected = [k + (a[0], len(a[1]), a[2], a[3]) for k, a in acc.items()]
    assert_same_bag(traffic.traffic_event_totals(spark, folder).collect(), expected)


def test_retransmission_ratio(spark, folder, good):
    s = brute.sums(good, lambda r: r["ip"], ["total_packets", "retrans_packets"], with_records=False)
    expected = [(ip, t, r, (r / t) if t != 0 else None) for ip, t, r in s]
    assert_same_bag(traffic.traffic_retransmission_ratio(spark, folder).collect(), expected)


def windowed(good, cols):
    rows = []
    for r in good:
        for ws, we in brute.sliding_windows(r["timestamp"]):
            rows.append(dict(r, ws=ws, we=we))
    return brute.sums(rows, lambda r: (r["ws"], r["we"], r["event"], r["ip"]), cols, with_records=False)


def test_sliding_totals_batch_and_stream(spark, folder, good):
    expected = windowed(good, M8)
    assert_same_bag(traffic.traffic_sliding_batch(spark, folder).collect(), expected)
    assert_same_bag(stream_traffic.traffic_sliding_totals(spark, folder).collect(), expected)


def test_top_ips_per_window(spark, folder, good):
    per = windowed(good, ["down_bytes"])
    groups = defaultdict(list)
    for ws, we, ev, ip, down in per:
        groups[(ws, ev)].append((-down, ip))
    expected = []
    for (ws, ev), items in groups.items():
        for rank, (neg, ip) in enumerate(sorted(items)[:3], 1):
            expected.append((ws, ev, rank, ip, -neg))
    assert_same_bag(traffic.traffic_top_ips_per_window(spark, folder).collect(), expected)


def test_stream_totals(spark, folder, good):
    expected = brute.sums(good, lambda r: (r["event"], r["ip"]), M4)
    assert_same_bag(stream_traffic.stream_traffic_totals(spark, folder).collect(), expected)


def test_resp_delay_quantiles(spark, folder, good):
    by_event = defaultdict(list)
    for r in good:
        by_event[r["event"]].append(r["resp_delay"])
    out = traffic.approx_resp_delay_quantiles(spark, folder).collect()
    assert {r.event for r in out} == set(by_event)
    for r in out:
        vals = by_event[r.event]
        assert r.records == len(vals)
        for q, got in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            assert brute.nearest_rank_ok(vals, q, got)


def test_fixed_window_example(spark, scratch):
    """Arrivals at 0, 119, 120, 149, 150 s: windows [-30,150) = 15 and [120,300) = 28."""
    import datetime as dt

    from pyspark.sql import functions as F

    from loglens.operators import traffic as T

    base = dt.datetime(1970, 1, 1)
    rows = [(base + dt.timedelta(seconds=s), "e", "ip", v) for s, v in
            [(0, 1), (119, 2), (120, 4), (149, 8), (150, 16)]]
    df = spark.createDataFrame(rows, "timestamp timestamp, event string, ip string, up_bytes long")
    out = df.groupBy(T.sliding_window("timestamp").alias("w")).agg(F.sum("up_bytes").alias("s"))
    got = {(r.w.start, r.s) for r in out.collect()}
    assert got == {(base - dt.timedelta(seconds=30), 15), (base + dt.timedelta(seconds=120), 28)}


def test_sums_do_not_wrap(spark):
    from loglens.operators import traffic as T

    df = spark.createDataFrame([("e", "ip", 2147483647), ("e", "ip", 1)], "event string, ip string, up_bytes long")
    assert T.totals(df, ["event", "ip"], ["up_bytes"]).first().up_bytes == 2147483648


def test_quarantine_reasons(spark, folder):
    from collections import Counter

    df = brute.dedup_ids(brute.read(folder, "traffic_feed"))
    reasons = Counter()
    for r in df.itertuples(index=False):
        if r.value is None:
            reasons["null_value"] += 1
            continue
        f = brute.java_split(bytes(r.value).decode("utf-8", "replace"), ",")
        if len(f) < 18:
            reasons["too_few_fields"] += 1
        elif brute.parse_traffic(r.value) is None:
            reasons["bad_number"] += 1
    assert_same_bag(traffic.traffic_quarantine_reasons(spark, folder).collect(), list(reasons.items()))

"""Streaming word counts: references on small tables, and staged batches
with a restart from the checkpoint."""

import datetime as dt

import pytest

from loglens.plans import events, text
from loglens.streaming import weblog as stream_weblog
from tests import brute
from tests.support import assert_same_bag


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_approx_distinct_words(spark, folder):
    exact = {}
    for topic, _, w in brute.message_words(folder):
        exact.setdefault(topic, set()).add(w)
    got = {r.topic: r.approx_words for r in text.approx_distinct_words_per_topic(spark, folder).collect()}
    assert set(got) == set(exact)
    for t, words in exact.items():
        assert abs(got[t] - len(words)) <= 0.05 * len(words)


def test_event_body_text_and_dedup(spark, folder):
    df = brute.read(folder, "collector_events")
    expected = [(r.agent, brute.naive_utc(r.landed_at), bytes(r.body).decode("utf-8", "replace"))
                for r in df.itertuples(index=False)]
    assert_same_bag(events.event_body_text(spark, folder).collect(), expected)
    distinct = {(r.agent, brute.naive_utc(r.landed_at), bytes(r.body)) for r in df.itertuples(index=False)}
    assert_same_bag(events.collector_event_dedup(spark, folder).collect(), list(distinct))


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_province_stream_equals_batch(spark, data_root, name):
    from loglens.plans import geo

    d = f"{data_root}/{name}"
    batch = [(r.province, r.requests) for r in geo.province_distinct_clients(spark, d).collect()]
    assert_same_bag(stream_weblog.stream_province_counts(spark, d).collect(), batch)


def test_host_top_urls_stream_equals_batch(spark, data_root):
    from loglens.plans import weblog

    d = f"{data_root}/sf0.001"
    assert_same_bag(stream_weblog.stream_host_top_urls(spark, d).collect(),
                    weblog.top_urls_per_host(spark, d).collect())


def stage(spark, folder, batch_no, lines, start):
    rows = [(v, start + dt.timedelta(seconds=i)) for i, v in enumerate(lines)]
    spark.createDataFrame(rows, "value string, arrived_at timestamp").coalesce(1).write.parquet(
        f"{folder}/batch={batch_no}")

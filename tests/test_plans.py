"""Physical plan shapes the jobs rely on at scale."""

import pytest

from loglens.plans import geo, people, text, traffic, weblog


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


def test_top_k_per_group_limits_before_the_shuffle(spark, small):
    plan = plan_of(weblog.top_urls_per_host(spark, small))
    assert plan.count("WindowGroupLimit") >= 2


def test_no_nested_loop_joins(spark, small):
    for df in [weblog.prefix_top_urls(spark, small), geo.address_rule_lookup(spark, small),
               geo.ip_rule_overlaps(spark, small), geo.unmatched_addresses(spark, small)]:
        assert "NestedLoopJoin" not in plan_of(df)


def test_record_dedup_is_hash_based(spark, small):
    plan = plan_of(traffic.traffic_totals(spark, small))
    assert "SortAggregate" not in plan and "HashAggregate" in plan


def test_jvm_only_queries_run_no_python(spark, small):
    for df in [weblog.top_urls_per_host(spark, small), traffic.traffic_totals(spark, small),
               geo.province_distinct_clients(spark, small), text.top_words(spark, small)]:
        plan = plan_of(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan and "MapInPandas" not in plan


def test_scans_read_only_needed_columns(spark, small):
    plan = plan_of(traffic.traffic_totals(spark, small))
    assert "ReadSchema: struct<value:binary,topic:string,partition:int,offset:bigint>" in plan
    plan = plan_of(people.person_id_range_read(spark, small))
    assert "face_value" not in plan

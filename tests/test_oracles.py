"""Queries compared with their DuckDB reference SQL on the test tables."""

import pytest

from loglens.operators.geo import RuleTableError
from loglens.plans import analytics, events, geo, people, text, traffic, weblog
from loglens.streaming import weblog as stream_weblog
from tests.support import assert_same_bag, duck

CASES = {
    "url_hit_counts": (weblog.url_hit_counts, weblog.URL_HITS_SQL),
    "distinct_hosts": (weblog.distinct_hosts, weblog.DISTINCT_HOSTS_SQL),
    "url_host_parse": (weblog.url_host_parse, weblog.URL_HOST_PARSE_SQL),
    "host_hit_counts": (weblog.host_hit_counts, weblog.HOST_HIT_COUNTS_SQL),
    "top_urls_per_host": (weblog.top_urls_per_host, weblog.TOP_URLS_PER_HOST_SQL),
    "host_top_url_lists": (weblog.host_top_url_lists, weblog.HOST_TOP_URL_LISTS_SQL),
    "host_top_url_files": (weblog.host_top_url_files, weblog.TOP_URLS_PER_HOST_SQL),
    "top_hosts": (weblog.top_hosts, weblog.TOP_HOSTS_SQL),
    "top_urls_overall": (weblog.top_urls_overall, weblog.TOP_URLS_OVERALL_SQL),
    "prefix_top_urls": (weblog.prefix_top_urls, weblog.PREFIX_TOP_URLS_SQL),
    "prefix_url_hits": (weblog.prefix_url_hits, weblog.PREFIX_URL_HITS_SQL),
    "daily_host_hits": (weblog.daily_host_hits, weblog.DAILY_HOST_HITS_SQL),
    "host_error_rates": (weblog.host_error_rates, weblog.HOST_ERROR_RATES_SQL),
    "referral_host_edges": (weblog.referral_host_edges, weblog.REFERRAL_HOST_EDGES_SQL),
    "client_sessions": (analytics.client_sessions, analytics.CLIENT_SESSIONS_SQL),
    "url_log_typed_load": (analytics.url_log_typed_load, analytics.URL_LOG_TYPED_LOAD_SQL),
    "access_address_numbers": (geo.access_address_numbers, geo.ACCESS_ADDRESS_NUMBERS_SQL),
    "address_rule_lookup": (geo.address_rule_lookup, geo.ADDRESS_RULE_LOOKUP_SQL),
    "province_distinct_clients": (geo.province_distinct_clients, geo.PROVINCE_DISTINCT_CLIENTS_SQL),
    "city_isp_requests": (geo.city_isp_requests, geo.CITY_ISP_REQUESTS_SQL),
    "province_daily_requests": (geo.province_daily_requests, geo.PROVINCE_DAILY_REQUESTS_SQL),
    "province_top_hosts": (geo.province_top_hosts, geo.PROVINCE_TOP_HOSTS_SQL),
    "unmatched_addresses": (geo.unmatched_addresses, geo.UNMATCHED_ADDRESSES_SQL),
    "malformed_access_lines": (geo.malformed_access_lines, geo.MALFORMED_ACCESS_LINES_SQL),
    "ip_rule_overlaps": (geo.ip_rule_overlaps, geo.IP_RULE_OVERLAPS_SQL),
    "province_requests_load": (geo.province_requests_load, geo.PROVINCE_COUNTS_SQL),
    "location_info_merge": (geo.location_info_merge, geo.PROVINCE_COUNTS_SQL),
    "person_typed_load": (people.person_typed_load, people.PERSON_TYPED_LOAD_SQL),
    "person_duplicate_ids": (people.person_duplicate_ids, people.PERSON_DUPLICATE_IDS_SQL),
    "person_top_two_numeric_age": (people.person_top_two_numeric_age, people.PERSON_TOP_TWO_NUMERIC_AGE_SQL),
    "person_top_two_text_age": (people.person_top_two_text_age, people.PERSON_TOP_TWO_TEXT_AGE_SQL),
    "scored_two_key_sort": (people.scored_two_key_sort, people.SCORED_TWO_KEY_SORT_SQL),
    "person_id_range_read": (people.person_id_range_read, people.PERSON_ID_RANGE_READ_SQL),
    "line_tokens": (text.line_tokens, text.LINE_TOKENS_SQL),
    "word_count_rarest_first": (text.word_count_rarest_first, text.WORD_COUNT_RAREST_FIRST_SQL),
    "top_words": (text.top_words, text.TOP_WORDS_SQL),
    "document_word_counts": (text.document_word_counts, text.DOCUMENT_WORD_COUNTS_SQL),
    "network_host_requests": (geo.network_host_requests, geo.NETWORK_HOST_REQUESTS_SQL),
    "access_line_status": (geo.access_line_status, geo.ACCESS_LINE_STATUS_SQL),
    "ip_rule_load": (geo.ip_rule_load, geo.IP_RULE_LOAD_SQL),
    "stream_province_counts": (stream_weblog.stream_province_counts, geo.STREAM_PROVINCE_COUNTS_SQL),
    "collector_event_dedup": (events.collector_event_dedup, events.COLLECTOR_EVENT_DEDUP_SQL),
    "traffic_redelivery_dedup": (traffic.traffic_redelivery_dedup, traffic.TRAFFIC_REDELIVERY_DEDUP_SQL),
}


# Loads that must refuse a rule table with overlapping ranges.
VALIDATING = {"province_requests_load", "location_info_merge", "access_line_status", "ip_rule_load"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, data_root, folder, name):
    fn, sql = CASES[name]
    d = f"{data_root}/{folder}"
    con = duck(d)
    if name in VALIDATING and con.sql(geo.IP_RULE_OVERLAPS_SQL).fetchall():
        with pytest.raises(RuleTableError):
            fn(spark, d).collect()
        return
    assert_same_bag(fn(spark, d).collect(), con.sql(sql).fetchall())

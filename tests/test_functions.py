"""Hand cases and properties of the column functions."""


import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loglens.functions import (
    decode_utf8,
    ip_to_long,
    parse_compact_time,
    parse_int,
    parse_long,
    split_fields,
    strip_control,
    tokens,
    url_host,
)


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def java_split(s: str, sep: str) -> list[str]:
    """String.split with a literal one-character separator: trailing empties dropped."""
    if s == "":
        return [""]
    parts = s.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def test_tokens_hand_cases(spark):
    lines = ["a b a", "a  b ", " a", "", "  ", "A\tb", "x\r"]
    got = one_col(spark, lines, tokens)
    assert got == [["a", "b", "a"], ["a", "", "b"], ["", "a"], [""], [], ["A\tb"], ["x\r"]]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(alphabet=" ab\t\r|.", max_size=12), min_size=1, max_size=20))
def test_split_fields_matches_java_split(spark, lines):
    got = one_col(spark, lines, lambda c: split_fields(c, "|"))
    assert got == [java_split(s, "|") for s in lines]


def test_tokens_of_space_only_and_empty(spark):
    got = one_col(spark, ["   ", "", " "], tokens)
    assert got == [[], [""], []]


def test_ip_to_long_hand_cases(spark):
    ips = ["1.2.3", "01.002.003.004", "1.2.3.256", "221.219.136.188", "1.2.3.4. ",
           "-", "", " 10.1.2.3", "10.0.0.x", "::1", "1..2.3", "99999999999999999999.1", None]
    got = one_col(spark, ips, ip_to_long)
    assert got == [66051, 16909060, 16909056, 3722152124, 16909060,
                   None, None, None, None, None, None, None, None]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.ip_addresses(v=4), min_size=1, max_size=30))
def test_ip_to_long_agrees_with_ipaddress(spark, addrs):
    got = one_col(spark, [str(a) for a in addrs], ip_to_long)
    assert got == [int(a) for a in addrs]


def test_url_host_hand_cases(spark):
    urls = [
        "http://a.example.com/1", "https://A.Example:8080/x", "http://user:pw@h.example/p",
        "http://b_c.example.com/x y", "http://", "http//x", "mailto:x@y", "-", "/rel/path",
        "ftp://files.example/a", "http://h.example?q=1", "HTTP://UP.EXAMPLE#f",
    ]
    got = one_col(spark, urls, url_host)
    assert got == ["a.example.com", "A.Example", "h.example", "b_c.example.com", "", None, None,
                   None, None, "files.example", "h.example", "UP.EXAMPLE"]


def test_strict_integers(spark):
    vals = ["12", "+5", "-0007", " 12", "1.5", "1e3", "", "12\n", "9223372036854775808", "2147483648"]
    assert one_col(spark, vals, parse_long) == [12, 5, -7, None, None, None, None, None, None, 2147483648]
    assert one_col(spark, vals, parse_int) == [12, 5, -7, None, None, None, None, None, None, None]


def test_strip_control_trims_up_to_space(spark):
    assert one_col(spark, ["\t a \x01", "b", "  "], strip_control) == ["a", "b", ""]


def test_compact_time(spark):
    import datetime as dt

    vals = ["20261102000030", "20260230000000", "20261102000060", "2026110200003", "x"]
    assert one_col(spark, vals, parse_compact_time) == [dt.datetime(2026, 11, 2, 0, 0, 30), None, None,
                                                        None, None]


@pytest.mark.parametrize("raw", [b"ok", b"\xef\xbb\xbfhi", b"a\x80b", b"\xe2\x82", b"\xed\xa0\x80x",
                                 b"\xf4\x90\x80\x80", b"", b"line\r\n"])
def test_decode_utf8_replaces_maximal_subparts(spark, raw):
    # Deliberately invalid byte sequences, made up for the test.
    assert one_col(spark, [raw], decode_utf8, "binary") == [raw.decode("utf-8", "replace")]

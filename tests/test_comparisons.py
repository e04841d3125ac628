"""Jobs that compare records, against reference SQL and by hand."""

import datetime as dt
import re

import pytest

from loglens.plans import comparisons as C
from tests.support import assert_same_bag, duck

CASES = {
    "person_file_reconciliation": (C.person_file_reconciliation, C.PERSON_FILE_RECONCILIATION_SQL),
    "document_key_terms": (C.document_key_terms, C.DOCUMENT_KEY_TERMS_SQL),
    "host_audience_overlap": (C.host_audience_overlap, C.HOST_AUDIENCE_OVERLAP_SQL),
    "client_retention": (C.client_retention, C.CLIENT_RETENTION_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_comparison_matches_reference_sql(spark, data_root, folder, name):
    fn, sql = CASES[name]
    d = f"{data_root}/{folder}"
    assert_same_bag(fn(spark, d).collect(), duck(d).sql(sql).fetchall())


def test_trending_words_compare_with_the_calendar_day_before(spark):
    """Made-up messages: day 4 has no day before it, and offset 1 came twice."""
    days = {n: dt.datetime(2026, 11, n, 12, tzinfo=dt.timezone.utc) for n in (1, 2, 4)}
    rows = [("t", 0, 0, days[1], b"a a b  c"), ("t", 0, 1, days[2], b" a b b new\xff "), ("t", 0, 1, days[2], b" a b b new\xff "),
            ("t", 0, 2, days[2], None), ("t", 0, 3, days[4], b"b"), ("u", 0, 0, days[2], b"b")]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp, value binary")
    got = [tuple(r) for r in C.trending_words(df).orderBy("rank").collect()]
    day = dt.date(2026, 11, 2)
    assert got == [("t", day, 1, "b", 2, 0.25), ("t", day, 2, "new�", 1, 0.25)]
    assert C.trending_words(df.limit(0)).collect() == []


def test_terms_are_counted_before_they_are_shuffled(spark, tmp_path):
    rows = [(1, "a b a\nc"), (1, "a"), (2, "c d"), (None, "d"), (3, " \n"), (4, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = C.document_key_terms(spark, str(tmp_path))
    assert {(r.doc_id, r.term, r.tf, r.df) for r in found.collect()} == {
        (1, "a", 3, 2), (1, "b", 1, 1), (1, "c", 1, 2), (2, "c", 1, 2), (2, "d", 1, 2), (None, "d", 1, 2)}
    plan = found._jdf.queryExecution().sparkPlan().toString() + found._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"hashpartitioning\(doc_id#\d+L?, term#", plan)

"""Corpus operators against brute force, round trips and held-out labels, on small
tables that the tests build.  All texts, pages and vectors are made up."""

import base64
import gzip
import hashlib
import os
import random
import re
import zlib
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from loglens.llm import (decontamination, language_model, near_dedup, neighbours, packing, quality, sharding,
                         suffix_dedup, url_filter, warc)
from loglens.llm.textbytes import as_bytes, word_hashes

DOCS = "doc_id long, text string, lang string, n_shingles string, quality_score string, n_bytes string"


def words(n, seed, kinds=400):
    r = random.Random(seed)
    return [f"w{r.randrange(kinds)}" for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, shared passages, and odd rows; some column names clash
    with those that the operators use."""
    base = words(120, 1)
    near = [*base[:60], "changed", *base[61:]]
    passage = " ".join(words(70, 2))
    texts = [" ".join(base), " ".join(near), " ".join(base).upper(), "  \t\n", "", None, "one", "one", "ONE ",
             f"{' '.join(words(30, 3))} {passage}", f"{passage} {' '.join(words(30, 4))}", "ab " * 300, "é" * 5000,
             " ".join(words(9000, 5)), *(" ".join(words(40, s)) for s in range(10, 40))]
    return spark.createDataFrame([(i, t, None, "x", "x", "x") for i, t in enumerate(texts)], DOCS).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def shingle_set(text, n):
    w = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode())
    w = [x.lower() for x in w]
    return {tuple(w[i:i + n]) for i in range(max(1, len(w) - n + 1))} if w else set()


@pytest.mark.parametrize("n", [2, 5])
def test_near_duplicates_equal_brute_force(docs, empty, n):
    sets = {r.doc_id: shingle_set(r.text, n) for r in docs.collect()}
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    got = near_dedup.near_duplicates(docs, n).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in got} == {
        (i, len(s), root[i], root[i] == i) for i, s in sets.items()}
    assert len(got) == len(sets)
    assert near_dedup.near_duplicates(empty, n).collect() == []


def test_short_near_copies_are_all_found(spark):
    """Five words, and the same with one more: 4 of 5 pairs of words in common."""
    lines = [[f"v{i}x{k}" for k in range(6)] for i in range(1500)]
    rows = [(2 * i + more, " ".join(line[:5 + more])) for i, line in enumerate(lines) for more in (0, 1)]
    got = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 2).collect()
    assert [r.doc_id for r in got if r.component_id != r.doc_id // 2 * 2] == []


def test_a_large_group_is_compared_in_blocks(spark, monkeypatch):
    """A chain: each text is close to the next only, so every link counts."""
    monkeypatch.setattr(near_dedup, "BLOCK", 8)
    line = words(400, 6, 5000)
    rows = [(i, " ".join(line[3 * i:3 * i + 60])) for i in range(60)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    groups = df.select(F.col("doc_id").alias("node"), F.lit(0).cast("long").alias("root"))
    found = near_dedup.components(near_dedup.exact_links(df, groups, 2, 80))
    assert {r.root for r in found.collect()} == {0} and found.count() == 60


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(50)] + [(70, 60), (None, 1), (9, 9)], "a long, b long")
    assert {(r.node, r.root) for r in near_dedup.components(links).collect()} == {(i, 0) for i in range(51)} | {
        (60, 60), (70, 60)}


def test_suffix_order_equals_sorting():
    rng = np.random.default_rng(3)
    for n in (1, 2, 3, 4, 31, 300):
        s = rng.integers(1, 4, n)
        b = s.astype(np.uint8).tobytes()
        assert [b[i:] for i in suffix_dedup.suffix_order(s, n)] == sorted(b[i:] for i in range(n))


def test_repeats_are_found_among_millions_of_bytes():
    """Each passage of 205 bytes stands in two texts with different surroundings."""
    rng = np.random.default_rng(8)
    letters = lambda n, first=97: rng.integers(first, first + 26, n, np.uint8)
    passages = [letters(205) for _ in range(6000)]
    texts = [np.concatenate([letters(80, first), p, letters(80, first)]).tobytes() for first in (65, 97) for p in passages]
    want = np.zeros(166, bool)
    want[80:86] = True
    assert sum(map(len, texts)) > 4_000_000
    assert sum((m != want).any() for m in suffix_dedup.repeated_windows(texts)) == 0


@pytest.mark.parametrize("crowd", [0, 20_000])
def test_repeats_equal_brute_force(docs, empty, monkeypatch, crowd):
    monkeypatch.setattr(suffix_dedup, "CROWD", crowd)
    texts = {r.doc_id: (r.text or "").encode() for r in docs.collect()}
    count = Counter(b[i:i + 200] for b in texts.values() for i in range(len(b) - 199))
    want = {}
    for doc, b in texts.items():
        gone = np.zeros(len(b), bool)
        for i in range(len(b) - 199):
            if count[b[i:i + 200]] > 1:
                gone[i:i + 200] = True
        runs = sum(1 for i in range(len(b)) if gone[i] and (i == 0 or not gone[i - 1]))
        want[doc] = len(b), int(gone.sum()), runs, np.frombuffer(b, np.uint8)[~gone].tobytes()
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in suffix_dedup.remove_repeats(docs).collect()}
    assert got == want
    assert suffix_dedup.remove_repeats(empty).collect() == []
    assert suffix_dedup.without_repeated_passages(docs).columns == docs.columns


@pytest.mark.parametrize("crowd", [0, 20_000])
def test_one_copy_of_each_passage_stays(docs, empty, monkeypatch, crowd):
    """Every window of the input is still held once: its bytes are cut wherever it
    started before, in the order of the rows' keys."""
    monkeypatch.setattr(suffix_dedup, "CROWD", crowd)
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("b")).withColumn(
        "key", F.xxhash64("doc_id", "b")).orderBy("key").collect()
    seen, want = set(), {}
    for r in rows:
        body, gone = bytes(r.b), np.zeros(len(r.b), bool)
        for i in range(len(body) - 199):
            window = body[i:i + 200]
            gone[i:i + 200] |= window in seen
            seen.add(window)
        want[r.doc_id] = as_bytes(body)[~gone].tobytes()
    got = {r.doc_id: bytes(r.kept) for r in suffix_dedup.remove_repeats(docs, keep_one=True).collect()}
    assert got == want
    assert suffix_dedup.remove_repeats(empty, keep_one=True).collect() == []


def test_cut_texts_are_readable_and_others_stay(spark):
    """The passages are made up for the test."""
    shared = "".join(chr(0x4E00 + i) for i in range(90))
    rows = [(1, "a" + shared), (2, "bc" + shared + "é" * 3), (3, shared[:20]), (4, None), (5, ""), (6, shared), (7, shared)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    cut = {r.doc_id: bytes(r.kept).decode("utf-8", "ignore") for r in suffix_dedup.remove_repeats(df, keep_one=True).collect()}
    got = {r.doc_id: r.text for r in suffix_dedup.without_repeated_passages(df).collect()}
    assert got == cut | {4: None}
    assert sum(got[i] != text for i, text in rows) == 3


def test_a_task_runs_one_python_worker_at_a_time(docs):
    """Each Python step in a task has a worker of its own, which holds its memory."""
    for df in (suffix_dedup.without_repeated_passages(docs), quality.vote_counts(docs),
               quality.good_documents(docs), quality.good_documents(docs).select("doc_id")):
        assert df._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1


def test_jump_hash_moves_rows_only_into_a_new_shard(spark, docs, empty):
    keys = spark.range(3000)
    for n in (1, 7, 40):
        moved = keys.select(sharding.jump_shard(F.col("id"), n).alias("a"), sharding.jump_shard(F.col("id"), n + 1).alias("b"))
        rows = moved.collect()
        assert all(0 <= r.a < n and r.b in (r.a, n) for r in rows)
        assert abs(sum(r.a != r.b for r in rows) - 3000 / (n + 1)) < 6 * (3000 / (n + 1)) ** 0.5
    got = sharding.shard_documents(docs, 3).collect()
    texts = {r.doc_id: (r.text or "").encode() for r in docs.collect()}
    assert {(r.doc_id, r.size, r.text_crc32) for r in got} == {(i, len(b) + 1, zlib.crc32(b)) for i, b in texts.items()}
    for shard in range(3):
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert sharding.shard_documents(empty, 3).collect() == []


def test_damaged_archives_lose_only_damaged_records():
    members = [warc.record("response", i, "http://a.example/\n x", f"WARC/1.1\r\n page {i}".encode() * 50,
                           base64.b32encode(hashlib.sha1(f"WARC/1.1\r\n page {i}".encode() * 50).digest()).decode(), 1, None)
               for i in range(5)]
    plain = b"".join(gzip.decompress(m) for m in members)
    whole = b"".join(members)
    for data, size in ((whole, [len(m) for m in members]), (plain, [len(gzip.decompress(m)) for m in members])):
        assert [f["warc-record-id"] for _, _, f, _ in warc.salvage(data)] == [f"<urn:page:{i}>" for i in range(5)]
        broken = bytearray(data)
        broken[size[0] + size[1] // 2] ^= 0xFF  # damaged on purpose: the second record
        found = list(warc.salvage(bytes(broken[:-5])))
        assert [f["warc-record-id"] for _, _, f, _ in found if f] == ["<urn:page:0>", "<urn:page:2>", "<urn:page:3>"]
        assert [(a, b) for a, b, f, _ in found if f is None] == [
            (size[0], size[0] + size[1]), (sum(size[:4]), len(data) - 5)]
    assert list(warc.salvage(b"")) == []


def http_record(number, body, sent=None, headers="", digest=None):
    """A made-up record of a web server's answer, as crawlers write it."""
    digest = digest or "sha1:" + base64.b32encode(hashlib.sha1(body).digest()).decode()
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n{headers}\r\n".encode() + (body if sent is None else sent)
    return (f"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:x:{number}>\r\nWARC-Date: 2024-01-01T00:00:00Z\r\n"
            f"Content-Type: application/http; msgtype=response\r\nWARC-Payload-Digest: {digest}\r\n"
            f"Content-Length: {len(block)}\r\n\r\n").encode() + block + b"\r\n\r\n"


def test_http_answers_are_read_by_their_body():
    body = b"<p>one</p>\r\n\r\ntwo.."
    sent = b"5\r\n" + body[:5] + b"\r\nc;x=1\r\n" + body[5:17] + b"\r\n2\r\n" + body[17:] + b"\r\n0\r\n\r\n"
    chunked = "Transfer-Encoding: chunked\r\n"
    data = b"".join([http_record(0, body), http_record(1, body, sent, chunked),
                     http_record(2, body, sent, chunked, "sha1:" + hashlib.sha1(sent).hexdigest()),
                     http_record(3, body, digest="sha256:" + hashlib.sha256(body).hexdigest()),
                     http_record(4, body, digest="other:1"), http_record(5, b"")])
    for archive in (data, gzip.compress(data)):
        assert [payload for _, _, fields, payload in warc.salvage(archive) if fields] == [body] * 5 + [b""]
        assert all(fields for _, _, fields, _ in warc.salvage(archive))


def test_a_member_loses_only_its_damaged_record():
    rng = random.Random(4)
    bodies = [rng.randbytes(3000) for _ in range(3)]
    records = [http_record(i, b) for i, b in enumerate(bodies)]
    damaged = bytearray(b"".join(records))
    damaged[len(records[0]) + 1000] ^= 0xFF  # damaged on purpose, before it is compressed
    after = gzip.compress(http_record(3, b"after"))
    member = gzip.compress(bytes(damaged))
    found = list(warc.salvage(member + after))
    assert [p for _, _, f, p in found if f] == [bodies[0], bodies[2], b"after"]
    assert [(a, b) for a, b, f, _ in found if not f] == [(0, len(member))]

    broken = bytearray(gzip.compress(b"".join(records)))
    size = len(broken)
    broken[2 * size // 3 - 200:2 * size // 3] = bytes(200)  # damaged on purpose, after it is compressed
    found = list(warc.salvage(bytes(broken) + after))
    assert [p for _, _, f, p in found if f] == [bodies[0], b"after"]
    assert [(a, b) for a, b, f, _ in found if not f] == [(0, size)]


def test_archives_of_an_empty_table_hold_nothing(spark, scratch):
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch}/a")
    assert warc.archived_pages(warc.read_archives(spark, f"{scratch}/a")).collect() == []


def test_archives_give_back_every_page(spark, scratch):
    rows = [(1, "http://a.example/", "same"), (2, None, "same"), (3, "x\r\ny", None), (4, "u", ""), (5, "u", "é\r\n" * 9)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.write_archives(pages, f"{scratch}/a")
    back = warc.read_archives(spark, f"{scratch}/a")
    got = {r.page_id: (r.payload_bytes, r.record_type, r.refers_to) for r in warc.archived_pages(back).collect()}
    assert got == {1: (4, "revisit", 2), 2: (4, "response", None), 3: (0, "revisit", 4), 4: (0, "response", None),
                   5: (36, "response", None)}
    assert {bytes(r.payload) for r in back.collect()} == {b"same", b"", "é\r\n".encode() * 9}
    assert all(re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", r.fields["warc-date"]) for r in back.collect())


def test_archives_of_repeated_pages_and_pages_without_id(spark, scratch):
    big = (1 << 60) + 1
    rows = [(5, "u", "a"), (5, "u", "a"), (5, "u", "b"), (big, "u", "a"), (None, "u", "a"), (None, None, None)]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{scratch}/a")
    got = Counter((r.page_id, r.payload_bytes, r.record_type, r.refers_to)
                  for r in warc.archived_pages(warc.read_archives(spark, f"{scratch}/a")).collect())
    assert got == {(5, 1, "revisit", big): 2, (5, 1, "response", None): 1, (big, 1, "response", None): 1,
                   (None, 1, "response", None): 1, (None, 0, "response", None): 1}


def test_urls_are_judged_by_the_longest_rule_and_by_templates(spark):
    rows = [(1, "http://A.Example.NET/en/1?x#y", None), (2, "https://net/", True), (3, "https://b.net", None),
            (4, None, None), (5, "no scheme", None), (6, "http://notexample.net/en", None)]
    rows += [(100 + i, f"http://h.example/{'spam' if i % 2 else 'good'}/{i}", i % 2 == 0) for i in range(200)]
    df = spark.createDataFrame(rows, "page_id long, url string, good boolean")
    got = {r.page_id: r for r in url_filter.judge_urls(df, url_filter.PAGE_RULES).collect()}
    assert len(got) == len(rows)
    assert [(got[i].host, got[i].path, got[i].rule) for i in range(1, 7)] == [
        ("a.example.net", "/en/1", "example.net/en/"), ("net", "/", "net/"), ("b.net", "", None), ("", "", None),
        ("", "", None), ("notexample.net", "/en", "net/")]
    assert (got[1].verdict, got[2].verdict, got[3].verdict) == ("allow", "block", "allow")
    assert all(got[100 + i].verdict == ("block" if i % 2 else "allow") for i in range(200))
    assert got[101].template == "/spam/*"


@pytest.mark.parametrize("path", ["", "a/b/c/d/e/f/"])
@pytest.mark.parametrize("sections", [15, 60])
def test_a_bad_section_is_blocked_however_many_and_deep_the_sections_are(spark, path, sections):
    rows = [(100 * s + i, f"http://h.example/{path}s{s}/{i}", s != 7) for s in range(sections) for i in range(20)]
    df = spark.createDataFrame(rows, "page_id long, url string, good boolean")
    got = url_filter.judge_urls(df, {}).where("verdict = 'block'").collect()
    assert {r.page_id for r in got} == {700 + i for i in range(20)}


def test_similar_sections_are_merged_whatever_else_the_host_has(spark):
    """Three bad sections, two of them mostly; up to 400 others change nothing for them."""
    bad = {"ads": 0, "casino": 3, "pills": 3}
    for others in (3, 20, 21, 400):
        rows = [(s, f"http://h.example/{s}/{i}", i < bad.get(s, 30)) for s in [*bad, *(f"s{k}" for k in range(others))]
                for i in range(30)]
        df = spark.createDataFrame(rows, "page_id string, url string, good boolean")
        got = {(r.page_id, r.template, r.verdict) for r in url_filter.judge_urls(df, {}).collect()}
        assert {x for x in got if x[0] in bad} == {("ads", "/ads/*", "block"), ("casino", "/casino+/*", "block"),
                                                   ("pills", "/casino+/*", "block")}
        assert {v for s, _, v in got if s not in bad} == {"allow"}


def test_urls_without_rows_labels_or_once_more(spark):
    schema = "page_id long, url string, good boolean"
    assert url_filter.judge_urls(spark.createDataFrame([], schema), url_filter.PAGE_RULES).collect() == []
    rows = [(1, "http://h.example/a/b", None)] * 3 + [(None, "http://h.example/*/+", None), (2, None, None)]
    got = url_filter.judge_urls(spark.createDataFrame(rows, schema), {}).collect()
    assert Counter((r.page_id, r.verdict) for r in got) == {(1, "allow"): 3, (None, "allow"): 1, (2, "allow"): 1}


def test_benchmark_items_are_found_also_when_a_word_differs(spark, docs, empty):
    items = [" ".join(words(40, 90)), " ".join(words(25, 91)), None, "", "two words"]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    changed = items[0].split()
    changed[1] = "other"
    leaks = spark.createDataFrame([(1000, f"Before, {items[1].upper()}. After"), (1001, f"a b {' '.join(changed)} c d")],
                                  "doc_id long, text string")
    got = decontamination.benchmark_matches(docs.select("doc_id", "text").union(leaks), bench).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(1000, 1), (1001, 0)}
    assert decontamination.benchmark_matches(empty, bench).collect() == []
    assert decontamination.benchmark_matches(docs, bench.limit(0)).collect() == []


def test_benchmark_items_are_found_in_shorter_documents(spark):
    item = words(50, 92)
    bench = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(words(60, 93)))], "item_id long, text string")
    texts = [item[:-1], item[2:], item[:30], item[:2], []]
    df = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = decontamination.benchmark_matches(df, bench).collect()
    assert {(r.doc_id, r.item_id, r.first_word) for r in got} == {(0, 1, 0), (1, 1, 0)}
    assert all(0.9 < r.similarity < 1 for r in got)


def test_index_returns_all_fingerprints_within_the_radius():
    rng = np.random.default_rng(4)
    marks = rng.integers(0, 1 << 63, 50, np.uint64)
    asked = np.concatenate([marks ^ np.uint64(sum(1 << int(b) for b in rng.choice(64, k, False))) for k in (0, 9, 19, 20)])
    at, item = decontamination.FingerprintIndex(marks).near(asked)
    near = np.bitwise_count(asked[:, None] ^ marks) <= decontamination.RADIUS
    assert set(zip(at, item)) == set(zip(*np.nonzero(near)))


def test_quality_agrees_with_held_out_labels(spark, data_root, empty):
    folder = f"{data_root}/sf0.01"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = quality.quality_scores(spark.read.parquet(f"{folder}/documents.parquet").repartition(8))
    rows = scored.join(labels, "doc_id").select("quality", "quality_score").collect()
    right = [r.quality == (r.quality_score >= 0.2) for r in rows]
    assert np.mean(right) > 0.97
    assert np.mean([x for x, r in zip(right, rows) if r.quality]) > 0.99
    assert quality.good_documents(empty).collect() == []


def test_abusive_texts_are_left_out(spark):
    """The insults are made up for the test."""
    prose = "The harbour was quiet that morning and the boats lay side by side under a pale sky"
    said = [", you idiot.", ". Du Vollidiot!", "; espèce d'IMBÉCILE.", " (estúpido).", ", my friend."]
    df = spark.createDataFrame([(i, prose + s) for i, s in enumerate(said)], "doc_id long, text string")
    assert [r.doc_id for r in quality.good_documents(df).collect()] == [4]


def test_neighbours_are_found(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(600, 12))
    x[100:140] = x[100]
    odd = [None, [], [0.0] * 12, [float("nan")] * 12, [None] * 12]
    rows = [(i, v) for i, v in enumerate([*x.tolist(), *odd])]
    df = neighbours.usable_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert df.count() == 600
    got = neighbours.nearest(df, df.where("id % 20 = 0")).collect()
    hits = 0
    for q in range(0, 600, 20):
        apart = np.sqrt(((x - x[q]) ** 2).sum(1))
        want = [i for i in np.lexsort((np.arange(600), apart)) if i != q][:10]
        mine = sorted((r for r in got if r.query_id == q), key=lambda r: r.rank)
        assert [r.rank for r in mine] == list(range(1, 11))
        assert all(abs(r.score - apart[r.vec_id]) < 1e-12 for r in mine)
        hits += len({r.vec_id for r in mine} & set(want))
    assert hits / 300 >= 0.9
    assert neighbours.nearest(df.limit(0), df.limit(0)).collect() == []


def test_the_plan_holds_no_queries(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "QUERIES_A_PASS", 10)
    x = np.random.default_rng(6).normal(size=(40, 4)).tolist()
    df = spark.createDataFrame(list(enumerate(x)), "id long, vector array<double>")
    found = neighbours._search(df.selectExpr("vector", "array(id) AS ids"), df, 3, None)
    assert "MapInPandas" not in found._jdf.queryExecution().toString()
    assert found.count() == 120


def test_the_language_model_prefers_the_order_it_has_read(spark, empty):
    lines = [" ".join(f"s{(k + i) % 12}" for i in range(60)) for k in range(12)] * 30
    df = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string").repartition(2)
    net = language_model.train_network(df)
    mixed = lines[0].split()
    random.Random(1).shuffle(mixed)
    asked = spark.createDataFrame([(1, lines[0]), (2, " ".join(mixed)), (3, None), (4, "")], "doc_id long, text string")
    got = {r.doc_id: r for r in language_model.text_likelihoods(asked, net).collect()}
    assert got[1].mean_log_likelihood > got[2].mean_log_likelihood + 0.5
    assert (got[3].n_words, got[3].log_likelihood, got[3].mean_log_likelihood) == (0, 0.0, None)
    assert language_model.text_likelihoods(empty, language_model.train_network(empty)).collect() == []


@pytest.mark.parametrize("common", [0, 5, 1 << 18])
def test_words_with_one_code_are_told_apart_by_how_common_they_are(spark, monkeypatch, common):
    monkeypatch.setattr(language_model, "COMMON", common)
    code = lambda w: int(word_hashes(as_bytes(w.encode()))[0]) % language_model.CODES
    names = (f"n{i}" for i in range(1 << 20))
    rare, never = [w for w, _ in zip((w for w in names if code(w) == code("often")), range(2))]
    lines = ["often " * 30] * 9 + [f"{rare} some other words"]
    df = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    asked = spark.createDataFrame(list(enumerate(["often", rare, never, "", None])), "doc_id long, text string")
    got = {r.doc_id: r.log_likelihood for r in language_model.text_likelihoods(
        asked, language_model.Network(), language_model.word_counts(df)).collect()}
    assert got[0] - got[1] == pytest.approx(np.log(271 / 2)) and got[1] - got[2] == pytest.approx(np.log(2))
    assert got[3] == got[4] == 0


def test_ids_equal_the_tokenizers_own():
    """For every control character, for letters, marks and digits of many scripts, and for
    the names of special tokens."""
    from tokenizers import Tokenizer

    path = packing.default_tokenizer()
    texts = [f"A{c}b {c} {c}'s1{c}" for c in map(chr, [*range(0x700), *range(0x2000, 0x3100), 0xFEFF, 0x1D7D8, 0x1F600])]
    texts += ["x<|endoftext|>y  Z", "<|ENDOFTEXT|>", "''s 'sx ''ll l'd\u0301 \u00e9 e\u0301 \u039f\u0394\u039f\u03a3", "", "\x1c \n"]
    want = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    got = packing.WordTokenizer(path)(texts)
    assert [np.frombuffer(g, "<u2").tolist() for g in got] == [w.ids for w in want]


def test_each_different_word_is_cut_once(monkeypatch):
    monkeypatch.setattr(packing, "REMEMBERED", 10)
    encode = packing.WordTokenizer(packing.default_tokenizer())
    cut, seen = encode.cut, []
    encode.cut = SimpleNamespace(findall=lambda text: seen.extend(text.split()) or cut.findall(text))
    texts = [f"One two, w{i % 50} \u4e00 two," for i in range(2000)]
    first, again = encode(texts), encode(texts)
    assert first == again and len(set(first)) == 50
    assert max(Counter(seen).values()) == 2 and len(seen) == 2 * 52


def test_words_are_not_cut_again_for_later_texts():
    encode = packing.WordTokenizer(packing.default_tokenizer())
    cut, seen = encode.cut, []
    encode.cut = SimpleNamespace(findall=lambda text: seen.extend(text.split()) or cut.findall(text))
    first = encode(["One two, three", "two,"])
    assert encode(["One two, three", "two,"]) == first and sorted(seen) == ["one", "three", "two,"]


def test_long_words_are_forgotten_sooner(monkeypatch):
    monkeypatch.setattr(packing, "LETTERS", 1000)
    encode = packing.WordTokenizer(packing.default_tokenizer())
    for i in range(20):
        encode(["\u4e00" * 600 + str(i)])
        assert sum(map(len, encode.known)) < 2000


def test_documents_are_packed_a_few_at_a_time(monkeypatch):
    monkeypatch.setattr(packing, "AT_ONCE", 5000)
    rows = pa.record_batch({"text": ["x" * 100] * 300 + ["y" * 20_000]})
    parts = list(packing._some_at_a_time([rows, rows.slice(0, 0)]))
    assert max(p.num_rows for p in parts) < 50
    assert pa.Table.from_batches(parts).to_pydict() == rows.to_pydict()


def test_packing_keeps_large_ids_beside_missing_ones(spark):
    big = (1 << 60) + 1
    rows = spark.createDataFrame([(None, "a"), (big, "b c"), (big + 1, None)], "doc_id long, text string").coalesce(1)
    got = packing.pack(rows, packing.default_tokenizer()).collect()
    assert {(r.doc_id, r.doc_tokens) for r in got} == {(None, 2), (big, 3), (big + 1, 1)}


def test_large_ids_stay_exact_beside_missing_ones(spark):
    big = (1 << 60) + 1
    line = " ".join(words(60, 9))
    docs = spark.createDataFrame([(None, line), (big, line), (big + 2, "other")], "doc_id long, text string").coalesce(1)
    items = spark.createDataFrame([(None, line), (big, line)], "item_id long, text string")
    ids = {None, big, big + 2}
    assert {r.doc_id for r in near_dedup.near_duplicates(docs).collect()} == ids
    assert {r.doc_id for r in language_model.text_likelihoods(docs, language_model.Network()).collect()} == ids
    found = decontamination.benchmark_matches(docs, items).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(a, b) for a in (None, big) for b in (None, big)}


def test_packing_keeps_every_token_once(docs, empty):
    from tokenizers import Tokenizer

    path = packing.default_tokenizer()
    encode = Tokenizer.from_file(path)
    got = packing.pack(docs, path, length=512).toPandas()
    for r in docs.collect():
        want = np.array([*encode.encode(r.text or "", add_special_tokens=False).ids, 2], "<u4")
        own = got[got.doc_id == r.doc_id].sort_values("start")
        assert b"".join(own.ids) == want.tobytes()
        assert list(own.start) == [0, *np.cumsum(own.length)[:-1]]
        assert set(own.doc_tokens) == {len(want)}
    for _, own in got.sort_values("offset").groupby("sequence_id"):
        assert list(own.offset) == [0, *np.cumsum(own.length)[:-1]] and own.length.sum() <= 512
    assert packing.pack(empty, path).collect() == []


def test_the_pipeline_stages_keep_the_columns(spark, docs, data_root):
    import corpus_pipeline

    rows = docs.select("doc_id", "text", "lang").where("doc_id < 20")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, rows, os.path.join(data_root, "sf0.001"))
        assert out.columns == rows.columns
        kept[name] = {r.doc_id for r in out.collect()}
    assert 1 not in kept["near_duplicates"] and 0 in kept["near_duplicates"]
    assert kept["repeated_passages"] == {r.doc_id for r in rows.collect()}


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    import corpus_pipeline

    a, b, c, d = (" ".join(words(60, s)) for s in range(50, 54))
    rows = [(5, a), (5, a), (3, a), (None, a), (None, b), (None, c), (None, c), (7, d), (7, d), (8, None), (9, "")]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.keep_one_of_each(spark, df, "")
    assert Counter(map(tuple, kept.collect())) == Counter([(3, a), (None, b), (None, c), (7, d), (8, None), (9, "")])

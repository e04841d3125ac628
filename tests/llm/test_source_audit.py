"""Differences between sources against brute force.  All texts are made up."""

import random
import re
from collections import Counter, defaultdict

import pytest

from loglens.llm import source_audit
from loglens.llm.source_audit import source_divergence, terms

SCHEMA = "text string, lang string, source string, value string, digest string"


def words(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]


def brute(rows, least, top):
    count, docs, sources, out = defaultdict(Counter), defaultdict(Counter), defaultdict(set), Counter()
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        sources[lang].add(source)
        count[lang, source].update(words(text))
        docs[lang].update(set(words(text)))
    for lang, own in sources.items():
        kept = [t for t, n in docs[lang].items() if n >= least]

        def shares(c):
            n = sum(c[t] for t in kept)
            return {t: 1 + 10 ** 9 * (c[t] + 5) // (n + 5 * len(kept)) for t in kept}

        p = {s: shares(count[lang, s]) for s in own}
        q = shares(sum((count[lang, s] for s in own), Counter()))
        for s in own:
            pairs = [(sum(abs(p[s][t] - p[o][t]) for t in kept), o) for o in own if o != s]
            over = [(p[s][t] - q[t], t) for t in kept if count[lang, s][t] and p[s][t] > q[t]]
            for part, found, most in (("pair", pairs, None), ("term", over, top)):
                ordered = sorted(found, key=lambda x: (-x[0], x[1].encode()))[:most]
                out.update((lang, s, part, item, value, i + 1) for i, (value, item) in enumerate(ordered))
    return out


@pytest.fixture(scope="module")
def rows():
    r = random.Random(13)
    kinds = ["the", "The", "Straße", "ÉTÉ", "été", "日本", "don't", "x1y", "\u007fend", "𝒳z", *(f"w{'abcdefgh'[i % 8]}{'klmn'[i // 8]}" for i in range(30))]
    out = [(" ".join(r.choices(kinds, range(len(kinds), 0, -1), k=r.randrange(40))), r.choice(["en", "en", "de", None]),
            r.choice(["hot", "hot", "hot", "b", "c", "", None])) for _ in range(300)]
    return [*out, (None, "en", "none"), ("", "xx", "one"), (None, "xx", "two"), ("rare words", "yy", "one")]


@pytest.mark.parametrize("bits", [64, 3])
def test_equals_brute_force(spark, rows, monkeypatch, bits):
    """With digests of three bits nearly all terms share theirs with another."""
    monkeypatch.setattr(source_audit, "GATHERED", 100)
    df = spark.createDataFrame([(*x, "x", "x") for x in rows], SCHEMA).repartition(3)
    got = Counter(tuple(x) for x in source_divergence(df, 20, 5, bits).collect())
    assert got == brute(rows, 20, 5)


def test_many_sources_are_compared_in_parts(spark, rows, monkeypatch):
    monkeypatch.setattr(source_audit, "PAIRS", 12)
    df = spark.createDataFrame([(*x, "x", "x") for x in rows], SCHEMA)
    assert Counter(tuple(x) for x in source_divergence(df, 20, 5).collect()) == brute(rows, 20, 5)


def test_long_texts_are_cut_between_terms(monkeypatch):
    monkeypatch.setattr(source_audit, "PIECE", 10)
    text = "Some wörds, andaverylongonethatgoeson 12 end" * 9
    assert [t.decode() for some in terms(text) for t in some] == words(text)


def test_empty_table(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).collect() == []

"""The prefix tree of conversations against brute force.  All chat turns are made up."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from loglens.llm import prefix_trie as P

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def brute(conversations):
    members = defaultdict(list)
    for c in sorted(conversations):
        turns = conversations[c]
        for k in range(len(turns) + 1):
            members[turns[:k]].append(c)
    children = Counter(k[:-1] for k in members if k)
    leaves, saved = Counter(), Counter()
    for k, own in members.items():
        for j in range(len(k) + 1):
            leaves[k[:j]] += k not in children
            saved[k[:j]] += (len(own) - 1) * (len(k[-1][1]) if k else 0)
    ends = lambda k: ",".join(str(c) for c in members[k] if len(conversations[c]) == len(k))
    return Counter((m[0], len(k), members[k[:-1]][0] if k else None, len(m), children[k], leaves[k], saved[k],
                    hashlib.sha256(ends(k).encode()).hexdigest()) for k, m in members.items())


@pytest.mark.parametrize("block", [4096, 7])
def test_equals_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(P, "BLOCK", block)
    r = random.Random(block)
    made = {c: tuple((r.choice(("user", "assistant")), "é" * r.randrange(3)) for _ in range(r.randrange(1, 7)))
            for c in r.sample(range(10 ** 17), 150)}
    made |= {c: (("user", "hello"),) * 3 for c in range(60)}  # a third alike
    rows = [(c, n, role, text, None) for c, turns in made.items() for n, (role, text) in enumerate(turns)]
    r.shuffle(rows)
    turns = P.conversation_turns(spark.createDataFrame(rows, SCHEMA).repartition(4))
    none = spark.createDataFrame([(5 * 10 ** 17, [])], turns.schema)
    got = Counter(tuple(x) for x in P.prefix_trie(turns.union(none)).collect())
    assert got == brute(made | {5 * 10 ** 17: ()})


def test_nulls_repeats_and_a_long_conversation(spark):
    rows = [(1, None, None, "a"), (1, 0, "user", None), (1, 1, "x", "yz"), (1, 1, "x", "yz"), (None, 0, "user", "lost"),
            *((2, n, "user", "ab") for n in range(3000))]
    made = {1: (("", "a"), ("user", ""), ("x", "yz"), ("x", "yz")), 2: (("user", "ab"),) * 3000}
    df = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    got = P.prefix_trie(P.conversation_turns(df)).collect()
    want = {(c, d, n) for c, turns in made.items() for d in range(1, len(turns) + 1) for n in [1]} | {(1, 0, 2)}
    assert {(r.conv_id, r.depth, r.n_convs) for r in got} == want and len(got) == len(want)
    assert {r.saved_tokens for r in got} == {0}
    assert P.prefix_trie(P.conversation_turns(df.limit(0))).collect() == []


def test_role_and_text_do_not_run_together(spark):
    df = spark.createDataFrame([(1, 0, "a", "bc", ""), (2, 0, "ab", "c", "")], SCHEMA)
    assert P.prefix_trie(P.conversation_turns(df)).count() == 3

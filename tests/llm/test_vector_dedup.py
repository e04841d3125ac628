"""Near-duplicate vectors against brute force.  All vectors are made up."""

import math

import numpy as np
import pytest

from loglens.llm import vector_dedup
from loglens.llm.neighbours import usable_vectors
from loglens.llm.vector_dedup import embedding_near_duplicates, encode, estimates, near_vectors


def brute(rows, cosine):
    """``id -> (n_links, component_id)``"""
    ids = [i for i, _ in rows]
    links = {i: set() for i in ids}
    for i, x in rows:
        for j, y in rows:
            if i < j and len(x) == len(y) and np.dot(x, y) / math.sqrt(np.dot(x, x) * np.dot(y, y)) >= cosine:
                links[i].add(j)
                links[j].add(i)
    out = {}
    for i in sorted(ids):
        ahead = [i] if i not in out else []
        while ahead:
            j = ahead.pop()
            if j not in out:
                out[j] = (len(links[j]), i)
                ahead.extend(links[j])
    return out


def found(spark, rows, cosine=0.9):
    df = spark.createDataFrame([(i, [float(v) for v in x]) for i, x in rows], "vec_id long, embedding array<double>")
    return {r.id: (r.n_links, r.component_id) for r in near_vectors(usable_vectors(df), cosine).collect()}


def vectors(seed, groups, size=64):
    """Groups ``(members, noise)`` around random directions."""
    rng, out = np.random.default_rng(seed), []
    for members, noise in groups:
        middle = rng.normal(size=size)
        out += [(middle + noise * rng.normal(size=size)) * rng.uniform(0.5, 2) for _ in range(members)]
    return [(int(i), x) for i, x in zip(rng.permutation(len(out)) + (1 << 54), out)]


def test_groups_copies_and_scales(spark):
    rows = vectors(1, [(1, 0)] * 60 + [(5, 0.1)] * 10 + [(8, 0)] * 3)
    rows += [(i, x) for i, (_, x) in enumerate(rows[:20])]  # exact copies
    assert found(spark, rows) == brute(rows, 0.9)


@pytest.mark.parametrize("noise", [0.05, 0.15, 0.25])
def test_a_crowded_group_is_counted_by_balls(spark, monkeypatch, noise):
    """Tight groups lie in one ball, wider ones over its edge; blocks are small."""
    monkeypatch.setattr(vector_dedup, "BLOCK", 40)
    rows = vectors(2, [(150, noise), (60, 0.1)] + [(1, 0)] * 60)
    want, got = brute(rows, 0.9), found(spark, rows)
    assert all(got[i][0] <= want[i][0] for i in want)  # no link that isn't one
    assert sum(n for n, _ in got.values()) >= 0.97 * sum(n for n, _ in want.values())


def test_estimates_are_unbiased_and_bounded():
    rng = np.random.default_rng(3)
    x = rng.normal(size=(400, 64)) + 0.7 * rng.normal(size=64)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    guess, error = estimates(*encode(x))
    off = (guess - x @ x.T)[np.triu_indices(400, 1)]
    assert abs(off.mean()) < 0.01
    assert (np.abs(off) <= vector_dedup.SURE * error[np.triu_indices(400, 1)]).mean() > 0.999


def test_odd_vectors(spark, tmp_path):
    rows = [(7, [1.0, 0.0]), (3, [2.0, 0.1]), (4, None), (5, [0.0, 0.0]), (6, [1.0, None]), (8, [1.0, float("nan")]),
            (9, [1.0, 0.0, 0.0]), (1, []), (None, [1.0, 0.0]), (10, [1e-200, 0.0]),
            (9, [1.0, 0.0, 0.0])]
    df = spark.createDataFrame([(i, x, 0) for i, x in rows], "vec_id long, embedding array<double>, n_links int")
    df.write.parquet(f"{tmp_path}/some/embeddings.parquet")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embedding_near_duplicates(spark, f"{tmp_path}/some").collect()}
    alone = {i: (0, i, True) for i in (4, 5, 6, 8, 1)} | {9: (1, 9, True)}
    assert {i: v for i, v in got.items() if i is not None} == alone | {7: (2, 3, False), 3: (2, 3, True), 10: (2, 3, False)}
    df.limit(0).write.parquet(f"{tmp_path}/none/embeddings.parquet")
    assert embedding_near_duplicates(spark, f"{tmp_path}/none").collect() == []

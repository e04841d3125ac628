"""Approximate nearest neighbours by multiprobe p-stable hashing.

Every table projects the vectors on a few random directions and cuts each
projection into slots; the slots together are a bucket.  A query visits its own
bucket and then those next to it, in the order of how likely a near vector has
slipped over the boundary.  Candidates of all tables are ranked by their exact
distance.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.session import reliable_checkpoint
from loglens.tables import read_table

#: Vectors that the slot width is fitted on, at most.
FIT_VECTORS = 2000
#: Queries that a task holds at a time.
QUERIES_A_PASS = 2000


@dataclass
class Tables:
    """Random projections: ``tables`` tables of ``len(slots)`` directions each."""

    directions: np.ndarray
    offsets: np.ndarray
    width: float
    probes: int

    @classmethod
    def fit(cls, sample: np.ndarray, near: int, tables: int, slots: int, probes: int, widen: float) -> Tables:
        """Choose the width from how far the ``near``-th neighbour is in a sample."""
        rng = np.random.default_rng(9)
        some = sample[:200]
        apart = np.sqrt(np.maximum((some ** 2).sum(1)[:, None] + (sample ** 2).sum(1) - 2 * some @ sample.T, 0))
        k = min(near, apart.shape[1] - 1)
        width = float(np.median(np.partition(apart, k, axis=1)[:, k])) * widen or 1.0
        return cls(rng.normal(size=(sample.shape[1], tables, slots)), rng.uniform(0, width, (tables, slots)), width, probes)

    def project(self, x: np.ndarray) -> np.ndarray:
        return (np.einsum("nd,dts->nts", x, self.directions) + self.offsets) / self.width

    def buckets(self, x: np.ndarray) -> np.ndarray:
        """One bucket number for each vector and table."""
        return self._number(np.floor(self.project(x)).astype(np.int64))

    def visits(self, x: np.ndarray) -> np.ndarray:
        """The buckets to visit for one vector: ``tables x probes``."""
        at = self.project(x[None])[0]
        slot, inside = np.floor(at).astype(np.int64), at - np.floor(at)
        return np.stack([self._number(slot[t] + _steps(inside[t], self.probes)) for t in range(len(slot))])

    @staticmethod
    def _number(slots: np.ndarray) -> np.ndarray:
        h = np.zeros(slots.shape[:-1], np.uint64)
        for i in range(slots.shape[-1]):
            h = (h ^ slots[..., i].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
            h ^= h >> np.uint64(29)
        return h.view(np.int64)


def _steps(inside: np.ndarray, probes: int) -> np.ndarray:
    """The ``probes`` likeliest changes of slots, first none at all.

    Going down costs the squared distance to the lower boundary, going up that to
    the upper one; a set of changes costs their sum.  Sets are made from the
    cheapest change by taking the next one besides, or in place of, the last.
    """
    n = len(inside)
    cost = np.concatenate([inside ** 2, (1 - inside) ** 2])
    order = np.argsort(cost)
    out, heap = [np.zeros(n, np.int64)], [(cost[order[0]], (0,))]
    while heap and len(out) < probes:
        total, chosen = heapq.heappop(heap)
        last = chosen[-1]
        if last + 1 < 2 * n:
            more = cost[order[last + 1]]
            heapq.heappush(heap, (total + more, (*chosen, last + 1)))
            heapq.heappush(heap, (total + more - cost[order[last]], (*chosen[:-1], last + 1)))
        picks = order[list(chosen)]
        if len(set(picks % n)) == len(picks):  # not down and up at once
            step = np.zeros(n, np.int64)
            step[picks % n] = np.where(picks < n, -1, 1)
            out.append(step)
    return np.stack(out)


def usable_vectors(df: DataFrame, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``id, vector`` in double precision, without null, empty or zero vectors and
    those with a null, infinite or undefined component."""
    v = F.col("vector")
    finite = F.forall(v, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return df.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector")).where(
        v.isNotNull() & finite & F.exists(v, lambda x: x != 0))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, tables: int = 16, slots: int = 8,
            probes: int = 64, widen: float = 1.75) -> DataFrame:
    """The ``k`` nearest of ``vectors`` found for each of ``queries``.

    Both have ``id, vector`` as ``usable_vectors`` returns them.  Returns
    ``query_id, rank, vec_id, score`` with the Euclidean distance as score; ties
    go to the smaller id, and a vector isn't its own neighbour.  A query for which
    the tables yield fewer than ``k`` is compared with all vectors instead.

    Equal vectors are indexed once, with their ``k + 1`` smallest ids: no more
    can be among the nearest.  Queries are searched QUERIES_A_PASS at a time, so a
    task holds a bounded number of them.  All vectors must have the same length.
    """
    sample = vectors.select("vector").limit(FIT_VECTORS).toPandas()["vector"]
    if not len(sample):
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    index = Tables.fit(np.stack(sample), k, tables, slots, probes, widen)
    ranked = Window.partitionBy("vector").orderBy("id")
    distinct = reliable_checkpoint(
        vectors.withColumn("n", F.row_number().over(ranked)).where(F.col("n") <= k + 1)
        .groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")))
    found = reliable_checkpoint(_search(distinct, queries, k, index))
    full = found.where(F.col("rank") == k).select(F.col("query_id").alias("id"))
    short = queries.join(full, "id", "left_anti")
    if short.isEmpty():
        return found
    return found.join(full, F.col("query_id") == F.col("id"), "left_semi").union(_search(distinct, short, k, None))


def _search(distinct: DataFrame, queries: DataFrame, k: int, index: Tables | None) -> DataFrame:
    """The ``k`` best of each query's candidates, or of all vectors without an index."""
    passes, out = max(1, -(-queries.count() // QUERIES_A_PASS)), None
    for p in range(passes):
        rows = queries.where(F.pmod(F.xxhash64("id"), F.lit(passes)) == p).toPandas()

        def search(batches, rows=rows):
            ids = rows["id"].to_numpy()
            asked = np.stack(rows["vector"]) if len(rows) else None
            visited = _visitors(index, asked) if index and len(rows) else None
            for pdf in batches:
                if not len(pdf) or not len(rows):
                    continue
                x = np.stack(pdf["vector"])
                met = np.full((len(ids), len(x)), visited is None)
                for buckets, (bucket, query) in zip(index.buckets(x).T if visited else (), visited or ()):
                    first, last = np.searchsorted(bucket, buckets), np.searchsorted(bucket, buckets, "right")
                    many = last - first
                    at = np.arange(int(many.sum())) - np.repeat(np.cumsum(many) - many - first, many)
                    met[query[at], np.repeat(np.arange(len(x)), many)] = True
                for q in range(len(ids)):
                    near = np.flatnonzero(met[q])
                    score = np.sqrt(((x[near] - asked[q]) ** 2).sum(1))
                    if len(near) > k:  # keep ties with the last one
                        best = score <= np.partition(score, k)[k]
                        near, score = near[best], score[best]
                    own = [pdf["ids"].iloc[i] for i in near]
                    vec = np.concatenate([np.empty(0, np.int64), *own]).astype(np.int64)
                    score = np.repeat(score, [len(i) for i in own])
                    top = np.lexsort((vec, score))
                    top = top[vec[top] != ids[q]][:k]
                    yield pd.DataFrame({"query_id": ids[q], "vec_id": vec[top], "score": score[top]})

        # stored before the next queries are fetched, so only one pass of them is held
        part = reliable_checkpoint(distinct.mapInPandas(search, "query_id long, vec_id long, score double"))
        out = part if out is None else out.union(part)
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return out.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def _visitors(index: Tables, asked: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each table the buckets that queries visit, in order, and which query does."""
    visits = np.stack([index.visits(q) for q in asked])
    query = np.repeat(np.arange(len(asked)), visits.shape[2])
    out = []
    for t in range(visits.shape[1]):
        bucket = visits[:, t].ravel()
        order = np.argsort(bucket, kind="stable")
        out.append((bucket[order], query[order]))
    return out


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ten nearest neighbours, among all embeddings, of every hundredth one."""
    vectors = usable_vectors(read_table(spark, sf_dir, "embeddings"))
    return nearest(vectors, vectors.where("id % 100 = 0"))

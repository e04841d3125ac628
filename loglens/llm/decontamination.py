"""Finding benchmark items inside training documents.

Every window of a document that is as long as a benchmark item gets a SimHash
fingerprint.  An index over the items' fingerprints returns all items within a
Hamming radius, and the weighted share of common word shingles decides.  Items
longer than the document are compared with all of it, by their common shingles.

The index cuts the 64 bits into blocks.  Fingerprints within the radius agree in
some block but for ``radius // blocks`` bits, so each item is filed in every
block under all values that close, and one look-up a block finds it.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.textbytes import NOT_WORD, as_bytes, shingles, word_hashes
from loglens.tables import read_table

BLOCKS, BLOCK_BITS = 4, 16
#: Differing bits up to which an item is a candidate: four fifths of the
#: shingles in common differ in about 10 bits of 64, hardly ever in over 19.
RADIUS = 19
#: Items held by a task at a time; more items take more passes over the text.
ITEMS_A_PASS = 2000


def fingerprints(words: np.ndarray, n: int, size: int) -> np.ndarray:
    """SimHash of every window of ``size`` words over its shingles of ``n`` words."""
    bits = np.unpackbits(shingles(words, n).view(np.uint8).reshape(-1, 8), axis=1)
    total = np.zeros((len(bits) + 1, 64), np.int32)
    np.cumsum(bits, axis=0, out=total[1:])
    many = max(1, size - n + 1)
    ones = total[many:] - total[:-many]
    return np.packbits(2 * ones > many, axis=1).view(np.uint64).ravel()


class FingerprintIndex:
    """All fingerprints within ``radius`` bits of a given one."""

    def __init__(self, marks: np.ndarray, radius: int = RADIUS):
        self.marks, self.radius = marks, radius
        close = [0, *(sum(1 << b for b in c) for k in range(1, radius // BLOCKS + 1)
                      for c in combinations(range(BLOCK_BITS), k))]
        own = marks.view(np.uint16).reshape(-1, BLOCKS)
        self.files = []
        for b in range(BLOCKS):
            value = (own[:, b, None] ^ np.array(close, np.uint16)).ravel()
            order = np.argsort(value, kind="stable")
            start = np.searchsorted(value[order], np.arange((1 << BLOCK_BITS) + 1))
            self.files.append((start, (order // len(close)).astype(np.int32)))

    def near(self, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of positions: in ``marks``, and in the index."""
        found = []
        for b, (start, item) in enumerate(self.files):
            value = marks.view(np.uint16).reshape(-1, BLOCKS)[:, b].astype(np.int64)
            many = start[value + 1] - start[value]
            at = np.repeat(np.arange(len(marks)), many)
            place = np.arange(int(many.sum())) - np.repeat(np.cumsum(many) - many, many) + np.repeat(start[value], many)
            to = item[place]
            ok = np.bitwise_count(marks[at] ^ self.marks[to]) <= self.radius
            found.append(at[ok] * len(self.marks) + to[ok])
        both = np.unique(np.concatenate(found))
        return both // len(self.marks), both % len(self.marks)


class ItemSearch:
    """Finds items (word hashes each) in the word hashes of a document."""

    def __init__(self, items: list[np.ndarray], n: int, least: float):
        self.n, self.least = n, least
        self.size = np.array([len(w) for w in items])
        self.sets = [np.unique(shingles(w, n)) for w in items]
        every = np.concatenate(self.sets)
        self.known, held = np.unique(every, return_counts=True)
        self.weight = np.log1p(len(items) / held)
        self.total = np.array([self.weights(s).sum() for s in self.sets])
        # the items that hold each known shingle
        self.holders = np.split(np.repeat(np.arange(len(items)), [len(s) for s in self.sets])[
            np.argsort(every, kind="stable")], np.cumsum(held)[:-1])
        self.index = FingerprintIndex(np.concatenate([fingerprints(w, min(n, len(w)), len(w)) for w in items]))

    def weights(self, x: np.ndarray) -> np.ndarray:
        """A shingle weighs less, the more items have it."""
        at = np.searchsorted(self.known, x).clip(max=len(self.known) - 1)
        return np.where(self.known[at] == x, self.weight[at], np.log1p(len(self.sets)))

    def similarity(self, a: np.ndarray, b: np.ndarray) -> float:
        both = self.weights(np.intersect1d(a, b, assume_unique=True)).sum()
        return float(both / (self.weights(a).sum() + self.weights(b).sum() - both))

    def find(self, words: np.ndarray) -> dict[int, tuple[float, int]]:
        """Item to its best similarity and the first word of that window."""
        best: dict[int, tuple[float, int]] = {}
        seen: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for size in np.unique(self.size[self.size <= len(words)]).tolist():
            n = min(self.n, size)
            if n not in seen:
                runs = shingles(words, n)
                at = np.searchsorted(self.known, runs).clip(max=len(self.known) - 1)
                seen[n] = runs, np.concatenate([[0], np.cumsum(self.known[at] == runs)])
            runs, shared = seen[n]
            if not shared[-1]:
                continue
            many = size - n + 1
            # a window without any shingle of the items can't resemble one
            window = np.flatnonzero(shared[many:] > shared[:-many])
            marks = np.empty(len(window), np.uint64)
            for part in np.split(np.arange(len(window)), np.flatnonzero(np.diff(window) > size) + 1):
                first = window[part[0]]
                marks[part] = fingerprints(words[first:window[part[-1]] + size], n, size)[window[part] - first]
            at, found = self.index.near(marks)
            fits = self.size[found] == size
            for w, item in zip(at[fits].tolist(), found[fits].tolist()):
                first = int(window[w])
                s = self.similarity(np.unique(runs[first:first + many]), self.sets[item])
                if s >= self.least and s > best.get(item, (0.0, 0))[0]:
                    best[item] = s, first
        best.update(self.longer(words))
        return best

    def longer(self, words: np.ndarray) -> dict[int, tuple[float, int]]:
        """As ``find``, for the items with more words than the document."""
        if not 0 < len(words) < self.size.max():
            return {}
        own = np.unique(shingles(words, self.n))
        both = np.zeros(len(self.size))
        for at in np.flatnonzero(np.isin(self.known, own, assume_unique=True)):
            both[self.holders[at]] += self.weight[at]
        share = both / (self.weights(own).sum() + self.total - both)
        return {item: (float(share[item]), 0) for item in
                np.flatnonzero((self.size > len(words)) & (share >= self.least)).tolist()}


def _item_words(text: bytes | None) -> np.ndarray:
    return word_hashes(as_bytes(text), NOT_WORD)


def benchmark_matches(docs: DataFrame, items: DataFrame, shingle: int = 5, least: float = 0.8) -> DataFrame:
    """``doc_id, item_id, similarity, first_word`` for each item found in a document.

    ``docs`` has ``doc_id, text``, ``items`` has ``item_id, text``; other columns
    are ignored.  Words are letters and digits in lower case.  An item matches if
    a window of as many words has at least ``least`` of the weighted shingles in
    common with it; the best window is returned.  For an item longer than the
    document, the window is the whole document.  An item or text without words, or
    null, matches nothing.
    Items are read in passes of ITEMS_A_PASS, so tasks hold a bounded number.
    """
    # ids as text: a column of numbers with nulls would lose digits in pandas
    clean = lambda df, key: df.select(F.col(key).cast("long").cast("string"), F.lower("text").cast("binary").alias("text"))
    docs, items = clean(docs, "doc_id"), clean(items, "item_id").where("text is not null")
    passes = max(1, -(-items.count() // ITEMS_A_PASS))
    schema = "doc_id string, item_id string, similarity double, first_word long"
    found = None
    for k in range(passes):
        rows = [(i, _item_words(t)) for i, t in
                items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).orderBy("item_id").collect()]
        rows = [r for r in rows if len(r[1])]
        if not rows:
            continue
        held = docs.sparkSession.sparkContext.broadcast(rows)

        def search(batches, held=held):
            ids, search = [i for i, _ in held.value], ItemSearch([w for _, w in held.value], shingle, least)
            for pdf in batches:
                hits = [(doc, ids[item], s, first) for doc, text in zip(pdf["doc_id"], pdf["text"])
                        for item, (s, first) in search.find(_item_words(text)).items()]
                yield pd.DataFrame(hits, columns=["doc_id", "item_id", "similarity", "first_word"])

        part = docs.mapInPandas(search, schema)
        found = part if found is None else found.union(part)
    found = docs.sparkSession.createDataFrame([], schema) if found is None else found
    return found.select(F.col("doc_id").cast("long"), F.col("item_id").cast("long"), "similarity", "first_word")


def document_benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and where it begins."""
    return benchmark_matches(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))

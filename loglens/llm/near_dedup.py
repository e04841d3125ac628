"""Near-duplicate documents by an LSH forest over MinHash signatures.

Documents whose sets of word shingles overlap by a given share are linked, and
linked documents form a group.  The forest proposes, full sets decide:

1. Each document gets its set's size, hash and MinHash signature.  Documents
   with equal sets become one class at once.
2. Every tree of the forest sorts the classes by another stretch of the
   signature.  Neighbours in that order have the longest common prefix that the
   region offers, so the depth adapts to how crowded a region is.  Neighbours
   (and the first class of the region) that also agree on the rest of the
   signature are joined into loose groups.  The sort is by range, with the class
   itself as last key: a crowded region spreads over many tasks.
3. In each loose group the full sets are compared until every link that joins
   two parts of the group is known.  Large groups are cut into blocks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.components import components
from loglens.llm.textbytes import as_bytes, mix, shingles, word_hashes
from loglens.session import reliable_checkpoint
from loglens.tables import read_table

TREES, LEAST_DEPTH, ORDER_DEPTH = 32, 4, 6
HASHES = TREES * LEAST_DEPTH
#: Classes of one loose group that are compared in one task.
BLOCK = 1000
_rng = np.random.default_rng(10)
_SCALE = _rng.integers(0, 1 << 31, HASHES, np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFT = _rng.integers(0, 1 << 32, HASHES, np.uint32)


def signature(distinct: np.ndarray) -> np.ndarray:
    """MinHash signature of a non-empty set of 64-bit hashes."""
    x = (distinct >> np.uint64(32)).astype(np.uint32)
    return np.min([(x[i:i + 2048, None] * _SCALE + _SHIFT).min(0) for i in range(0, len(x), 2048)], axis=0)


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id, n_shingles, set_a, set_b, signature`` per document.  The two
    hashes together stand for the set; an empty set has nulls instead."""

    def run(batches):
        for pdf in batches:
            out = []
            for doc, text in zip(pdf["doc_id"], pdf["text"]):
                x = np.unique(shingles(word_hashes(as_bytes(text)), shingle))
                if len(x):
                    a, b = np.array([x.sum(), (x * (x >> np.uint64(7) | np.uint64(1))).sum()]).view(np.int64)
                    out.append((doc, len(x), a, b, signature(x).astype(">u4").tobytes()))
                else:
                    out.append((doc, 0, None, None, None))
            yield pd.DataFrame({k: pd.Series(v, dtype=t) for (k, t), v in zip(
                (("doc_id", object), ("n_shingles", "int64"), ("set_a", "Int64"), ("set_b", "Int64"),
                 ("signature", object)), zip(*out) if out else [[]] * 5)})

    # ids as text: a column of numbers with nulls would lose digits in pandas
    return docs.select(F.col("doc_id").cast("long").cast("string"), F.col("text").cast("binary")).mapInPandas(
        run, "doc_id string, n_shingles long, set_a long, set_b long, signature binary").withColumn(
        "doc_id", F.col("doc_id").cast("long"))


def forest_links(classes: DataFrame, least: float) -> DataFrame:
    """Links ``a, b`` between neighbours in the sorted orders of all trees whose
    signatures suggest an overlap of at least ``least``.

    The suggestion comes from one bit of each hash.  The hashes are mixed first:
    their own lowest bits depend on those of the shingles alone, so that for small
    sets all would err together."""

    def plant(batches):
        for pdf in batches:
            if not len(pdf):
                continue
            sig = np.frombuffer(b"".join(pdf["signature"]), np.uint8).reshape(len(pdf), HASHES, 4)
            bits = mix(sig.view(">u4")[:, :, 0].astype(np.uint64)).astype(np.uint8) & 1
            sketch = [r.tobytes() for r in np.packbits(bits, axis=1)]
            for t in range(TREES):
                part = sig[:, (np.arange(ORDER_DEPTH) + t * LEAST_DEPTH) % HASHES].reshape(len(pdf), -1)
                yield pd.DataFrame({"tree": np.int32(t), "place": [r.tobytes() for r in part],
                                    "doc": pdf["doc_id"], "sketch": sketch})

    def neighbours(batches):
        before = head = None
        for pdf in batches:
            if not len(pdf):
                continue
            n = len(pdf)
            key = np.empty((n, 4 * LEAST_DEPTH + 1), np.uint8)
            key[:, 0] = pdf["tree"]
            key[:, 1:] = np.frombuffer(b"".join(pdf["place"]), np.uint8).reshape(n, -1)[:, :4 * LEAST_DEPTH]
            bits = np.frombuffer(b"".join(pdf["sketch"]), np.uint8).reshape(n, -1)
            doc = pdf["doc"].to_numpy()
            if before:
                key, bits, doc = (np.concatenate([h, b, x]) for h, b, x in zip(head, before, (key, bits, doc)))
            opens = np.ones(len(doc), bool)
            opens[1:] = (key[1:] != key[:-1]).any(1)
            top = np.maximum.accumulate(np.where(opens, np.arange(len(doc)), 0))
            i = np.flatnonzero(~opens)
            a, b = np.concatenate([i, i]), np.concatenate([i - 1, top[i]])
            differ = np.bitwise_count(bits[a] ^ bits[b]).sum(1) / HASHES
            near = (1 - 2 * differ >= least) & (doc[a] != doc[b])
            yield pd.DataFrame({"a": doc[a[near]], "b": doc[b[near]]}).drop_duplicates()
            before, head = ([x[k:k + 1].copy() for x in (key, bits, doc)] for k in (len(doc) - 1, top[-1]))

    return (classes.select("doc_id", "signature").mapInPandas(plant, "tree int, place binary, doc long, sketch binary")
            .repartitionByRange("tree", "place", "doc").sortWithinPartitions("tree", "place", "doc")
            .mapInPandas(neighbours, "a long, b long").distinct())


def linked_parts(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For every non-empty set the first one that it is linked with, over any
    number of links.  A set is compared only with those not yet reached."""
    size = np.array([len(s) for s in sets])
    start = np.cumsum(size) - size
    code = np.unique(np.concatenate(sets), return_inverse=True)[1]
    held = np.zeros(int(code.max()) + 1, bool)
    part = np.full(len(sets), -1)
    for first in range(len(sets)):
        if part[first] >= 0:
            continue
        part[first], ahead = first, [first]
        while ahead and (part < 0).any():
            p = ahead.pop()
            own = code[start[p]:start[p] + size[p]]
            held[own] = True
            common = np.add.reduceat(held[code], start, dtype=np.int64)
            held[own] = False
            near = np.flatnonzero((part < 0) & (100 * common >= percent * (size + size[p] - common)))
            part[near] = first
            ahead.extend(near)
    return part


def _compare(members: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Links that join the parts of each ``grp, block`` of ``doc, text``."""

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.drop_duplicates("doc").sort_values("doc")
        sets = [np.unique(shingles(word_hashes(as_bytes(t)), shingle)) for t in pdf["text"]]
        doc = pdf["doc"].to_numpy()
        part = doc[linked_parts(sets, percent)]
        return pd.DataFrame({"a": doc, "b": part})[doc != part]

    return members.groupBy("grp", "block").applyInPandas(run, "a long, b long")


def exact_links(docs: DataFrame, groups: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Links between documents of a loose group (``node, root``) whose full sets
    overlap enough: as many as it takes to connect all that is connected.

    A group above BLOCK is cut into blocks that also hold a few common members.
    What then isn't connected with the group's largest part is compared with
    every block, so no link between two parts is missed.
    """
    size = groups.groupBy("root").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    members = reliable_checkpoint(
        groups.join(size, "root")
        .join(docs.select(F.col("doc_id").alias("node"), F.col("text").cast("binary").alias("text")), "node")
        .select(F.col("root").alias("grp"), F.col("node").alias("doc"), "text", "blocks",
                F.pmod(F.xxhash64("node"), "blocks").alias("block")))
    large = members.where("blocks > 1")
    spread = lambda df: df.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    common = spread(large.where((F.col("doc") == F.col("grp")) | (F.pmod(F.hash("doc"), F.col("blocks") * 60) == 0)))
    links = reliable_checkpoint(_compare(members.union(common), shingle, percent))
    if large.isEmpty():
        return links
    parts = large.select("grp", "doc").join(components(links), F.col("doc") == F.col("node"), "left").select(
        "grp", "doc", F.coalesce("root", "doc").alias("part"))
    largest = (parts.groupBy("grp", "part").count().groupBy("grp")
               .agg(F.max_by("part", F.struct("count", "part")).alias("main")))
    apart = parts.join(largest, "grp").where("part <> main").select("doc")
    rest = spread(large.join(apart, "doc", "left_semi")).withColumn("chunk", F.pmod(F.hash("doc", F.lit(1)), F.lit(16)))
    chunks = rest.select("grp", "block", "chunk").distinct()
    again = large.join(chunks, ["grp", "block"]).select("grp", "doc", "text", "block", "chunk").union(
        rest.select("grp", "doc", "text", "block", "chunk"))
    return links.union(_compare(again.withColumn("block", F.struct("block", "chunk")), shingle, percent))


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets share at least ``percent`` per cent.

    Returns ``doc_id, n_shingles, component_id, kept`` for every row of ``docs``
    (``doc_id, text``, other columns are ignored).  Words are runs of bytes other
    than white space, A-Z lower-cased.  A text of fewer than ``shingle`` words is
    one shingle; without words, or null, it is linked with nothing.  The
    component is the smallest ``doc_id`` of the group, and that document is kept.
    Rows that share a ``doc_id`` count as linked; a null id stays null.
    """
    marked = reliable_checkpoint(fingerprints(docs, shingle))
    classes = reliable_checkpoint(marked.where("n_shingles > 0 and doc_id is not null").groupBy("set_a", "set_b")
                                  .agg(F.min("doc_id").alias("doc_id"), F.first("signature").alias("signature")))
    # sets that overlap by just percent fall 0.35 short with a chance of 1 in 100 million
    loose = components(forest_links(classes, least=percent / 100 - 0.35))
    found = components(exact_links(docs.select("doc_id", "text"), loose, shingle, percent))
    root = classes.join(found, F.col("doc_id") == F.col("node"), "left").select(
        "set_a", "set_b", F.coalesce("root", "doc_id").alias("class_root"))
    return marked.join(root, ["set_a", "set_b"], "left").select(
        "doc_id", "n_shingles", F.coalesce("class_root", "doc_id").alias("component_id")).withColumn(
        "kept", F.col("doc_id") == F.col("component_id"))


def document_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of the documents table by pairs of words: which
    document stands for each group, and which ones can go."""
    return near_duplicates(read_table(spark, sf_dir, "documents"), shingle=2)

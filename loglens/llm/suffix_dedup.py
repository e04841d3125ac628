"""Removing passages that occur more than once, byte for byte.

Two suffixes that share their first 200 bytes stand side by side in a suffix array.
Sorting every suffix of a corpus costs many times its size, so only text that can
hold a repeat is sorted:

1. Each 200-byte window is filed under the least hash of the 32-byte strings in it.
   Equal windows have the same one.  Windows in a row with one least hash form a
   span.  Spans that are equal to another one are repeats as a whole, and those whose
   least hash occurs nowhere else are none.
2. The remaining distinct spans are dealt out by their least hash.  Each task sorts
   all suffixes of its spans by the difference-cover method: it sorts the triples at
   two of three places, recurses on their names, and merges in the other suffixes.
   Then neighbours are compared.
3. Each document loses every byte that a repeated window covers.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.textbytes import as_bytes, mix, powers
from loglens.session import job_dir
from loglens.tables import read_table

WINDOW, SEED = 200, 32
#: Windows in a span at most; the first and the last then cover it together.
SPAN = WINDOW - SEED + 1
#: Spans that one task sorts, about.
SPANS_A_TASK = 2000
#: Distinct spans under one least hash from which on they are compared by hash.
CROWD = 20_000


def window_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each window the hash of its bytes, and the least hash of a string of SEED
    bytes in it."""
    h, size, at = data.astype(np.uint64) + np.uint64(1), 1, {}
    while size <= WINDOW:
        at[size] = h
        if 2 * size <= min(WINDOW, len(h) + size - 1):
            h = h[:-size] * powers(size + 1)[size] + h[size:]
        size *= 2
    n, whole, place = len(data) - WINDOW + 1, np.uint64(0), 0
    for size in sorted(at, reverse=True):
        if WINDOW & size:
            whole = whole * powers(size + 1)[size] + at[size][place:place + n]
            place += size
    least, reach = mix(at[SEED]), 1
    while 2 * reach <= SPAN:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    return mix(whole), np.minimum(least[:n], least[SPAN - reach:][:n])


def spans(data: np.ndarray, later: bool = False, piece: int = 1 << 20) -> tuple[np.ndarray, ...]:
    """Start, number of windows, least hash and own hash of every span of a text.
    Windows that occur twice close together are listed again, with 0 for both hashes;
    with ``later`` all but the first of them."""
    out = [np.empty((4, 0), np.int64)]
    for at in range(0, len(data) - WINDOW + 1, piece):
        whole, least = window_hashes(data[at:at + piece + WINDOW - 1])
        first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
        many = np.diff(np.append(first, len(least)))
        parts = -(-many // SPAN)
        inner = np.arange(int(parts.sum())) - np.repeat(np.cumsum(parts) - parts, parts)
        start = np.repeat(first, parts) + inner * SPAN
        size = np.minimum(np.repeat(first + many, parts) - start, SPAN)
        own = mix(whole[start] * np.uint64(3) + mix(whole[start + size - 1] + size.astype(np.uint64)))
        out.append(np.stack([start + at, size, least[start].view(np.int64), own.view(np.int64)]))
        order = np.sort(whole)
        again = order[1:][order[1:] == order[:-1]]
        if len(again):
            twice = np.isin(whole, again)
            if later:
                twice[np.unique(whole, return_index=True)[1]] = False
            first, last = _runs(twice).T
            out.append(np.stack([first + at, last - first, 0 * first, 0 * first]))
    return tuple(np.concatenate(out, axis=1))


def suffix_order(s: np.ndarray, reach: int) -> np.ndarray:
    """The suffixes of ``s`` (numbers from 1, as all values and the length below
    2**30) in the order of their first ``reach`` numbers at least."""
    n = len(s)
    if n < 3:
        return np.array(sorted(range(n), key=lambda i: s[i:].tolist()), np.int64)
    t = np.concatenate([s, np.zeros(3, np.int64)]).astype(np.int64)
    sample = np.concatenate([np.arange(1, n, 3), np.arange(2, n, 3)])
    bits, low = int(t.max()).bit_length(), int(max(t.max(), n + 3)).bit_length()
    pairs = t[:-1] << bits | t[1:]
    if 2 * bits + low > 63:  # a pair and a rank don't fit in one number: name the pairs in order
        pairs = np.unique(pairs, return_inverse=True)[1]
    triples = pairs[sample] << low | t[sample + 2]
    known, name = np.unique(triples, return_inverse=True)
    if len(known) < len(sample) and reach > 3:
        ones = len(range(1, n, 3))
        names = np.concatenate([name[:ones] + 2, [1], name[ones:] + 2])  # 1 ends the first part
        order = suffix_order(names, -(-reach // 3))
        order = order[order != ones]
        order = sample[order - (order > ones)]
    else:
        order = sample[np.argsort(name, kind="stable")]
    rank = np.zeros(n + 3, np.int64)
    rank[order] = np.arange(1, len(order) + 1)

    rest = np.arange(0, n, 3)
    rest = rest[np.argsort(t[rest] << low | rank[rest + 1], kind="stable")]
    one, two = order[order % 3 == 1], order[order % 3 == 2]
    smaller = (np.searchsorted(t[one] << low | rank[one + 1], t[rest] << low | rank[rest + 1])
               + np.searchsorted(pairs[two] << low | rank[two + 2], pairs[rest] << low | rank[rest + 2]))
    place = np.arange(len(rest)) + np.maximum.accumulate(smaller)
    out, free = np.empty(n, np.int64), np.ones(n, bool)
    out[place], free[place] = rest, False
    out[free] = order
    return out


def repeated_windows(texts: list[bytes], later: bool = False) -> list[np.ndarray]:
    """For each text a mask of its windows that also start elsewhere in the texts; with
    ``later``, of those that started before."""
    size = np.array([len(t) for t in texts])
    data = np.frombuffer(b"".join(t + b"\0" for t in texts) + bytes(WINDOW), np.uint8)
    start = np.cumsum(size + 1) - size - 1
    text = data[:int((size + 1).sum())].astype(np.int64) + 2
    text[start + size] = 1
    order = suffix_order(text, WINDOW)
    fits = np.zeros(len(text), np.int64)
    fits[start] = 1
    fits[start + np.maximum(size - WINDOW + 1, 0)] -= 1
    order = order[np.cumsum(fits)[order] > 0]
    eight = data.astype(np.uint64)
    for k in (1, 2, 4):
        eight = eight[:-k] | eight[k:] << np.uint64(8 * k)
    same = np.arange(1, len(order))
    for k in range(0, WINDOW, 8):
        same = same[eight[order[same] + k] == eight[order[same - 1] + k]]
    found = np.zeros(len(text), bool)
    found[order[same]] = found[order[same - 1]] = True
    if later and len(order):
        heads = np.setdiff1d(np.arange(len(order)), same, assume_unique=True)
        found[np.minimum.reduceat(order, heads)] = False
    return [found[a:a + max(0, n - WINDOW + 1)] for a, n in zip(start, size)]


def _runs(mask: np.ndarray) -> np.ndarray:
    edge = np.flatnonzero(np.diff(np.concatenate([[0], mask.view(np.int8), [0]])))
    return edge.reshape(-1, 2)


def _covered(size: int, ranges: list[dict]) -> np.ndarray:
    """A mask of the bytes that the windows in ``ranges`` cover."""
    depth = np.zeros(size + 1, np.int64)
    np.add.at(depth, [r["start"] for r in ranges], 1)
    np.add.at(depth, [r["end"] + WINDOW - 1 for r in ranges], -1)
    return np.cumsum(depth)[:-1] > 0


def _stored(df: DataFrame) -> DataFrame:
    """``df`` as a table in the shared work folder, which takes a third of the space
    of a checkpoint."""
    folder = job_dir(df.sparkSession, "repeated_passages")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def repeated_ranges(docs: DataFrame, later: bool = False) -> DataFrame:
    """``key, ranges`` for documents (``key, body``) that hold repeated windows: from
    the place of one window (``start``) up to before another (``end``).

    With ``later``, the first of equal windows by ``key`` and place is left out.  It lies
    in the first of all spans that equal its own, which is the one that is sorted."""

    def find(batches):
        for pdf in batches:
            for at in range(0, len(pdf), 2000):
                part = pdf.iloc[at:at + 2000]
                found = [spans(as_bytes(t), later) for t in part["body"]]
                start, windows, least, own = (np.concatenate(x) for x in zip(*found))
                yield pd.DataFrame({"key": np.repeat(part["key"].to_numpy(), [len(f[0]) for f in found]),
                                    "start": start, "windows": windows, "least": least, "own": own})

    every = _stored(docs.mapInPandas(find, "key long, start int, windows int, least long, own long"))
    inner = F.col("own") == 0
    twice = every.where(~inner).groupBy("least").count().where("count > 1").select("least")
    shared = _stored(every.where(~inner).join(twice, "least", "left_semi"))
    distinct = shared.groupBy("least", "own").agg(
        F.count("*").alias("n"), F.min(F.struct("key", "start", "windows")).alias("one"))
    kinds = distinct.groupBy("least").agg(F.count("*").alias("kinds"))
    distinct = _stored(distinct.join(kinds, "least").select("least", "own", "n", "kinds", "one.*"))

    copies = shared.join(distinct.where("n > 1").select(
        "least", "own", F.struct("key", "start").alias("first")), ["least", "own"])
    if later:
        copies = copies.where(F.struct("key", "start") != F.col("first"))
    whole = (copies.select("least", "own", "key", "start", "windows").union(
        every.where(inner).select("least", "own", "key", "start", "windows"))
        .select("key", "start", (F.col("start") + F.col("windows")).alias("end")))
    asked = distinct.where("kinds > 1")
    tasks = max(1, asked.count() // SPANS_A_TASK)

    def cut(batches):
        for pdf in batches:
            rows = [(key, s["start"], s["least"], s["n"], s["kinds"], bytes(body[s["start"]:s["start"] + s["windows"] + WINDOW - 1]))
                    for key, body, own in zip(pdf["key"], pdf["body"], pdf["own"]) for s in own]
            yield pd.DataFrame(rows, columns=["key", "start", "least", "n", "kinds", "text"])

    texts = _stored(
        docs.join(asked.groupBy("key").agg(F.collect_list(F.struct("start", "windows", "least", "n", "kinds")).alias("own")), "key")
        .mapInPandas(cut, "key long, start int, least long, n long, kinds long, text binary"))

    def sort(pdf: pd.DataFrame) -> pd.DataFrame:
        if later:
            pdf = pdf.drop_duplicates(["key", "start"]).sort_values(["key", "start"])
        rows = [(key, start + a, start + b) for key, start, n, mask in
                zip(pdf["key"], pdf["start"], pdf["n"], repeated_windows(list(pdf["text"]), later)) if later or n == 1
                for a, b in _runs(mask)]
        return pd.DataFrame(rows, columns=["key", "start", "end"])

    # a large group is sorted by itself, so several never add up in one task
    task = F.when(F.col("kinds") > SPANS_A_TASK, F.col("least")).otherwise(F.pmod(F.hash("least"), F.lit(tasks)))
    parts = (texts.where(F.col("kinds") <= CROWD).withColumn("task", task)
             .groupBy("task").applyInPandas(sort, "key long, start int, end int"))
    found = whole.union(parts).union(_crowded(texts.where(F.col("kinds") > CROWD), later))
    return found.groupBy("key").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))


def _crowded(texts: DataFrame, later: bool) -> DataFrame:
    """Repeated windows of spans that too many others share a least hash with: a row
    for each window, so that any number of them spreads over all tasks."""

    def windows(batches):
        for pdf in batches:
            for key, start, n, text in zip(pdf["key"], pdf["start"], pdf["n"], pdf["text"]):
                own = window_hashes(as_bytes(text))[0].view(np.int64)
                yield pd.DataFrame({"own": own, "key": key, "start": start + np.arange(len(own), dtype=np.int32), "n": n})

    each = texts.mapInPandas(windows, "own long, key long, start int, n long")
    place = F.struct("key", "start")
    twice = each.groupBy("own").agg(F.count("*").alias("count"), F.min(place).alias("first")).where("count > 1")
    return (each.join(twice.drop("count"), "own").where(place != F.col("first") if later else F.col("n") == 1)
            .select("key", "start", (F.col("start") + 1).alias("end")))


def _with_ranges(docs: DataFrame, keep_one: bool) -> DataFrame:
    """``docs`` with their bytes as ``_body`` and what repeats in them as ``_ranges``, null if nothing does."""
    body = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    keyed = docs.withColumn("_body", body).withColumn("_key", F.xxhash64("doc_id", "_body"))
    ranges = _stored(repeated_ranges(keyed.select(F.col("_key").alias("key"), F.col("_body").alias("body")), keep_one))
    return keyed.join(ranges.select(F.col("key").alias("_key"), F.col("ranges").alias("_ranges")), "_key", "left")


def remove_repeats(docs: DataFrame, keep_one: bool = False) -> DataFrame:
    """``docs`` without the bytes that a repeated 200-byte string covers.

    Adds ``n_bytes, n_removed, n_spans`` and ``kept``, the remaining bytes of
    ``text`` in UTF-8; columns of these names are replaced.  All occurrences go,
    the first one too.  Matches never cross documents; a text below 200 bytes stays
    as it is, and a null one counts as empty.

    With ``keep_one`` one occurrence of each string stays, so that every byte that goes
    is still found in the same surroundings elsewhere.  Rows that are equal in id and
    text then count as one, and keep the same bytes.
    """
    docs = docs.drop("n_bytes", "n_removed", "n_spans", "kept")

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept binary")
    def keep(bodies: pd.Series, ranges: pd.Series) -> pd.DataFrame:
        rows = []
        for text, own in zip(bodies, ranges):
            if own is None or not len(own):
                rows.append((len(text), 0, 0, text))
                continue
            gone = _covered(len(text), own)
            rows.append((len(text), int(gone.sum()), len(_runs(gone)), as_bytes(text)[~gone].tobytes()))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])

    return _with_ranges(docs, keep_one).withColumn("_out", keep("_body", "_ranges")).select(*docs.columns, "_out.*")


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """The same columns and rows as ``docs``, with repeated passages cut from the
    text but for one copy.  Bytes of a character that was cut in two are dropped as
    well.  Only texts that lose something are sent to Python, and only once."""

    @F.pandas_udf("string")
    def readable(bodies: pd.Series, ranges: pd.Series) -> pd.Series:
        return pd.Series([None if own is None else as_bytes(text)[~_covered(len(text), own)].tobytes().decode("utf-8", "ignore")
                          for text, own in zip(bodies, ranges)], dtype=object)

    rows = _with_ranges(docs, keep_one=True)
    cut = readable(F.when(F.col("_ranges").isNotNull(), F.col("_body")), "_ranges")
    return rows.withColumn("text", F.coalesce(cut, "text")).select(*docs.columns)


def document_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document repeats elsewhere, and a digest of what is left."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

"""Packing tokenised documents into sequences of one length.

Documents longer than a sequence are cut.  What is left of them, and all shorter
documents, are counted by length.  Mixtures of a few lengths that fill a sequence
are enumerated, and non-negative least squares finds how often to use each so that
all counts are used up.  Rounded down, this plan says where each document goes; the
documents it leaves over are laid end to end and cut where a sequence is full.
"""

from __future__ import annotations

import codecs
import json
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.llm.sharding import number_within
from loglens.session import reliable_checkpoint
from loglens.tables import read_table

#: Tokens by which lengths are told apart.
GRAIN = 32
#: Words and pieces of words whose ids a task remembers.
REMEMBERED = 600_000
#: Letters that these words have in all.
LETTERS = 10_000_000
#: Different words that are looked up together.
TOGETHER = 5_000
#: Bytes of documents that a task works on at a time.
AT_ONCE = 4_000_000
#: Stands between the ids of words; no id is as large.
BETWEEN = b"\xff\xff"
#: Bytes that a byte-level vocabulary writes as the letters from U+0100 on; the others are their own letters.
RENAMED = [*range(33), *range(127, 161), 173]
#: The letter for each byte, but spaces stay: they stand between pieces.
BYTE_LETTERS = "".join(chr(256 + RENAMED.index(b) if b in RENAMED and b != 32 else b) for b in range(256))


def _some_at_a_time(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = max(1, batch.num_rows * AT_ONCE // max(1, batch.nbytes))
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


class WordTokenizer:
    """A tokenizer whose tokens never span white space, used once for each different word.
    New words are cut by the tokenizer's own pattern, and the pieces that are new are looked
    up together: the last token of a piece tells that it ends there.  Words and pieces are
    remembered side by side, as a piece that stands alone is cut to itself."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import WhitespaceSplit

        self.whole = Tokenizer.from_file(path)
        self.parts = Tokenizer(self.whole.model)  # for what is already cut and in byte letters
        self.parts.pre_tokenizer = WhitespaceSplit()
        with open(path, encoding="utf-8") as f:
            cut = json.load(f)["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.cut = regex.compile(f"{cut}| ")
        # newer letters may be unknown to one of the two patterns, and special tokens are found before words are
        special = [re.escape(t.content) for t in self.whole.get_added_tokens_decoder().values()]
        self.odd = "|".join([r"[^\x00-\x{24f}]", *special])
        self.ends = np.zeros(1 << 16, bool)
        suffix = self.whole.model.end_of_word_suffix
        self.ends[[i for token, i in self.whole.get_vocab().items() if token.endswith(suffix)]] = True
        self._forget()

    def _forget(self) -> None:
        self.known, self.letters = {" ": BETWEEN}, 0

    @staticmethod
    def _ids(tokenizer, text: str) -> np.ndarray:
        return np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u2")

    def _learn(self, words: list[str]) -> None:
        odd = pc.match_substring_regex(pa.array(words, pa.string()), self.odd).to_numpy(zero_copy_only=False).tolist()
        plain = [w for w, o in zip(words, odd) if not o]
        cut = self.cut.findall(" ".join(plain).lower())
        if new := list(set(cut).difference(self.known)):
            ids = self._ids(self.parts, codecs.charmap_decode(" ".join(new).encode(), "strict", BYTE_LETTERS)[0])
            ends, ids = (2 * np.flatnonzero(self.ends[ids]) + 2).tolist(), ids.tobytes()
            self.known.update((p, ids[a:b]) for p, a, b in zip(new, [0, *ends[:-1]], ends, strict=True))
        self.known.update(zip(plain, b"".join([self.known[p] for p in cut]).split(BETWEEN)))
        self.known.update((w, self._ids(self.whole, w).tobytes()) for w, o in zip(words, odd) if o)

    def _words(self, words: pa.Array) -> pa.Array:
        if len(self.known) > REMEMBERED or self.letters > LETTERS:
            self._forget()
        words = words.to_numpy(zero_copy_only=False).tolist()
        if new := [w for w in words if w not in self.known]:
            self._learn(new)
            self.letters += sum(map(len, new))
        return pa.array([self.known[w] for w in words], pa.binary())

    def __call__(self, texts: list[str | None] | pa.Array) -> list[bytes]:
        """The ids of each text as 16-bit numbers."""
        words = pc.ascii_split_whitespace(pc.fill_null(pa.array(texts, pa.string()), ""))
        each = words.flatten().dictionary_encode()
        known = [self._words(each.dictionary.slice(at, TOGETHER)) for at in range(0, len(each.dictionary), TOGETHER)]
        ids = pa.concat_arrays([pa.array([], pa.binary()), *known]).take(each.indices)
        return pc.binary_join(pa.ListArray.from_arrays(words.offsets, ids), b"").to_pylist()


def tokenize(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """``doc_id, tokens, ids``: the ids of each text, then ``end_id``, in 16 bits each."""

    def run(batches):
        encode = WordTokenizer(tokenizer)  # and not kept for later tasks, with all that it remembers
        end = np.array([end_id], "<u2").tobytes()
        for part in _some_at_a_time(batches):
            ids = [x + end for x in encode(part["text"])]
            yield pa.record_batch({"doc_id": part["doc_id"], "tokens": pa.array([len(x) // 2 for x in ids], pa.int64()),
                                   "ids": pa.array(ids, pa.binary())})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, tokens long, ids binary")


def mixtures(bins: int) -> np.ndarray:
    """Every mixture of up to three lengths (in grains) that fills ``bins`` exactly,
    as counts by length.  Short documents serve to fill up; deeper mixtures of them
    would only add up what rounding to grains wastes."""
    found = {(bins,)} | {(a, bins - a) for a in range(1, bins // 2 + 1)}
    found |= {(a, b, bins - a - b) for a in range(1, bins // 3 + 1) for b in range(a, (bins - a) // 2 + 1)}
    out = np.zeros((len(found), bins + 1))
    for row, lengths in zip(out, sorted(found)):
        np.add.at(row, list(lengths), 1)
    return out


def repeat_counts(mixes: np.ndarray, histogram: np.ndarray, rounds: int = 1000) -> np.ndarray:
    """How often to use each mixture: whole numbers, never more than there is.

    Non-negative least squares by accelerated projected gradients, then rounded
    down and cut back where a length would be overdrawn.
    """
    if not histogram.sum():
        return np.zeros(len(mixes), np.int64)
    a, scale = mixes.T, histogram.sum()
    want = histogram / scale
    step = 1 / np.linalg.norm(a, 2) ** 2
    x = ahead = np.zeros(len(mixes))
    t = 1.0
    for _ in range(rounds):
        new = np.maximum(0, ahead - step * (a.T @ (a @ ahead - want)))
        faster = (1 + (1 + 4 * t * t) ** 0.5) / 2
        x, ahead, t = new, new + (t - 1) / faster * (new - x), faster
    counts, left = np.floor(x * scale).astype(np.int64), histogram.astype(np.int64).copy()
    for i in np.argsort(-counts, kind="stable"):
        used = mixes[i] > 0
        counts[i] = min(counts[i], (left[used] // mixes[i][used]).min())
        left -= (counts[i] * mixes[i]).astype(np.int64)
    return counts


def pack(docs: DataFrame, tokenizer: str, length: int = 4096, end_id: int = 2) -> DataFrame:
    """Cut and place all ``docs`` (``doc_id, text``) into sequences of ``length`` tokens.

    Returns a row for each piece: ``doc_id, start, length, ids_crc32, doc_tokens,
    sequence_id, offset, ids``.  A null or empty text is its end id alone.  Only
    lengths and numbers are planned centrally: the plan has one row for each
    mixture and length, however many documents there are.
    """
    tokens = reliable_checkpoint(tokenize(docs, tokenizer, end_id).withColumn("row", F.monotonically_increasing_id()))
    sizes = tokens.select("row", "tokens", F.expr(f"tokens div {length}").alias("full"), (F.col("tokens") % length).alias("rest"))
    whole = (sizes.where("full > 0").withColumn("k", F.explode(F.sequence(F.lit(0).cast("long"), F.col("full") - 1)))
             .select("row", (F.col("k") * length).alias("start"), F.lit(length).cast("long").alias("length")))

    bins = length // GRAIN
    rest = (sizes.where("rest > 0").select("row", (F.col("full") * length).alias("start"), F.col("rest").alias("length"))
            .withColumn("bin", F.ceil(F.col("length") / GRAIN)))
    numbered = reliable_checkpoint(number_within(rest, "bin", "nth"))
    histogram = np.zeros(bins + 1)
    for r in numbered.groupBy("bin").count().collect():
        histogram[r["bin"]] = r["count"]
    mixes = mixtures(bins)
    counts = repeat_counts(mixes, histogram)

    # the plan gives each mixture a range of every length's documents, and a range of sequences
    plan, taken, sequence = [], np.zeros(bins + 1, np.int64), 0
    for mix, many in zip(mixes.astype(int), counts.tolist()):
        slot = 0
        for b in np.flatnonzero(mix) if many else ():
            plan.append((int(b), int(taken[b]), int(taken[b] + many * mix[b]), int(mix[b]), sequence, slot))
            taken[b] += many * mix[b]
            slot += int(mix[b])
        sequence += many
    ranges: dict[int, list] = {}
    for b, *entry in plan:
        ranges.setdefault(b, []).append(entry)

    def place(batches):
        for pdf in batches:
            out = pdf.assign(sequence_id=pd.NA, slot=0)
            for b, own in pdf.groupby("bin"):
                if b in ranges:
                    first, last, each, base, slot = np.array(ranges[b]).T
                    nth = own["nth"].to_numpy()
                    at = np.searchsorted(last, nth, "right").clip(max=len(last) - 1)
                    inside = nth - first[at]
                    out.loc[own.index, "sequence_id"] = np.where(nth < last[at], base[at] + inside // each[at], -1)
                    out.loc[own.index, "slot"] = slot[at] + inside % each[at]
            out["sequence_id"] = out["sequence_id"].replace(-1, pd.NA).astype("Int64")
            yield out[["row", "start", "length", "sequence_id", "slot"]]

    placed = reliable_checkpoint(numbered.select("row", "start", "length", "bin", "nth").mapInPandas(
        place, "row long, start long, length long, sequence_id long, slot long"))
    beside = Window.partitionBy("sequence_id").orderBy("slot")
    mixed = placed.where("sequence_id is not null").withColumn(
        "offset", F.sum("length").over(beside) - F.col("length")).drop("slot")

    # what is left over: end to end over all partitions, cut at every full sequence
    left = placed.where("sequence_id is null").select("row", "start", "length")
    flow = _running_total(left)
    first, last = F.expr(f"before div {length}"), F.expr(f"(before + length - 1) div {length}")
    cut = flow.withColumn("k", F.explode(F.sequence(first, last))).select(
        "row", F.greatest(F.col("before"), F.col("k") * length).alias("from"),
        F.least(F.col("before") + F.col("length"), (F.col("k") + 1) * length).alias("to"), "start", "before", "k")
    tail = cut.select("row", (F.col("start") + F.col("from") - F.col("before")).alias("start"),
                      (F.col("to") - F.col("from")).alias("length"), (F.col("k") + sequence).alias("sequence_id"),
                      (F.col("from") - F.col("k") * length).alias("offset"))
    end = reliable_checkpoint(tail)
    after = end.agg(F.max("sequence_id")).first()[0]
    after = sequence if after is None else after + 1
    alone = number_within(whole.withColumn("all", F.lit(0)), "all", "nth").select(
        "row", "start", "length", (F.col("nth") + after).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    pieces = mixed.select("row", "start", "length", "sequence_id", "offset").union(end).union(alone)

    by_row = pieces.groupBy("row").agg(F.collect_list(F.struct("start", "length", "sequence_id", "offset")).alias("pieces"))

    def cut_ids(batches):
        for part in _some_at_a_time(batches):
            doc = pc.list_parent_indices(part["pieces"])
            start, size, sequence, offset = pc.list_flatten(part["pieces"]).flatten()
            ids = [np.frombuffer(x.as_buffer(), "<u2") for x in part["ids"]]
            cut = [ids[d][s:s + n].astype("<u4").tobytes() for d, s, n in zip(doc.to_pylist(), start.to_pylist(), size.to_pylist())]
            yield pa.record_batch({
                "doc_id": part["doc_id"].take(doc), "start": start, "length": size,
                "ids_crc32": pa.array(map(zlib.crc32, cut), pa.int64()), "doc_tokens": part["tokens"].take(doc),
                "sequence_id": sequence, "offset": offset, "ids": pa.array(cut, pa.binary())})

    return tokens.join(by_row, "row").select("doc_id", "tokens", "ids", "pieces").mapInArrow(
        cut_ids, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids binary")


def _running_total(df: DataFrame) -> DataFrame:
    """``df`` with ``before``, the sum of ``length`` over all rows before.  Each
    partition adds up its own rows, from where the earlier partitions end."""
    at = reliable_checkpoint(df).select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_at"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    start = at.groupBy("_part").agg(F.sum("length").alias("_sum")).select(
        "_part", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start"))
    own = Window.partitionBy("_part").orderBy("_at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return at.join(start, "_part").withColumn(
        "before", F.col("_start") + F.sum("length").over(own) - F.col("length")).drop("_part", "_at", "_start")


def default_tokenizer() -> str:
    """The lower-casing word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each part of every document stands in training sequences of 4096 tokens."""
    return pack(read_table(spark, sf_dir, "documents"), default_tokenizer()).drop("ids")

"""Scoring texts by how well each word fits between its neighbours.

A small network reads the two words before and the two after a place and predicts
the word in it.  The sum of the logarithms of these predictions (the masked
pseudo-likelihood) scores a text.  Words are hashed to 4096 codes of three digits,
and the network predicts the digits.  A word's chance is that of its code times its
share among all words with the code, counted over all texts.

The network is trained on all texts: every task fits a copy on its own part, and
the copies are averaged by the number of words they have read.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.textbytes import as_bytes, word_hashes
from loglens.session import reliable_checkpoint
from loglens.tables import read_table

DIGITS, BASE, WIDTH, REACH = 3, 16, 16, 2
CODES = BASE ** DIGITS
EDGE = CODES  # the code of the places before and after a text
SHAPES = {"words": (CODES + 1, WIDTH), "places": (2 * REACH, WIDTH), "out": (WIDTH, DIGITS * BASE), "offset": (DIGITS * BASE,)}
#: Words in one training step.
STEP = 2048
#: Words whose counts every task holds, at most: the commonest.  Others are joined.
COMMON = 1 << 18


class Network:
    def __init__(self, flat: np.ndarray | None = None):
        if flat is None:
            rng = np.random.default_rng(7)
            flat = np.concatenate([rng.normal(0, 0.3, int(np.prod(s))) for s in SHAPES.values()])
        self.flat, at = np.array(flat, np.float32), 0
        for name, shape in SHAPES.items():
            size = int(np.prod(shape))
            setattr(self, name, self.flat[at:at + size].reshape(shape))
            at += size

    def _forward(self, around: np.ndarray):
        seen = self.words[around]                                   # place, word, width
        hidden = np.tanh((seen * self.places[:, None]).sum(0))
        raw = (hidden @ self.out + self.offset).reshape(-1, DIGITS, BASE)
        raw -= raw.max(2, keepdims=True)
        chance = np.exp(raw)
        total = chance.sum(2, keepdims=True)
        return seen, hidden, raw - np.log(total), chance / total

    def log_chances(self, codes: np.ndarray) -> np.ndarray:
        """For each word of a text with EDGE around it, the log of its chance."""
        out = []
        for at in range(0, len(codes) - 2 * REACH, 1 << 14):
            part = codes[at:at + (1 << 14) + 2 * REACH]
            logs = self._forward(_around(part))[2]
            word = part[REACH:-REACH]
            out.append(sum(logs[np.arange(len(word)), d, _digit(word, d)] for d in range(DIGITS)))
        return np.concatenate(out) if out else np.empty(0, np.float32)

    def train(self, around: np.ndarray, word: np.ndarray, rate: float) -> None:
        """One step of gradient descent."""
        seen, hidden, _, error = self._forward(around)
        rows = np.arange(len(word))
        for d in range(DIGITS):
            error[rows, d, _digit(word, d)] -= 1
        error = error.reshape(len(word), -1) / len(word)
        back = (error @ self.out.T) * (1 - hidden ** 2)
        words = back * self.places[:, None]
        self.places -= rate * (back * seen).sum(1)
        self.out -= rate * hidden.T @ error
        self.offset -= rate * error.sum(0)
        at = (around[..., None] * WIDTH + np.arange(WIDTH)).ravel()
        # a word's row is moved for all its occurrences at once, and rare words learn as fast as common ones
        many = np.bincount(around.ravel(), minlength=CODES + 1)[:, None]
        change = np.bincount(at, words.ravel(), self.words.size).reshape(self.words.shape)
        self.words -= (rate * len(word) * change / np.sqrt(np.maximum(many, 1) * 64.0)).astype(np.float32)


def _digit(word: np.ndarray, d: int) -> np.ndarray:
    return word // BASE ** d % BASE


def _around(codes: np.ndarray) -> np.ndarray:
    n = len(codes) - 2 * REACH
    return np.stack([codes[k:k + n] for k in range(2 * REACH + 1) if k != REACH])


def word_codes(words: np.ndarray) -> np.ndarray:
    """The codes of a text's words (their hashes), with EDGE before and after them."""
    edge = np.full(REACH, EDGE)
    return np.concatenate([edge, (words % np.uint64(CODES)).astype(np.int64), edge])


def word_counts(docs: DataFrame) -> DataFrame:
    """``word, n``: how often each word (its hash) occurs in all texts."""

    def count(batches):
        for pdf in batches:
            if len(pdf):
                word, n = np.unique(np.concatenate([word_hashes(as_bytes(t)) for t in pdf["text"]]), return_counts=True)
                yield pd.DataFrame({"word": word.view(np.int64), "n": n})

    return reliable_checkpoint(docs.select(F.col("text").cast("binary").alias("text"))
                               .mapInPandas(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")))


def train_network(docs: DataFrame, rate: float = 2.0) -> Network:
    """Train on every text of ``docs``.  Each task returns its copy's weights, and
    Spark averages them weight by weight."""

    def fit(batches):
        net, read = Network(), 0
        for pdf in batches:
            codes = [word_codes(word_hashes(as_bytes(t))) for t in pdf["text"]]
            if not codes:
                continue
            for flow in np.array_split(np.concatenate(codes), max(1, sum(map(len, codes)) // (1 << 20))):
                place = np.flatnonzero(flow[REACH:-REACH] != EDGE)
                around, word = _around(flow), flow[REACH:-REACH]
                for at in range(0, len(place), STEP):
                    some = place[at:at + STEP]
                    net.train(around[:, some], word[some], rate)
                read += len(place)
        if read:
            yield pd.DataFrame({"place": np.arange(len(net.flat), dtype=np.int32),
                                "total": net.flat.astype(float) * read, "read": float(read)})

    mean = (docs.select(F.col("text").cast("binary").alias("text"))
            .mapInPandas(fit, "place int, total double, read double")
            .groupBy("place").agg((F.sum("total") / F.sum("read")).alias("mean")).orderBy("place").toPandas())
    return Network(mean["mean"].to_numpy() if len(mean) else None)


def text_likelihoods(docs: DataFrame, network: Network, counts: DataFrame | None = None) -> DataFrame:
    """``doc_id, n_words, log_likelihood, mean_log_likelihood`` for every row.

    ``counts`` are those of ``word_counts``; without them, words with one code are
    not told apart.  A word that was never counted ranks below all that were.  A text
    without words, or null, has a sum of 0 and a null mean.
    """
    flat, size, least = network.flat, np.zeros(CODES), None
    common, common_log = np.empty(0, np.uint64), np.empty(0)
    if counts is not None:
        codes = counts.groupBy(F.col("word").bitwiseAND(CODES - 1).alias("code")).agg(F.sum(F.col("n") + 1).alias("size")).toPandas()
        size[codes["code"].to_numpy(int)] = codes["size"]
        often = counts.groupBy("n").agg(F.count("*").alias("words")).toPandas().sort_values("n", ascending=False)
        held = often["n"][often["words"].cumsum() <= COMMON]
        least = int(held.min()) if len(held) else 1 << 62
        rows = counts.where(F.col("n") >= least).orderBy("word").toPandas()
        common, order = np.unique(rows["word"].to_numpy(np.int64).view(np.uint64), return_index=True)
        common_log = np.log1p(rows["n"].to_numpy(float))[order]
        size, all_held = np.log1p(size), len(held) == len(often)

    def score(batches):
        net = Network(flat)
        for pdf in batches:
            out = []
            for text in pdf["text"]:
                words = word_hashes(as_bytes(text))
                codes = word_codes(words)
                total = float(net.log_chances(codes).sum(dtype=float)) - float(size[codes[REACH:-REACH]].sum())
                rare = words
                if len(common):
                    at = np.searchsorted(common, words).clip(max=len(common) - 1)
                    known = common[at] == words
                    total += float(common_log[at[known]].sum())
                    rare = words[~known]
                out.append((len(words), total, rare.view(np.int64) if least and not all_held else None))
            n, total, rare = zip(*out) if out else ((), (), ())
            yield pd.DataFrame({"doc_id": pdf["doc_id"], "n_words": np.array(n, np.int64), "log_likelihood": np.array(total, float),
                                "rare": pd.Series(rare, index=pdf.index, dtype=object)})

    # ids as text: a column of numbers with nulls would lose digits in pandas
    scored = (docs.select(F.col("doc_id").cast("long").cast("string"), F.col("text").cast("binary").alias("text"))
              .mapInPandas(score, "doc_id string, n_words long, log_likelihood double, rare array<long>")
              .withColumn("doc_id", F.col("doc_id").cast("long")))
    if least and not all_held:
        each = scored.withColumn("row", F.monotonically_increasing_id()).select(
            "row", "doc_id", "n_words", "log_likelihood", F.explode_outer("rare").alias("word"))
        # rows without a rare word get one that fits nothing, each its own, to spread them
        each = each.withColumn("rare", F.col("word").isNotNull()).withColumn("word", F.coalesce("word", F.xxhash64("row")))
        more = F.when(F.col("rare"), F.log1p(F.coalesce("n", F.lit(0)))).otherwise(0.0)
        scored = (each.join(counts.where(F.col("n") < least), "word", "left")
                  .groupBy("row", "doc_id", "n_words", "log_likelihood").agg(F.sum(more).alias("more"))
                  .withColumn("log_likelihood", F.col("log_likelihood") + F.col("more")))
    return scored.select("doc_id", "n_words", "log_likelihood", F.when(
        F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words")).alias("mean_log_likelihood"))


def document_likelihoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely each document is under a model of all documents."""
    docs = read_table(spark, sf_dir, "documents")
    return text_likelihoods(docs, train_network(docs), word_counts(docs))

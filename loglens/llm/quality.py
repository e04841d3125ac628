"""Document quality without hand-made labels.

Several simple heuristics ("labellers") vote on each document: good, bad or no
opinion.  Expectation-maximisation over how often each pattern of votes occurs
estimates how far each labeller can be trusted, and so how likely a document
with a given pattern is good.  These estimates train a linear scorer on hashed
word shapes, which then judges every document, also where the labellers abstain.

Abuse has the shape of any other prose, so it is looked for by its words.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.textbytes import NOT_WORD, WHITE, as_bytes, mix, word_hashes, word_spans
from loglens.tables import read_table

#: Documents that the scorer is fitted on, at most.  Votes are counted over all.
FIT_DOCUMENTS = 8000
FEATURES = 1024
#: Each labeller's measure, and the values up to and from which it votes.  The
#: vote is bad beyond the first bound, good beyond the second.
LABELLERS = {
    "marks": (0.30, 0.10),          # marks such as # $ % | ! for each word
    "odd_ends": (0.30, 0.10),       # words that end in such a mark
    "capitals": (0.40, 0.15),       # capitals among the ASCII letters
    "stutter": (0.20, 0.05),        # words equal to the one before
    "reuse": (0.60, 0.35),          # pairs of words that occurred before in the text
    "bare_marks": (0.20, 0.05),     # words without a letter or digit
    "word_bytes": (11.0, 8.0),      # mean length of a word
}
#: Texts with fewer words get no votes.
LEAST_WORDS = 8
#: Words that insult, in English, German, French and Spanish.
ABUSE = """
    asshole assholes bastard bastards bitch bitches cretin cretins cunt dickhead dimwit disgusting dumbass
    fuck fucker fucking idiot idiotic idiots imbecile imbeciles loser losers moron moronic morons motherfucker
    pathetic retard retarded retards scum scumbag shithead slut sluts stupid twat whore whores worthless
    abschaum arschloch arschlöcher depp deppen drecksau dreckskerl dummkopf erbärmlich fotze hure hurensohn
    idioten missgeburt miststück schlampe schwachkopf trottel versager vollidiot vollpfosten wichser widerlich
    abruti abrutis connard connards connasse crétin crétins débile enculé enculés idiote idiotes imbécile imbéciles
    minable ordure pathétique pétasse putain pute salaud salauds salope salopes
    asqueroso cabrón cabrones escoria estúpida estúpido estúpidos gilipollas hijoputa idiota idiotas imbécil imbéciles
    malnacido patético pendejo pendejos puta putas subnormal zorra
""".split()
#: Share of such words from which on a text is abusive.
ABUSIVE = 0.005

_CLASS = np.zeros(256, np.uint8)    # 0: other marks, 1: sentence marks, 2: digits, 3: small letters, 4: capitals
_CLASS[[ord(c) for c in ".,;:?'\"()-"]] = 1
_CLASS[48:58] = 2
_CLASS[97:123] = 3
_CLASS[128:] = 3
_CLASS[65:91] = 4
# One counter of 12 bits for each class, so that one sum counts them all.
_COUNTER = np.where(WHITE, 0, 1 << 12 * _CLASS.astype(np.int64))


def _words(text: bytes | None):
    """Per word: its hash, length, and number of bytes of each class."""
    data = as_bytes(text)
    start, end = word_spans(data)
    size = end - start
    if not len(size):
        return np.empty(0, np.uint64), size, np.zeros((5, 0), np.int64), np.empty(0, np.uint8)
    counts = np.add.reduceat(_COUNTER[data], start)
    kinds = np.stack([counts >> 12 * k & 4095 for k in range(5)])
    return word_hashes(data, spans=(start, end)), size, kinds, _CLASS[data[end - 1]]


_ABUSE = np.unique(word_hashes(as_bytes(" ".join([*ABUSE, *map(str.upper, ABUSE)]).encode())))


def abuse(text: bytes | None) -> float:
    """The share of insulting words."""
    words = word_hashes(as_bytes(text), NOT_WORD)
    at = np.searchsorted(_ABUSE, words).clip(max=len(_ABUSE) - 1)
    return float((_ABUSE[at] == words).mean()) if len(words) else 0.0


def votes(text: bytes | None) -> int:
    """The labellers' votes as digits of a number in base 3: 0 none, 1 good, 2 bad."""
    words, size, kinds, last = _words(text)
    n = len(words)
    if n < LEAST_WORDS:
        return 0
    pairs = words[1:] * np.uint64(3) + words[:-1]
    measures = {
        "marks": kinds[0].sum() / n,
        "odd_ends": (last == 0).mean(),
        "capitals": kinds[4].sum() / max(1, (kinds[3] + kinds[4]).sum()),
        "stutter": (words[1:] == words[:-1]).mean(),
        "reuse": 1 - len(np.unique(pairs)) / len(pairs),
        "bare_marks": (kinds[2:].sum(0) == 0).mean(),
        "word_bytes": size.mean(),
    }
    return sum((2 if measures[k] >= bad else 1 if measures[k] <= good else 0) * 3 ** i
               for i, (k, (bad, good)) in enumerate(LABELLERS.items()))


def word_shapes(text: bytes | None) -> np.ndarray:
    """Hashed features: how common each word shape, and each pair of shapes, is."""
    words, size, kinds, last = _words(text)
    if not len(words):
        return np.zeros(FEATURES, np.float32)
    shape = np.minimum(size // 3, 5)
    for part in (*np.minimum(kinds, 2), last):
        shape = shape * 5 + part
    shape[1:] += (words[1:] == words[:-1]) << 24
    shape = shape.astype(np.uint64)
    pairs = shape[1:] * np.uint64(1 << 20) + shape[:-1]
    hashed = np.concatenate([mix(shape + np.uint64(1)), mix(pairs)]) % np.uint64(FEATURES)
    return np.sqrt(np.bincount(hashed.astype(np.int64), minlength=FEATURES) / len(words)).astype(np.float32)


def posteriors(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """The chance that a document with each pattern of votes is good.

    Each labeller has a rate of bad votes among good and among bad documents;
    they start from "bad votes are rare, and mostly right" and are re-estimated
    with the chances in turn until they settle.
    """
    digits = patterns[:, None] // 3 ** np.arange(len(LABELLERS)) % 3
    bad, voted = digits == 2, digits > 0
    rate = np.array([[0.02], [0.5]]) * np.ones(len(LABELLERS))
    share = np.array([0.8, 0.2])
    for _ in range(rounds):
        log = np.log(share) + np.stack([(bad * np.log(r) + (voted & ~bad) * np.log(1 - r)).sum(1) for r in rate], 1)
        chance = np.exp(log - log.max(1, keepdims=True))
        chance /= chance.sum(1, keepdims=True)
        weight = chance * counts[:, None]
        share = (weight.sum(0) + 1) / (weight.sum() + 2)
        rate = (weight.T @ bad + [[0.1], [1]]) / (weight.T @ voted + [[10], [2]])
    return chance[:, 0]


def fit_scorer(x: np.ndarray, target: np.ndarray, steps: int = 400, rate: float = 0.05) -> np.ndarray:
    """Weights of a logistic scorer (the last one is the offset) for soft targets, by Adam."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    w, m, v = (np.zeros(x.shape[1], np.float32) for _ in range(3))
    for t in range(1, steps + 1):
        g = x.T @ (1 / (1 + np.exp(-(x @ w))) - target) / max(1, len(x)) + 1e-5 * w
        m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
        w = (w - rate * (m / (1 - 0.9 ** t)) / (np.sqrt(v / (1 - 0.99 ** t)) + 1e-8)).astype(np.float32)
    return w


def vote_counts(docs: DataFrame) -> DataFrame:
    """``votes, n``: how many documents have each pattern of votes, also that without any.
    To leave that out here would make Spark take every vote twice, once to filter by it."""

    @F.pandas_udf("int")
    def vote(texts: pd.Series) -> pd.Series:
        return texts.map(votes, na_action=None).astype("int32")

    return docs.select(vote(F.col("text").cast("binary")).alias("votes")).groupBy("votes").agg(F.count("*").alias("n"))


def _fitted_weights(docs: DataFrame, fit_documents: int) -> np.ndarray | None:
    """The scorer's weights; none if no document has votes."""

    def shapes(batches):
        for pdf in batches:
            rows = [(v, word_shapes(t).astype(np.float16).tobytes()) for t in pdf["text"] if (v := votes(t))]
            yield pd.DataFrame(rows, columns=["votes", "x"])

    body = F.col("text").cast("binary").alias("text")
    counts = vote_counts(docs).toPandas()
    counts = counts[counts["votes"] > 0]
    total = int(counts["n"].sum())
    if not total:
        return None
    chance = dict(zip(counts["votes"], posteriors(counts["votes"].to_numpy(), counts["n"].to_numpy(float))))
    place = F.pmod(F.xxhash64(F.col("text").cast("binary")), F.lit(1 << 30))
    picked = (docs.where(place < int(min(1, 1.2 * fit_documents / total) * (1 << 30))).select(body)
              .mapInPandas(shapes, "votes int, x binary").limit(fit_documents).toPandas())
    if not len(picked):
        return None
    x = np.frombuffer(b"".join(picked["x"]), np.float16).reshape(-1, FEATURES).astype(np.float32)
    return fit_scorer(x, picked["votes"].map(chance).to_numpy(np.float32))


def _score(text: bytes | None, weights: np.ndarray | None) -> float:
    x = word_shapes(text)
    if not x.any():
        return 0.0
    return 1.0 if weights is None else float(1 / (1 + np.exp(-(x @ weights[:-1] + weights[-1]))))


def quality_scores(docs: DataFrame, fit_documents: int = FIT_DOCUMENTS) -> DataFrame:
    """``docs`` with a column ``quality_score``, the chance that the text is good.

    Votes are counted over all documents.  The scorer is fitted on at most
    ``fit_documents`` of those with votes, the first by a hash of the text.  A
    null or wordless text scores 0.  If no document has votes, all others
    score 1.  An existing column ``quality_score`` is replaced.
    """
    weights = _fitted_weights(docs, fit_documents)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: _score(t, weights)).astype(float)

    return docs.withColumn("quality_score", score(F.col("text").cast("binary")))


def good_documents(docs: DataFrame, least: float = 0.2) -> DataFrame:
    """The rows of ``docs`` whose quality score is at least ``least``, with the score.
    Abusive texts are left out, however well they are written."""
    weights = _fitted_weights(docs, FIT_DOCUMENTS)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        scores = texts.map(lambda t: _score(t, weights)).astype(float)
        return scores.where([s >= least and abuse(t) < ABUSIVE for t, s in zip(texts, scores)])

    # not deterministic to Spark, which would else compute the score once to filter and again to return it
    return (docs.withColumn("quality_score", score.asNondeterministic()(F.col("text").cast("binary")))
            .where("quality_score is not null"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents worth training on, with their quality score."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "source", "text")
    return good_documents(docs).select("doc_id", "source", "quality_score")

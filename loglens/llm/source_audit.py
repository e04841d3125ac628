"""How the sources of a corpus differ in their words.

For every language, the share of each common term is compared between its sources, and
between a source and the whole language.

Words make up most of the data, so they are counted and shuffled as digests of 64 bits.
Text comes back late: once it is known which digests are common, the smallest and the
largest term behind each are looked up.  If these differ, several terms share a digest,
and only those are counted again by their text.  All others need theirs just for the
terms reported.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.operators.sizing import MAX_BROADCAST_BYTES
from loglens.session import job_dir, reliable_checkpoint
from loglens.tables import read_table

#: What separates terms, as a space; letters A-Z in lower case.
_TERMS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
#: Bytes of a text that are cut into terms at a time, and terms that a task gathers.
PIECE, GATHERED = 1 << 20, 400_000
#: Pairs of sources (of one language) whose sums a task holds back until its end.
PAIRS = 4_000_000
#: Each term counts this much more often, so that none has a share of zero.
SMOOTHING = 5


def terms(text: str | None) -> Iterator[list[bytes]]:
    """The terms of a text, some at a time: runs of letters A-Z, in lower case, and of
    characters beyond ASCII."""
    data = (text or "").encode().translate(_TERMS)
    at = 0
    while at < len(data):
        end = data.find(b" ", at + PIECE)
        end = len(data) if end < 0 else end
        yield data[at:end].split()
        at = end


def _gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``lang, source, term, n, docs`` for the documents of a task.  ``docs`` counts the
    documents of the language, and stands on one of the term's rows."""
    count, docs, held = defaultdict(Counter), defaultdict(Counter), 0

    def rows():
        for (lang, source), n in count.items():
            d = docs[lang]
            yield pd.DataFrame({"lang": lang, "source": source, "term": list(n), "n": list(n.values()), "docs": [d.pop(t, 0) for t in n]})

    for pdf in batches:
        for lang, source, text in zip(pdf["lang"], pdf["source"], pdf["text"]):
            counter, own = count[lang, source], set()
            held -= len(counter)
            for some in terms(text):
                counter.update(some)
                own.update(some)
            held += len(counter)
            docs[lang].update(own)
            if held > GATHERED:
                yield from rows()
                count, docs, held = defaultdict(Counter), defaultdict(Counter), 0
    yield from rows()


def _share(count: str, all_counts: str, terms: str) -> Column:
    """Parts in a billion, rounded down, plus one.  Decimals keep the product exact."""
    return F.expr(f"1 + (cast(1000000000 as decimal(20, 0)) * ({count} + {SMOOTHING})) div ({all_counts} + {SMOOTHING} * {terms})")


def _pair_sums(common: DataFrame, groups: pd.DataFrame) -> DataFrame:
    """``lang, source, item, value``: the differences between two sources' shares, summed
    over all terms that any source of the language has.  ``groups`` tells each source's
    share of a term that it lacks."""
    sources = {lang: own["source"].tolist() for lang, own in groups.groupby("lang")}
    place = {lang: {s: i for i, s in enumerate(own)} for lang, own in sources.items()}
    lacking = {lang: own["lacking"].to_numpy(np.int64) for lang, own in groups.groupby("lang")}

    def frame(lang, first, sums):
        names = np.array(sources[lang], object)
        return pd.DataFrame({"lang": lang, "source": np.repeat(names[first:first + len(sums)], len(names)),
                             "item": np.tile(names, len(sums)), "value": sums.ravel()})

    def compare(batches):
        held: dict[str, np.ndarray] = {}

        def add(pdf):
            for lang, own in pdf.groupby("lang"):
                none = lacking[lang]
                term = own.groupby(["digest", "split"], sort=False).ngroup().to_numpy()
                source = own["source"].map(place[lang]).to_numpy()
                width = max(1, PAIRS // len(none))
                for at in range(0, term.max() + 1, width):
                    here = (term >= at) & (term < at + width)
                    share = np.repeat(none[:, None], min(width, term.max() + 1 - at), axis=1)
                    share[source[here], term[here] - at] = own["share"].to_numpy()[here]
                    step = max(1, PAIRS // len(none))
                    for first in range(0, len(none), step):
                        sums = np.stack([np.abs(share - one).sum(1) for one in share[first:first + step]])
                        if len(none) ** 2 > PAIRS:
                            yield frame(lang, first, sums)
                        else:
                            held[lang] = held.get(lang, 0) + sums

        rest = None
        for pdf in batches:
            pdf = pdf if rest is None else pd.concat([rest, pdf])
            if not len(pdf):
                continue
            last = pdf.iloc[-1]  # its term may go on in the next batch
            open_ = ((pdf["lang"] == last["lang"]) & (pdf["digest"] == last["digest"]) & (pdf["split"] == last["split"])).to_numpy()
            rest = pdf[open_]
            yield from add(pdf[~open_])
        if rest is not None:
            yield from add(rest)
        for lang, sums in held.items():
            yield frame(lang, 0, sums)

    keys = ["lang", "digest", "split"]
    return (common.select(*keys, "source", "share").repartition(*keys).sortWithinPartitions(*keys)
            .mapInPandas(compare, "lang string, source string, item string, value long")
            .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))


def source_divergence(docs: DataFrame, least_docs: int = 30, top: int = 50, digest_bits: int = 64) -> DataFrame:
    """How far apart the sources of each language are, and by which terms.

    ``docs`` has ``text, lang, source``; nulls count as empty, other columns are ignored.
    A language's terms are those in at least ``least_docs`` of its documents.  A term's
    share is its count among all of these, smoothed, in parts of a billion.  Returns
    ``lang, source, part, item, value, rank``:

    - part ``pair``: for each other source of the language, the sum of all differences
      between the two sources' shares (0 if the language has no terms);
    - part ``term``: the ``top`` terms that the source has more of than its language.

    Ranks go by falling value, then by item.  A table without rows gives none.  The list of
    sources passes through the driver: the result has a row for each two of a language, so
    it is the square root of what is asked for.  ``digest_bits`` narrows the digests.
    """
    spark = docs.sparkSession
    table = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    folder = f"{job_dir(spark, 'source_terms')}/terms"
    table.mapInPandas(_gather, "lang string, source string, term binary, n long, docs long").write.option(
        "compression", "zstd").parquet(folder)
    counted = spark.read.parquet(folder).withColumn(
        "digest", F.xxhash64("term").bitwiseAND(F.lit(-1 if digest_bits > 63 else (1 << digest_bits) - 1)))

    once = counted.where("docs > 0")
    frequent = reliable_checkpoint(once.groupBy("lang", "digest").agg(F.sum("docs").alias("docs"))
                                   .where(F.col("docs") >= least_docs).select("lang", "digest"))
    small = frequent.count() * 64 <= MAX_BROADCAST_BYTES // 4
    among = lambda df, keys: df.join(F.broadcast(keys) if small else keys, ["lang", "digest"], "left_semi")
    texts = reliable_checkpoint(among(once.select("lang", "digest", "term"), frequent).groupBy("lang", "digest").agg(
        F.min("term").alias("term"), F.max("term").alias("last")))
    shared = texts.where("term <> last").select("lang", "digest")
    single = texts.where("term = last").select("lang", "digest", "term")

    # terms with a digest of their own have an empty split, the others their text
    keys = ["lang", "digest", "split"]
    total = [F.sum("n").alias("n"), F.sum("docs").alias("docs")]
    by_digest = among(counted.select("lang", "source", "digest", "n", "docs"), single).groupBy(
        "lang", "source", "digest").agg(*total).withColumn("split", F.lit(b""))
    by_text = among(counted, shared).groupBy("lang", "source", "digest", F.col("term").alias("split")).agg(*total)
    counts = reliable_checkpoint(by_digest.unionByName(by_text))
    overall = reliable_checkpoint(counts.groupBy(*keys).agg(*total).where(F.col("docs") >= least_docs).select(
        *keys, F.col("n").alias("in_lang")))

    common = counts.join(overall, keys).select(*keys, "source", "n", "in_lang")
    languages = overall.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("in_lang").alias("lang_sum"))
    groups = reliable_checkpoint(
        table.select("lang", "source").distinct().join(languages, "lang", "left")
        .join(common.groupBy("lang", "source").agg(F.sum("n").alias("source_sum")), ["lang", "source"], "left")
        .fillna(0, ["terms", "lang_sum", "source_sum"])
        .withColumn("lacking", F.when(F.col("terms") > 0, _share("0", "source_sum", "terms")).otherwise(0)))
    shares = reliable_checkpoint(common.join(groups, ["lang", "source"]).select(
        *keys, "source", _share("n", "source_sum", "terms").alias("share"), _share("in_lang", "lang_sum", "terms").alias("usual")))

    sums = _pair_sums(shares, groups.orderBy("lang", "source").toPandas())
    names = groups.select("lang", "source")
    ranked = lambda c: F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), c))
    pairs = (names.join(names.select("lang", F.col("source").alias("item")), "lang").where("source <> item")
             .join(sums, ["lang", "source", "item"], "left").fillna(0, ["value"])
             .select("lang", "source", F.lit("pair").alias("part"), "item", "value", ranked("item").alias("rank")))

    # texts are joined to what can be among the first, ties included
    level = F.rank().over(Window.partitionBy("lang", "source").orderBy(F.desc("value")))
    best = shares.where("share > usual").select(*keys, "source", (F.col("share") - F.col("usual")).alias("value")).withColumn(
        "level", level).where(F.col("level") <= top)
    named = best.join(single, ["lang", "digest"], "left").withColumn(
        "item", F.when(F.col("split") == b"", F.col("term")).otherwise(F.col("split")).cast("string"))
    return pairs.union(named.withColumn("rank", ranked("item")).where(F.col("rank") <= top).select(
        "lang", "source", F.lit("term"), "item", "value", "rank"))


def document_source_divergence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the sources of the documents table differ in their words, by language."""
    return source_divergence(read_table(spark, sf_dir, "documents"))

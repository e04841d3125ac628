"""Near-duplicate vectors by randomly rotated binary codes.

Two vectors are linked if their cosine reaches a bound, and linked vectors form a
group.  Every vector is turned by a random rotation and kept as the signs of its
components, with a factor that corrects what the signs leave out.  From one vector's
signs and another's rounded components follows an estimate of their cosine that errs
to neither side, and how far it may be off.  Only pairs for which the bound is within
that reach are computed exactly.

1. Equal vectors become one class.
2. Vectors that agree in some of the signs meet in a bucket; there are several tables
   of buckets, as many as it takes to find links.
3. A bucket far above the usual size holds near copies of one vector.  Those within
   half the angle of a link around it are all linked with each other, so they are
   counted and not compared: such a ball stands in the buckets as one row.
4. Within each bucket all balls and single vectors are estimated against each other,
   and what passes is computed exactly.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from loglens.llm.components import components
from loglens.llm.neighbours import usable_vectors
from loglens.session import reliable_checkpoint
from loglens.tables import read_table

#: Signs of a code, at least; shorter vectors are turned into more dimensions.
LEAST_BITS = 64
#: Vectors for each bucket that the number of signs in its key aims at.
USUAL_BUCKET = 256
#: A link at the very bound is found with this chance, closer ones more surely.
RECALL = 0.99
#: Standard errors by which an estimate may be off.
SURE = 4.0
#: Rows of one bucket that are compared with each other in one task.
BLOCK = 2048
#: Angles (in radians) that close to a bound are not decided by adding angles up.
ROUNDING = 1e-6


def bucket_shape(vectors: int, cosine: float) -> tuple[int, int]:
    """Number of tables, and signs for each bucket key."""
    bits = max(8, math.ceil(math.log2(max(1, vectors) / USUAL_BUCKET)))
    agree = (1 - math.acos(cosine) / math.pi) ** bits
    return max(1, math.ceil(math.log(1 - RECALL) / math.log(1 - agree))) if agree < 1 else 1, bits


def rotation(length: int) -> np.ndarray:
    """A random rotation of vectors of this length into LEAST_BITS dimensions or more."""
    size = max(length, LEAST_BITS)
    return np.linalg.qr(np.random.default_rng(length).normal(size=(size, size)))[0][:, :length]


def encode(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of each row: the signs of the turned unit vector, their correction factor, and
    the turned components in steps of 1/127, rounded at random so that they too err
    to neither side."""
    turned = x / np.linalg.norm(x, axis=1, keepdims=True) @ rotation(x.shape[1]).T
    factor = np.abs(turned).sum(1) / math.sqrt(turned.shape[1])
    dither = np.random.default_rng(11).random(turned.shape[1])
    return turned > 0, factor, np.clip(np.floor(turned * 127 + dither), -127, 127).astype(np.int8)


def estimates(signs: np.ndarray, factor: np.ndarray, rounded: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated cosine of each pair of rows, and one standard error of it."""
    size = signs.shape[1]
    half = (np.where(signs, 1, -1).astype(np.float32) @ (rounded.astype(np.float32).T / 127)) / (
        math.sqrt(size) * factor[:, None])
    error = np.sqrt(np.maximum(0, 1 - factor ** 2)) / factor / math.sqrt(size - 1)
    return (half + half.T) / 2, (error[:, None] + error) / 2


@F.pandas_udf(DoubleType())
def _cosine(a: pd.Series, b: pd.Series) -> pd.Series:
    def one(p: bytes, q: bytes) -> float:
        if len(p) != len(q):
            return -1.0
        x, y = np.frombuffer(p), np.frombuffer(q)
        x, y = x / np.abs(x).max(), y / np.abs(y).max()
        return float(x @ y / math.sqrt((x @ x) * (y @ y)))
    return pd.Series([one(p, q) for p, q in zip(a, b)], dtype=float)


def _angle(cosine: Column) -> Column:
    return F.acos(F.least(F.greatest(cosine, F.lit(-1.0)), F.lit(1.0)))


def _codes(classes: DataFrame, tables: int, bits: int) -> DataFrame:
    """``id, n, vector, signs, factor, rounded, buckets``."""

    def run(batches):
        for pdf in batches:
            length = pdf["vector"].map(len)
            for size, part in pdf.groupby(length):
                x = np.stack(part["vector"]).astype(float)
                signs, factor, rounded = encode(x / np.abs(x).max(1, keepdims=True))
                rng = np.random.default_rng(size)
                keys = np.empty((len(x), tables), np.int64)
                for t in range(tables):
                    picked = rng.choice(signs.shape[1], min(bits, signs.shape[1]), replace=False)
                    keys[:, t] = hash((size, t)) ^ (signs[:, picked] @ (1 << np.arange(len(picked), dtype=np.int64)))
                yield pd.DataFrame({"id": part["id"], "n": part["n"], "vector": [v.tobytes() for v in x],
                                    "signs": [s.tobytes() for s in np.packbits(signs, axis=1)], "factor": factor,
                                    "rounded": [r.tobytes() for r in rounded], "buckets": list(keys)})

    return classes.mapInPandas(run, "id long, n long, vector binary, signs binary, factor double, rounded binary, "
                                    "buckets array<long>")


def _balls(coded: DataFrame, crowded: float, reach: float) -> DataFrame:
    """``id, unit, away``: the vector whose ball each one belongs to (often its own), and
    the angle between them.

    The leader of a crowded bucket is its first vector in a random order.  A vector
    joins the first leader within half of ``reach`` that has joined no other."""
    order = lambda c: F.xxhash64(F.col(c), F.lit(11))
    rows = coded.select("id", F.explode("buckets").alias("bucket"))
    leaders = rows.groupBy("bucket").agg(F.count("*").alias("n"), F.min_by("id", order("id")).alias("leader")).where(
        F.col("n") > crowded).select("bucket", "leader")
    met = rows.join(leaders, "bucket").where(order("leader") < order("id")).select("id", "leader").distinct()
    near = reliable_checkpoint(
        met.join(coded.select("id", "vector"), "id")
        .join(coded.select(F.col("id").alias("leader"), F.col("vector").alias("other")), "leader")
        .select("id", "leader", _angle(_cosine("vector", "other")).alias("away"))
        .where(F.col("away") <= reach / 2 - ROUNDING))
    joined = near.join(near.select(F.col("id").alias("leader")).distinct(), "leader", "left_anti").groupBy("id").agg(
        F.min_by(F.struct("leader", "away"), order("leader")).alias("to"))
    return coded.select("id").join(joined, "id", "left").select(
        "id", F.coalesce("to.leader", "id").alias("unit"), F.coalesce("to.away", F.lit(0.0)).alias("away"))


def _candidates(in_bucket: DataFrame, payload: DataFrame, reach: float) -> DataFrame:
    """Pairs ``a, b`` of the units of a bucket that may hold a link.  A bucket above
    BLOCK is cut into blocks, and every two blocks meet in a task of their own."""
    size = in_bucket.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select(
        "bucket", F.ceil(F.col("n") / BLOCK).alias("blocks"))
    own, other = F.pmod(F.xxhash64("unit"), F.col("blocks")), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    rows = (in_bucket.join(size, "bucket").select("bucket", "unit", own.alias("own"), other.alias("other"))
            .select("bucket", "unit", "own", F.least("own", "other").alias("p"), F.greatest("own", "other").alias("q"))
            .join(payload, "unit"))

    def compare(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("unit")
        rounded = np.stack([np.frombuffer(r, np.int8) for r in pdf["rounded"]])
        signs = np.unpackbits(np.stack([np.frombuffer(s, np.uint8) for s in pdf["signs"]]), axis=1)[:, :rounded.shape[1]] > 0
        guess, error = estimates(signs, pdf["factor"].to_numpy(), rounded)
        radius, unit, own = pdf["radius"].to_numpy(), pdf["unit"].to_numpy(), pdf["own"].to_numpy()
        bound = np.cos(np.minimum(math.pi, reach + radius[:, None] + radius))
        near = np.triu(guess + SURE * error >= bound, 1)
        if pdf["p"].iloc[0] != pdf["q"].iloc[0]:
            near &= own[:, None] != own
        a, b = np.nonzero(near)
        return pd.DataFrame({"a": unit[a], "b": unit[b]})

    return rows.groupBy("bucket", "p", "q").applyInPandas(compare, "a long, b long").distinct()


def near_vectors(vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """Link the vectors whose cosine is at least ``cosine``.

    Takes ``id, vector`` as ``usable_vectors`` returns them.  Returns
    ``id, n_links, component_id``: how many others each vector is linked with, and the
    smallest id that links lead to.  No link is reported that isn't one in double
    precision; one at the very bound is missed with a chance of 1 - RECALL.  Vectors of
    different lengths are never linked.  Rows without an id take no part.  If an id is
    repeated, its rows count as vectors of their own, and it gets the most links and the
    smallest component of them.
    """
    reach = math.acos(cosine)
    marked = vectors.where("id is not null").select("id", "vector", F.xxhash64("vector").alias("x"), F.xxhash64(F.lit(1), "vector").alias("y"))
    classes = reliable_checkpoint(marked.groupBy("x", "y").agg(
        F.min("id").alias("id"), F.count("*").alias("n"), F.first("vector").alias("vector")))
    many = classes.count()
    tables, bits = bucket_shape(many, cosine)
    coded = reliable_checkpoint(_codes(classes.select("id", "n", "vector"), tables, bits))
    members = reliable_checkpoint(_balls(coded, max(64, 4 * many / 2 ** bits), reach).join(
        coded.select("id", "n", "vector", "buckets"), "id"))
    units = reliable_checkpoint(members.groupBy("unit").agg(
        F.sum("n").alias("total"), F.count("*").alias("size"), F.max("away").alias("radius"), F.min("id").alias("least")))

    in_bucket = reliable_checkpoint(members.select("unit", F.explode("buckets").alias("bucket")).distinct())
    payload = units.join(coded.withColumnRenamed("id", "unit"), "unit").select("unit", "radius", "signs", "factor", "rounded")
    pairs = _candidates(in_bucket, payload, reach)

    # each member of the smaller ball against the middle of the larger one
    side = lambda s: units.select(*[F.col(c).alias(f"{s}_{c}") for c in ("unit", "total", "size", "radius")])
    both = pairs.join(side("a"), F.col("a") == F.col("a_unit")).join(side("b"), F.col("b") == F.col("b_unit"))
    swap = F.col("a_size") > F.col("b_size")
    pick = lambda c, d: F.when(swap, F.col(d)).otherwise(F.col(c))
    one = members.select(F.col("unit").alias("small"), "id", "n", "vector")
    met = reliable_checkpoint(
        both.select(pick("a", "b").alias("small"), pick("b", "a").alias("large"),
                    pick("b_total", "a_total").alias("total"), pick("b_radius", "a_radius").alias("radius"))
        .join(one, "small").join(coded.select(F.col("id").alias("large"), F.col("vector").alias("middle")), "large")
        .withColumn("cosine", _cosine("vector", "middle")).withColumn("away", _angle(F.col("cosine")))
        .where(F.when(F.col("radius") == 0, F.col("cosine") >= cosine).otherwise(
            F.col("away") - F.col("radius") <= reach + ROUNDING)))
    sure = (F.col("radius") == 0) | (F.col("away") + F.col("radius") <= reach - ROUNDING)
    whole = met.where(sure)
    # near the edge of a ball its members are looked at one by one
    edge = reliable_checkpoint(
        met.where(~sure).select("small", "large", "id", "n", "vector")
        .join(members.select(F.col("unit").alias("large"), F.col("id").alias("other"), F.col("n").alias("m"),
                             F.col("vector").alias("with")), "large")
        .where(_cosine("vector", "with") >= cosine).select("small", "large", "id", "n", "other", "m"))

    single = (whole.select("id", F.col("total").alias("k"))
              .union(edge.select("id", "m")).union(edge.select("other", "n"))
              .groupBy("id").agg(F.sum("k").alias("own")))
    shared = whole.groupBy(F.col("large").alias("unit")).agg(F.sum("n").alias("all"))
    groups = components(whole.select(F.col("small").alias("a"), F.col("large").alias("b")).union(edge.select("small", "large")))
    grouped = units.join(groups, F.col("unit") == F.col("node"), "left").withColumn("root", F.coalesce("root", "unit"))
    least = grouped.groupBy("root").agg(F.min("least").alias("component_id"))
    found = (members.select("id", "unit").join(grouped.select("unit", "root", "total"), "unit").join(least, "root")
             .join(single, "id", "left").join(shared, "unit", "left")
             .select("id", "component_id", (F.col("total") - 1 + F.coalesce("own", F.lit(0)) + F.coalesce("all", F.lit(0)))
                     .alias("n_links")))
    by_class = classes.select("x", "y", "id").join(found, "id").drop("id")
    return marked.select("id", "x", "y").join(by_class, ["x", "y"]).groupBy("id").agg(
        F.max("n_links").alias("n_links"), F.min("component_id").alias("component_id"))


def embedding_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings: which vector stands for each group, and
    how many others each one is linked with.  Null, zero and non-finite vectors are
    linked with nothing."""
    table = read_table(spark, sf_dir, "embeddings")
    found = near_vectors(usable_vectors(table))
    return table.select("vec_id").join(found, F.col("vec_id") == F.col("id"), "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id")).withColumn("kept", F.col("vec_id") == F.col("component_id"))

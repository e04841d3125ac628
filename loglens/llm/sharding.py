"""Stable assignment of rows to shards by jump consistent hashing.

A row's key and the number of shards decide its shard, without a ring table.
When a shard is appended, only the rows that it takes over move.  Everything
here is built from column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.session import reliable_checkpoint
from loglens.tables import read_table

#: Jumps tried for every row; the few keys that need more get them after a test.
USUAL_JUMPS = 32


def jump_shard(key: Column, shards: int) -> Column:
    """The shard (from 0) of ``key`` among ``shards``; a null key has one too.

    A key jumps from shard to shard.  From shard ``at`` it lands on
    ``(at + 1) / u`` with ``u`` drawn from the key and ``at``, which leaves it
    where it is with the chance that appending shards should leave it there.
    Its shard is the last one it reaches below ``shards``.
    """

    def jump(state: Column, _: Column) -> Column:
        at = state["ahead"]
        drawn = (F.xxhash64(key, at).bitwiseAND(F.lit((1 << 31) - 1)) + 1) / F.lit(float(1 << 31))
        return F.when(at < shards, F.struct(at.alias("at"), F.floor((at + 1) / drawn).alias("ahead"))).otherwise(state)

    def jumps(start: Column, most: int) -> Column:
        return F.aggregate(F.sequence(F.lit(1), F.lit(most)), start, jump)

    none = F.struct(F.lit(-1).cast("long").alias("at"), F.lit(0).cast("long").alias("ahead"))
    usual = jumps(none, min(shards, USUAL_JUMPS))
    if shards <= USUAL_JUMPS:
        return usual["at"].cast("int")
    return F.when(usual["ahead"] >= shards, usual["at"]).otherwise(jumps(usual, shards)["at"]).cast("int")


def number_within(df: DataFrame, group: str, name: str = "slot") -> DataFrame:
    """Number the rows of each ``group`` from 0 without gaps.

    Rows are counted per group and partition; each partition then numbers its
    own rows from where the earlier ones end, so a group of any size is spread
    over as many tasks as ``df`` has partitions.  ``df`` is checkpointed first:
    its rows must not move between the count and the numbering.
    """
    at = reliable_checkpoint(df).select("*", F.spark_partition_id().alias("_part"),
                                        F.monotonically_increasing_id().alias("_row"))
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    start = at.groupBy(group, "_part").count().select(
        F.col(group).alias("_group"), F.col("_part").alias("_in"),
        F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_start"))
    own = Window.partitionBy(group, "_part").orderBy("_row")
    return (at.withColumn(name, F.row_number().over(own).cast("long") - 1)
            .join(start, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_part") == F.col("_in")))
            .withColumn(name, F.col(name) + F.col("_start"))
            .drop("_part", "_row", "_group", "_in", "_start"))


def shard_documents(docs: DataFrame, shards: int) -> DataFrame:
    """Place every document in one of ``shards`` shards by its ``doc_id``.

    Returns ``doc_id, size, text_crc32, law, shard, slot, grown_shard``: the
    UTF-8 bytes of the text plus 1, its checksum, the law that holds (``key``),
    the place in the shard, and the shard after one more is appended.  A null
    text counts as empty; rows without a ``doc_id`` share a shard.  Columns
    other than ``doc_id`` and ``text`` are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    placed = docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"),
        jump_shard(F.col("doc_id"), shards).alias("shard"), jump_shard(F.col("doc_id"), shards + 1).alias("grown_shard"))
    return number_within(placed, "shard").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents table in eight shards, with each document's shard if a ninth is added."""
    return shard_documents(read_table(spark, sf_dir, "documents"), 8)

"""A training corpus from raw documents, stage by stage.

Each stage takes what the one before it has written and keeps the columns of the
documents table, but for the last, which returns where every part of a document
stands in the training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm import decontamination, near_dedup, packing, quality, suffix_dedup
from loglens.session import job_dir, reliable_checkpoint
from loglens.tables import read_table


def _with_row_key(docs: DataFrame) -> DataFrame:
    """Rows told apart by id and text, as an id may be missing or stand for several texts."""
    return docs.withColumn("_row", F.xxhash64("doc_id", F.col("doc_id").isNull(), "text", F.col("text").isNull()))


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality scorer takes for prose."""
    return quality.good_documents(docs).select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, and all that are in no group.  The
    row with the smallest id stays, and of equal rows one."""
    rows = _with_row_key(docs)
    groups = near_dedup.near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text"))
    ids = rows.groupBy("_row").agg(F.first("doc_id").alias("id"), F.count("*").alias("n"))
    first = F.struct(F.col("id").isNull(), "id", "_row")
    chosen = reliable_checkpoint(
        groups.select(F.col("doc_id").alias("_row"), "component_id").distinct().join(ids, "_row")
        .groupBy("component_id").agg(F.min_by(F.struct("_row", "n"), first).alias("one")).select("one.*"))
    alone = rows.join(chosen.where("n = 1"), "_row", "left_semi")
    repeated = rows.join(chosen.where("n > 1"), "_row", "left_semi").dropDuplicates(["_row"])
    return alone.union(repeated).select(*docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without passages that also stand elsewhere."""
    return suffix_dedup.without_repeated_passages(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    rows = _with_row_key(docs)
    leaks = decontamination.benchmark_matches(
        rows.select(F.col("_row").alias("doc_id"), "text"), read_table(spark, sf_dir, "benchmark"))
    return rows.join(leaks.select(F.col("doc_id").alias("_row")).distinct(), "_row", "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents as token ids, placed in sequences of 4096."""
    return packing.pack(docs, packing.default_tokenizer())


STAGES = [
    ("quality_classifier", keep_good),
    ("near_duplicates", keep_one_of_each),
    ("repeated_passages", cut_repeats),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table.  Each stage is written to the shared
    work folder and read back, so that a lost executor never costs more than one."""
    folder = job_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs

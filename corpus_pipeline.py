"""From raw documents to packed training sequences, in stages that are stored one after another.

Every stage is a function ``stage(spark, docs, root)`` over the documents that the stage before
kept. Its result is written as Parquet and read again, so a lost executor costs at most
the stage at hand. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import line_dedup, near_dup, packing, quality, substring_dedup
from quarry.session import new_run_dir
from quarry.sources.tables import read_table


def _changed(docs: DataFrame, before: DataFrame) -> DataFrame:
    """The columns of ``before`` in its order, with n_chars counted anew."""
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(*before.columns)


def drop_poor_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass all quality rules."""
    return quality.keep_good(docs)


def drop_common_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the lines that ten or more share; those with no words left go."""
    left = line_dedup.drop_common_lines(docs, min_docs=10)
    return _changed(left.where("n_dropped = 0 OR text RLIKE '[^ \\\\t-\\\\r]'"), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group linked by 80 percent common five-word shingles."""
    return near_dup.keep_one(docs, size=5, percent=80)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without passages of 50 words or more that an earlier document holds; empty ones go."""
    left = substring_dedup.drop_repeated_passages(docs, length=50)
    return _changed(left.where("n_removed = 0 OR n_removed < n_words"), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Training sequences of 2,048 words: which documents each holds, and which part of them."""
    return packing.pack(docs, capacity=2048)


STAGES = [
    ("quality rules", drop_poor_quality),
    ("line dedup", drop_common_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("substring dedup", drop_repeated_passages),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents below ``root``; returns the packed sequences."""
    folder = new_run_dir(spark, "corpus")
    docs = read_table(spark, root, "documents")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs

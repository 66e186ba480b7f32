"""Removal of lines that many documents share, with levelled runs of line keys.

Documents arrive in batches. ``LineRuns`` keeps, per batch, a run: the line
keys of the batch with the number of documents that hold each, sorted by key.
When a level holds ``fanout`` runs they are merged into one run of the next
level, so the number of runs stays logarithmic in the number of batches.
A key that one run already counts in ``min_docs`` documents is settled; the
lines of a new batch are merge-anti-joined with the settled keys of all runs,
and only what is left is counted and added as the batch's own run.

A line's key is the line stripped of white space at both ends, with A-Z in
lower case; empty keys are never common. Keys are compared by two 64-bit hashes.
A null or empty text is one empty line and comes back as an empty text. Rows
that repeat count as documents of their own. Other columns pass through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.text import SPACES, let
from quarry.session import new_run_dir

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_keys(text: Column) -> Column:
    """Per line of a text: its key as two hashes, null for a line without a key."""
    def key(line: Column) -> Column:
        stripped = F.translate(F.btrim(line, F.lit(SPACES)), _UPPER, _LOWER)
        return let(stripped, lambda k: F.when(k != "", F.struct(F.xxhash64(k).alias("a"),
                                                                F.xxhash64(F.lit(1), k).alias("b"))))
    return F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), key)


class LineRuns:
    """Sorted runs of (key, number of documents) in a shared folder, in levels."""

    def __init__(self, spark: SparkSession, min_docs: int, fanout: int = 4):
        self.spark, self.min_docs, self.fanout = spark, min_docs, fanout
        self.root = new_run_dir(spark, "line-runs")
        self.levels: list[list[str]] = []
        self._written = 0

    def _write(self, counts: DataFrame, level: int) -> None:
        path = f"{self.root}/run-{self._written:05d}"
        self._written += 1
        counts.sortWithinPartitions("key").write.parquet(path)
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(path)

    def _read(self, paths: list[str]) -> DataFrame:
        return self.spark.read.schema("key struct<a:bigint,b:bigint>, n bigint").parquet(*paths)

    @property
    def paths(self) -> list[str]:
        return [p for level in self.levels for p in level]

    def add(self, docs: DataFrame, text: str = "text") -> None:
        """Count the lines of a batch that are not settled yet, and compact full levels."""
        keys = docs.select(F.explode(F.array_distinct(line_keys(F.col(text)))).alias("key")).where("key IS NOT NULL")
        counts = keys.groupBy("key").agg(F.count(F.lit(1)).alias("n"))
        if self.paths:
            settled = self._read(self.paths).where(F.col("n") >= self.min_docs).select("key")
            counts = counts.join(settled.hint("merge"), "key", "left_anti")
        self._write(counts, 0)
        level = 0
        while len(self.levels[level]) >= self.fanout:
            merged, self.levels[level] = self.levels[level], []
            self._write(self._read(merged).groupBy("key").agg(F.sum("n").alias("n")), level + 1)
            level += 1

    def common(self) -> DataFrame:
        """Keys found in at least ``min_docs`` documents of all batches."""
        return (self._read(self.paths).groupBy("key").agg(F.sum("n").alias("n"))
                .where(F.col("n") >= self.min_docs).select("key"))


def drop_common_lines(docs: DataFrame, min_docs: int = 10, batches: int = 4, key: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """Remove every line whose key is in ``min_docs`` documents or more; add ``n_lines`` and ``n_dropped``.

    ``text`` becomes the remaining lines joined by line feeds. Documents are
    dealt into ``batches`` by a hash of ``key``. The common keys of each
    document are gathered through a join on line keys alone, so texts are
    shuffled once, for the final join.
    """
    docs = docs.drop("n_lines", "n_dropped")
    runs = LineRuns(docs.sparkSession, min_docs)
    for b in range(batches):
        runs.add(docs.where(F.pmod(F.xxhash64(key), F.lit(batches)) == b).select(text), text)
    runs.common().write.parquet(common := f"{runs.root}/common")
    # The document's own columns travel as one, so their names can't clash with those here.
    same_row = F.xxhash64(F.col(key), F.col(text), F.length(text))
    lines = docs.select(same_row.alias("row"), F.explode(F.array_distinct(line_keys(F.col(text)))).alias("key"))
    found = (lines.where("key IS NOT NULL").join(docs.sparkSession.read.parquet(common), "key")
             .groupBy("row").agg(F.collect_set("key").alias("common")))
    own = F.col("doc")[text]
    all_lines = F.split(F.coalesce(own, F.lit("")), "\n")

    def without(common_keys: Column) -> Column:
        pairs = F.arrays_zip(all_lines.alias("line"), line_keys(own).alias("key"))
        left = F.filter(pairs, lambda x: x["key"].isNull() | ~F.array_contains(common_keys, x["key"]))
        return F.transform(left, lambda x: x["line"])

    left = (docs.select(same_row.alias("row"), F.struct(*docs.columns).alias("doc")).join(found, "row", "left")
            .withColumn("left", F.when(F.col("common").isNull(), all_lines).otherwise(without(F.col("common")))))
    return left.select(*[(F.array_join("left", "\n") if c == text else F.col("doc")[c]).alias(c) for c in docs.columns],
                       F.size(all_lines).cast("long").alias("n_lines"), (F.size(all_lines) - F.size("left")).cast("long").alias("n_dropped"))

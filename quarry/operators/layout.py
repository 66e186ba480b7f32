"""File layout jobs: compaction, two-column clustering and evenly sized writes.

Each rewrite goes to a new location and leaves the old files alone, so a
stream still reading the old location never sees the rewrite, and the switch
happens only once the new files are complete.
"""

from __future__ import annotations

import bisect
import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TARGET_FILE_BYTES = 128 * 1024 * 1024


def table_size(df: DataFrame) -> tuple[int, int]:
    """(files, bytes) of a file-based table, from its file metadata."""
    row = (df.select(F.col("_metadata.file_path").alias("f"), F.col("_metadata.file_size").alias("b"))
           .groupBy("f").agg(F.max("b").alias("b")).agg(F.count(F.lit(1)), F.sum("b")).first())
    return int(row[0] or 0), int(row[1] or 0)


def file_groups(df: DataFrame, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """(file, bytes, bin): the files of a table that are small, and with which others each should be rewritten.

    Files of three quarters of the target or more are left out: rewriting them gains nothing. The others are taken by size and fill
    bins of ``target_bytes`` one after another; a bin with a single file is left out too.
    """
    files = (df.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("bytes"))
             .groupBy("file").agg(F.max("bytes").alias("bytes")).where(F.col("bytes") < 0.75 * target_bytes))
    # One short row for every file, as in any listing of the table.
    upto = F.sum("bytes").over(Window.orderBy(F.desc("bytes"), "file"))
    bins = files.withColumn("bin", F.floor((upto - 1) / target_bytes))
    return bins.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("bin"))).where("_n > 1").drop("_n")


def compacted(df: DataFrame, target_bytes: int = TARGET_FILE_BYTES) -> tuple[DataFrame, list[str]]:
    """The rows of the table's small files, one partition for each new file, and the paths of the files that stay."""
    bins = file_groups(df, target_bytes)
    stay = (df.select(F.col("_metadata.file_path").alias("file")).distinct().join(bins, "file", "left_anti").collect())
    count = (bins.agg(F.max("bin")).first()[0] or 0) + 1
    # The list of files goes to the rows. Each bin is a partition by its number: by a hash, several bins could meet in one.
    small = df.withColumn("file", F.col("_metadata.file_path")).join(F.broadcast(bins.select("file", "bin")), "file")
    return small.repartitionById(count, F.col("bin").cast("int")).select(*df.columns), [r["file"] for r in stay]


def with_buckets(df: DataFrame, cols: Sequence[str], buckets: int) -> DataFrame:
    """``df`` with ``_b_<column>``: about equally filled buckets of each column by value, nulls in the last.

    The bounds are approximate percentiles, so a few far-off values don't push all others into one bucket. A bucket's
    number is its bounds' place among all percentiles: where a frequent value spans many of them, numbers are left
    free, and every column's numbers cover the whole range up to ``buckets``.
    """
    shares = [i / buckets for i in range(1, buckets)]
    bounds = df.agg(*[F.percentile_approx(F.col(c).cast("double"), shares).alias(c) for c in cols]).first()
    for c in cols:
        all_bounds = bounds[c] or [0.0]
        distinct = sorted(set(all_bounds))
        places = [0, *[bisect.bisect_right(all_bounds, b) for b in distinct], buckets]
        splits = [-math.inf, *distinct, math.inf]
        df = Bucketizer(splits=splits, inputCol=f"_d_{c}", outputCol=f"_n_{c}", handleInvalid="keep").transform(
            df.withColumn(f"_d_{c}", F.coalesce(F.col(c).cast("double"), F.lit(math.nan))))
        df = df.withColumn(f"_b_{c}", F.get(F.lit(places), F.col(f"_n_{c}").cast("int"))).drop(f"_d_{c}", f"_n_{c}")
    return df


def z_value(cols: Sequence[Column], bits: int = 16) -> Column:
    """Interleave the low ``bits`` bits of several non-negative bucket numbers (Morton order)."""
    z = F.lit(0).cast("long")
    n = len(cols)
    for b in range(bits):
        for i, c in enumerate(cols):
            z = z.bitwiseOR(F.shiftleft(F.shiftright(c, b).bitwiseAND(F.lit(1)), b * n + i))
    return z


def clustered(df: DataFrame, cols: Sequence[str], files: int, tiebreak: str | None = None, bits: int = 10) -> DataFrame:
    """Rows ordered along a Z-curve over ``cols`` and range-split into ``files`` partitions.

    Each partition then covers a narrow range of every clustering column, so
    Parquet min/max statistics let filters on any of them skip most files.
    A heavily repeated value spreads over several partitions through the
    other columns and ``tiebreak``.
    """
    # One bucket fewer than the bits can number leaves a number for nulls.
    placed = with_buckets(df, cols, (1 << bits) - 1)
    z = z_value([F.col(f"_b_{c}").cast("long") for c in cols], bits)
    order = [F.col("_z")] + ([F.col(tiebreak)] if tiebreak else [])
    return placed.withColumn("_z", z).repartitionByRange(files, *order).sortWithinPartitions(*order).select(*df.columns)


def bytes_per_row(df: DataFrame, folder: str, sample_rows: int = 100_000) -> float:
    """Bytes that a row takes in a Parquet file, from writing a random sample to ``folder``, a new one."""
    df.sample(min(1.0, sample_rows / max(df.count(), 1)), seed=11).coalesce(1).write.parquet(folder)
    written = df.sparkSession.read.schema(df.schema).parquet(folder)
    return table_size(written)[1] / max(written.count(), 1)


def evenly_sized(df: DataFrame, row_bytes: float, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Rows dealt out in turn to one partition per file of about ``target_bytes``, whatever their keys are.

    ``row_bytes`` is what a row takes on disk. No partition is empty unless the table is.
    """
    return df.repartition(max(1, round(df.count() * row_bytes / target_bytes)))

"""Ranking, top-with-ties and n-th highest, without funnelling a group into one task.

``top_ties`` is a rank filter that Spark limits per group before the shuffle;
``second_highest`` is two grouped maxima joined back to the rows. ``rank_rows`` computes row_number, rank and dense_rank over the whole
table (optionally restarting per group) by range-partitioning on the full
order, numbering rows inside each range partition and adding each partition's
offset: no task holds more than one range partition, and a value or group
with a third of all rows is spread over several partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import checkpoint_root


def top_ties(df: DataFrame, groups: Sequence[str], measure: str) -> DataFrame:
    """Rows whose ``measure`` equals the maximum of their group (null group values form one group).

    A ``rank() == 1`` filter, which Spark plans with a partial group limit
    before the shuffle: each map task forwards only its local leaders (ties
    included), so a group with many rows sends almost nothing across the
    network.
    """
    w = Window.partitionBy(*groups).orderBy(F.col(measure).desc()) if groups else Window.orderBy(F.col(measure).desc())
    return df.withColumn("_rank", F.rank().over(w)).where(F.col("_rank") == 1).drop("_rank")


def second_highest(df: DataFrame, groups: Sequence[str], value: str) -> DataFrame:
    """Rows holding their group's second-largest distinct non-null ``value``.

    Two grouped maxima (the largest, then the largest below it); groups with
    fewer than two distinct values give no rows.
    """
    vals = df.where(F.col(value).isNotNull())
    if not groups:
        # The two largest distinct values (a top-2, not a sort); one row at most survives.
        top2 = vals.select(value).distinct().orderBy(F.desc(value)).limit(2)
        second = top2.agg(F.min(value).alias(value), F.count(F.lit(1)).alias("_n")).where("_n = 2").select(value)
        return vals.join(F.broadcast(second), value)
    top = vals.groupBy(*groups).agg(F.max(value).alias("_top"))
    below = vals.join(top, list(groups))
    second = below.where(F.col(value) < F.col("_top")).groupBy(*groups).agg(F.max(value).alias(value))
    return vals.join(second, [*groups, value])


def _sort_cols(order: Sequence[tuple[str, bool]]) -> list[Column]:
    return [F.col(c).desc() if desc else F.col(c).asc() for c, desc in order]


def number_rows(df: DataFrame, order: Sequence[tuple[str, bool]], out: str, parts: int | None = None) -> DataFrame:
    """Add ``out``: the 1-based position of each row in the total ``order`` (column, descending).

    Rows are range-partitioned on the order, sorted within each partition and
    numbered locally; a small table of per-partition counts (one row per
    partition) gives each partition's offset. The numbered rows are
    checkpointed so that a lost executor cannot renumber them differently.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = _sort_cols(order)
    numbered = (df.repartitionByRange(parts, *cols).sortWithinPartitions(*cols)
                .select("*", F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mid"))
                .checkpoint())
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    sizes = numbered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_pid", (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_off"))
    return (numbered.join(F.broadcast(offsets), "_pid")
            .withColumn(out, F.col("_off") + local + 1)
            .drop("_pid", "_mid", "_off"))


def rank_rows(df: DataFrame, value: str, tiebreak: str, groups: Sequence[str] = (), descending: bool = True,
              parts: int | None = None) -> DataFrame:
    """Add row_number, rank and dense_rank of ``value`` (heaviest first by default), per group.

    row_number breaks ties by the smaller ``tiebreak``; rank and dense_rank
    give ties the same value (rank skips after ties, dense_rank does not).
    Rows with a null ``value`` or group column are expected to be filtered out
    by the caller.
    """
    groups = list(groups)
    order = [(g, False) for g in groups] + [(value, descending), (tiebreak, False)]
    rows = number_rows(df, order, "_gn", parts)
    # First global position of each (group, value) and each group.
    pv = rows.groupBy(*groups, value).agg(F.min("_gn").alias("_pv_first"))
    pv = number_rows(pv, [(g, False) for g in groups] + [(value, descending)], "_dn", parts)
    if groups:
        g = pv.groupBy(*groups).agg(F.min("_pv_first").alias("_g_first"), F.min("_dn").alias("_g_dn"))
        pv = pv.join(g, groups)
    else:
        pv = pv.withColumn("_g_first", F.lit(1)).withColumn("_g_dn", F.lit(1))
    pv = pv.select(*groups, value,
                   (F.col("_pv_first") - F.col("_g_first") + 1).cast("int").alias("rank"),
                   (F.col("_dn") - F.col("_g_dn") + 1).cast("int").alias("dense_rank"),
                   F.col("_g_first"))
    out = rows.join(pv, [*groups, value])
    return out.withColumn("row_number", (F.col("_gn") - F.col("_g_first") + 1).cast("int")).drop("_gn", "_g_first")

"""Per-key running maxima in a given order, spread over range partitions.

``prior_max`` gives every row the maximum of a value over the rows of the
same key that come before it. A window partitioned by key would sort each key
in one task; here rows are range-partitioned on (key, order), so a key with a
third of all rows spans several partitions. Each partition computes its local
running maxima, and a small table of the keys that cross a partition boundary
(at most two per partition) carries the maximum of the earlier partitions in.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import checkpoint_root


def _order_cols(order: Sequence[tuple[str, bool]]) -> list[Column]:
    return [F.col(c).desc() if desc else F.col(c).asc() for c, desc in order]


def prior_max(df: DataFrame, keys: Sequence[str], order: Sequence[tuple[str, bool]], value: str, out: str,
              parts: int | None = None) -> DataFrame:
    """Add ``out``: max of ``value`` over earlier rows (by ``order``) of the same key, null if none.

    ``order`` must be a total order within each key (column, descending).
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = list(keys)
    sort = [F.col(k).asc() for k in keys] + _order_cols(order)
    ranged = (df.repartitionByRange(parts, *sort).sortWithinPartitions(*sort)
              .withColumn("_pid", F.spark_partition_id()).checkpoint())
    # Local running maximum within (partition, key).
    local_w = Window.partitionBy("_pid", *keys).orderBy(*_order_cols(order)).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.max(value).over(local_w))
    # Keys at a partition boundary: the first and last key of each partition.
    key = F.struct(*keys)
    ends = ranged.groupBy("_pid").agg(F.min(key).alias("_first"), F.max(key).alias("_last"))
    per = ranged.groupBy("_pid", *keys).agg(F.max(value).alias("_pmax"))
    edge = per.join(F.broadcast(ends), "_pid").where((F.struct(*keys) == F.col("_first")) | (F.struct(*keys) == F.col("_last")))
    carry_w = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    carry = edge.select("_pid", *keys, F.max("_pmax").over(carry_w).alias("_carry"))
    joined = local.join(F.broadcast(carry), ["_pid", *keys], "left")
    best = F.greatest(F.col("_local"), F.col("_carry"))
    return joined.withColumn(out, best).drop("_pid", "_local", "_carry")

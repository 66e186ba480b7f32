"""Keyed and whole-row deduplication.

Both keyed operators are a single grouped ``max``/``min`` of a struct: Spark
compares structs field by field with nulls lowest, so the survivor is
repeatable and independent of input order and partitioning, and the partial
aggregate collapses copies before the shuffle. No window and no sort over a
whole group is needed, so a key with many rows costs no more than its bytes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: Sequence[str], ranked: Sequence[str], agg) -> DataFrame:
    rec = F.struct(*[F.col(c) for c in ranked]).alias("_rec")
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    out = df.where(cond).groupBy(*keys).agg(agg(rec).alias("_rec"))
    return out.select(*keys, *[F.col("_rec").getField(c).alias(c) for c in ranked])


def latest_per_key(df: DataFrame, keys: str | Sequence[str], order: Sequence[str], payload: Sequence[str] = ()) -> DataFrame:
    """One row per non-null key: the greatest by ``order`` then ``payload``, nulls lowest.

    Rows with a null key are left out. Exact copies count once. The result has
    the key columns followed by ``order`` and ``payload``.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    return _pick(df, keys, [*order, *payload], F.max)


def smallest_per_key(df: DataFrame, keys: str | Sequence[str], rest: Sequence[str]) -> DataFrame:
    """One row per key: the smallest comparing ``rest`` in order, nulls lowest.

    A repeatable version of ``dropDuplicates(keys)``; null keys are left out.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    return _pick(df, keys, list(rest), F.min)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Each distinct row once (nulls equal nulls)."""
    return df.distinct()

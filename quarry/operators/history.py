"""Versioned tables kept as history data: time travel, diffs, restore, expiry and summaries.

A history table holds one row per key and version that changed it, with the
payload as it was after the change, the version number, its instant, its
operation and a ``deleted`` flag. The table as of version V is, per key, the
row with the greatest version not above V, unless that row is a delete. Every
operator here is a filter plus a grouped struct-max (no window over a whole
key), or a full outer join of two states on the key.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.dedupe import latest_per_key
from quarry.operators.scan import prior_max


@dataclass(frozen=True)
class HistorySpec:
    keys: tuple[str, ...]
    payload: tuple[str, ...]
    version: str = "version"
    changed_at: str = "changed_at"
    operation: str = "operation"
    deleted: str = "deleted"

    @property
    def columns(self) -> tuple[str, ...]:
        return (*self.keys, *self.payload, self.version, self.changed_at, self.operation, self.deleted)


class ExpiredVersionError(ValueError):
    """A read asked for a version that history expiry no longer keeps."""


def _state(history: DataFrame, spec: HistorySpec, cond: Column, keep_from: int | None = None,
           version: int | None = None) -> DataFrame:
    if keep_from is not None and version is not None and version < keep_from:
        raise ExpiredVersionError(f"version {version} is older than the kept history (from {keep_from})")
    latest = latest_per_key(history.where(cond), list(spec.keys), [spec.version], [spec.deleted, *spec.payload])
    return latest.where(~F.col(spec.deleted)).select(*spec.keys, *spec.payload)


def as_of_version(history: DataFrame, spec: HistorySpec, version: int, keep_from: int | None = None) -> DataFrame:
    """The table as it stood at ``version``; refuses versions before ``keep_from``."""
    return _state(history, spec, F.col(spec.version) <= F.lit(version), keep_from, version)


def as_of_time(history: DataFrame, spec: HistorySpec, at: dt.datetime) -> DataFrame:
    """The table as it stood at the instant ``at`` (changes at or before it count)."""
    return _state(history, spec, F.col(spec.changed_at) <= F.lit(at).cast("timestamp"))


def _same(a: str, b: str, cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(f"{a}{c}").eqNullSafe(F.col(f"{b}{c}"))
    return cond


def diff_states(old: DataFrame, new: DataFrame, keys: Sequence[str], payload: Sequence[str]) -> DataFrame:
    """Rows of a full outer join of two states that differ, with ``change_type``.

    'insert': key only in ``new``; 'delete': key only in ``old``; 'update':
    in both with a payload difference (nulls equal nulls). The payload columns
    carry the new values, or the old ones for a delete.
    """
    o = old.select(*[F.col(c).alias("_o_" + c) for c in (*keys, *payload)], F.lit(True).alias("_o"))
    n = new.select(*[F.col(c).alias("_n_" + c) for c in (*keys, *payload)], F.lit(True).alias("_n"))
    cond = None
    for k in keys:
        e = F.col("_o_" + k) == F.col("_n_" + k)
        cond = e if cond is None else cond & e
    j = o.join(n, cond, "full_outer")
    in_o, in_n = F.col("_o").isNotNull(), F.col("_n").isNotNull()
    change = (F.when(in_o & in_n & ~_same("_o_", "_n_", payload), "update")
              .when(in_n & ~in_o, "insert").when(in_o & ~in_n, "delete"))
    cols = [F.when(in_n, F.col("_n_" + c)).otherwise(F.col("_o_" + c)).alias(c) for c in (*keys, *payload)]
    return j.select(*cols, change.alias("change_type")).where(F.col("change_type").isNotNull())


def changes_as_history(changes: DataFrame, spec: HistorySpec, version: int, at: dt.datetime, operation: str) -> DataFrame:
    """History rows of one new version from ``diff_states`` output (deletes flagged)."""
    return changes.select(*spec.keys, *spec.payload, F.lit(version).cast("long").alias(spec.version),
                          F.lit(at).cast("timestamp").alias(spec.changed_at), F.lit(operation).alias(spec.operation),
                          (F.col("change_type") == "delete").alias(spec.deleted))


def restore_rows(history: DataFrame, spec: HistorySpec, target: int, current: int, at: dt.datetime) -> DataFrame:
    """History rows of version ``current + 1`` that make the table equal its state at ``target``."""
    old = as_of_version(history, spec, target)
    cur = as_of_version(history, spec, current)
    changes = diff_states(cur, old, spec.keys, spec.payload)
    return changes_as_history(changes, spec, current + 1, at, "RESTORE")


def expire(history: DataFrame, spec: HistorySpec, keep_from: int) -> DataFrame:
    """History that every version from ``keep_from`` on still needs; rows are unchanged.

    Keeps every row after ``keep_from`` and, per key, its last row at or before
    ``keep_from`` unless that row is a delete.
    """
    later = history.where(F.col(spec.version) > keep_from)
    base = latest_per_key(history.where(F.col(spec.version) <= keep_from), list(spec.keys), [spec.version],
                          [c for c in spec.columns if c not in spec.keys and c != spec.version])
    base = base.where(~F.col(spec.deleted)).select(*spec.columns)
    return later.select(*spec.columns).unionByName(base)


def summary(history: DataFrame, spec: HistorySpec) -> DataFrame:
    """One row per version: its instant and operation, rows written and deleted, keys touched."""
    ids = spec.keys[0] if len(spec.keys) == 1 else F.struct(*spec.keys)
    return history.groupBy(spec.version).agg(
        F.max(spec.changed_at).alias("changed_at"), F.max(spec.operation).alias("operation"),
        F.sum((~F.col(spec.deleted)).cast("long")).alias("rows_written"),
        F.sum(F.col(spec.deleted).cast("long")).alias("rows_deleted"),
        F.countDistinct(ids).alias("ids"))


def totals_by_version(history: DataFrame, spec: HistorySpec, measure: str, last_version: int) -> DataFrame:
    """Live row count and total ``measure`` of the table at every version 0..``last_version``.

    Each history row is live from its version until the key's next version
    (found per key over range partitions, so a key with very many versions is
    still spread over tasks), unless it is a delete; its +1/-1 and
    +measure/-measure deltas are summed per version and accumulated over the (small) version axis, so the cost is
    one pass over the history instead of one as-of read per version. Sums run
    in decimal so that adding and removing values leaves no rounding residue.
    """
    dec = "decimal(38,12)"
    h = history.select(*spec.keys, spec.version, spec.deleted, F.col(measure).cast("double").cast(dec).alias("_m"))
    h = h.dropDuplicates([*spec.keys, spec.version])
    # The key's next version: the smallest later one, as a running maximum of -version in descending order.
    h = prior_max(h.withColumn("_neg", -F.col(spec.version)), list(spec.keys), [(spec.version, True)], "_neg", "_after")
    h = h.withColumn("_next", -F.col("_after")).where(~F.col(spec.deleted))
    m = F.coalesce(F.col("_m"), F.lit(0).cast(dec))
    starts = h.select(F.col(spec.version).alias("v"), F.lit(1).alias("dn"), m.alias("dm"))
    ends = h.where(F.col("_next").isNotNull()).select(F.col("_next").alias("v"), F.lit(-1).alias("dn"), (-m).alias("dm"))
    deltas = starts.unionByName(ends).groupBy("v").agg(F.sum("dn").alias("dn"), F.sum("dm").alias("dm"))
    axis = history.sparkSession.range(0, last_version + 1).select(F.col("id").alias("v"))
    w = Window.orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = axis.join(deltas, "v", "left").select("v", F.coalesce("dn", F.lit(0)).alias("dn"),
                                                  F.coalesce("dm", F.lit(0).cast(dec)).alias("dm"))
    return filled.select(F.col("v").cast("long").alias("version"),
                         F.sum("dn").over(w).cast("long").alias("live_rows"),
                         F.sum("dm").over(w).cast("double").alias("total_salary"))

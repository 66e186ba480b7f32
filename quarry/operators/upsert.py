"""Keyed upsert (MERGE) of a batch of changes into a table, as a DataFrame job.

Plain Parquet has no MERGE, so an upsert is one full outer join on the key
with a presence flag per side and one ``when`` per column: a matched key takes
the source's values (a null in the source overwrites), a source-only key is
inserted, and a target-only key is kept. Null keys never match. The source must
hold at most one row per key (refine it with ``latest_per_key`` first).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType

_T = "_t_"
_S = "_s_"


def _joined(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    t = target.select(*[F.col(c).alias(_T + c) for c in target.columns], F.lit(True).alias("_t_present"))
    s = source.select(*[F.col(c).alias(_S + c) for c in source.columns], F.lit(True).alias("_s_present"))
    cond = None
    for k in keys:
        c = F.col(_T + k) == F.col(_S + k)
        cond = c if cond is None else cond & c
    return t.join(s, cond, "full_outer")


def merge_upsert(target: DataFrame, source: DataFrame, keys: str | Sequence[str],
                 update: Sequence[str] | None = None, when_newer: Column | None = None,
                 action_col: str | None = None,
                 on_update: dict[str, Column] | None = None, on_insert: dict[str, Column] | None = None) -> DataFrame:
    """Merge ``source`` into ``target`` by ``keys``; the result has ``target``'s columns.

    update: columns a matched key takes from the source (default: every
        source column that the target has).
    when_newer: optional condition over ``src(c)``/``tgt(c)`` columns; when
        given, a matched key is updated only where it is true, so replaying an
        old batch changes nothing.
    on_update / on_insert: extra column values for updated and inserted rows
        (audit stamps); columns absent from the source are null on insert.
    action_col: adds 'updated', 'inserted' or 'kept' per row.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    src_cols = set(source.columns)
    update = [c for c in (update if update is not None else target.columns) if c in src_cols and c not in keys]
    on_update = on_update or {}
    on_insert = on_insert or {}
    j = _joined(target, source, keys)
    tp = F.col("_t_present").isNotNull()
    sp = F.col("_s_present").isNotNull()
    matched = tp & sp
    upd = matched if when_newer is None else matched & F.coalesce(when_newer, F.lit(False))
    ins = sp & ~tp
    out = []
    for c in target.columns:
        s_val = F.col(_S + c) if c in src_cols else F.lit(None)
        t_val = F.col(_T + c)
        if c in keys:
            val = F.when(tp, t_val).otherwise(s_val)
        elif c in on_update or c in on_insert:
            val = t_val
            if c in on_update:
                val = F.when(upd, on_update[c]).otherwise(val)
            val = F.when(ins, on_insert.get(c, s_val)).otherwise(val)
        elif c in update:
            val = F.when(upd | ins, s_val).otherwise(t_val)
        else:
            val = F.when(ins, s_val).otherwise(t_val)
        out.append(val.cast(target.schema[c].dataType).alias(c))
    if action_col:
        out.append(F.when(ins, "inserted").when(upd, "updated").when(matched, "kept").otherwise("kept").alias(action_col))
    return j.select(*out)


def src(c: str) -> Column:
    """The source side's value of column ``c`` inside a ``when_newer`` condition."""
    return F.col(_S + c)


def tgt(c: str) -> Column:
    """The target side's value of column ``c`` inside a ``when_newer`` condition."""
    return F.col(_T + c)


def _fits(given: DataType, wanted: DataType) -> bool:
    return given == wanted or isinstance(given, NumericType) and isinstance(wanted, NumericType)


def insert_by_position(target: DataFrame, rows: DataFrame) -> DataFrame:
    """``target`` with ``rows`` appended by column position, each value cast to the target column's type.

    Numbers fit any number type, other values only their own type; a batch that doesn't fit is
    refused. With ANSI casts (the default) a number out of range fails the job.
    """
    if len(rows.columns) != len(target.columns):
        raise ValueError(f"{len(rows.columns)} values for {len(target.columns)} columns")
    for given, wanted in zip(rows.schema.fields, target.schema.fields):
        if not _fits(given.dataType, wanted.dataType):
            raise ValueError(f"{given.name} ({given.dataType.simpleString()}) doesn't fit {wanted.name} ({wanted.dataType.simpleString()})")
    cast = rows.select(*[F.col(r).cast(f.dataType).alias(f.name) for r, f in zip(rows.columns, target.schema.fields)])
    return target.unionByName(cast)

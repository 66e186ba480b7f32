"""Applying a change feed to a current-state table as change files arrive.

The newest event of every book is an aggregate that Spark keeps in the state store of the
stream: a micro-batch looks up and updates its own books only, whatever the size of the catalogue. Events are
compared by instant, then file, then line, so a late one changes nothing, and a delete is
remembered like any other event. Each trigger appends the books it changed; a replayed trigger finds
its version written. Readers take each book's latest row, and after ``FOLD_AFTER`` triggers a run folds them into one version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.dedupe import latest_per_key
from quarry.plans.books import CATALOGUE_COLUMNS, catalogue, parse_events
from quarry.sources.lake import Lake
from quarry.streaming.files import run_available

FOLD_AFTER = 50


def _changes(lake: Lake, table: str) -> tuple[DataFrame, int]:
    """Rows written since the table was last folded, with the folded ones, and how many versions they are in."""
    folded = lake.latest_version("cdc", f"{table}_folded")
    since = [v for v in lake.versions("cdc", table) if folded is None or v > folded]
    parts = [lake.read("cdc", f"{table}_folded", folded)] if folded is not None else []
    parts += [lake.read_all("cdc", table, since)] if since else []
    rows = parts[0]
    for more in parts[1:]:
        rows = rows.unionByName(more)
    return rows, len(since)


def _latest(rows: DataFrame) -> DataFrame:
    """Each book's row from the last trigger that changed it."""
    return latest_per_key(rows, "book_id", ["_epoch"], [c for c in rows.columns if c not in ("book_id", "_epoch")])


def apply_changes_stream(stream: DataFrame, lake: Lake, checkpoint: str, table: str = "books", fold_after: int = FOLD_AFTER) -> DataFrame:
    """Run the change stream over everything available now and return the current catalogue."""
    def append(changed: DataFrame, epoch: int) -> None:
        lake.publish_once(changed.withColumn("_epoch", F.lit(epoch).cast("long")), "cdc", table, epoch)

    q = (catalogue(parse_events(stream), keep_deletes=True).writeStream.outputMode("update").foreachBatch(append)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_available(q)
    rows, versions = _changes(lake, table)
    if versions >= fold_after:
        lake.publish_once(_latest(rows), "cdc", f"{table}_folded", lake.latest_version("cdc", table))
    return current(lake, table)


def current(lake: Lake, table: str = "books") -> DataFrame:
    """The live books of the latest state (deleted ones left out)."""
    return _latest(_changes(lake, table)[0]).where(~F.col("_deleted")).select(*CATALOGUE_COLUMNS)

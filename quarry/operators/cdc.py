"""Folding a keyed change feed (INSERT, UPDATE, DELETE events) into current state.

Events of a key are ordered by their instant, then by arrival (file, line);
the last one decides: a DELETE removes the key, anything else sets its values.
Ordering by the event instant rather than arrival makes late events harmless:
an older event that arrives after a newer one never overrides it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.dedupe import latest_per_key
from quarry.operators.scan import prior_max


def apply_changes(events: DataFrame, keys: Sequence[str], order: Sequence[str], op: str, payload: Sequence[str],
                  delete_value: str = "DELETE", keep_deletes: bool = False) -> DataFrame:
    """Current state per key: the payload of its last event by ``order``, unless that event is a delete.

    With ``keep_deletes`` the deleted keys stay as rows flagged ``_deleted``
    (tombstones), so that a later micro-batch can be merged without reviving them.
    """
    last = latest_per_key(events, list(keys), list(order), [op, *payload])
    last = last.withColumn("_deleted", F.col(op) == delete_value)
    if keep_deletes:
        return last
    return last.where(~F.col("_deleted")).drop("_deleted")


def late_events(events: DataFrame, keys: Sequence[str], arrival: Sequence[str], instant: str) -> DataFrame:
    """Events that arrived after an event of the same key with a strictly later instant.

    Adds ``newest_before``: the latest instant among the key's earlier
    arrivals, computed per key over range partitions so that a key with very
    many events is still spread over several tasks.
    """
    seen = prior_max(events, keys, [(c, False) for c in arrival], instant, "newest_before")
    return seen.where(F.col("newest_before") > F.col(instant))

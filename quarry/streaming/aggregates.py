"""Running aggregates over streams, with the complete result replaced on each trigger.

The stateful aggregation keeps one state row per group in the checkpoint's
state store (partial aggregation runs before the state shuffle, so a hot group
costs no more than any other). Each trigger's complete result is published as
the next version of the output table; readers take the latest version, and a
replayed trigger finds its version already written and skips it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery

from quarry.sources.lake import Lake
from quarry.streaming.files import run_available


def run_complete(agg: DataFrame, lake: Lake, layer: str, table: str, checkpoint: str) -> StreamingQuery:
    """Run a streaming aggregate over everything available, publishing each trigger's full result."""
    q = (agg.writeStream.outputMode("complete")
         .foreachBatch(lambda df, epoch: lake.publish_once(df, layer, table, epoch))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    return run_available(q)


def running_aggregate(stream: DataFrame, keys: Sequence[str], aggs: Sequence[Column], lake: Lake, layer: str,
                      table: str, checkpoint: str) -> DataFrame:
    """Keep ``aggs`` per ``keys`` over the stream; return the latest complete result."""
    run_complete(stream.groupBy(*keys).agg(*aggs), lake, layer, table, checkpoint)
    return lake.read(layer, table)

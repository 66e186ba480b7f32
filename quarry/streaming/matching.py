"""Matching sales with their orders while both arrive as streams, and reporting sales whose order is overdue.

Spark's state store keeps, for every order, its first ingest batch and its sales, so a trigger looks up and updates only the
orders that it has rows of. A pair of sale and order is decided by one batch: the one that brings the later of both,
or the last one that the sale waits for. Each trigger appends the pairs that its batches decide. Pairs
that wait are kept between triggers; they come from the last few batches, whatever the length of the streams.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.sources.lake import Lake
from quarry.streaming.files import run_available

WAIT = 4
PAIR = ("SaleId", "OrderId", "sale_batch", "order_batch")


def arrivals(sales: DataFrame, orders: DataFrame) -> DataFrame:
    """Per order id: first batch of the order, its sales with the batches they came in, and the latest batch of either."""
    batch = F.col("_batch_id")
    sale = F.struct("SaleId", batch.alias("sale_batch"))
    rows = (sales.where("OrderId IS NOT NULL").select("OrderId", batch, sale.alias("sale"), F.lit(None).cast("long").alias("order_batch"))
            .unionByName(orders.select("OrderId", batch, batch.alias("order_batch")), allowMissingColumns=True))
    return rows.groupBy("OrderId").agg(F.min("order_batch").alias("order_batch"), F.collect_set("sale").alias("sales"), F.max(batch).alias("latest"))


def decided(pairs: DataFrame, since: int | None, now: int, wait: int) -> DataFrame:
    """Pairs that the batches after ``since`` up to ``now`` decide, with their status."""
    last = F.col("sale_batch") + wait
    matched = F.coalesce(F.col("order_batch") <= last, F.lit(False))
    by = F.when(matched, F.greatest("sale_batch", "order_batch")).otherwise(last)
    new = (by <= now) if since is None else (by <= now) & (by > since)
    return pairs.where(new).select("SaleId", "OrderId", F.when(matched, "matched").otherwise("overdue").alias("status"), "sale_batch",
                                   F.when(matched, F.col("order_batch")).alias("order_batch"))


def match_orders(sales: DataFrame, orders: DataFrame, lake: Lake, checkpoint: str, wait: int = WAIT) -> DataFrame:
    """Run both streams over everything available now; returns all pairs decided so far.

    A run reads whole ingest batches of both streams, so start it after a batch has landed, and set no limit of files per trigger. A
    trigger that is replayed finds its pairs written. All sales of one order are in one state row.
    """
    def step(changed: DataFrame, epoch: int) -> None:
        before = max((v for v in lake.versions("stream", "match_progress") if v < epoch), default=None)
        since = None if before is None else lake.read("stream", "match_progress", before).first()[0]
        changed = changed.persist()
        now = changed.agg(F.max("latest")).first()[0]
        if now is not None:
            pairs = (changed.select("OrderId", "order_batch", F.explode("sales").alias("s"))
                     .groupBy("OrderId", "s.SaleId").agg(F.min("s.sale_batch").alias("sale_batch"), F.min("order_batch").alias("order_batch")))
            if before is not None:
                waiting = lake.read("stream", "waiting_sales", before).join(changed, "OrderId", "left_anti")
                pairs = pairs.unionByName(waiting, allowMissingColumns=True)
            now = max(now, since or now)
            lake.publish_once(decided(pairs, since, now, wait), "stream", "matched_sales", epoch)
            waits = (F.col("sale_batch") + wait > now) & F.col("order_batch").isNull()
            lake.publish_once(pairs.where(waits).select(*PAIR), "stream", "waiting_sales", epoch)
            lake.publish_once(changed.sparkSession.range(1).select(F.lit(now).cast("long").alias("latest")), "stream", "match_progress", epoch)
        changed.unpersist()

    run_available(arrivals(sales, orders).writeStream.outputMode("update").foreachBatch(step)
                  .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    return lake.read_all("stream", "matched_sales")

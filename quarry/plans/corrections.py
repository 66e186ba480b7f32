"""What later ingest batches changed, and how to take a bad one back."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.calendar import month_start, run_instant
from quarry.operators.dedupe import latest_per_key
from quarry.plans.silver import AUDIT, load_batch, silver_table, stamped, trusted, typed
from quarry.session import checkpoint_root, new_run_dir, use_utc
from quarry.sources.lake import Lake
from quarry.sources.tables import LINEAGE, ORDERS, SALES, Entity, read_bronze


# ---------------------------------------------------------------- restated months

def states(bronze: DataFrame, entity: Entity, prefix: str) -> DataFrame:
    """Each key's refined row after every batch that sent it, valid from ``<prefix>_from`` up to before ``<prefix>_to``.

    A key has at most one state per ingest batch, which bounds the window.
    """
    rows = latest_per_key(bronze, [entity.key, "_batch_id"], LINEAGE[1:], entity.payload)
    until = F.lead("_batch_id").over(Window.partitionBy(entity.key).orderBy("_batch_id"))
    return typed(rows, entity).select(*entity.columns, F.col("_batch_id").alias(f"{prefix}_from"), until.alias(f"{prefix}_to"))


def restatements(sales: DataFrame, orders: DataFrame) -> DataFrame:
    """Units per order month before and after each ingest batch that changed them, from bronze sales and orders.

    A sale adds its units to a month while its state and its order's state both hold: it enters with the later
    of their first batches and leaves with the earlier of their ends. So all batches are
    settled in one pass, without refining the tables once per batch.
    """
    sold = states(sales, SALES, "s").where("Quantity IS NOT NULL").select("OrderId", "Quantity", "s_from", "s_to")
    dated = states(orders, ORDERS, "o").where("Date IS NOT NULL").select("OrderId", month_start(F.col("Date")).alias("month"), "o_from", "o_to")
    both = (sold.join(dated, "OrderId")
            .select("month", "Quantity", F.greatest("s_from", "o_from").alias("enters"), F.least("s_to", "o_to").alias("leaves"))
            .where("leaves IS NULL OR enters < leaves"))
    moves = F.explode(F.array(F.struct(F.col("enters").alias("batch_id"), F.col("Quantity").alias("units")),
                              F.struct(F.col("leaves").alias("batch_id"), (-F.col("Quantity")).alias("units"))))
    changes = (both.select("month", moves.alias("m")).where("m.batch_id IS NOT NULL")
               .groupBy("m.batch_id", "month").agg(F.sum("m.units").alias("change")).where("change <> 0"))
    after = F.sum("change").over(Window.partitionBy("month").orderBy("batch_id"))
    return (changes.withColumn("units_after", after)
            .select("batch_id", "month", (F.col("units_after") - F.col("change")).alias("units_before"), "units_after", "change"))


def monthly_units_restatements(spark: SparkSession, root: str) -> DataFrame:
    """How each ingest batch restated the units sold of order months."""
    use_utc(spark)
    return restatements(read_bronze(spark, root, SALES), read_bronze(spark, root, ORDERS))


# ---------------------------------------------------------------- taking a batch back

def undo(lake: Lake, bronze: DataFrame, batch: int, now: dt.datetime) -> DataFrame:
    """Correct the silver sales in ``lake`` as though ``batch`` had never arrived; returns what changed.

    The batch's rows go to quarantine, which every later silver load leaves out. Only sales whose current row came with
    the batch are refined again, and only their partitions are rewritten. A second run finds none and changes nothing.
    """
    table = silver_table(lake, SALES)
    rows = trusted(lake, bronze, SALES).where(F.col("_batch_id") == batch)
    if not rows.isEmpty():
        lake.publish(rows, "quarantine", SALES.name)
    # The rows that change are stored first, as rewriting the table changes what it is read from.
    checkpoint_root(lake.spark)
    bad = table.read().where(F.col("_batch_id") == batch).checkpoint()
    # No later batch that was loaded has these sales, or its row would be the current one.
    before = trusted(lake, bronze, SALES).where(F.col("_batch_id") < batch).join(bad.select(SALES.key), SALES.key, "left_semi")
    earlier = stamped(before, SALES, now)
    earlier = (earlier.drop(AUDIT[0]).join(bad.select(SALES.key, AUDIT[0]), SALES.key)).checkpoint()
    touched = table.parts_of(bad)
    table.replace(touched, table.read(touched).where(F.col("_batch_id") != batch).unionByName(earlier))
    old = bad.select(SALES.key, F.struct(*SALES.payload).alias("old"))
    new = earlier.select(SALES.key, F.struct(*SALES.payload).alias("new"))
    return (old.join(new, SALES.key, "left").where(~F.col("old").eqNullSafe(F.col("new")))
            .select(SALES.key, F.when(F.col("new").isNull(), "removed").otherwise("reverted").alias("action"),
                    *[F.col("new").getField(c).alias(c) for c in SALES.payload]))


def undo_batch(spark: SparkSession, root: str, batch: int = 26, lake: Lake | None = None, now: dt.datetime | None = None) -> DataFrame:
    """Sales removed or reverted by taking back one ingest batch; loads the silver sales first where they don't exist yet."""
    use_utc(spark)
    lake, now = lake or Lake(spark, new_run_dir(spark, "undo-batch")), now or run_instant()
    bronze = read_bronze(spark, root, SALES)
    if not silver_table(lake, SALES).exists():
        load_batch(lake, bronze, SALES, now)
    return undo(lake, bronze, batch, now)

"""Silver layer: one current, typed row per key for each retail entity.

The survivor of a key is its latest bronze row: greatest ``_batch_id``, then
``_ingested_at``, then ``_source_file``, then payload in table order, nulls
lowest. The silver table stores these three lineage columns beside the payload
so that an upsert only replaces a row with a newer one: loading the batches one
at a time in any order, replaying a batch, or loading everything at once all
give the same rows.

``refined`` is the pure DataFrame form that the reports build on; the silver
jobs keep a table with insert and update audit stamps.

A silver table is partitioned by a hash of its key, and a load rewrites only the
partitions that its batch has keys of (``quarry.sources.keyed``). Rows of these partitions and
of the batch are put together, and each key keeps its latest row: one shuffle, no join.
Batches that were set aside in quarantine are left out of every load, and so is the personal data of erased customers.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.calendar import audit_stamp, run_instant
from quarry.functions.parsing import iso_date, percent_text
from quarry.operators.dedupe import latest_per_key
from quarry.session import new_run_dir, use_utc
from quarry.sources.keyed import KeyedTable
from quarry.sources.lake import Lake
from quarry.sources.tables import COUNTRIES, CUSTOMERS, LINEAGE, ORDERS, PRODUCTS, SALES, Entity, read_bronze

AUDIT = ("InsertedDatetime", "UpdatedDatetime")
SECTOR_SHARES = ("Agriculture", "Industry", "Service")
PERSONAL = ("Email", "Name", "Address", "City", "Phone")


def latest_rows(bronze: DataFrame, entity: Entity) -> DataFrame:
    """Latest raw row per non-null key, with its lineage columns."""
    return latest_per_key(bronze, entity.key, LINEAGE, entity.payload)


def typed(df: DataFrame, entity: Entity) -> DataFrame:
    """Cast the text columns that silver stores typed: order dates and sector shares."""
    if entity is ORDERS:
        return df.withColumn("Date", iso_date(F.col("Date")))
    if entity is COUNTRIES:
        return df.withColumns({c: percent_text(F.col(c)) for c in SECTOR_SHARES})
    return df


def refine(bronze: DataFrame, entity: Entity) -> DataFrame:
    """Key plus typed payload of each key's latest row (no lineage, no audit columns)."""
    return typed(latest_rows(bronze, entity), entity).select(*entity.columns)


def refined(spark: SparkSession, root: str, entity: Entity) -> DataFrame:
    """The refined table of ``entity`` computed from its bronze table under ``root``."""
    return refine(read_bronze(spark, root, entity), entity)


def silver_table(lake: Lake, entity: Entity) -> KeyedTable:
    return KeyedTable(lake, "silver", entity.name, entity.key)


def without_erased(lake: Lake, customers: DataFrame) -> DataFrame:
    """Customer rows of any layer, with nulls for the personal data of the customers on the lake's list of erased ones."""
    if not lake.exists("privacy", "erased_customers"):
        return customers
    gone = lake.read_all("privacy", "erased_customers").select(CUSTOMERS.key).distinct().withColumn("_gone", F.lit(True))
    return customers.join(gone, CUSTOMERS.key, "left").select(
        *[F.when(F.col("_gone").isNull(), F.col(c)).alias(c) if c in PERSONAL else F.col(c) for c in customers.columns])


def trusted(lake: Lake, bronze: DataFrame, entity: Entity) -> DataFrame:
    """Bronze rows as loads take them: without batches set aside in quarantine and personal data of erased customers."""
    if entity is CUSTOMERS:
        bronze = without_erased(lake, bronze)
    if not lake.exists("quarantine", entity.name):
        return bronze
    aside = lake.read_all("quarantine", entity.name).select("_batch_id").distinct()
    return bronze.join(aside, "_batch_id", "left_anti").select(*bronze.columns)


def stamped(batch: DataFrame, entity: Entity, now: dt.datetime) -> DataFrame:
    """A batch's latest rows as the silver table holds them, inserted and updated ``now``."""
    stamp = audit_stamp(now)
    return (typed(latest_rows(batch, entity), entity)
            .select(*entity.columns, *LINEAGE, stamp.alias(AUDIT[0]), stamp.alias(AUDIT[1])))


def upserted(current: DataFrame, batch: DataFrame, entity: Entity, now: dt.datetime) -> DataFrame:
    """``current`` silver rows after one bronze batch: each key's latest row of both.

    Where lineage and payload are equal the current row stays, so a replayed or older batch changes
    nothing. Updated rows keep their insert stamp and take the run's update stamp.
    """
    held = current.select(entity.key, F.struct(*LINEAGE, *entity.payload, F.lit(True).alias("_held"), *AUDIT).alias("_old"))
    sent = batch.where(F.col(entity.key).isNotNull()).select(entity.key, F.struct(*LINEAGE, *entity.payload).alias("_new"))
    # One grouping finds the batch's latest row and puts it beside the current one.
    both = held.unionByName(sent, allowMissingColumns=True).groupBy(entity.key).agg(F.max("_old").alias("_old"), F.max("_new").alias("_new"))
    both = typed(both.select(entity.key, "_old", F.col("_new").isNotNull().alias("_sent"), "_new.*"), entity)
    stamp = audit_stamp(now)
    new = F.struct(*LINEAGE, *entity.payload, F.lit(False).alias("_held"), stamp.alias(AUDIT[0]), stamp.alias(AUDIT[1]))
    latest = both.select(entity.key, "_old", F.greatest("_old", F.when(F.col("_sent"), new)).alias("_r"))
    return latest.select(entity.key, *[F.col("_r")[c].alias(c) for c in (*entity.payload, *LINEAGE)],
                         F.coalesce(F.col("_old")[AUDIT[0]], F.col("_r")[AUDIT[0]]).alias(AUDIT[0]), F.col("_r")[AUDIT[1]].alias(AUDIT[1]))


def load_batch(lake: Lake, batch: DataFrame, entity: Entity, now: dt.datetime, parts: int | None = None) -> None:
    """Create the silver table from ``batch`` on first load, else upsert it into the partitions that it has keys of."""
    table, batch = silver_table(lake, entity), trusted(lake, batch, entity)
    if not table.exists():
        table.create(stamped(batch, entity, now), parts, dealt=True)
        return
    touched = table.parts_of(batch)
    table.replace(touched, upserted(table.read(touched), batch, entity, now), dealt=True)


def silver_job(spark: SparkSession, root: str, entity: Entity, lake: Lake | None = None,
               now: dt.datetime | None = None, first_batches_through: int = 26) -> DataFrame:
    """Refine ``entity`` into silver in two loads: a first load, then an upsert of the later batches.

    Returns the payload and audit columns of the table, which the catalog shows as ``silver.<entity>``.
    """
    use_utc(spark)
    now = now or run_instant()
    lake = lake or Lake(spark, new_run_dir(spark, f"silver-{entity.name}"))
    bronze = read_bronze(spark, root, entity)
    load_batch(lake, bronze.where(F.col("_batch_id") <= first_batches_through), entity, now)
    load_batch(lake, bronze.where(F.col("_batch_id") > first_batches_through), entity, now)
    return spark.read.table(silver_table(lake, entity).publish_view()).select(*entity.columns, *AUDIT)


def silver_customers(spark: SparkSession, root: str) -> DataFrame:
    """Current row per customer, upserted batch after batch into silver customers."""
    return silver_job(spark, root, CUSTOMERS)


def silver_orders(spark: SparkSession, root: str) -> DataFrame:
    """Current row per order with a typed order date."""
    return silver_job(spark, root, ORDERS)


def silver_products(spark: SparkSession, root: str) -> DataFrame:
    """Current row per product."""
    return silver_job(spark, root, PRODUCTS)


def silver_sales(spark: SparkSession, root: str) -> DataFrame:
    """Current row per sale; the largest refinement, keyed on the evenly spread SaleId."""
    return silver_job(spark, root, SALES)


def silver_countries(spark: SparkSession, root: str) -> DataFrame:
    """Current row per country name, with the three sector shares parsed to numbers."""
    return silver_job(spark, root, COUNTRIES)

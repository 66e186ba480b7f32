"""The whole retail pipeline in one run: landed files to bronze, silver and gold.

1. Bronze: the file stream ingests landed JSON files not read before
   (``quarry.streaming.bronze``); every key lands as text.
2. Silver: for each entity, the bronze micro-batches newer than the last one
   silver has seen are cast to the entity's types and upserted
   (``quarry.plans.silver``); a rerun with nothing new publishes nothing.
3. Gold: the monthly best-seller report is rebuilt from silver and published,
   keeping the columns of earlier versions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.calendar import audit_stamp, run_instant
from quarry.plans.gold import top_product_by_month
from quarry.plans.silver import load_batch, silver_table
from quarry.session import use_utc
from quarry.sources.lake import Lake
from quarry.sources.tables import COUNTRIES, CUSTOMERS, ORDERS, PRODUCTS, SALES, Entity
from quarry.streaming import bronze

# Bronze types of every retail column (landed JSON arrives as text).
COLUMN_TYPES = {
    "CustomerId": "bigint", "Email": "string", "Name": "string", "Active": "boolean", "Address": "string",
    "City": "string", "Country": "string", "Phone": "string", "OrderId": "bigint", "Date": "string",
    "ProductId": "bigint", "ManufacturedCountry": "string", "WeightGrams": "bigint", "SaleId": "bigint",
    "Quantity": "bigint", "Currency": "string", "Region": "string", "Population": "bigint", "Area_sq_mi": "bigint",
    "GDP_per_capita": "bigint", "Agriculture": "string", "Industry": "string", "Service": "string",
}
DOUBLE_MEASURES = ("Pop_Density_per_sq_mi", "Coastline_coast_per_area_ratio", "Net_migration",
                   "Infant_mortality_per_1000_births", "Literacy_percent", "Phones_per_1000", "Arable_percent",
                   "Crops_percent", "Other_percent", "Climate", "Birthrate", "Deathrate")
ENTITY_ORDER = (CUSTOMERS, ORDERS, PRODUCTS, SALES, COUNTRIES)


def column_type(name: str) -> str:
    return "double" if name in DOUBLE_MEASURES else COLUMN_TYPES.get(name, "string")


def typed_bronze(raw: DataFrame, entity: Entity) -> DataFrame:
    """An entity's text bronze rows with its columns cast to their types (missing keys are null)."""
    have = set(raw.columns)
    cols = [(F.col(c).try_cast(column_type(c)) if c in have else F.lit(None).cast(column_type(c))).alias(c)
            for c in entity.columns]
    return raw.select(*cols, "_batch_id", "_ingested_at", "_source_file")


def refresh_silver(spark: SparkSession, bronze_root: str, lake: Lake, entity: Entity, now: dt.datetime) -> None:
    """Upsert the bronze batches that silver has not seen yet."""
    if not Lake(spark, bronze_root).exists("bronze", entity.name):
        return
    raw, table = bronze.read_bronze_entity(spark, bronze_root, entity.name), silver_table(lake, entity)
    seen = table.read().agg(F.max("_batch_id")).first()[0] if table.exists() else None
    batch = typed_bronze(raw if seen is None else raw.where(F.col("_batch_id") > seen), entity)
    if seen is None or not batch.isEmpty():
        load_batch(lake, batch, entity, now)


def run_pipeline(spark: SparkSession, landing_pattern: str, root: str, checkpoint: str,
                 now: dt.datetime | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run bronze, silver and gold once over whatever has landed; returns the gold report."""
    use_utc(spark)
    now = now or run_instant()
    bronze_root = f"{root}/bronze"
    bronze.ingest_bronze(spark, landing_pattern, bronze_root, checkpoint, max_files_per_trigger)
    lake = Lake(spark, f"{root}/lake")
    for entity in ENTITY_ORDER:
        refresh_silver(spark, bronze_root, lake, entity, now)
    sales, orders, products = (silver_table(lake, e).read().select(*e.columns) for e in (SALES, ORDERS, PRODUCTS))
    report = top_product_by_month(sales, orders, products).withColumn("InsertedDatetime", audit_stamp(now))
    version = lake.publish_keep_columns(report, "gold", "top_sold_products")
    return lake.read("gold", "top_sold_products", version)

"""Reading the raw tables of the lakehouse, and the entity specs of the retail model.

Every raw table is a Parquet dataset named ``<root>/<name>.parquet``. Readers
select the columns a job needs right at the scan, so that the Parquet reader
prunes the rest (``ReadSchema`` in the plan) and filters reach the row groups.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

# Lineage columns that the bronze ingest adds to every entity row.
LINEAGE = ("_batch_id", "_ingested_at", "_source_file")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, columns: list[str] | tuple[str, ...] | None = None) -> DataFrame:
    """Read one raw table, keeping only ``columns`` when given."""
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df


@dataclass(frozen=True)
class Entity:
    """One retail entity: its bronze table, key and payload columns in table order."""

    name: str
    bronze: str
    key: str
    payload: tuple[str, ...]

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.key, *self.payload)


CUSTOMERS = Entity("customers", "bronze_customers", "CustomerId",
                   ("Email", "Name", "Active", "Address", "City", "Country", "Phone"))
ORDERS = Entity("orders", "bronze_orders", "OrderId", ("CustomerId", "Date"))
PRODUCTS = Entity("products", "bronze_products", "ProductId", ("Name", "ManufacturedCountry", "WeightGrams"))
SALES = Entity("sales", "bronze_sales", "SaleId", ("OrderId", "ProductId", "Quantity"))
COUNTRIES = Entity("countries", "bronze_countries", "Country", (
    "Currency", "Name", "Region", "Population", "Area_sq_mi", "Pop_Density_per_sq_mi",
    "Coastline_coast_per_area_ratio", "Net_migration", "Infant_mortality_per_1000_births", "GDP_per_capita",
    "Literacy_percent", "Phones_per_1000", "Arable_percent", "Crops_percent", "Other_percent", "Climate",
    "Birthrate", "Deathrate", "Agriculture", "Industry", "Service"))

ENTITIES = {e.name: e for e in (CUSTOMERS, ORDERS, PRODUCTS, SALES, COUNTRIES)}

# The raw tables of the lakehouse, in load-check order.
RAW_TABLES = ("bronze_sales", "bronze_orders", "bronze_customers", "bronze_products", "bronze_countries",
              "landed_json", "book_changes", "customer_profiles", "daily_prices", "product_feed", "salary_history")


def read_bronze(spark: SparkSession, root: str, entity: Entity, with_lineage: bool = True) -> DataFrame:
    cols = list(entity.columns) + (list(LINEAGE) if with_lineage else [])
    return read_table(spark, root, entity.bronze, cols)

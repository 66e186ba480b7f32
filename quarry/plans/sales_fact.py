"""One wide row per sale, with its order, customer, product and region, kept up to date batch by batch."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.calendar import run_instant
from quarry.plans.silver import load_batch, silver_table
from quarry.session import new_run_dir, use_utc
from quarry.sources.keyed import PART, KeyedTable
from quarry.sources.lake import Lake
from quarry.sources.tables import COUNTRIES, CUSTOMERS, ENTITIES, ORDERS, PRODUCTS, SALES, Entity, read_bronze

# The column of the wide table that holds each entity's key; orders are found by the partition alone.
KEYS = {SALES: "SaleId", CUSTOMERS: "CustomerId", PRODUCTS: "ProductId", COUNTRIES: "ManufacturedCountry"}


def widen(sales: DataFrame, table: Callable[[Entity], DataFrame]) -> DataFrame:
    """``sales`` with the values looked up through their keys; no sale is dropped, and unknown keys give nulls.

    The rows come out dealt by OrderId, as the wide table keeps them.
    """
    orders = table(ORDERS).select("OrderId", F.col("Date").alias("OrderDate"), "CustomerId")
    customers = table(CUSTOMERS).select("CustomerId", F.col("Country").alias("CustomerCountry"))
    products = table(PRODUCTS).select("ProductId", F.col("Name").alias("ProductName"), "ManufacturedCountry")
    regions = table(COUNTRIES).select(F.col("Country").alias("ManufacturedCountry"), "Region")
    # Customers join the orders first, as these are fewer than the sales. Countries are few, so regions come last, without a shuffle.
    return (sales.select(*SALES.columns).join(products, "ProductId", "left")
            .repartition("OrderId").join(orders.join(customers, "CustomerId", "left"), "OrderId", "left")
            .join(F.broadcast(regions), "ManufacturedCountry", "left")
            .select("SaleId", "OrderId", "ProductId", "Quantity", "OrderDate", "CustomerId", "CustomerCountry",
                    "ProductName", "ManufacturedCountry", "Region"))


def fact_table(lake: Lake) -> KeyedTable:
    """The wide table, partitioned by order: the look-up of orders, the largest one, leaves the rows as they are written."""
    return KeyedTable(lake, "gold", "sales_fact_by_order", ORDERS.key)


def load(lake: Lake, batch: Callable[[Entity], DataFrame], now: dt.datetime) -> None:
    """Bring one or more ingest batches of all five entities into the wide table.

    The refined tables are brought up to date first. Then the partitions are found that hold sales which the batch sent,
    or whose order, customer, product or country it sent; their sales are looked up again, and no other partition is rewritten.
    A sale that moved to another order may show twice or not at all while the catalog moves the partitions of both orders.
    """
    def current(entity: Entity) -> DataFrame:
        return silver_table(lake, entity).read()

    for entity in ENTITIES.values():
        load_batch(lake, batch(entity), entity, now)
    table = fact_table(lake)
    if not table.exists():
        table.create(widen(current(SALES), current), dealt=True)
        return
    touched = table.parts_of(batch(SALES).select("OrderId").union(batch(ORDERS).select("OrderId")), with_null=True)
    for entity, column in KEYS.items():
        # Partitions that are rewritten anyway needn't be searched.
        if rest := sorted(set(range(table.parts())) - set(touched)):
            sent = batch(entity).select(F.col(entity.key).alias(column)).distinct()
            touched += table.parts_of(table.read(rest).join(sent, column, "left_semi"), with_null=True)
    sales = table.with_part(current(SALES)).where(F.col(PART).isin(touched))
    table.replace(touched, widen(sales, current), dealt=True)


def sales_fact(spark: SparkSession, root: str, lake: Lake | None = None, now: dt.datetime | None = None,
               first_batches_through: int = 26) -> DataFrame:
    """The wide sales table after a first load and an update with the later batches."""
    use_utc(spark)
    lake, now = lake or Lake(spark, new_run_dir(spark, "sales-fact")), now or run_instant()
    for wanted in (F.col("_batch_id") <= first_batches_through, F.col("_batch_id") > first_batches_through):
        load(lake, lambda entity, wanted=wanted: read_bronze(spark, root, entity).where(wanted), now)
    return fact_table(lake).read()

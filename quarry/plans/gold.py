"""Gold layer: reporting tables built from the refined entities.

Joins on ``ProductId`` meet the skewed best-selling product, so sales are
aggregated per product (or per month and product) before they are joined to
products: the partial aggregate collapses the hot key on the map side and the
join then sees one row per product. "Top with ties" is a ``rank() == 1``
filter that Spark limits per group on the map side, so only each task's local
leaders cross the network.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.calendar import audit_stamp, month_start, month_year, run_instant
from quarry.operators.ranking import top_ties
from quarry.plans.silver import load_batch, refined, silver_table
from quarry.session import checkpoint_root, new_run_dir, use_utc
from quarry.sources.keyed import KeyedTable
from quarry.sources.lake import Lake
from quarry.sources.tables import ORDERS, PRODUCTS, SALES, read_bronze


def top_product_by_month(sales: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Per order month, the product names sold on the most sale rows, ties kept."""
    dated = orders.where(F.col("Date").isNotNull()).select("OrderId", month_start(F.col("Date")).alias("month"))
    per_product = (sales.select("OrderId", "ProductId").join(dated, "OrderId")
                   .groupBy("month", "ProductId").agg(F.count(F.lit(1)).alias("n")))
    per_name = (per_product.join(products.select("ProductId", "Name"), "ProductId")
                .groupBy("month", "Name").agg(F.sum("n").alias("total_sales")))
    best = top_ties(per_name, ["month"], "total_sales")
    return best.select(month_year(F.col("month")).alias("Order_MonthYear"), "Name", "total_sales")


def top_customers(orders: DataFrame, k: int = 5) -> DataFrame:
    """The k customers with the most orders; ties broken by the smaller id."""
    counts = orders.where(F.col("CustomerId").isNotNull()).groupBy("CustomerId").agg(F.count(F.lit(1)).alias("order_count"))
    return counts.orderBy(F.desc("order_count"), F.asc("CustomerId")).limit(k)


def order_values(orders: DataFrame, sales: DataFrame) -> DataFrame:
    """Each order with its units: the sum of its sales' quantities, 0 when none."""
    units = sales.where(F.col("OrderId").isNotNull()).groupBy("OrderId").agg(F.sum("Quantity").alias("units"))
    return orders.join(units, "OrderId", "left").withColumn("units", F.coalesce("units", F.lit(0)))


def avg_order_value(orders: DataFrame, sales: DataFrame) -> DataFrame:
    """Per customer: number of orders and the mean units per order."""
    vals = order_values(orders.where(F.col("CustomerId").isNotNull()), sales)
    return vals.groupBy("CustomerId").agg(F.count(F.lit(1)).alias("order_count"),
                                          F.avg(F.col("units").cast("double")).alias("avg_order_value"))


def top_countries(products: DataFrame, k: int = 3) -> DataFrame:
    """The k manufacturing countries with the most products; ties by the smaller name."""
    counts = (products.where(F.col("ManufacturedCountry").isNotNull()).groupBy("ManufacturedCountry")
              .agg(F.count(F.lit(1)).alias("product_count")))
    return counts.orderBy(F.desc("product_count"), F.asc("ManufacturedCountry")).limit(k)


def _publish(spark: SparkSession, df: DataFrame, table: str, lake: Lake | None, keep_columns: bool = False) -> DataFrame:
    lake = lake or Lake(spark, new_run_dir(spark, f"gold-{table}"))
    version = lake.publish_keep_columns(df, "gold", table) if keep_columns else lake.publish(df, "gold", table)
    return lake.spark.read.table(lake.register("gold", table, version))


def gold_top_product_by_month(spark: SparkSession, root: str, now: dt.datetime | None = None, lake: Lake | None = None) -> DataFrame:
    """The flagship report: per order month, the best-selling product names, written to gold.

    In a lake that holds earlier versions of the report, columns that only those have are kept, as nulls.
    """
    use_utc(spark)
    now = now or run_instant()
    report = top_product_by_month(refined(spark, root, SALES), refined(spark, root, ORDERS), refined(spark, root, PRODUCTS))
    return _publish(spark, report.withColumn("InsertedDatetime", audit_stamp(now)), "top_sold_products", lake, keep_columns=True)


def gold_top_customers(spark: SparkSession, root: str, lake: Lake | None = None) -> DataFrame:
    """The five customers with the most refined orders, written to gold."""
    use_utc(spark)
    return _publish(spark, top_customers(refined(spark, root, ORDERS)), "top_customers", lake)


def gold_avg_order_value(spark: SparkSession, root: str, lake: Lake | None = None) -> DataFrame:
    """Average units per order for each customer, written to gold."""
    use_utc(spark)
    return _publish(spark, avg_order_value(refined(spark, root, ORDERS), refined(spark, root, SALES)), "avg_order_value", lake)


def gold_top_countries(spark: SparkSession, root: str, lake: Lake | None = None) -> DataFrame:
    """The three manufacturing countries with the most products, written to gold."""
    use_utc(spark)
    return _publish(spark, top_countries(refined(spark, root, PRODUCTS)), "top_countries", lake)


# ---------------------------------------------------------------- sales per product, kept up to date

def product_totals(lake: Lake) -> KeyedTable:
    """Sale rows, units and rows with a quantity per product."""
    return KeyedTable(lake, "gold", "product_totals", "ProductId")


def _signed(sales: DataFrame, sign: int) -> DataFrame:
    known = F.col("Quantity").isNotNull().cast("long")
    return sales.where("ProductId IS NOT NULL").select(
        "ProductId", F.lit(sign).cast("long").alias("sales"), (sign * F.coalesce("Quantity", F.lit(0))).alias("units"), (sign * known).alias("known"))


def _summed(changes: DataFrame) -> DataFrame:
    return changes.groupBy("ProductId").agg(*[F.sum(c).alias(c) for c in ("sales", "units", "known")])


def load_sales(lake: Lake, batch: DataFrame, now: dt.datetime) -> None:
    """Upsert a bronze batch into the silver sales and bring the totals per product up to date.

    What the batch's sales counted before is subtracted and what they count now is added, so the work follows
    the batch, not the whole table.
    """
    silver, totals = silver_table(lake, SALES), product_totals(lake)
    if not totals.exists():
        load_batch(lake, batch, SALES, now)
        totals.create(_summed(_signed(silver.read(), 1)))
        return
    checkpoint_root(lake.spark)
    sent = batch.select(SALES.key).where("SaleId IS NOT NULL").distinct()
    touched = silver.parts_of(sent)
    # Stored, as the load below changes what is read here.
    before = _summed(_signed(silver.read(touched).join(sent, SALES.key, "left_semi"), -1)).checkpoint()
    load_batch(lake, batch, SALES, now)
    after = _summed(_signed(silver.read(touched).join(sent, SALES.key, "left_semi"), 1))
    changes = _summed(before.unionByName(after)).where("sales <> 0 OR units <> 0 OR known <> 0").checkpoint()
    moved = totals.parts_of(changes)
    totals.replace(moved, _summed(totals.read(moved).unionByName(changes)).where("sales > 0"))


def gold_sales_per_product(spark: SparkSession, root: str, lake: Lake | None = None, now: dt.datetime | None = None,
                           first_batches_through: int = 26) -> DataFrame:
    """Sale count and total quantity per product with its name, kept up to date through a first load and a later one."""
    use_utc(spark)
    lake, now = lake or Lake(spark, new_run_dir(spark, "gold-sales_per_product")), now or run_instant()
    bronze = read_bronze(spark, root, SALES)
    load_sales(lake, bronze.where(F.col("_batch_id") <= first_batches_through), now)
    load_sales(lake, bronze.where(F.col("_batch_id") > first_batches_through), now)
    names = refined(spark, root, PRODUCTS).select("ProductId", "Name")
    report = product_totals(lake).read().join(names, "ProductId", "left").select(
        "ProductId", "Name", F.col("sales").alias("sale_count"), F.when(F.col("known") > 0, F.col("units")).alias("total_quantity"))
    return _publish(spark, report, "sales_per_product", lake)

"""Exports, landing appends, format round trips and file-layout rewrites over the raw tables.

Every job writes below a fresh run folder and returns what a reader of the
written files sees, so the result checks the write itself.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.layout import TARGET_FILE_BYTES, bytes_per_row, clustered, compacted, evenly_sized, table_size
from quarry.plans.silver import refined
from quarry.session import checkpoint_root, new_run_dir, use_utc
from quarry.sources import files
from quarry.sources.lake import Lake
from quarry.sources.tables import CUSTOMERS, SALES, read_table

FEED_SCHEMA = ("product_id bigint, sku string, name string, description string, price double, retail_price double, "
               "category string, category_id string, brand string, child_sku string, child_price string, "
               "color_swatches string, rating_avg double, rating_count bigint, inventory_count bigint, "
               "date_created string")
CUSTOMER_EXPORT_SCHEMA = ("CustomerId bigint, Email string, Name string, Active boolean, Address string, City string, "
                          "Country string, Phone string")
ORDER_TEXT_SCHEMA = "OrderId bigint, CustomerId bigint, Date string"


def export_product_feed_csv(spark: SparkSession, root: str, lake: Lake | None = None) -> DataFrame:
    """The product feed as one CSV file with a header, published as the export's next version."""
    lake = lake or Lake(spark, new_run_dir(spark, "export-feed"))
    feed = read_table(spark, root, "product_feed")
    path = lake.publish_with(lambda p: files.write_csv(feed, p, single_file=True), "exports", "product_feed_csv")
    return files.read_written_csv(spark, path, FEED_SCHEMA)


def export_customers_json_gzip(spark: SparkSession, root: str, lake: Lake | None = None) -> DataFrame:
    """Refined customers as gzip-compressed JSON lines, published as the export's next version."""
    use_utc(spark)
    lake = lake or Lake(spark, new_run_dir(spark, "export-customers"))
    customers = refined(spark, root, CUSTOMERS)
    path = lake.publish_with(lambda p: files.write_json(customers, p, compression="gzip"), "exports", "customers_json")
    return files.read_json(spark, path, schema=CUSTOMER_EXPORT_SCHEMA)


def append_landing_batches(spark: SparkSession, root: str, batches=(1, 2)) -> DataFrame:
    """Append order batches one after another to one JSON landing folder and read it back."""
    landing = f"{new_run_dir(spark, 'landing-append')}/orders"
    orders = read_table(spark, root, "bronze_orders", ["OrderId", "CustomerId", "Date", "_batch_id"])
    for b in batches:
        files.write_json(orders.where(F.col("_batch_id") == b).drop("_batch_id"), landing, append=True)
    return files.read_json(spark, landing, schema=ORDER_TEXT_SCHEMA)


def export_text_lines(spark: SparkSession, root: str) -> DataFrame:
    """Each product row as one ', '-joined text line, written to a new location (never overwritten)."""
    path = f"{new_run_dir(spark, 'text-lines')}/products"
    products = read_table(spark, root, "bronze_products", ["ProductId", "Name", "ManufacturedCountry", "WeightGrams"])
    files.write_text_lines(products, ["ProductId", "Name", "ManufacturedCountry", "WeightGrams"], path)
    return files.read_text(spark, path)


def orc_roundtrip(spark: SparkSession, root: str, batch: int = 7) -> DataFrame:
    """Bronze orders written as ORC and read back for one batch, the filter pushed into the ORC scan."""
    use_utc(spark)
    path = f"{new_run_dir(spark, 'orc')}/orders"
    files.write_orc(read_table(spark, root, "bronze_orders"), path)
    return files.read_orc(spark, path).where(F.col("_batch_id") == batch)


def compact_files(spark: SparkSession, root: str, target_bytes: int = TARGET_FILE_BYTES, lake: Lake | None = None) -> DataFrame:
    """Bronze sales with its small files rewritten as files near ``target_bytes``; files that are large enough stay.

    The new files go to a folder of their own. Once they are complete, the list of files that make up the table is published.
    """
    lake = lake or Lake(spark, new_run_dir(spark, "compact"))
    small, stay = compacted(read_table(spark, root, "bronze_sales"), target_bytes)
    if not small.isEmpty():
        small.write.parquet(folder := f"{lake.root}/bronze/sales-{uuid.uuid4().hex[:12]}")
        stay = [*stay, *spark.read.parquet(folder).inputFiles()]
    lake.publish(spark.range(1).select(F.explode(F.lit(stay)).alias("file")), "bronze", "sales_files")
    return spark.read.parquet(*[r["file"] for r in lake.read("bronze", "sales_files").collect()])


def zorder_cluster(spark: SparkSession, root: str, target_bytes: int = TARGET_FILE_BYTES,
                   min_files: int = 16) -> DataFrame:
    """Bronze sales rewritten clustered on ProductId and OrderId (Z-order), published as a new version.

    Files follow the target size, with at least ``min_files``: a power of four,
    so that the Z-curve halves each of the two columns equally often.
    """
    lake = Lake(spark, new_run_dir(spark, "zorder"))
    sales = read_table(spark, root, "bronze_sales")
    _, size = table_size(sales)
    n = max(min_files, -(-size // target_bytes))
    lake.publish(clustered(sales, ["ProductId", "OrderId"], n, tiebreak="SaleId"), "bronze", "sales_clustered")
    return lake.read("bronze", "sales_clustered")


def sized_write(spark: SparkSession, root: str, target_bytes: int = TARGET_FILE_BYTES, lake: Lake | None = None) -> DataFrame:
    """Refined sales written as files of about ``target_bytes`` despite the skewed best-selling product."""
    use_utc(spark)
    lake = lake or Lake(spark, new_run_dir(spark, "sized"))
    checkpoint_root(spark)
    sales = refined(spark, root, SALES).checkpoint()
    row_bytes = bytes_per_row(sales, f"{lake.root}/_samples/{uuid.uuid4().hex[:12]}")
    lake.publish(evenly_sized(sales, row_bytes, target_bytes), "silver", "sales_sized")
    return lake.read("silver", "sales_sized")

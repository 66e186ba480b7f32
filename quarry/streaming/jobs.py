"""Streaming jobs of the lakehouse: running counts over sales and the book feed, and the change stream."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.lake import Lake
from quarry.streaming.aggregates import run_complete, running_aggregate
from quarry.streaming.cdc import apply_changes_stream

SALES_SCHEMA = ("SaleId long, OrderId long, ProductId long, Quantity long, "
                "_source_file string, _ingested_at timestamp, _batch_id long")
BOOK_CHANGE_SCHEMA = ("book_id string, title string, author string, category string, price string, "
                      "row_status string, row_time string, file_name string, line_no int")


def sales_stream(spark: SparkSession, sales_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Bronze sale rows as they arrive in Parquet files below ``sales_dir`` (partitioned by batch)."""
    r = spark.readStream.schema(SALES_SCHEMA)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(sales_dir)


def book_change_stream(spark: SparkSession, pattern: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Book change events as their JSON-lines files arrive (oldest first)."""
    r = spark.readStream.schema(BOOK_CHANGE_SCHEMA)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.json(pattern)


def units_per_product(spark: SparkSession, sales_dir: str, lake: Lake, checkpoint: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Running sale rows and units per product; the complete result is replaced on each trigger."""
    stream = sales_stream(spark, sales_dir, max_files_per_trigger)
    return running_aggregate(stream, ["ProductId"], [F.count(F.lit(1)).alias("sale_rows"), F.sum("Quantity").alias("units")],
                             lake, "stream", "units_per_product", checkpoint)


AUTHOR_COUNTS_SQL = """
SELECT author, count(*) AS book_count
FROM {view}
WHERE row_status = 'INSERT'
GROUP BY author
"""


def author_counts(spark: SparkSession, pattern: str, lake: Lake, checkpoint: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Running count of inserted books per author (every INSERT event counts), written in SQL.

    The change stream is registered as a temporary view and aggregated with
    ``spark.sql``; the result is a streaming DataFrame like any other.
    """
    view = f"book_change_events_{uuid.uuid4().hex[:8]}"
    book_change_stream(spark, pattern, max_files_per_trigger).createOrReplaceTempView(view)
    try:
        run_complete(spark.sql(AUTHOR_COUNTS_SQL.format(view=view)), lake, "stream", "author_counts", checkpoint)
    finally:
        spark.catalog.dropTempView(view)
    return lake.read("stream", "author_counts")


def catalogue_stream(spark: SparkSession, pattern: str, lake: Lake, checkpoint: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """The current book catalogue, maintained from change files as they arrive."""
    return apply_changes_stream(book_change_stream(spark, pattern, max_files_per_trigger), lake, checkpoint)


def orders_per_customer(spark: SparkSession, table: str, lake: Lake, checkpoint: str) -> DataFrame:
    """Running order count and latest ingest time per customer over the catalog table ``table``, read as a stream.

    Rows may be appended to the table at any time; each counts once. The table's folder must
    stay where it is, so this is for append-only tables, not for ones that move to a new folder with each version.
    """
    return running_aggregate(spark.readStream.table(table), ["CustomerId"],
                             [F.count(F.lit(1)).alias("total_orders"), F.max("_ingested_at").alias("last_ingested_at")],
                             lake, "stream", "orders_per_customer", checkpoint)

"""Personal data of customers who left: gone from tables and files, and not brought back by later loads."""

from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from quarry.functions.calendar import run_instant
from quarry.plans import customers, erasure, silver
from quarry.sources.lake import Lake
from quarry.sources.tables import CUSTOMERS, read_bronze


def emails_on_disk(folder):
    return {e for f in Path(folder).rglob("*.parquet") if "Email" in (t := pq.read_table(f, partitioning=None)).column_names
            for e in t["Email"].to_pylist()}


def test_erased_data_is_in_no_table_or_file_and_stays_out(spark, odd, scratch):
    lake, bronze, now = Lake(spark, scratch), read_bronze(spark, odd, CUSTOMERS), run_instant()
    customers.load_history(lake, bronze)
    found = erasure.erase_customers(spark, odd, lake, now)
    gone = silver.refine(bronze, CUSTOMERS).where("NOT Active").select("CustomerId")
    kept = {r[0] for r in bronze.join(gone, "CustomerId", "left_anti").select("Email").distinct().collect()} | {None}
    assert found.count() == bronze.count() and not gone.isEmpty()
    assert emails_on_disk(scratch) == kept

    tables = (erasure.raw_table(lake), silver.silver_table(lake, CUSTOMERS), customers.history_table(lake))
    versions = [t.version() for t in tables]
    assert erasure.erase(lake, now) == [] and [t.version() for t in tables] == versions

    silver.load_batch(lake, bronze, CUSTOMERS, now)         # the same data is sent again
    customers.load_history(lake, bronze)
    erasure.load_raw(lake, bronze.withColumn("_batch_id", F.col("_batch_id") + 100))
    assert tables[0].read().count() == 2 * bronze.count()
    assert emails_on_disk(scratch) == kept


def test_files_of_earlier_runs_are_named_not_deleted(spark, odd, scratch):
    bronze, now = read_bronze(spark, odd, CUSTOMERS), run_instant()
    silver.load_batch(Lake(spark, scratch), bronze, CUSTOMERS, now)
    left = erasure.erase(Lake(spark, scratch), now)
    assert left and all(Path(f.removeprefix("file:")).exists() for f in left)


def test_nobody_left(spark, scratch):
    rows = [(1, "a@x.org", True), (2, "b@x.org", None)]     # made up for the test
    table = spark.createDataFrame(rows, "CustomerId long, Email string, Active boolean").select(
        "*", *[F.lit("x").alias(c) for c in ("Name", "Address", "City", "Country", "Phone", "_source_file")],
        F.lit(1).cast("long").alias("_batch_id"), F.current_timestamp().alias("_ingested_at"))
    table.write.parquet(f"{scratch}/in/bronze_customers.parquet")
    assert erasure.erase_customers(spark, f"{scratch}/in").where("Email IS NOT NULL").count() == 2

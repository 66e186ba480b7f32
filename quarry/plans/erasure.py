"""Erasing the personal data of customers who have left, from every table that holds it.

The ids of erased customers go to a list that all later loads respect, so data that is sent again stays out. Then each
customer table rewrites the partitions that still hold such data, and the replaced files are deleted. A run
that stopped half-way is finished by the next one, and a run with nothing to erase changes nothing.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.calendar import run_instant
from quarry.plans.customers import history_table
from quarry.plans.silver import PERSONAL, load_batch, silver_table, trusted, without_erased
from quarry.session import new_run_dir, use_utc
from quarry.sources.keyed import KeyedTable
from quarry.sources.lake import Lake
from quarry.sources.tables import CUSTOMERS, read_bronze

RAW_COLUMNS = ("CustomerId", "Email", "Name", "Active", "Address", "City", "Country", "Phone", "_batch_id", "_source_file", "_ingested_at")


def raw_table(lake: Lake) -> KeyedTable:
    """All bronze rows of customers, copies and older rows too, in a form whose rows can be changed."""
    return KeyedTable(lake, "bronze", CUSTOMERS.name, CUSTOMERS.key)


def load_raw(lake: Lake, bronze: DataFrame) -> None:
    """Add the rows of ingest batches that came after those in the table."""
    table, rows = raw_table(lake), trusted(lake, bronze, CUSTOMERS).select(*RAW_COLUMNS)
    if not table.exists():
        table.create(rows)
        return
    last = table.read().agg(F.max("_batch_id")).first()[0]
    later = rows if last is None else rows.where(F.col("_batch_id") > last)
    touched = table.parts_of(later)
    table.replace(touched, table.read(touched).unionByName(later))


def record_leavers(lake: Lake, now: dt.datetime) -> None:
    """Put customers whose current row says that they are not active on the list, if they aren't there yet."""
    left = silver_table(lake, CUSTOMERS).read().where("NOT Active").select(CUSTOMERS.key)
    if lake.exists("privacy", "erased_customers"):
        left = left.join(lake.read_all("privacy", "erased_customers"), CUSTOMERS.key, "left_anti")
    if not left.isEmpty():
        lake.publish(left.withColumn("erased_at", F.lit(now)), "privacy", "erased_customers")


def erase(lake: Lake, now: dt.datetime) -> list[str]:
    """Erase the data of leavers from the bronze, silver and history tables of customers in ``lake``.

    Returns folders with replaced files that earlier runs wrote. They may hold erased data
    and are for the keeper of the storage to remove; files of this run are already gone.
    """
    record_leavers(lake, now)
    if not lake.exists("privacy", "erased_customers"):
        return []
    gone, left = lake.read_all("privacy", "erased_customers"), []
    for table in (raw_table(lake), silver_table(lake, CUSTOMERS), history_table(lake)):
        if table.exists():
            personal = reduce(lambda a, b: a | b, [F.col(c).isNotNull() for c in PERSONAL])
            touched = table.parts_of(table.read().where(personal).join(gone, CUSTOMERS.key, "left_semi"))
            table.replace(touched, without_erased(lake, table.read(touched)))
            left += table.drop_replaced()
    return left


def erase_customers(spark: SparkSession, root: str, lake: Lake | None = None, now: dt.datetime | None = None) -> DataFrame:
    """The bronze rows of customers after the erasure, one for each row of the table under ``root``."""
    use_utc(spark)
    lake, now = lake or Lake(spark, new_run_dir(spark, "erase-customers")), now or run_instant()
    bronze = read_bronze(spark, root, CUSTOMERS)
    load_raw(lake, bronze)
    load_batch(lake, bronze, CUSTOMERS, now)
    erase(lake, now)
    return raw_table(lake).read().select(*RAW_COLUMNS)

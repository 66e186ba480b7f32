"""Loads batch by batch, groups of customers, undone batches and forecasts."""

import datetime as dt

from pyspark.sql import functions as F

from quarry.functions.calendar import run_instant
from quarry.plans import corrections, customers, forecast, sales_fact, silver
from quarry.sources.lake import Lake
from quarry.sources.tables import CUSTOMERS, SALES, read_bronze


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_contacts_connect_customers_over_chains(spark):
    held = [(5, " A@x.org", None), (3, "a@X.org ", "1"), (9, None, " 1 "), (7, "", ""), (8, "", None), (2, "1", None), (5, "b@x.org", None),
            (4, "b@x.org", "2"), (4, "b@x.org", "2")]
    found = customers.contact_groups(spark.createDataFrame(held, "CustomerId long, Email string, Phone string"))
    assert rows(found) == [(2, 2, 1), (3, 3, 4), (4, 3, 4), (5, 3, 4), (7, 7, 1), (8, 8, 1), (9, 3, 4)]
    assert rows(customers.contact_groups(spark.createDataFrame([], "CustomerId long, Email string, Phone string"))) == []


def test_contact_groups_of_the_tables_match_union_find(spark, odd):
    table = read_bronze(spark, odd, CUSTOMERS)
    parent = {}

    def top(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for r in table.collect():
        for other in (("email", (r["Email"] or "").strip().lower()), ("phone", (r["Phone"] or "").strip())):
            top(r["CustomerId"])
            if other[1]:
                parent[top(other)] = top(r["CustomerId"])
    members = {}
    for x in [x for x in parent if isinstance(x, int)]:
        members.setdefault(top(x), []).append(x)
    want = sorted(((x, min(g), len(g)) for g in members.values() for x in g), key=str)
    assert rows(customers.contact_groups(table)) == want


def test_history_is_the_same_in_many_loads_and_ignores_repeated_batches(spark, odd, scratch):
    lake, bronze = Lake(spark, scratch), read_bronze(spark, odd, CUSTOMERS)
    for low, high in ((0, 10), (10, 30), (0, 10), (30, 60), (10, 30)):
        customers.load_history(lake, bronze.where((F.col("_batch_id") > low) & (F.col("_batch_id") <= high)))
    assert rows(customers.read_history(lake)) == rows(customers.customer_history(spark, odd))


def test_an_undone_batch_stays_out_of_later_loads(spark, odd, scratch):
    lake, bronze, now = Lake(spark, scratch), read_bronze(spark, odd, SALES), run_instant()
    table = silver.silver_table(lake, SALES)
    silver.load_batch(lake, bronze.where("_batch_id <= 40"), SALES, now)
    before = {r["SaleId"]: r["InsertedDatetime"] for r in table.read().collect()}
    changed = corrections.undo_batch(spark, odd, 26, lake, now + dt.timedelta(days=1)).count()
    assert changed > 0
    good = bronze.where("_batch_id <> 26")
    assert rows(table.read().select(*SALES.columns)) == rows(silver.refine(good.where("_batch_id <= 40"), SALES))
    assert all(before[r["SaleId"]] == r["InsertedDatetime"] for r in table.read().collect())
    assert corrections.undo_batch(spark, odd, 26, lake).isEmpty()
    # The bad batch comes again with the next load, and stays out.
    silver.load_batch(lake, bronze.where("_batch_id = 26 OR _batch_id > 40"), SALES, now)
    assert rows(table.read().select(*SALES.columns)) == rows(silver.refine(good, SALES))
    assert lake.read_all("quarantine", "sales").select("_batch_id").distinct().count() == 1


def test_wide_sales_are_the_same_in_one_load_and_in_three(spark, odd, scratch):
    lake = Lake(spark, scratch)
    for low, high in ((0, 5), (5, 40), (40, 60)):
        sales_fact.load(lake, lambda e, low=low, high=high: read_bronze(spark, odd, e).where((F.col("_batch_id") > low) & (F.col("_batch_id") <= high)),
                        sales_fact.run_instant())
    assert rows(sales_fact.fact_table(lake).read()) == rows(sales_fact.sales_fact(spark, odd, first_batches_through=100))


def test_wide_sales_follow_moved_sales_and_renamed_products(spark, odd, scratch):
    lake, now, when = Lake(spark, scratch), run_instant(), dt.datetime(2024, 1, 1)

    def load(number, **sent):
        def batch(entity):
            rows = [dict(zip(entity.columns, r, strict=False)) | {"_batch_id": number, "_ingested_at": when, "_source_file": "f"} for r in sent.get(entity.name, [])]
            return spark.createDataFrame(rows, read_bronze(spark, odd, entity).schema)
        sales_fact.load(lake, batch, now)
        return rows(sales_fact.fact_table(lake).read().select("SaleId", "OrderId", "CustomerId", "ProductName"))

    # Rows made up for this test.
    assert load(1, sales=[(1, 10, 5, 1), (2, None, 5, 1), (3, 12, 6, 1)], orders=[(10, 7, None), (11, 8, None)], products=[(5, "cup", None, None)]) == [
        (1, 10, 7, "cup"), (2, None, None, "cup"), (3, 12, None, None)]
    moved = [(1, 11, 8, "cup"), (2, 10, 7, "cup"), (3, 12, None, None)]
    assert load(2, sales=[(1, 11, 5, 1), (2, 10, 5, 1)]) == moved
    assert load(2, sales=[(1, 11, 5, 1), (2, 10, 5, 1)]) == moved
    assert load(3, products=[(5, "mug", None, None), (6, "jug", None, None)]) == [(1, 11, 8, "mug"), (2, 10, 7, "mug"), (3, 12, None, "jug")]
    assert load(4, sales=[(3, None, 6, 1)], orders=[(11, 9, None)]) == [(1, 11, 9, "mug"), (2, 10, 7, "mug"), (3, None, None, "jug")]


def test_loads_leave_rows_as_their_table_keeps_them(spark, odd, scratch):
    lake, now = Lake(spark, scratch), run_instant()
    sales_fact.load(lake, lambda e: read_bronze(spark, odd, e), now)
    silver_sales, wide = silver.silver_table(lake, SALES), sales_fact.fact_table(lake)
    merged = silver.upserted(silver_sales.read(), read_bronze(spark, odd, SALES), SALES, now)
    looked_up = sales_fact.widen(silver_sales.read(), lambda e: silver.silver_table(lake, e).read())
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        for table, found in ((silver_sales, merged), (wide, looked_up)):
            tasks = table.with_part(found).select("_part", F.spark_partition_id().alias("task")).distinct().collect()
            assert len(tasks) == len({r["_part"] for r in tasks}) > 1      # one task holds all of a partition, so writing needs no shuffle
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_forecast_beats_the_last_close(spark, data_root):
    found = forecast.next_close_forecast(spark, f"{data_root}/sf0.1")
    error = found.agg(*[F.sqrt(F.avg(F.pow(F.col(c) - F.col("next_close"), 2))) for c in ("prediction", "close")]).first()
    assert found.count() >= 1000 and error[0] < 0.95 * error[1]

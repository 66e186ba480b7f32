"""Writing that stops half-way or runs twice, and changes recorded in the salary history."""

import pytest
from pyspark.sql import functions as F

from quarry.functions.calendar import run_instant
from quarry.operators import history as H
from quarry.plans import gold, salary
from quarry.plans.silver import refine
from quarry.sources.lake import Lake
from quarry.sources.tables import SALES, read_bronze
from quarry.streaming.files import ingest_csv


def test_unfinished_attempts_are_never_read_and_block_nothing(spark, scratch):
    lake = Lake(spark, scratch)
    lake.publish(spark.range(3), "gold", "t")
    spark.range(100).write.parquet(lake.new_dir("gold", "t", 1))          # stopped before it was recorded
    assert lake.read("gold", "t").count() == 3
    assert lake.publish_once(spark.range(5), "gold", "t", 1)              # the batch is replayed
    assert not lake.publish_once(spark.range(5), "gold", "t", 1)          # and once more
    assert lake.read("gold", "t").count() == 5 and lake.read_all("gold", "t").count() == 8


def test_publishing_needs_no_success_marker(spark, scratch):
    spark.conf.set("spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    spark.conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        lake = Lake(spark, scratch)
        assert [lake.publish_once(spark.range(5), "bronze", "t", 0) for _ in range(2)] == [True, False]
        assert lake.read("bronze", "t").count() == 5
    finally:
        spark.conf.unset("spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs")
        spark.conf.unset("mapreduce.fileoutputcommitter.marksuccessfuljobs")


def _current(lake):
    hist = lake.read_all("history", "salary_changes")
    return H.as_of_version(hist, salary.SALARY, salary.last_version(hist)).select(*salary.STATE_COLUMNS)


@pytest.mark.parametrize("job", [salary.merge_upsert, salary.update_where, salary.delete_where])
def test_recorded_change_reads_back_as_the_returned_table(spark, sf001, scratch, job):
    lake = Lake(spark, scratch)
    new = job(spark, sf001, lake=lake).select(*salary.STATE_COLUMNS)
    assert new.exceptAll(_current(lake)).isEmpty() and _current(lake).exceptAll(new).isEmpty()


def test_repeated_merge_adds_no_rows_and_restore_is_appended(spark, sf001, scratch):
    lake = Lake(spark, scratch)
    salary.merge_upsert(spark, sf001, lake=lake)
    before = lake.read_all("history", "salary_changes").count()
    salary.merge_upsert(spark, sf001, lake=lake)
    assert lake.read_all("history", "salary_changes").count() == before
    salary.restore_version(spark, sf001, target=100, lake=lake)
    old = H.as_of_version(salary.load_history(spark, sf001), salary.SALARY, 100).select(*salary.STATE_COLUMNS)
    assert old.exceptAll(_current(lake)).isEmpty() and _current(lake).exceptAll(old).isEmpty()


def test_csv_increment_keeps_quotes_and_line_breaks(spark, scratch):
    rows = [("1", 'A "quoted" title', "x;y"), ("2", "two\nlines", "z")]
    (spark.createDataFrame(rows, "id string, title string, note string").coalesce(1).write.option("header", True).option("sep", ";")
     .option("quote", '"').option("escape", '"').csv(f"{scratch}/in"))
    got = ingest_csv(spark, f"{scratch}/in", "id string, title string, note string", f"{scratch}/t", f"{scratch}/cp")
    assert sorted(map(tuple, got.collect())) == rows


def test_gold_keeps_columns_of_earlier_reports(spark, odd, scratch):
    lake = Lake(spark, scratch)
    lake.publish(spark.createDataFrame([("May-2020", "pen", 3, "north")], "Order_MonthYear string, Name string, total_sales long, area string"), "gold", "top_sold_products")
    for _ in range(2):
        report = gold.gold_top_product_by_month(spark, odd, lake=lake)
    assert report.columns == ["Order_MonthYear", "Name", "total_sales", "area", "InsertedDatetime"]
    assert report.where("area IS NOT NULL").isEmpty() and not report.isEmpty()


def test_product_totals_follow_the_batches(spark, odd, scratch):
    lake, bronze, now = Lake(spark, scratch), read_bronze(spark, odd, SALES), run_instant()
    for low, high in ((0, 20), (20, 21), (5, 21), (21, 60)):
        batch = bronze.where((F.col("_batch_id") > low) & (F.col("_batch_id") <= high))
        gold.load_sales(lake, batch, now)
        want = refine(bronze.where(F.col("_batch_id") <= high), SALES).where("ProductId IS NOT NULL").groupBy("ProductId").agg(
            F.count("*").alias("sales"), F.coalesce(F.sum("Quantity"), F.lit(0)).alias("units"), F.count("Quantity").alias("known"))
        assert sorted(map(tuple, gold.product_totals(lake).read().collect())) == sorted(map(tuple, want.collect()))

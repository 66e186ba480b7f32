"""File ingestion, bronze ingestion, running aggregates, CSV increments and JSON file shapes."""

import os

from pyspark.sql import functions as F

from quarry.sources import files
from quarry.sources.lake import Lake
from quarry.streaming import bronze
from quarry.streaming.aggregates import running_aggregate
from quarry.streaming.files import ingest_csv, ingest_landed_files, read_landed_lines


def land(root, rel, lines, mtime):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("".join(x + "\n" for x in lines))
    os.utime(path, (mtime, mtime))


# Made-up landed lines, including an empty and a truncated one.
FIRST = {
    "landing/orders/2026-01-05/a.json": ['{"OrderId":1,"CustomerId":7,"Date":"2024-01-01"}', "", '{"OrderId":2,'],
    "landing/customers/2026-01-05/b.json": ['{"customerId":7,"Name":"Zoë","Address":"1 Road\\nTown"}'],
}
SECOND = {
    "landing/customers/2026-02-02/c.json": ['{"CustomerId":8,"Name":"Al","Phone":"+1"}'],
}


def test_file_ingestion_is_exactly_once_across_runs(spark, scratch):
    zone, raw, cp = f"{scratch}/zone", Lake(spark, f"{scratch}/raw"), f"{scratch}/cp"
    for i, (rel, lines) in enumerate(FIRST.items()):
        land(zone, rel, lines, 1_700_000_000 + i)
    first = ingest_landed_files(spark, f"{zone}/landing/*/*/*", raw, cp, max_files_per_trigger=1)
    assert first.count() == 4
    assert first.where("line = ''").count() == 1
    for rel, lines in SECOND.items():
        land(zone, rel, lines, 1_700_000_100)
    second = ingest_landed_files(spark, f"{zone}/landing/*/*/*", raw, cp)
    assert second.count() == 5
    again = ingest_landed_files(spark, f"{zone}/landing/*/*/*", raw, cp)
    assert again.count() == 5
    assert sorted((r["path"], r["line_number"]) for r in again.collect())[:3] == [
        ("landing/customers/2026-01-05/b.json", 1), ("landing/customers/2026-02-02/c.json", 1), ("landing/orders/2026-01-05/a.json", 1)]


def test_one_large_file_is_read_in_splits_with_the_same_line_numbers(spark, scratch):
    lines = [f"{i} {'x' * (i * 37 % 200)}" if i % 11 else "" for i in range(20_000)]
    land(f"{scratch}/zone", "landing/orders/2026-01-05/large.json", lines, 1_700_000_000)
    land(f"{scratch}/zone", "landing/orders/2026-01-05/small.json", lines[:5], 1_700_000_001)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    try:
        stream, seen = read_landed_lines(spark, f"{scratch}/zone/landing/*/*/*"), []
        stream.writeStream.foreachBatch(lambda b, _: seen.append(b.select("path", "split").distinct().count())).option(
            "checkpointLocation", f"{scratch}/cp1").trigger(availableNow=True).start().awaitTermination()
        rows = ingest_landed_files(spark, f"{scratch}/zone/landing/*/*/*", Lake(spark, f"{scratch}/raw"), f"{scratch}/cp2").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert seen[0] > 10
    large = {r["line_number"]: r["line"] for r in rows if r["path"].endswith("large.json")}
    assert len(rows) == 20_005 and large == dict(enumerate(lines, 1))


def test_bronze_ingest_grows_columns_and_quarantines(spark, scratch):
    zone, lake, cp = f"{scratch}/zone", f"{scratch}/lake", f"{scratch}/cp"
    for i, (rel, lines) in enumerate(FIRST.items()):
        land(zone, rel, lines, 1_700_000_000 + i)
    bronze.ingest_bronze(spark, f"{zone}/landing/*/*/*", lake, cp)
    assert set(bronze.read_bronze_entity(spark, lake, "customers").columns) >= {"CustomerId", "Name", "Address"}
    for rel, lines in SECOND.items():
        land(zone, rel, lines, 1_700_000_100)
    bronze.ingest_bronze(spark, f"{zone}/landing/*/*/*", lake, cp)
    bronze.ingest_bronze(spark, f"{zone}/landing/*/*/*", lake, cp)
    cust = bronze.read_bronze_entity(spark, lake, "customers")
    assert "Phone" in cust.columns and cust.count() == 2
    assert sorted(r["Name"] for r in cust.collect()) == ["Al", "Zoë"]
    q = sorted((r["path"], r["line_number"]) for r in bronze.read_quarantine(spark, lake).collect())
    assert q == [("landing/orders/2026-01-05/a.json", 2), ("landing/orders/2026-01-05/a.json", 3)]
    assert bronze.read_parsed_lines(spark, lake).count() == 3


def test_running_aggregate_equals_batch(spark, scratch):
    df = spark.createDataFrame([(i % 3, i % 5 if i % 7 else None, i % 4) for i in range(60)], "k long, q long, b long")
    df.write.partitionBy("b").parquet(f"{scratch}/in")
    stream = spark.readStream.schema("k long, q long, b long").option("maxFilesPerTrigger", 2).parquet(f"{scratch}/in")
    lake = Lake(spark, f"{scratch}/lake")
    out = running_aggregate(stream, ["k"], [F.count(F.lit(1)).alias("n"), F.sum("q").alias("q")], lake, "s", "t", f"{scratch}/cp")
    want = df.groupBy("k").agg(F.count(F.lit(1)).alias("n"), F.sum("q").alias("q"))
    assert sorted(tuple(r) for r in out.collect()) == sorted(tuple(r) for r in want.collect())
    assert lake.latest_version("s", "t") >= 1


def test_csv_increment_reads_only_new_files(spark, scratch):
    d = f"{scratch}/exports"
    land(d, "e1.csv", ["id;title;price", "1;A ;10", "2;B;"], 1_700_000_000)
    out = ingest_csv(spark, f"{d}/*.csv", "id string, title string, price string", f"{scratch}/t", f"{scratch}/cp")
    assert out.count() == 2
    land(d, "e2.csv", ["id;title;price", "3;C;7.00"], 1_700_000_010)
    out = ingest_csv(spark, f"{d}/*.csv", "id string, title string, price string", f"{scratch}/t", f"{scratch}/cp")
    assert sorted(tuple(r) for r in out.collect()) == [("1", "A ", "10"), ("2", "B", None), ("3", "C", "7.00")]


def test_csv_round_trip_keeps_quotes_separators_and_line_breaks(spark, scratch):
    rows = [(1, 'a "quoted", text', "x|y>z", "line1\nline2", ""), (2, None, "", "  padded  ", "[{\"c\":\"r,g\"}]")]
    df = spark.createDataFrame(rows, "id long, a string, b string, c string, d string")
    files.write_csv(df, f"{scratch}/csv", single_file=True)
    assert len([f for f in os.listdir(f"{scratch}/csv") if f.endswith(".csv")]) == 1
    back = files.read_csv(spark, f"{scratch}/csv", schema="id long, a string, b string, c string, d string", line_breaks=True)
    got = sorted(tuple(r) for r in back.collect())
    assert got == [(1, 'a "quoted", text', "x|y>z", "line1\nline2", None), (2, None, None, "  padded  ", "[{\"c\":\"r,g\"}]")]


def test_many_tasks_read_one_export_with_line_breaks_in_values(spark, scratch):
    # Texts made up for this test: breaks, quotes and separators at the ends and in the middle of values.
    texts = ["plain", "two\nlines", '\n"quoted"\n\n,', 'a "b", c', "\r\nboth\r\n", '"', "\n", "long\n" * 200, " spaces ", "é|>", None]
    df = spark.createDataFrame([(i, texts[i % 11], texts[i // 11 % 11], i / 4) for i in range(600)], "id long, a string, b string, c double")
    files.write_csv(df, f"{scratch}/csv", single_file=True)
    assert len(spark.read.text(f"{scratch}/csv").inputFiles()) == 1
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        spark.sparkContext.setJobGroup(scratch, "read")
        back = files.read_written_csv(spark, f"{scratch}/csv", "id long, a string, b string, c double").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert sorted(back) == df.sort("id").collect()
    status = spark.sparkContext.statusTracker()
    stages = [status.getStageInfo(s) for j in status.getJobIdsForGroup(scratch) for s in status.getJobInfo(j).stageIds]
    assert max(s.numTasks for s in stages if s) > 10

"""Change feeds and silver upserts: late events, deletes, replays and batch-by-batch loading."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from quarry.plans import books, silver
from quarry.sources.lake import Lake
from quarry.sources.tables import ORDERS, SALES, read_bronze
from quarry.streaming import jobs
from quarry.streaming.cdc import apply_changes_stream

# Made-up book change events for the test.
EVENTS = [
    ("B1", "T1", "A", "Fic", "10", "INSERT", "2026-01-01T10:00:00.000Z", "f/000001-000.json", 1),
    ("B1", "T1b", "A", "Fic", " 12 ", "UPDATE", "2026-01-01T12:00:00.000+01:00", "f/000002-000.json", 1),  # 11:00Z
    ("B2", "T2", "B", "sci", "7.00", "INSERT", "2026-01-01T09:00:00.000Z", "f/000001-000.json", 2),
    ("B2", None, None, None, None, "DELETE", "2026-01-02T00:00:00.000Z", "f/000003-000.json", 1),
    ("B2", "T2 late", "B", "sci", "8", "UPDATE", "2026-01-01T20:00:00.000Z", "f/000004-000.json", 1),  # older than the delete
    ("B3", "T3", "C", "Sci ", "", "INSERT", "2026-01-01T08:00:00.000-05:00", "f/000002-000.json", 2),
    ("B3", "T3", "C", "Sci ", "", "INSERT", "2026-01-01T08:00:00.000-05:00", "f/000004-000.json", 2),  # redelivered
]
SCHEMA = "book_id string, title string, author string, category string, price string, row_status string, row_time string, file_name string, line_no int"


def catalogue_rows(df):
    return sorted((r["book_id"], r["title"], r["price"], r["last_changed"].isoformat()) for r in df.collect())


def test_catalogue_ignores_late_events_and_keeps_deletes(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    ev = books.parse_events(spark.createDataFrame(EVENTS, SCHEMA))
    got = catalogue_rows(books.catalogue(ev))
    assert got == [("B1", "T1b", 12.0, "2026-01-01T11:00:00"), ("B3", "T3", None, "2026-01-01T13:00:00")]
    late = books.late_events(ev, ["book_id"], ["file_name", "line_no"], "event_time").select("book_id", "file_name").collect()
    assert [(r[0], r[1]) for r in late] == [("B2", "f/000004-000.json")]
    cats = sorted(tuple(r) for r in books.catalog_by_category(books.catalogue(ev)).collect())
    assert cats == [("fic", 1, 1, 12.0), ("sci", 1, 0, None)]


def _write_feed(root, rows):
    by_file = {}
    for r in rows:
        by_file.setdefault(r[7], []).append(r)
    for name, rs in by_file.items():
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as fh:
            for r in sorted(rs, key=lambda r: r[8]):
                fh.write(json.dumps(dict(zip([c.split()[0] for c in SCHEMA.split(", ")], r))) + "\n")
        seq = int(os.path.basename(name).split("-")[0])
        os.utime(path, (1_700_000_000 + seq, 1_700_000_000 + seq))


def test_change_stream_equals_batch_apply_across_restarts(spark, scratch):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    lake = Lake(spark, f"{scratch}/lake")
    feed = f"{scratch}/feed"
    first = [e for e in EVENTS if e[7] <= "f/000002-000.json"]
    rest = [e for e in EVENTS if e[7] > "f/000002-000.json"]
    _write_feed(feed, first)
    jobs.catalogue_stream(spark, f"{feed}/f/*.json", lake, f"{scratch}/cp", max_files_per_trigger=1)
    _write_feed(feed, rest)
    out = jobs.catalogue_stream(spark, f"{feed}/f/*.json", lake, f"{scratch}/cp", max_files_per_trigger=1)
    want = books.catalogue(books.parse_events(spark.createDataFrame(EVENTS, SCHEMA)))
    assert catalogue_rows(out) == catalogue_rows(want)
    # The second run wrote the books of its own files only.
    assert {r["book_id"] for r in lake.read("cdc", "books").collect()} <= {"B2", "B3"}
    # A run with no new files changes nothing.
    again = jobs.catalogue_stream(spark, f"{feed}/f/*.json", lake, f"{scratch}/cp")
    assert catalogue_rows(again) == catalogue_rows(want)
    # Folding the changes into one version changes nothing either.
    folded = apply_changes_stream(jobs.book_change_stream(spark, f"{feed}/f/*.json"), lake, f"{scratch}/cp", fold_after=2)
    assert lake.exists("cdc", "books_folded") and catalogue_rows(folded) == catalogue_rows(want)


def _silver_rows(df, entity):
    return sorted(tuple(r) for r in df.select(*entity.columns).collect())


def test_silver_batch_by_batch_equals_all_at_once(spark, odd, scratch):
    now = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)
    for entity in (ORDERS, SALES):
        bronze = read_bronze(spark, odd, entity)
        batches = sorted(r[0] for r in bronze.select("_batch_id").distinct().collect())
        lake = Lake(spark, f"{scratch}/{entity.name}")
        for b in batches:
            silver.load_batch(lake, bronze.where(F.col("_batch_id") == b), entity, now, parts=4)
        stepwise = silver.silver_table(lake, entity).read()
        assert _silver_rows(stepwise, entity) == _silver_rows(silver.refine(bronze, entity), entity)
        # Replaying an old batch changes no value and no audit stamp.
        before = sorted(tuple(r) for r in silver.silver_table(lake, entity).read().collect())
        silver.load_batch(lake, bronze.where(F.col("_batch_id") == batches[0]), entity, now + dt.timedelta(days=1), parts=4)
        assert sorted(tuple(r) for r in silver.silver_table(lake, entity).read().collect()) == before


def test_upsert_stamps_insert_and_update_times(spark, scratch):
    lake = Lake(spark, f"{scratch}/stamps")
    t1, t2 = dt.datetime(2026, 1, 1, 12, tzinfo=dt.timezone.utc), dt.datetime(2026, 7, 1, 12, tzinfo=dt.timezone.utc)
    schema = "OrderId long, CustomerId long, Date string, _batch_id long, _ingested_at timestamp, _source_file string"
    b1 = spark.createDataFrame([(1, 10, "2024-01-02", 1, t1, "a"), (2, 20, "bad", 1, t1, "a")], schema)
    b2 = spark.createDataFrame([(2, 21, "2024-02-03T00:00:00", 2, t2, "b"), (3, 30, None, 2, t2, "b")], schema)
    silver.load_batch(lake, b1, ORDERS, t1)
    silver.load_batch(lake, b2, ORDERS, t2)
    got = {r["OrderId"]: r for r in silver.silver_table(lake, ORDERS).read().collect()}
    assert got[2]["CustomerId"] == 21 and got[2]["Date"] == dt.date(2024, 2, 3)
    assert got[2]["InsertedDatetime"] == dt.datetime(2026, 1, 1, 7) and got[2]["UpdatedDatetime"] == dt.datetime(2026, 7, 1, 8)
    assert got[1]["UpdatedDatetime"] == dt.datetime(2026, 1, 1, 7)
    assert got[3]["Date"] is None


def test_a_batch_of_one_key_leaves_other_partitions_alone(spark, odd, scratch):
    now, lake = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc), Lake(spark, f"{scratch}/parts")
    bronze, table = read_bronze(spark, odd, SALES), silver.silver_table(lake, SALES)
    silver.load_batch(lake, bronze, SALES, now, parts=6)

    def files():
        rows = spark.table(table.name).select("_part", F.col("_metadata.file_path").alias("f")).distinct().collect()
        return {p: {r["f"] for r in rows if r["_part"] == p} for p in range(6)}

    before, one = files(), bronze.where("SaleId IS NOT NULL").limit(1).withColumn("_batch_id", F.lit(99).cast("long")).withColumn("Quantity", F.lit(77).cast("long"))
    silver.load_batch(lake, one, SALES, now)
    after = files()
    assert table.version() == 1 and sum(before[p] != after[p] for p in range(6)) == 1
    assert table.read().where("Quantity = 77").count() == 1
    assert table.read().count() == bronze.select("SaleId").dropna().distinct().count()
    assert sorted(spark.table(table.publish_view()).columns) == sorted(table.read().columns)

"""Versioned tables and file layout: publishing, schema-keeping overwrite, compaction and clustering."""

from pyspark.sql import functions as F

from quarry.operators.layout import bytes_per_row, clustered, compacted, evenly_sized, file_groups, table_size, with_buckets, z_value
from quarry.sources.lake import Lake


def multiset(df):
    return sorted(tuple(r) for r in df.collect())


def test_lake_versions_and_keep_columns(spark, scratch):
    lake = Lake(spark, scratch)
    assert lake.latest_version("gold", "t") is None
    lake.publish(spark.createDataFrame([(1, 2, "a")], "CustomerId long, order_count long, segment string"), "gold", "t")
    lake.publish_keep_columns(spark.createDataFrame([(3, 4)], "CustomerId long, order_count long"), "gold", "t")
    assert lake.latest_version("gold", "t") == 1
    cur = lake.read("gold", "t")
    assert cur.columns == ["CustomerId", "order_count", "segment"] and multiset(cur) == [(3, 4, None)]
    assert multiset(lake.read("gold", "t", 0)) == [(1, 2, "a")]
    assert lake.publish_once(spark.range(1), "gold", "u", 0) is True
    assert lake.publish_once(spark.range(5), "gold", "u", 0) is False
    assert lake.read("gold", "u").count() == 1


def test_compaction_and_clustering_keep_rows(spark, scratch):
    df = spark.createDataFrame([(i, i % 7 if i % 3 else 1, i * 13 % 101) for i in range(500)], "id long, p long, o long")
    df.repartition(20).write.parquet(f"{scratch}/many")
    many = spark.read.parquet(f"{scratch}/many")
    small, stay = compacted(many)
    assert multiset(small) == multiset(df) and stay == [] and small.rdd.getNumPartitions() == 1
    c = clustered(df, ["p", "o"], 8, tiebreak="id")
    assert multiset(c) == multiset(df)
    spans = c.groupBy(F.spark_partition_id().alias("part")).agg(
        (F.max("o") - F.min("o")).alias("o_span"), (F.max("p") - F.min("p")).alias("p_span")).collect()
    assert sum(r["o_span"] for r in spans) / len(spans) < 100
    assert multiset(evenly_sized(df, 100)) == multiset(df)


def test_compaction_leaves_large_files_alone(spark, scratch):
    df = spark.range(60_000).select("id", F.sha2(F.col("id").cast("string"), 256).alias("text"))
    df.where("id < 30000").coalesce(1).write.mode("append").parquet(f"{scratch}/mixed")
    df.where("id >= 30000").repartition(12).write.mode("append").parquet(f"{scratch}/mixed")
    mixed = spark.read.parquet(f"{scratch}/mixed")
    large = table_size(mixed)[1] // 2
    small, stay = compacted(mixed, large * 2 // 5)
    assert len(stay) == 1 and small.rdd.getNumPartitions() == 3
    assert multiset(small.select("id")) == [(i,) for i in range(30_000, 60_000)]


def test_files_come_near_their_target_size(spark, scratch):
    df = spark.range(60_000).select("id", F.sha2(F.col("id").cast("string"), 256).alias("text"))
    for target in (400_000, 900_000):
        evenly_sized(df, bytes_per_row(df, f"{scratch}/sample{target}", 20_000), target).write.parquet(f"{scratch}/{target}")
        sizes = [r[0] for r in spark.read.parquet(f"{scratch}/{target}").select("_metadata.file_path", "_metadata.file_size").distinct().select("file_size").collect()]
        assert len(sizes) > 2 and all(0.8 * target <= s <= 1.2 * target for s in sizes)


def test_clustered_files_are_narrow_in_both_columns_despite_a_frequent_value(spark):
    df = spark.range(20_000).select(F.when(F.col("id") % 3 == 0, 5).otherwise(F.col("id") * 7919 % 300).alias("p"), (F.col("id") * 104729 % 9973).alias("o"))
    spans = clustered(df, ["p", "o"], 16).groupBy(F.spark_partition_id().alias("f")).agg(
        (F.max("p") - F.min("p")).alias("p"), (F.max("o") - F.min("o")).alias("o")).collect()
    assert len(spans) == 16 and sum(s["p"] for s in spans) < 16 * 150 and sum(s["o"] for s in spans) < 16 * 4900


def test_z_value_interleaves_bits(spark):
    df = spark.createDataFrame([(0, 0), (1, 0), (0, 1), (3, 3)], "a long, b long")
    got = [r[0] for r in df.select(z_value([F.col("a"), F.col("b")], bits=2)).collect()]
    assert got == [0, 1, 2, 15]


def test_catalog_table_follows_published_versions_and_streams(spark, scratch):
    lake = Lake(spark, f"{scratch}/cat")
    lake.publish(spark.createDataFrame([(1, "a")], "id long, v string"), "bronze_demo", "items")
    name = lake.register("bronze_demo", "items")
    assert multiset(spark.read.table(name)) == [(1, "a")]
    lake.publish(spark.createDataFrame([(1, "a"), (2, "b")], "id long, v string"), "bronze_demo", "items")
    lake.register("bronze_demo", "items")
    assert multiset(spark.sql(f"SELECT * FROM {name}")) == [(1, "a"), (2, "b")]
    # A running count over the table read as a stream.
    q = (spark.readStream.table(name).groupBy("v").count().writeStream.outputMode("complete")
         .format("memory").queryName("items_count").option("checkpointLocation", f"{scratch}/cp")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    assert multiset(spark.sql("SELECT * FROM items_count")) == [("a", 1), ("b", 1)]


def test_catalog_table_picks_up_new_columns(spark, scratch):
    lake = Lake(spark, f"{scratch}/cat2")
    lake.publish(spark.createDataFrame([(1,)], "id long"), "gold_demo", "t")
    name = lake.register("gold_demo", "t")
    lake.publish_keep_columns(spark.createDataFrame([(2, "x")], "id long, extra string"), "gold_demo", "t")
    lake.register("gold_demo", "t")
    assert spark.table(name).columns == ["id", "extra"] and multiset(spark.table(name)) == [(2, "x")]


def test_far_off_values_and_nulls_keep_the_buckets_filled(spark):
    df = spark.createDataFrame([(i,) for i in range(1000)] + [(10 ** 12,), (None,)], "id long")
    counts = {r["_b_id"]: r["count"] for r in with_buckets(df, ["id"], 7).groupBy("_b_id").count().collect()}
    assert len(counts) == 8 and counts[7.0] == 1 and max(counts.values()) < 200
    assert multiset(clustered(df.where("id IS NULL"), ["id"], 2)) == [(None,)]


def test_each_compacted_file_is_a_partition_of_its_own(spark, scratch):
    spark.range(4_000).repartition(40).write.parquet(f"{scratch}/small")
    small = spark.read.parquet(f"{scratch}/small")
    target = table_size(small)[1] // 8
    bins = file_groups(small, target).select("bin").distinct().count()
    rows, _ = compacted(small, target)
    assert bins >= 8 and rows.select(F.spark_partition_id()).distinct().count() == bins

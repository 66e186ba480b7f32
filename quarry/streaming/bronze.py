"""Bronze ingestion of the landing zone: one growing table per entity, plus a quarantine.

Each micro-batch of newly landed lines is parsed once. Readable lines go to
``bronze/<entity>`` with one text column per key that the batch carries (the
table's schema is the union over batches, read with ``mergeSchema``), plus the
source file, line number and batch; unreadable lines go to ``quarantine``
with their file and line. Entity rows carry their lineage: source file, line,
micro-batch number and ingest instant. Every batch is a version of the
tables it adds to, published once, so a line lands once however often the job stops.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.lake import Lake
from quarry.sources.landing import parse_lines
from quarry.streaming.files import number_lines, read_landed_lines, run_available


def write_bronze_batch(batch: DataFrame, epoch: int, root: str) -> None:
    """Split one micro-batch of landed lines into entity tables and quarantine; each line is stored once."""
    lake = Lake(batch.sparkSession, root)
    parsed = parse_lines(number_lines(batch)).persist()
    try:
        good = parsed.where(F.col("fields").isNotNull())
        lake.publish_once(parsed.where(F.col("fields").isNull()).select("path", "line_number", "line"), "raw", "quarantine", epoch)
        # The keys present in this batch, per entity: the columns its bronze tables gain.
        lake.publish_once(good.select("entity", F.explode(F.map_keys("fields")).alias("k")).distinct().coalesce(1), "raw", "keys", epoch)
        by_entity: dict[str, list[str]] = {}
        for row in lake.read("raw", "keys", epoch).collect():
            by_entity.setdefault(row["entity"], []).append(row["k"])
        for entity, cols in by_entity.items():
            rows = good.where(F.col("entity") == entity).select(
                *[F.col("fields")[c].alias(c) for c in sorted(cols)],
                F.col("path").alias("_source_file"), F.col("line_number").alias("_line_number"), F.map_keys("fields").alias("_keys"),
                F.lit(epoch).cast("long").alias("_batch_id"), F.current_timestamp().alias("_ingested_at"))
            lake.publish_once(rows, "bronze", entity, epoch)
    finally:
        parsed.unpersist()


def ingest_bronze(spark: SparkSession, pattern: str, root: str, checkpoint: str,
                  max_files_per_trigger: int | None = None) -> None:
    """Ingest every landed file not read before into bronze and quarantine under ``root``."""
    lines = read_landed_lines(spark, pattern, max_files_per_trigger)
    q = (lines.writeStream.foreachBatch(lambda df, epoch: write_bronze_batch(df, epoch, root))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_available(q)


def read_bronze_entity(spark: SparkSession, root: str, entity: str) -> DataFrame:
    """One entity's bronze table: a text column per key seen so far, null where a batch lacked it."""
    return Lake(spark, root).read_all("bronze", entity)


def _sent(values: Column) -> Column:
    """The entries of ``values`` that the line had, in its order."""
    return F.map_from_arrays("_keys", F.transform("_keys", lambda k: F.element_at(values, k)))


def read_parsed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every readable line with its entity and its keys' values, put together again from the entity tables."""
    lake, parts = Lake(spark, root), []
    by_entity = lake.read_all("raw", "keys").groupBy("entity").agg(F.collect_set("k").alias("keys")).collect()
    for row in by_entity:
        values = F.create_map(*[x for k in sorted(row["keys"]) for x in (F.lit(k), F.col(k))])
        parts.append(lake.read_all("bronze", row["entity"]).select(
            F.lit(row["entity"]).alias("entity"), F.col("_source_file").alias("path"), F.col("_line_number").alias("line_number"), _sent(values).alias("fields")))
    none = spark.createDataFrame([], "entity string, path string, line_number bigint, fields map<string,string>")
    return functools.reduce(DataFrame.union, parts, none)


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return Lake(spark, root).read_all("raw", "quarantine").select("path", "line_number", "line")

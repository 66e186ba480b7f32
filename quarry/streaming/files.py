"""Incremental file ingestion with Structured Streaming.

A file stream remembers in its checkpoint which files it has read, so a
restart reads only new files; the Parquet file sink commits each micro-batch
in its own log, so a replayed batch never appears twice. Together they give
exactly-once appends of landed files into a raw table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.sources.files import CSV_FORMAT
from quarry.sources.lake import Lake

# The part of a file's location that names it inside the landing zone.
LANDING_RELATIVE = r"(landing/.+)$"


def landing_path(file_path: Column) -> Column:
    """The ``landing/<entity>/<day>/<file>`` part of a file's full location."""
    return F.regexp_extract(file_path, LANDING_RELATIVE, 1)


def read_landed_lines(spark: SparkSession, pattern: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the lines of newly landed files, oldest files first: ``path``, ``split`` and ``line``.

    Large files are read in several splits; ``split`` is where in the file a line's split begins. Pass each
    micro-batch to ``number_lines``.
    """
    reader = spark.readStream.format("text").option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(pattern).select(landing_path(F.col("_metadata.file_path")).alias("path"),
                                       F.col("_metadata.file_block_start").alias("split"), F.col("value").alias("line"))


def number_lines(batch: DataFrame) -> DataFrame:
    """``path``, ``line_number`` (from 1) and ``line`` of a micro-batch of landed lines.

    A task reads a split's lines in order, so their ids rise by one. How many lines the splits before hold is added up
    from one row per split. A micro-batch reads each split as one fixed piece, also when a lost task reads it again.
    """
    rows = batch.withColumn("_id", F.monotonically_increasing_id())
    splits = rows.groupBy("path", "split").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = F.sum("_n").over(Window.partitionBy("path").orderBy("split")) - F.col("_n")
    offsets = splits.select("path", "split", (earlier - F.col("_first") + 1).alias("_offset"))
    return rows.join(offsets, ["path", "split"]).select("path", (F.col("_id") + F.col("_offset")).alias("line_number"), "line")


def run_available(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to finish and surface its error, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def append_files(stream: DataFrame, table_dir: str, checkpoint: str) -> StreamingQuery:
    """Append a stream to a Parquet table exactly once, processing everything available now."""
    q = (stream.writeStream.format("parquet").option("checkpointLocation", checkpoint)
         .outputMode("append").trigger(availableNow=True).start(table_dir))
    return run_available(q)


def ingest_landed_files(spark: SparkSession, pattern: str, lake: Lake, checkpoint: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Append the lines of files not read before to the raw table ``raw/landed_lines`` and return the whole table.

    A run with no new files appends nothing; stopping between runs loses and repeats nothing.
    """
    q = (read_landed_lines(spark, pattern, max_files_per_trigger).writeStream
         .foreachBatch(lambda batch, epoch: lake.publish_once(number_lines(batch), "raw", "landed_lines", epoch))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_available(q)
    return lake.read_all("raw", "landed_lines")


def ingest_csv(spark: SparkSession, pattern: str, schema: str, table_dir: str, checkpoint: str,
               sep: str = ";", max_files_per_trigger: int | None = None, line_breaks: bool = True) -> DataFrame:
    """Load delimited exports with a header and a declared schema, only files not loaded before.

    Quoted values may hold line breaks, so one task reads each file. Without ``line_breaks``, large files are split among tasks.
    """
    reader = (spark.readStream.schema(schema).options(**CSV_FORMAT).option("header", True).option("sep", sep)
              .option("multiLine", line_breaks))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    append_files(reader.csv(pattern), table_dir, checkpoint)
    return spark.read.parquet(table_dir)

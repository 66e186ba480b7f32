"""Readers and writers for delimited text, JSON, ORC, Parquet and plain text.

Writers never overwrite a folder: every write goes to a folder that does not
exist yet (``errorifexists``), or appends to a landing folder without touching
earlier files. Replacing an export means publishing a new version of it
(see ``quarry.sources.lake``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

def write_csv(df: DataFrame, path: str, sep: str = ",", single_file: bool = False, header: bool = True) -> None:
    """Write delimited text with a header; nulls and empty strings become empty fields, values keep their spaces.

    Quotes are doubled inside quoted values (RFC 4180), so separators, quotes
    and line breaks inside values survive a round trip through ``read_csv``.

    ``single_file`` is for exports that a consumer needs as one file: one task
    reads and writes all rows. It takes them from where they are stored, in
    their compact form, so store the rows of a costly computation first.
    """
    out = df.coalesce(1) if single_file else df
    (out.write.mode("errorifexists").option("header", header).option("sep", sep)
     .options(**CSV_FORMAT).option("emptyValue", "")
     .option("dateFormat", "yyyy-MM-dd").csv(path))


#: How delimited text is written and read: RFC 4180 quotes, spaces kept.
CSV_FORMAT = {"quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def read_csv(spark: SparkSession, path: str, schema: str | None = None, sep: str = ",",
             infer: bool = False, line_breaks: bool = False) -> DataFrame:
    """Read delimited text with a header: with a declared schema, with inferred types, or all as text.

    ``line_breaks`` is for files whose quoted values hold line breaks; such a
    file is read by one task, others are split among many.
    """
    r = (spark.read.options(**CSV_FORMAT).option("header", True).option("sep", sep).option("multiLine", line_breaks))
    if schema:
        r = r.schema(schema)
    elif infer:
        r = r.option("inferSchema", True)
    return r.csv(path)


def read_written_csv(spark: SparkSession, path: str, schema: str, sep: str = ",") -> DataFrame:
    """Read what ``write_csv`` wrote, with its header and a declared schema; many tasks share a large file, line breaks in values or not.

    Quotes come in pairs in such files, so a line goes on with a value where an odd number of quotes stands before it. Lines with an
    odd number of quotes are counted: within each split by a window, and for the splits before from one row per split. Without
    such lines, each line is a record, and the plain reader takes the file in splits.
    """
    lines = (spark.read.option("lineSep", "\n").text(path)
             .select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"),
                     F.monotonically_increasing_id().alias("id"), "value")
             .withColumn("odd", F.length(F.regexp_replace("value", '[^"]+', "")) % 2))
    if lines.where((F.col("odd") == 1) | F.col("value").contains("\r")).isEmpty():
        return read_csv(spark, path, schema, sep)
    splits = lines.groupBy("file", "split").agg(F.sum("odd").alias("n"))
    earlier = splits.select("file", "split", (F.sum("n").over(Window.partitionBy("file").orderBy("split")) - F.col("n")).alias("earlier"))
    in_split = Window.partitionBy("file", "split").orderBy("id")
    lines = (lines.join(earlier, ["file", "split"])
             .withColumns({"before": F.col("earlier") + F.sum("odd").over(in_split) - F.col("odd"), "nth": F.row_number().over(in_split)})
             .where("split > 0 OR nth > 1"))    # without the header
    whole = (F.col("before") % 2 == 0) & (F.col("odd") == 0)
    # The line that opens a value has an even number before it, the lines up to its end have one more.
    pieces = lines.where(~whole).groupBy("file", F.expr("before + 1 - before % 2")).agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("split", "id", "value"))), lambda x: x["value"]), "\n").alias("value"))
    records = lines.where(whole & (F.col("value") != "")).select("value").union(pieces.select("value"))
    return records.select(F.from_csv("value", schema, {**CSV_FORMAT, "sep": sep, "multiLine": "true"}).alias("r")).select("r.*")


def write_json(df: DataFrame, path: str, compression: str | None = None, append: bool = False) -> None:
    """Write JSON lines (optionally compressed); ``append`` adds files beside earlier ones."""
    w = df.write.mode("append" if append else "errorifexists")
    if compression:
        w = w.option("compression", compression)
    w.json(path)


def read_json(spark: SparkSession, path: str, schema: str | None = None, multi_line: bool = False) -> DataFrame:
    r = spark.read.option("multiLine", multi_line)
    if schema:
        r = r.schema(schema)
    return r.json(path)


def write_orc(df: DataFrame, path: str) -> None:
    df.write.mode("errorifexists").orc(path)


def read_orc(spark: SparkSession, path: str) -> DataFrame:
    """Read ORC; filters on the result are pushed into the ORC reader (stripe and row-group skipping)."""
    return spark.read.orc(path)


def write_text_lines(df: DataFrame, cols: Sequence[str], path: str, sep: str = ", ") -> None:
    """One text line per row: the columns as text joined by ``sep``, nulls skipped with their separator.

    Fails if ``path`` exists.
    """
    line = F.concat_ws(sep, *[F.col(c).cast("string") for c in cols])
    df.select(line.alias("value")).write.mode("errorifexists").text(path)


def read_text(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path)


def stored_files(spark: SparkSession, path: str) -> DataFrame:
    """Number and total bytes of a table's data files, from the file listing: no file is opened."""
    found = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    return found.agg(F.count(F.lit(1)).alias("files"), F.coalesce(F.sum("length"), F.lit(0)).alias("bytes"))

"""Jobs over the landed JSON lines (``landed_json``: path, line_number, line, modified_at)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.landing import entity_of, is_blank, json_fields, landing_date, parse_lines
from quarry.sources.tables import read_table

ORDER_TEXT_COLUMNS = ("OrderId", "CustomerId", "Date")
SALE_SCHEMA = "SaleId long, OrderId long, ProductId long, Quantity string, Discount double"


def landed_lines(spark: SparkSession, root: str, entity: str | None = None) -> DataFrame:
    df = read_table(spark, root, "landed_json", ["path", "line_number", "line", "modified_at"])
    return df.where(F.col("path").startswith(f"landing/{entity}/")) if entity else df


def file_inventory(spark: SparkSession, root: str) -> DataFrame:
    """One row per landed file: entity, modification time, line count and byte size."""
    lines = landed_lines(spark, root)
    return lines.groupBy("path").agg(
        F.max(entity_of(F.col("path"))).alias("entity"), F.max("modified_at").alias("modified_at"),
        F.count(F.lit(1)).alias("lines"), F.sum(F.octet_length("line") + 1).cast("long").alias("bytes"))


def stream_schema_evolution(spark: SparkSession, root: str) -> DataFrame:
    """Per entity and key: the first landing date carrying it and the number of lines carrying it."""
    parsed = parse_lines(landed_lines(spark, root)).where(F.col("fields").isNotNull())
    keys = parsed.select("entity", landing_date(F.col("path")).alias("day"),
                         F.explode(F.map_keys("fields")).alias("column_name"))
    return keys.groupBy("entity", "column_name").agg(F.min("day").alias("first_seen"), F.count(F.lit(1)).alias("lines"))


def orders_from_lines(lines: DataFrame) -> DataFrame:
    """Order rows of landed order lines that are JSON objects (ids as integers, Date as text)."""
    f = parse_lines(lines).where(F.col("fields").isNotNull()).select("fields")
    return f.select(F.col("fields")["OrderId"].try_cast("long").alias("OrderId"),
                    F.col("fields")["CustomerId"].try_cast("long").alias("CustomerId"),
                    F.col("fields")["Date"].alias("Date"))


def _order_parts(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    bronze = read_table(spark, root, "bronze_orders", list(ORDER_TEXT_COLUMNS))
    return bronze, orders_from_lines(landed_lines(spark, root, "orders"))


def union_all_orders(spark: SparkSession, root: str) -> DataFrame:
    """Bronze order rows stacked on landed order lines, every row kept."""
    bronze, landed = _order_parts(spark, root)
    return bronze.unionByName(landed)


def union_distinct_orders(spark: SparkSession, root: str) -> DataFrame:
    """Bronze order rows and landed order lines, each distinct row once."""
    bronze, landed = _order_parts(spark, root)
    return bronze.unionByName(landed).distinct()


def read_json_lines(lines: DataFrame, schema: str, corrupt: str = "corrupt_record") -> DataFrame:
    """JSON-lines text to typed columns, as the JSON reader does in permissive mode.

    Blank lines give no row; a line that is not a JSON object gives null
    fields and keeps its text in ``corrupt``.
    """
    body = lines.where(~is_blank(F.col("line")))
    ok = json_fields(F.col("line")).isNotNull()
    parsed = F.from_json(F.col("line"), schema)
    fields = [f.strip().split(" ")[0] for f in schema.split(",")]
    return body.select(*[F.when(ok, parsed[c]).alias(c) for c in fields],
                       F.when(~ok, F.col("line")).alias(corrupt))


def scan_json_sales(spark: SparkSession, root: str) -> DataFrame:
    """Landed sales lines read as JSON: Quantity as text, unreadable lines kept as corrupt records."""
    return read_json_lines(landed_lines(spark, root, "sales"), SALE_SCHEMA)


def bronze_rows(spark: SparkSession, root: str) -> DataFrame:
    """The parsed form of every readable landed line: entity, path, line number and key-value text."""
    parsed = parse_lines(landed_lines(spark, root)).where(F.col("fields").isNotNull())
    return parsed.select("entity", "path", "line_number", "fields")

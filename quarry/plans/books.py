"""Jobs over the book catalogue's change feed (``book_changes``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.parsing import iso_instant, number_text, strip_ws
from quarry.operators.cdc import apply_changes, late_events
from quarry.session import use_utc
from quarry.sources.tables import read_table

BOOK_KEY = ("book_id",)
# An event's place in the feed: its instant, then the file and line it arrived in.
EVENT_ORDER = ("event_time", "file_name", "line_no")
BOOK_PAYLOAD = ("title", "author", "category", "price")
CATALOGUE_COLUMNS = ("book_id", "title", "author", "category", "price", "last_changed")


def parse_events(changes: DataFrame) -> DataFrame:
    """Change rows with their instant parsed from ISO-8601 text with an offset."""
    return changes.withColumn("event_time", iso_instant(F.col("row_time")))


def catalogue(events: DataFrame, keep_deletes: bool = False) -> DataFrame:
    """Current book catalogue from parsed events; price read from its trimmed text."""
    state = apply_changes(events, BOOK_KEY, EVENT_ORDER, "row_status", BOOK_PAYLOAD, keep_deletes=keep_deletes)
    cols = [*BOOK_KEY, "title", "author", "category", number_text(F.col("price")).alias("price"),
            F.col("event_time").alias("last_changed")]
    if keep_deletes:
        cols += ["_deleted", "file_name", "line_no"]
    return state.select(*cols)


def load_events(spark: SparkSession, root: str) -> DataFrame:
    return parse_events(read_table(spark, root, "book_changes"))


def cdc_apply(spark: SparkSession, root: str) -> DataFrame:
    """The current book catalogue after applying the whole change feed."""
    use_utc(spark)
    return catalogue(load_events(spark, root))


def cdc_late_events(spark: SparkSession, root: str) -> DataFrame:
    """Events that arrived after a newer event of the same book."""
    use_utc(spark)
    late = late_events(load_events(spark, root), BOOK_KEY, ("file_name", "line_no"), "event_time")
    return late.select("book_id", "file_name", "line_no", "row_status", "event_time", "newest_before")


def catalog_by_category(books: DataFrame) -> DataFrame:
    """Books, priced books and average price per category (trimmed, lower-cased)."""
    return (books.groupBy(F.lower(strip_ws(F.col("category"))).alias("category"))
            .agg(F.count(F.lit(1)).alias("books"), F.count("price").alias("priced"), F.avg("price").alias("avg_price")))


def book_catalog_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Current number of books and average price per category."""
    use_utc(spark)
    return catalog_by_category(catalogue(load_events(spark, root)))

"""Row-level cleaning, filtering and labelling of bronze rows.

All of these are narrow transformations (no shuffle) built from Spark's own
expressions, so they run inside whole-stage code generation; filters on
stored columns reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.calendar import month_year, wall_clock_ntz, week_year
from quarry.functions.parsing import percent_text, strip_ws
from quarry.operators.dedupe import distinct_rows, smallest_per_key
from quarry.plans.silver import refined
from quarry.session import use_utc
from quarry.sources.tables import ORDERS, read_table

# The best-selling product of the retail model.
BEST_SELLER = 400000001

CUSTOMER_COLUMNS = ("CustomerId", "Email", "Name", "Active", "Address", "City", "Country", "Phone",
                    "_batch_id", "_source_file", "_ingested_at")


def _customers(spark: SparkSession, root: str, cols=None) -> DataFrame:
    return read_table(spark, root, "bronze_customers", cols)


# ---------------------------------------------------------------- filters

def filter_compound(spark: SparkSession, root: str, product_id: int = BEST_SELLER, min_quantity: int = 15) -> DataFrame:
    """Sale rows of one product with a quantity above ``min_quantity`` (both pushed to the scan)."""
    return read_table(spark, root, "bronze_sales").where((F.col("Quantity") > min_quantity) & (F.col("ProductId") == product_id))


def filter_like(spark: SparkSession, root: str, pattern: str = "%.test") -> DataFrame:
    """Customer rows whose e-mail matches a case-sensitive SQL wildcard pattern."""
    return _customers(spark, root, ["CustomerId", "Email", "_batch_id"]).where(F.col("Email").like(pattern))


def scan_pushdown(spark: SparkSession, root: str, product_id: int = BEST_SELLER,
                  first_batch: int = 10, last_batch: int = 20) -> DataFrame:
    """Sales of one product over a range of ingest batches, reading only the needed columns.

    Both conditions are pushed into the Parquet scan, which skips row groups
    whose statistics exclude them.
    """
    cond = (F.col("ProductId") == product_id) & F.col("_batch_id").between(first_batch, last_batch)
    return read_table(spark, root, "bronze_sales").where(cond).select("SaleId", "Quantity", "_batch_id")


# ---------------------------------------------------------------- nulls

def dropna_any(spark: SparkSession, root: str) -> DataFrame:
    """Customer rows without a null in any column."""
    return _customers(spark, root, list(CUSTOMER_COLUMNS)).na.drop(how="any")


def dropna_subset(spark: SparkSession, root: str) -> DataFrame:
    """Customer rows whose Email and Country are both present."""
    return _customers(spark, root, ["CustomerId", "Email", "Country", "Phone"]).na.drop(subset=["Email", "Country"])


def dropna_thresh(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Customer rows with at least ``n`` non-null values, with their count of non-null values."""
    df = _customers(spark, root, list(CUSTOMER_COLUMNS))
    non_null = sum((F.col(c).isNotNull().cast("int") for c in CUSTOMER_COLUMNS), F.lit(0))
    return df.na.drop(thresh=n).select("CustomerId", "_batch_id", non_null.cast("int").alias("non_null"))


def fillna_customers(spark: SparkSession, root: str, text_default: str = "unknown") -> DataFrame:
    """Missing text attributes become ``text_default`` and a missing Active flag becomes false."""
    df = _customers(spark, root, ["CustomerId", "Email", "Name", "Active", "Address", "City", "Country", "Phone"])
    filled = df.na.fill(text_default, subset=["Email", "Name", "Address", "City", "Country", "Phone"]).na.fill(False, subset=["Active"])
    return filled.select("CustomerId", "Email", "Name", "Active", "City", "Country", "Phone")


def customer_contact(spark: SparkSession, root: str) -> DataFrame:
    """First available contact of a customer row: e-mail, else phone, else 'no contact'."""
    df = _customers(spark, root, ["CustomerId", "Email", "Phone"])
    return df.select("CustomerId", F.coalesce("Email", "Phone", F.lit("no contact")).alias("contact"))


# ---------------------------------------------------------------- derived columns

def weight_class(w):
    """'light' below 1 kg, 'medium' below 5 kg, 'heavy' from 5 kg, 'unknown' when missing."""
    return (F.when(w < 1000, "light").when(w < 5000, "medium").when(w >= 5000, "heavy").otherwise("unknown"))


def product_weight_class(spark: SparkSession, root: str) -> DataFrame:
    """Each product row with its weight class."""
    df = read_table(spark, root, "bronze_products", ["ProductId", "WeightGrams"])
    return df.withColumn("weight_class", weight_class(F.col("WeightGrams")))


def price_with_tax(spark: SparkSession, root: str, rate: float = 0.12) -> DataFrame:
    """Every feed product with a 12% tax and the taxed price (doubles, unrounded)."""
    df = read_table(spark, root, "product_feed", ["product_id", "price"])
    tax = F.col("price") * F.lit(rate)
    return df.select("product_id", "price", tax.alias("tax"), (F.col("price") + tax).alias("price_with_tax"))


def address_split(spark: SparkSession, root: str) -> DataFrame:
    """Street line and locality of the two-line address; locality splits at the first ', ', and without one it is all town."""
    df = _customers(spark, root, ["CustomerId", "Address"])
    lines = F.split(F.col("Address"), r"\r?\n")
    locality = F.get(lines, 1)
    comma = F.instr(locality, ", ")
    return df.select(
        "CustomerId",
        F.get(lines, 0).alias("street_line"),
        locality.alias("locality_line"),
        F.substring_index(locality, ", ", 1).alias("town"),
        F.when(comma > 0, F.substr(locality, comma + F.lit(2))).alias("postal_part"),
    )


def customer_labels(spark: SparkSession, root: str) -> DataFrame:
    """A strict label (null if Name or Email is missing), a null-skipping label and a name prefix."""
    df = _customers(spark, root, ["CustomerId", "Name", "Email", "City", "Country"])
    return df.select(
        "CustomerId",
        F.concat("Name", F.lit(" <"), "Email", F.lit(">")).alias("strict_label"),
        F.concat_ws(" | ", "Name", "City", "Country").alias("loose_label"),
        F.substring("Name", 1, 3).alias("name_prefix"),
    )


def email_domain_counts(spark: SparkSession, root: str) -> DataFrame:
    """Customers and rows per e-mail domain (text after the last '@', trimmed, lower-cased)."""
    df = _customers(spark, root, ["CustomerId", "Email"]).where(F.col("Email").isNotNull())
    dom = df.select("CustomerId", F.lower(strip_ws(F.substring_index("Email", "@", -1))).alias("domain"))
    per_customer = dom.groupBy("domain", "CustomerId").agg(F.count(F.lit(1)).alias("n"))
    return per_customer.groupBy("domain").agg(F.count("CustomerId").alias("customers"), F.sum("n").alias("rows"))


def ingest_local_time(spark: SparkSession, root: str) -> DataFrame:
    """When each landed orders file was first ingested, in UTC and New York wall-clock time."""
    use_utc(spark)
    df = read_table(spark, root, "bronze_orders", ["_source_file", "_ingested_at"])
    first = df.groupBy(F.col("_source_file").alias("source_file")).agg(F.min("_ingested_at").alias("ingested_utc"))
    return first.withColumn("new_york_time", wall_clock_ntz(F.col("ingested_utc")))


def order_date_labels(spark: SparkSession, root: str) -> DataFrame:
    """Refined orders labelled with month-year, month, year and the week-based year."""
    use_utc(spark)
    o = refined(spark, root, ORDERS).where(F.col("Date").isNotNull())
    d = F.col("Date")
    return o.select("OrderId", "Date", month_year(d).alias("month_year"), F.date_format(d, "MM").alias("month"),
                    F.date_format(d, "yyyy").alias("year"), week_year(d).cast("int").alias("week_year"))


def parse_percent(spark: SparkSession, root: str) -> DataFrame:
    """Sector shares of every bronze country row, parsed from percentage text."""
    df = read_table(spark, root, "bronze_countries", ["Country", "_batch_id", "Agriculture", "Industry", "Service"])
    a, i, s = (percent_text(F.col(c)) for c in ("Agriculture", "Industry", "Service"))
    return df.select("Country", F.col("_batch_id").alias("batch_id"), a.alias("agriculture_pct"),
                     i.alias("industry_pct"), s.alias("service_pct"), (a + i + s).alias("sector_sum"))


# ---------------------------------------------------------------- deduplication

ORDER_COLUMNS = ("OrderId", "CustomerId", "Date", "_batch_id", "_source_file", "_ingested_at")


def dedupe_rows(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct bronze order row once."""
    return distinct_rows(read_table(spark, root, "bronze_orders", list(ORDER_COLUMNS)))


def dedupe_by_key(spark: SparkSession, root: str) -> DataFrame:
    """One repeatable row per order id: the smallest by the remaining columns, nulls lowest."""
    df = read_table(spark, root, "bronze_orders", list(ORDER_COLUMNS))
    return smallest_per_key(df, "OrderId", ORDER_COLUMNS[1:])

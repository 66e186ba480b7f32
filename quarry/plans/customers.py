"""Customers over time: repeated registrations, the history of their attributes, how cohorts return, and scores for campaigns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.calendar import month_start
from quarry.functions.parsing import email_key, strip_ws
from quarry.operators.dedupe import latest_per_key
from quarry.operators.graph import components
from quarry.plans.silver import refined, trusted
from quarry.session import checkpoint_root, new_run_dir, use_utc
from quarry.sources.keyed import KeyedTable
from quarry.sources.lake import Lake
from quarry.sources.tables import CUSTOMERS, LINEAGE, ORDERS, SALES, read_bronze

PERIOD = (CUSTOMERS.key, *CUSTOMERS.payload, "valid_from")


# ---------------------------------------------------------------- repeated registrations

def contact_groups(customers: DataFrame) -> DataFrame:
    """Customers connected through shared e-mail addresses or phone numbers, one row per customer.

    ``customers`` holds CustomerId, Email and Phone; all rows of a customer count, older ones too. Every holder
    of an address is linked with its smallest holder only, so an address shared by many costs one link each.
    """
    contact = F.explode(F.array(F.struct(F.lit("email").alias("kind"), email_key(F.col("Email")).alias("value")),
                                F.struct(F.lit("phone").alias("kind"), strip_ws(F.col("Phone")).alias("value"))))
    held = (customers.select("CustomerId", contact.alias("c")).select("CustomerId", "c.kind", "c.value")
            .where("value <> ''").distinct())
    first = held.groupBy("kind", "value").agg(F.min("CustomerId").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1")
    edges = held.join(first, ["kind", "value"]).where("CustomerId <> b").select(F.col("CustomerId").alias("a"), "b")
    ids = customers.select("CustomerId").distinct()
    grouped = ids.join(components(edges).withColumnRenamed("node", "CustomerId"), "CustomerId", "left").select(
        "CustomerId", F.coalesce("comp", "CustomerId").alias("group_id"))
    sizes = grouped.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return grouped.join(sizes, "group_id").select("CustomerId", "group_id", "group_size")


def duplicate_customer_groups(spark: SparkSession, root: str) -> DataFrame:
    """Customers that were probably registered several times, by group."""
    return contact_groups(read_bronze(spark, root, CUSTOMERS, with_lineage=False).select("CustomerId", "Email", "Phone"))


# ---------------------------------------------------------------- attribute history

def periods(states: DataFrame) -> DataFrame:
    """States that differ from the customer's state before them, by ``valid_from``.

    A customer has at most one state per ingest batch, which bounds the windows.
    """
    by_time = Window.partitionBy(CUSTOMERS.key).orderBy("valid_from")
    state = F.struct(*CUSTOMERS.payload)
    return (states.withColumn("_same", state.eqNullSafe(F.lag(state).over(by_time)))
            .where(~F.col("_same")).select(*PERIOD))


def history_table(lake: Lake) -> KeyedTable:
    return KeyedTable(lake, "silver", "customer_history", CUSTOMERS.key)


def load_history(lake: Lake, bronze: DataFrame) -> None:
    """Bring ingest batches of bronze customers into the history table.

    Batches come in order, one or several at a time; one that comes again changes nothing. Only partitions
    that hold customers of the new batches are read and written.
    """
    table, bronze = history_table(lake), trusted(lake, bronze, CUSTOMERS)
    states = (latest_per_key(bronze, [CUSTOMERS.key, "_batch_id"], LINEAGE[1:], CUSTOMERS.payload)
              .withColumnRenamed("_batch_id", "valid_from").select(*PERIOD))
    if not table.exists():
        table.create(periods(states))
        return
    touched = table.parts_of(bronze)
    known = table.read(touched)
    fresh = states.join(known.select(CUSTOMERS.key, "valid_from"), [CUSTOMERS.key, "valid_from"], "left_anti")
    table.replace(touched, periods(known.unionByName(fresh)))


def read_history(lake: Lake) -> DataFrame:
    """The history with the end of each period: the start of the customer's next one, null for the current one."""
    by_time = Window.partitionBy(CUSTOMERS.key).orderBy("valid_from")
    return (history_table(lake).read().select(*PERIOD).withColumn("valid_to", F.lead("valid_from").over(by_time))
            .withColumn("is_current", F.col("valid_to").isNull()))


def customer_history(spark: SparkSession, root: str, lake: Lake | None = None, first_batches_through: int = 26) -> DataFrame:
    """Attribute values of every customer with the batches in which they held, loaded in two steps."""
    use_utc(spark)
    lake = lake or Lake(spark, new_run_dir(spark, "customer-history"))
    bronze = read_bronze(spark, root, CUSTOMERS)
    load_history(lake, bronze.where(F.col("_batch_id") <= first_batches_through))
    load_history(lake, bronze.where(F.col("_batch_id") > first_batches_through))
    return read_history(lake)


# ---------------------------------------------------------------- cohorts

def cohort_retention(orders: DataFrame) -> DataFrame:
    """Share of the customers who first ordered in a month that ordered again in each later month."""
    active = (orders.where("CustomerId IS NOT NULL AND Date IS NOT NULL")
              .select("CustomerId", month_start(F.col("Date")).alias("month")).distinct())
    first = active.groupBy("CustomerId").agg(F.min("month").alias("cohort_month"))
    since = F.months_between("month", "cohort_month").cast("int")
    counts = (active.join(first, "CustomerId").groupBy("cohort_month", since.alias("months_since"))
              .agg(F.count(F.lit(1)).alias("customers")))
    # Everyone in a cohort ordered in its first month.
    sizes = counts.where("months_since = 0").select("cohort_month", F.col("customers").alias("cohort_size"))
    return counts.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "customers", "cohort_size", (F.col("customers") / F.col("cohort_size")).alias("retention"))


def customer_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Monthly retention of customer cohorts over the refined orders."""
    use_utc(spark)
    return cohort_retention(refined(spark, root, ORDERS))


# ---------------------------------------------------------------- scores

def score_fifths(rows: DataFrame, scores: dict[str, str]) -> DataFrame:
    """Rate columns from 1 (lowest fifth) to 5: with ``k`` of ``n`` rows strictly below a value, 1 plus 5k/n rounded down.

    ``scores`` names the score of each column, which holds whole numbers or dates and no nulls. Rows are counted per
    distinct value first; totals per customer take few distinct values, so ordering those is light. What comes back
    to build the scores from is the lowest value of each step, at most five per column.
    """
    number = {c: (F.unix_date(c) if t == "date" else F.col(c)).cast("long") for c, t in rows.dtypes if c in scores}
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("name"), v.alias("value")) for c, v in number.items()]))
    counts = rows.select(values.alias("v")).groupBy("v.name", "v.value").agg(F.count(F.lit(1)).alias("n"))
    column = Window.partitionBy("name")
    ranked = counts.withColumns({"below": F.sum("n").over(column.orderBy("value")) - F.col("n"), "total": F.sum("n").over(column)})
    lowest = ranked.groupBy("name", F.expr("int(5 * below DIV total)").alias("step")).agg(F.min("value").alias("value")).collect()
    return rows.withColumns({score: 1 + F.greatest(F.lit(0), F.lit(0), *[F.when(number[c] >= r["value"], r["step"]) for r in lowest if r["name"] == c])
                             for c, score in scores.items()})


def rfm_scores(orders: DataFrame, sales: DataFrame) -> DataFrame:
    """Every buying customer's latest order, orders and units, each with its score, from refined orders and sales."""
    per_order = sales.where("OrderId IS NOT NULL").groupBy("OrderId").agg(F.sum("Quantity").alias("units"))
    bought = (orders.where("CustomerId IS NOT NULL AND Date IS NOT NULL").join(per_order, "OrderId", "left").groupBy("CustomerId")
              .agg(F.max("Date").alias("last_order"), F.count(F.lit(1)).alias("orders"), F.coalesce(F.sum("units"), F.lit(0)).alias("units")))
    # The totals are read twice, for the steps and for the result.
    checkpoint_root(orders.sparkSession)
    return score_fifths(bought.checkpoint(), {"last_order": "recency_score", "orders": "frequency_score", "units": "units_score"})


def customer_rfm_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores of all buying customers by how recently, how often and how much they bought."""
    use_utc(spark)
    return rfm_scores(refined(spark, root, ORDERS), refined(spark, root, SALES))

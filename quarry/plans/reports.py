"""Reports over the refined retail entities: aggregates, rankings and joins.

Each ``*_report`` function takes refined DataFrames and returns the report;
the ``(spark, root)`` job of the same name reads the bronze tables under
``root`` and refines them first. Sales meet the skewed best-selling product on
``ProductId``, so joins to products happen after sales are aggregated per
product where that shrinks them (map-side partial aggregation collapses the hot
key before the shuffle). Monthly units need the customer of each sale as well,
which leaves nearly every row; there, adaptive execution splits the hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.calendar import month_start
from quarry.functions.parsing import email_key
from quarry.operators.ranking import rank_rows, second_highest, top_ties
from quarry.plans.silver import refined
from quarry.session import use_utc
from quarry.sources.tables import COUNTRIES, CUSTOMERS, ORDERS, PRODUCTS, SALES



def _dated(orders: DataFrame) -> DataFrame:
    return orders.where(F.col("Date").isNotNull())


# ---------------------------------------------------------------- aggregates

def monthly_units_per_country_report(sales: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Units, sale rows and distinct buying customers per order month and manufacturing country."""
    dated = _dated(orders).select("OrderId", "CustomerId", month_start(F.col("Date")).alias("month"))
    made = sales.select("OrderId", "ProductId", "Quantity").join(products.select("ProductId", "ManufacturedCountry"), "ProductId")
    per_customer = (made.join(dated, "OrderId").groupBy("month", "ManufacturedCountry", "CustomerId")
                    .agg(F.count(F.lit(1)).alias("n"), F.sum("Quantity").alias("q")))
    return per_customer.groupBy("month", "ManufacturedCountry").agg(
        F.sum("n").alias("sale_count"), F.sum("q").alias("units"), F.count("CustomerId").alias("customers"))


def customer_lifetime_summary_report(customers: DataFrame, orders: DataFrame, sales: DataFrame) -> DataFrame:
    """Per customer: orders, sale lines, units and first and last order dates."""
    per_order = (sales.where(F.col("OrderId").isNotNull()).groupBy("OrderId")
                 .agg(F.count(F.lit(1)).alias("lines"), F.sum("Quantity").alias("units")))
    per_customer = (orders.where(F.col("CustomerId").isNotNull()).join(per_order, "OrderId", "left")
                    .groupBy("CustomerId")
                    .agg(F.count(F.lit(1)).alias("orders"), F.sum("lines").alias("lines"), F.sum("units").alias("units"),
                         F.min("Date").alias("first_order"), F.max("Date").alias("last_order")))
    out = customers.select("CustomerId", "Active", "Country").join(per_customer, "CustomerId", "left")
    return out.select("CustomerId", "Active", "Country",
                      F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
                      F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
                      F.coalesce("units", F.lit(0)).cast("long").alias("units"),
                      "first_order", "last_order")


def approx_buyers_per_month_report(orders: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct buyers (HyperLogLog++, about ``rsd`` relative error) and exact orders per month."""
    dated = _dated(orders).select(month_start(F.col("Date")).alias("month"), "CustomerId")
    return dated.groupBy("month").agg(F.approx_count_distinct("CustomerId", rsd).cast("long").alias("buyers"),
                                      F.count(F.lit(1)).alias("orders"))


def sales_quantity_stats_report(sales: DataFrame) -> DataFrame:
    return sales.agg(F.count(F.lit(1)).alias("sales"), F.count("Quantity").alias("quantities"),
                     F.min("Quantity").alias("min_quantity"), F.max("Quantity").alias("max_quantity"),
                     F.avg("Quantity").alias("avg_quantity"), F.sum("Quantity").alias("sum_quantity"))


def product_weight_by_country_report(products: DataFrame) -> DataFrame:
    return products.groupBy("ManufacturedCountry").agg(
        F.count(F.lit(1)).alias("products"), F.min("WeightGrams").alias("min_weight"),
        F.max("WeightGrams").alias("max_weight"), F.avg("WeightGrams").alias("avg_weight"),
        F.sum("WeightGrams").alias("total_weight"))


def top_orders_by_units_report(sales: DataFrame, k: int = 10) -> DataFrame:
    per_order = (sales.where(F.col("OrderId").isNotNull()).groupBy("OrderId")
                 .agg(F.sum("Quantity").alias("units"), F.count(F.lit(1)).alias("lines"))
                 .where(F.col("units").isNotNull()))
    return per_order.orderBy(F.desc("units"), F.asc("OrderId")).limit(k)


# ---------------------------------------------------------------- rankings

def rank_global_report(products: DataFrame) -> DataFrame:
    weighed = products.where(F.col("WeightGrams").isNotNull()).select("ProductId", "WeightGrams")
    return rank_rows(weighed, "WeightGrams", "ProductId").select(
        "ProductId", "WeightGrams", "row_number", "rank", "dense_rank")


def rank_partitioned_report(products: DataFrame) -> DataFrame:
    weighed = (products.where(F.col("WeightGrams").isNotNull() & F.col("ManufacturedCountry").isNotNull())
               .select("ManufacturedCountry", "ProductId", "WeightGrams"))
    return rank_rows(weighed, "WeightGrams", "ProductId", groups=["ManufacturedCountry"]).select(
        "ManufacturedCountry", "ProductId", "WeightGrams", "row_number", "rank", "dense_rank")


def nth_highest_report(products: DataFrame) -> DataFrame:
    return second_highest(products.select("ProductId", "Name", "WeightGrams"), [], "WeightGrams").select(
        "ProductId", "Name", "WeightGrams")


def nth_highest_per_group_report(products: DataFrame) -> DataFrame:
    p = products.where(F.col("ManufacturedCountry").isNotNull()).select("ManufacturedCountry", "ProductId", "WeightGrams")
    return second_highest(p, ["ManufacturedCountry"], "WeightGrams").select("ManufacturedCountry", "ProductId", "WeightGrams")


def top_seller_per_country_report(sales: DataFrame, products: DataFrame) -> DataFrame:
    counts = sales.where(F.col("ProductId").isNotNull()).groupBy("ProductId").agg(F.count(F.lit(1)).alias("sale_count"))
    made = products.where(F.col("ManufacturedCountry").isNotNull()).select("ProductId", "ManufacturedCountry")
    joined = counts.join(made, "ProductId")
    return top_ties(joined, ["ManufacturedCountry"], "sale_count").select("ManufacturedCountry", "ProductId", "sale_count")


# ---------------------------------------------------------------- joins

def join_full_orders_customers_report(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Full outer join of orders and customers on customer id; null keys never match.

    Written as a left join of orders to customers plus the customers that no
    order names (an anti join against the distinct ordering customers). Both
    joins let adaptive execution split a customer with a huge number of orders
    across tasks, which a single full outer join cannot.
    """
    o = orders.select("OrderId", F.col("CustomerId").alias("order_customer_id"))
    c = customers.select(F.col("CustomerId").alias("customer_id"), "Name")
    matched = o.join(c, o["order_customer_id"] == c["customer_id"], "left")
    ordering = orders.where(F.col("CustomerId").isNotNull()).select(F.col("CustomerId").alias("_cid")).distinct()
    lonely = c.join(ordering, c["customer_id"] == ordering["_cid"], "left_anti").select(
        F.lit(None).cast("long").alias("OrderId"), F.lit(None).cast("long").alias("order_customer_id"), "customer_id", "Name")
    return matched.select("OrderId", "order_customer_id", "customer_id", "Name").unionByName(lonely)


def customer_order_activity_report(customers: DataFrame, orders: DataFrame) -> DataFrame:
    per_customer = (orders.where(F.col("CustomerId").isNotNull()).groupBy("CustomerId")
                    .agg(F.count(F.lit(1)).alias("order_count"), F.min("Date").alias("first_order"),
                         F.max("Date").alias("last_order")))
    out = customers.select("CustomerId", "Name").join(per_customer, "CustomerId", "left")
    return out.select("CustomerId", "Name", F.coalesce("order_count", F.lit(0)).alias("order_count"),
                      "first_order", "last_order")


def sales_with_product_report(products: DataFrame, sales: DataFrame) -> DataFrame:
    """Right join: every sale, with its product's name and weight when the product is known.

    The sales side is the large, skewed one; AQE splits the hot ProductId
    partition (skew join) and switches to a broadcast join when the products
    side turns out small at run time.
    """
    p = products.select("ProductId", "Name", "WeightGrams")
    s = sales.select("SaleId", "ProductId", "Quantity")
    return p.join(s, "ProductId", "right").select("SaleId", "ProductId", "Quantity", "Name", "WeightGrams")


def orphan_sales_report(sales: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    o = orders.select("OrderId", F.lit(True).alias("_has_order"))
    p = products.select("ProductId", F.lit(True).alias("_has_product"))
    s = sales.select("SaleId", "OrderId", "ProductId").join(o, "OrderId", "left").join(p, "ProductId", "left")
    out = s.select("SaleId", "OrderId", "ProductId",
                   F.col("_has_order").isNull().alias("missing_order"),
                   F.col("_has_product").isNull().alias("missing_product"))
    return out.where(F.col("missing_order") | F.col("missing_product"))


def shared_email_pairs_report(customers: DataFrame) -> DataFrame:
    """Pairs of different customers whose e-mails agree after trimming and lower-casing.

    The output is one row per pair by definition, so it grows with the square
    of the number of customers sharing one address; the equi-join on the
    normal form only ever compares customers of the same address.
    """
    keyed = customers.where(F.col("Email").isNotNull()).select("CustomerId", email_key(F.col("Email")).alias("email"))
    a = keyed.select(F.col("CustomerId").alias("customer_a"), "email")
    b = keyed.select(F.col("CustomerId").alias("customer_b"), F.col("email").alias("_email_b"))
    return (a.join(b, (a["email"] == b["_email_b"]) & (a["customer_a"] < b["customer_b"]))
            .select("customer_a", "customer_b", "email"))


def products_bought_together_report(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Pairs of product names that share orders, with the lift over chance.

    An order's basket holds each name once, so the pairs that one order gives are all rows of the report.
    """
    named = products.where(F.col("Name").isNotNull()).select("ProductId", "Name")
    baskets = (sales.where(F.col("OrderId").isNotNull()).select("OrderId", "ProductId").distinct()
               .join(named, "ProductId").select("OrderId", "Name").distinct())
    held = baskets.groupBy("Name").agg(F.count(F.lit(1)).alias("n"))
    total = baskets.agg(F.countDistinct("OrderId").alias("total"))
    a, b = (baskets.select("OrderId", F.col("Name").alias(c)) for c in ("name_a", "name_b"))
    pairs = a.join(b, "OrderId").where("name_a < name_b").groupBy("name_a", "name_b").agg(F.count(F.lit(1)).alias("baskets_both"))
    counted = (pairs.join(held.select(F.col("Name").alias("name_a"), F.col("n").alias("baskets_a")), "name_a")
               .join(held.select(F.col("Name").alias("name_b"), F.col("n").alias("baskets_b")), "name_b").crossJoin(total))
    lift = F.col("baskets_both").cast("double") * F.col("total") / (F.col("baskets_a").cast("double") * F.col("baskets_b"))
    return counted.select("name_a", "name_b", "baskets_a", "baskets_b", "baskets_both", lift.alias("lift"))


def sales_by_region_report(sales: DataFrame, products: DataFrame, countries: DataFrame) -> DataFrame:
    per_product = (sales.where(F.col("ProductId").isNotNull()).groupBy("ProductId")
                   .agg(F.count(F.lit(1)).alias("n"), F.sum("Quantity").alias("q")))
    regions = countries.select(F.col("Country").alias("ManufacturedCountry"), "Region")
    joined = per_product.join(products.select("ProductId", "ManufacturedCountry"), "ProductId").join(regions, "ManufacturedCountry")
    return joined.groupBy("Region").agg(F.sum("n").alias("sale_count"), F.sum("q").alias("total_quantity"))


def region_year_grid_report(countries: DataFrame, orders: DataFrame, sales: DataFrame, products: DataFrame) -> DataFrame:
    """Units per region and order year over the full grid of regions and years, 0 where nothing sold.

    The grid is the product of two small dimension sets (distinct regions of
    the countries table and distinct calendar years); the facts are aggregated before they meet it.
    """
    regions_of = countries.where(F.col("Region").isNotNull()).select(F.col("Country").alias("ManufacturedCountry"), "Region")
    years = _dated(orders).select(F.year("Date").alias("year"))
    per_order = _dated(orders).select("OrderId", F.year("Date").alias("year"))
    per_product_year = (sales.select("OrderId", "ProductId", "Quantity").join(per_order, "OrderId")
                        .groupBy("ProductId", "year").agg(F.sum("Quantity").alias("q")))
    facts = (per_product_year.join(products.select("ProductId", "ManufacturedCountry"), "ProductId")
             .join(regions_of, "ManufacturedCountry").groupBy("Region", "year").agg(F.sum("q").alias("units")))
    grid = regions_of.select("Region").distinct().crossJoin(years.distinct())
    return grid.join(facts, ["Region", "year"], "left").select(
        "Region", "year", F.coalesce("units", F.lit(0)).cast("long").alias("units"))


# ---------------------------------------------------------------- jobs

def _r(spark: SparkSession, root: str, *entities):
    use_utc(spark)
    return [refined(spark, root, e) for e in entities]


def monthly_units_per_country(spark: SparkSession, root: str) -> DataFrame:
    """Units sold per order month and manufacturing country."""
    return monthly_units_per_country_report(*_r(spark, root, SALES, ORDERS, PRODUCTS))


def customer_lifetime_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per customer: orders, sale lines, units, first and last order dates."""
    return customer_lifetime_summary_report(*_r(spark, root, CUSTOMERS, ORDERS, SALES))


def approx_buyers_per_month(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct buyers and exact orders per order month, for a dashboard."""
    return approx_buyers_per_month_report(*_r(spark, root, ORDERS))


def sales_quantity_stats(spark: SparkSession, root: str) -> DataFrame:
    """Count, min, max, average and sum of sale quantities."""
    return sales_quantity_stats_report(*_r(spark, root, SALES))


def product_weight_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Product count and weight statistics per manufacturing country."""
    return product_weight_by_country_report(*_r(spark, root, PRODUCTS))


def top_orders_by_units(spark: SparkSession, root: str) -> DataFrame:
    """The ten orders with the most units."""
    return top_orders_by_units_report(*_r(spark, root, SALES))


def rank_global(spark: SparkSession, root: str) -> DataFrame:
    """All products ranked by weight, heaviest first."""
    return rank_global_report(*_r(spark, root, PRODUCTS))


def rank_partitioned(spark: SparkSession, root: str) -> DataFrame:
    """Products ranked by weight within each manufacturing country."""
    return rank_partitioned_report(*_r(spark, root, PRODUCTS))


def nth_highest(spark: SparkSession, root: str) -> DataFrame:
    """Products with the second-highest distinct weight."""
    return nth_highest_report(*_r(spark, root, PRODUCTS))


def nth_highest_per_group(spark: SparkSession, root: str) -> DataFrame:
    """Per country, products with the second-highest distinct weight."""
    return nth_highest_per_group_report(*_r(spark, root, PRODUCTS))


def top_seller_per_country(spark: SparkSession, root: str) -> DataFrame:
    """Per country, the products on the most sale rows, ties kept."""
    return top_seller_per_country_report(*_r(spark, root, SALES, PRODUCTS))


def join_full_orders_customers(spark: SparkSession, root: str) -> DataFrame:
    """Orders and customers side by side, unmatched rows from both kept."""
    return join_full_orders_customers_report(*_r(spark, root, ORDERS, CUSTOMERS))


def customer_order_activity(spark: SparkSession, root: str) -> DataFrame:
    """Every customer with its order count and first and last order dates."""
    return customer_order_activity_report(*_r(spark, root, CUSTOMERS, ORDERS))


def sales_with_product(spark: SparkSession, root: str) -> DataFrame:
    """Every sale with its product's name and weight."""
    return sales_with_product_report(*_r(spark, root, PRODUCTS, SALES))


def orphan_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sales whose order or product is missing."""
    return orphan_sales_report(*_r(spark, root, SALES, ORDERS, PRODUCTS))


def shared_email_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of customers sharing an e-mail address."""
    return shared_email_pairs_report(*_r(spark, root, CUSTOMERS))


def sales_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Sale rows and units per world region of the manufacturing country."""
    return sales_by_region_report(*_r(spark, root, SALES, PRODUCTS, COUNTRIES))


def region_year_grid(spark: SparkSession, root: str) -> DataFrame:
    """Units per region and order year, every combination present."""
    return region_year_grid_report(*_r(spark, root, COUNTRIES, ORDERS, SALES, PRODUCTS))


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Products bought in the same order more or less often than chance would have it."""
    return products_bought_together_report(*_r(spark, root, SALES, PRODUCTS))

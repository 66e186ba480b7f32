"""Reports written in SQL over temporary views of the refined entities.

The views are plain DataFrames registered by name, so the SQL text goes
through the same optimizer as the DataFrame jobs (pushdown, pruning, partial
aggregation).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.silver import refined
from quarry.session import use_utc
from quarry.sources.tables import CUSTOMERS, ORDERS, PRODUCTS, SALES, read_table

MONTHLY_SALES = """
SELECT trunc(o.Date, 'MM') AS month, count(*) AS sale_rows, sum(s.Quantity) AS units,
       count(DISTINCT o.CustomerId) AS customers
FROM refined_sales s JOIN refined_orders o ON s.OrderId = o.OrderId
WHERE o.Date IS NOT NULL
GROUP BY trunc(o.Date, 'MM')
"""


def register_refined_views(spark: SparkSession, root: str, prefix: str = "refined_") -> None:
    """Register the refined customers, orders, products and sales as temporary views."""
    for e in (CUSTOMERS, ORDERS, PRODUCTS, SALES):
        refined(spark, root, e).createOrReplaceTempView(f"{prefix}{e.name}")


def monthly_sales_sql(spark: SparkSession, root: str) -> DataFrame:
    """Sale rows, units and distinct buyers per order month, as SQL over the refined views."""
    use_utc(spark)
    register_refined_views(spark, root)
    return spark.sql(MONTHLY_SALES)


def partition_profile(spark: SparkSession, root: str, table: str = "bronze_sales") -> DataFrame:
    """Rows per Spark partition of a raw table as it is read (empty partitions do not appear)."""
    df = read_table(spark, root, table)
    return df.groupBy(F.spark_partition_id().alias("partition")).agg(F.count(F.lit(1)).alias("rows"))

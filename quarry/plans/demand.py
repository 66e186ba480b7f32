"""Forecast of the units that every product sells in a month, for stock planning.

A product's sales of a month scatter widely around a rate that moves slowly, so the forecast is its average
rate per day over the months before, times the days of the month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.calendar import month_start
from quarry.plans.silver import refined
from quarry.session import checkpoint_root, use_utc
from quarry.sources.tables import ORDERS, SALES

FORECASTS = "ProductId long, month date, units long, forecast double"


def add_months(month: dt.date, n: int) -> dt.date:
    years, month0 = divmod(month.year * 12 + month.month - 1 + n, 12)
    return dt.date(years, month0 + 1, 1)


def monthly_units(sales: DataFrame, orders: DataFrame) -> DataFrame:
    """Units per product and order month, from refined sales and orders; null where no quantity is known."""
    dated = orders.where("Date IS NOT NULL").select("OrderId", month_start(F.col("Date")).alias("month"))
    return (sales.where("ProductId IS NOT NULL").join(dated, "OrderId").groupBy("ProductId", "month").agg(F.sum("Quantity").alias("units")))


def forecast_units(monthly: DataFrame, tested: int = 12, memory: int = 36) -> DataFrame:
    """Forecasts for the latest ``tested`` months and the coming one, each from the ``memory`` months before it.

    Products count from their first month on, and only those sold before the first forecast month are forecast.
    All forecasts of a product come from one grouped pass: every forecast month sums its own stretch of months.
    """
    latest = monthly.agg(F.max("month")).first()[0]
    if latest is None:
        return monthly.sparkSession.createDataFrame([], FORECASTS)
    months = [add_months(latest, i - tested + 1) for i in range(tested + 1)]

    def units_between(start: dt.date, end: dt.date) -> Column:
        return F.coalesce(F.sum(F.when((F.col("month") >= start) & (F.col("month") < end), F.col("units"))), F.lit(0))

    sums = monthly.groupBy("ProductId").agg(F.min("month").alias("first"), F.array(*[
        F.struct(F.lit(m).alias("month"), F.lit(add_months(m, -memory)).alias("start"),
                 (F.lit(None).cast("long") if m > latest else units_between(m, add_months(m, 1))).alias("units"),
                 units_between(add_months(m, -memory), m).alias("sold")) for m in months]).alias("m"))
    rows = sums.where(F.col("first") < months[0]).select("ProductId", "first", F.inline("m"))
    rate = F.col("sold") / F.datediff("month", F.greatest("first", "start"))
    days = F.datediff(F.add_months("month", 1), "month")
    return rows.select("ProductId", "month", "units", F.greatest(rate * days, F.lit(0.0)).alias("forecast"))


def monthly_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Units and forecast of every product for the last twelve months, and the forecast for the coming one."""
    use_utc(spark)
    # Sums per product and month are small beside the sales, and read twice.
    checkpoint_root(spark)
    return forecast_units(monthly_units(refined(spark, root, SALES), refined(spark, root, ORDERS)).checkpoint())

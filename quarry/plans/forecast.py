"""Forecast of each ticker's next closing price from the bars known so far.

One linear model serves all tickers: it predicts the relative change to the next close from where the bar's
open, high and low lie relative to its close. A ticker has one bar per day at most, which bounds the windows.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.plans.ml import load_clean
from quarry.session import new_run_dir, use_utc

SHAPE = ("open", "high", "low")


def with_next_close(bars: DataFrame) -> DataFrame:
    """Bars that have a successor, with its close and whether they are among the latest fifth (``is_test``)."""
    ticker = Window.partitionBy("ticker")
    later = F.lead("close").over(ticker.orderBy("date"))
    known = bars.withColumn("next_close", later).where("next_close IS NOT NULL")
    number, total = F.row_number().over(ticker.orderBy("date")), F.count(F.lit(1)).over(ticker)
    return known.withColumn("is_test", 5 * number > 4 * total)


def with_shape(bars: DataFrame) -> DataFrame:
    """Open, high and low relative to the close (0 where the close is 0)."""
    return bars.withColumns({f"x_{c}": F.coalesce(F.try_divide(F.col(c), F.col("close")) - 1, F.lit(0.0)) for c in SHAPE})


def fit(train: DataFrame) -> PipelineModel:
    """Least squares for the relative change to the next close."""
    return Pipeline(stages=[
        VectorAssembler(inputCols=[f"x_{c}" for c in SHAPE], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="change", predictionCol="predicted_change", solver="normal"),
    ]).fit(train.withColumn("change", F.try_divide(F.col("next_close"), F.col("close")) - 1).where("change IS NOT NULL"))


def next_close_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Forecasts for the latest fifth of each ticker's bars by a model of the earlier ones, which is saved.

    Without any earlier bar to learn from there is no model, and the forecast is the close itself.
    """
    use_utc(spark)
    bars = with_shape(with_next_close(load_clean(spark, root)))
    train, test = bars.where("NOT is_test"), bars.where("is_test")
    if train.where("close <> 0").isEmpty():
        scored = test.withColumn("predicted_change", F.lit(0.0))
    else:
        model = fit(train)
        model.write().save(f"{new_run_dir(spark, 'forecast')}/model")
        scored = model.transform(test)
    return scored.select("ticker", "date", "close", "next_close", (F.col("close") * (1 + F.col("predicted_change"))).alias("prediction"))

"""Monitoring of the deployed price model: its error month by month beside that of a freshly trained one."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.calendar import month_start
from quarry.plans.ml import FEATURES, LABEL, fit_pipeline, load_clean, solve
from quarry.session import new_run_dir, use_utc

MONTHS = "month date, bars long, deployed_rmse double, retrained_rmse double"


def deployment_month(bars: DataFrame):
    """First day of the month after the median trading date; None with fewer than two dates."""
    dates = bars.select("date").distinct()
    # One row per trading day, so the numbering is light.
    numbered = dates.withColumns({"n": F.row_number().over(Window.orderBy("date")), "days": F.count(F.lit(1)).over(Window.partitionBy())})
    middle = numbered.where("days >= 2 AND n = days DIV 2").select(F.add_months(month_start(F.col("date")), 1)).first()
    return middle[0] if middle else None


def retrained_models(bars: DataFrame, since) -> DataFrame:
    """For every month from ``since`` on that has bars: the least-squares model of all bars dated before it.

    Sums of products per month, added up over the months before, give every model in one pass over the bars. They are
    taken about the means of the bars before ``since``, which keeps them exact and leaves later months without influence.
    """
    columns = (*FEATURES, LABEL)
    centre = bars.where(F.col("date") < since).agg(*[F.avg(c).alias(c) for c in columns]).first()
    moved = bars.select(month_start(F.col("date")).alias("month"), *[(F.col(c) - centre[c]).alias(c) for c in columns])
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i:]]
    sums = moved.groupBy("month").agg(F.count(F.lit(1)).alias("n"), *[F.sum(c).alias(c) for c in columns],
                                      *[F.sum(F.col(a) * F.col(b)).alias(f"{a}_{b}") for a, b in pairs])
    before = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    total = sums.select("month", *[F.sum(c).over(before).alias(c) for c in sums.columns if c != "month"]).where(F.col("month") >= since)

    def covariance(a: str, b: str):
        product = f"{a}_{b}" if (a, b) in pairs else f"{b}_{a}"
        return F.col(product) / F.col("n") - F.col(a) / F.col("n") * F.col(b) / F.col("n")

    moments = total.select(
        F.col("month").cast("string"), F.col("n").alias("rows"), (F.col(LABEL) / F.col("n") + centre[LABEL]).alias("my"),
        covariance(LABEL, LABEL).alias("syy"), F.array(*[F.col(f) / F.col("n") + centre[f] for f in FEATURES]).alias("mx"),
        F.array(*[covariance(f, g) for f in FEATURES for g in FEATURES]).alias("sxx"),
        F.array(*[covariance(f, LABEL) for f in FEATURES]).alias("sxy"))
    return solve(moments, "month").withColumn("month", F.col("month").cast("date"))


def monitor(bars: DataFrame, model: PipelineModel, since) -> DataFrame:
    """Per month from ``since`` on: number of clean bars, and the errors of ``model`` and of a model trained on all bars before."""
    scored = model.transform(bars.where(F.col("date") >= since)).withColumn("month", month_start(F.col("date")))
    fresh = retrained_models(bars, since).select("month", "intercept", *[f"coef_{f}" for f in FEATURES])
    prediction = F.col("intercept")
    for f in FEATURES:
        prediction = prediction + F.col(f"coef_{f}") * F.col(f)

    def rmse(predicted):
        return F.sqrt(F.avg(F.pow(F.col(LABEL) - predicted, 2)))

    # One row per calendar month is small at any size of the bars.
    return scored.join(F.broadcast(fresh), "month").groupBy("month").agg(
        F.count(F.lit(1)).alias("bars"), rmse(F.col("prediction")).alias("deployed_rmse"), rmse(prediction).alias("retrained_rmse"))


def price_model_monitoring(spark: SparkSession, root: str) -> DataFrame:
    """Monthly errors of a model trained on the first half of the trading days, saved and reloaded, and of monthly retrained ones."""
    use_utc(spark)
    bars = load_clean(spark, root)
    since = deployment_month(bars)
    if since is None:
        return spark.createDataFrame([], MONTHS)
    path = f"{new_run_dir(spark, 'monitoring')}/model"
    fit_pipeline(bars.where(F.col("date") < since)).write().save(path)
    return monitor(bars, PipelineModel.load(path), since)

"""Linear regression of a daily bar's close on its open, high, low and volume.

Cleaning, the split and scoring are DataFrame expressions; the fit is Spark
ML's ``LinearRegression`` with no regularisation, whose normal-equation solver
aggregates the (small) Gram matrix across the cluster and solves it on the
driver. The split is a function of each bar's ticker and date (systematic
over time within each ticker), so it is repeatable for any partitioning. Per-ticker models aggregate covariances
per ticker and solve each ticker's 4 x 4 system inside a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import new_run_dir, use_utc
from quarry.sources.tables import read_table

FEATURES = ("open", "high", "low", "volume")
LABEL = "close"
KEY = ("ticker", "date")
TEST_PERCENT = 20


def clean_bars(bars: DataFrame) -> DataFrame:
    """Distinct bars with every feature and the label present; volume as a double."""
    cols = [*KEY, *FEATURES, LABEL]
    present = None
    for c in (*FEATURES, LABEL):
        p = F.col(c).isNotNull()
        present = p if present is None else present & p
    return bars.select(*cols).where(present).distinct().withColumn("volume", F.col("volume").cast("double"))


def load_clean(spark: SparkSession, root: str) -> DataFrame:
    return clean_bars(read_table(spark, root, "daily_prices"))


def assembler() -> VectorAssembler:
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features")


def assemble(bars: DataFrame) -> DataFrame:
    """Features packed into one vector [open, high, low, volume] beside the label."""
    return assembler().transform(bars).select(*KEY, "features", F.col(LABEL))


def split_part(test_percent: int = TEST_PERCENT):
    """'test' or 'train' for a bar, from its ticker and date alone.

    A systematic split: each ticker's calendar days are taken in cycles of
    ``100 / test_percent`` days, starting at an offset hashed from the ticker,
    and the first day of every cycle is a test day. The test set is spread
    evenly over every ticker and over time, which keeps the fitted
    coefficients much closer to the all-data fit than a purely random split
    of the same size, and the assignment is the same for any partitioning.
    """
    cycle = round(100 / test_percent)
    day = F.datediff(F.col("date"), F.lit("1970-01-01").cast("date"))
    offset = F.pmod(F.xxhash64(F.col("ticker")), F.lit(cycle))
    return F.when(F.pmod(day + offset, F.lit(cycle)) == 0, "test").otherwise("train")


def regression() -> LinearRegression:
    """Ordinary least squares with intercept, no regularisation, exact normal-equation solve."""
    return LinearRegression(featuresCol="features", labelCol=LABEL, predictionCol="prediction",
                            regParam=0.0, elasticNetParam=0.0, solver="normal", fitIntercept=True)


def fit_pipeline(train: DataFrame) -> PipelineModel:
    return Pipeline(stages=[assembler(), regression()]).fit(train)


def coefficients(model: PipelineModel) -> dict[str, float]:
    lr = model.stages[-1]
    out = {"intercept": float(lr.intercept)}
    out.update({f: float(c) for f, c in zip(FEATURES, lr.coefficients.toArray())})
    return out


def rmse(predictions: DataFrame) -> float:
    return RegressionEvaluator(labelCol=LABEL, predictionCol="prediction", metricName="rmse").evaluate(predictions)


# ---------------------------------------------------------------- jobs

def ml_assemble(spark: SparkSession, root: str) -> DataFrame:
    """Each clean bar with its feature vector and label."""
    return assemble(load_clean(spark, root))


def ml_split(spark: SparkSession, root: str) -> DataFrame:
    """Each clean bar marked 'train' or 'test' by a hash of its ticker and date."""
    return load_clean(spark, root).select(*KEY, split_part().alias("part"))


def _fit_all(spark: SparkSession, root: str) -> tuple[DataFrame, PipelineModel]:
    bars = load_clean(spark, root)
    return bars, fit_pipeline(bars)


def _save(spark: SparkSession, model: PipelineModel, job: str) -> str:
    path = f"{new_run_dir(spark, job)}/model"
    model.write().save(path)
    return path


def ml_linear_fit(spark: SparkSession, root: str) -> DataFrame:
    """Intercept and coefficients of close on open, high, low and volume over all clean bars; saves the model."""
    _, model = _fit_all(spark, root)
    _save(spark, model, "price-model")
    terms = coefficients(model)
    return spark.createDataFrame([(k, v) for k, v in terms.items()], "term string, value double")


def ml_predict(spark: SparkSession, root: str) -> DataFrame:
    """Every clean bar scored by the model fitted on all clean bars."""
    bars, model = _fit_all(spark, root)
    return model.transform(bars).select(*KEY, LABEL, "prediction")


def ml_rmse(spark: SparkSession, root: str) -> DataFrame:
    """Number of clean bars and the in-sample RMSE of the all-data model."""
    bars, model = _fit_all(spark, root)
    scored = model.transform(bars)
    return scored.agg(F.count(F.lit(1)).alias("rows"),
                      F.sqrt(F.avg(F.pow(F.col(LABEL) - F.col("prediction"), 2))).alias("rmse"))


def ml_batch_score(spark: SparkSession, root: str) -> DataFrame:
    """Fit, save, reload and score every bar whose features are present (the close may be missing)."""
    use_utc(spark)
    _, model = _fit_all(spark, root)
    base = new_run_dir(spark, "batch-score")
    model.write().save(f"{base}/model")
    loaded = PipelineModel.load(f"{base}/model")
    bars = read_table(spark, root, "daily_prices")
    present = F.col("open").isNotNull() & F.col("high").isNotNull() & F.col("low").isNotNull() & F.col("volume").isNotNull()
    # Copies share ticker and date, so one row per bar remains.
    rows = bars.where(present).select(*KEY, *FEATURES).distinct().withColumn("volume", F.col("volume").cast("double"))
    scores = loaded.transform(rows).select(*KEY, "prediction")
    scores.write.mode("errorifexists").parquet(f"{base}/scores")
    return spark.read.parquet(f"{base}/scores")


def price_model_train_evaluate(spark: SparkSession, root: str) -> DataFrame:
    """Split clean bars 80/20, fit on train, save the model, write test predictions and report test RMSE."""
    use_utc(spark)
    bars = load_clean(spark, root).withColumn("part", split_part())
    train, test = bars.where(F.col("part") == "train"), bars.where(F.col("part") == "test")
    model = fit_pipeline(train)
    base = new_run_dir(spark, "price-model")
    model.write().save(f"{base}/model")
    model.transform(test).select(*KEY, LABEL, "prediction").write.mode("errorifexists").parquet(f"{base}/test_predictions")
    scored = spark.read.parquet(f"{base}/test_predictions")
    terms = coefficients(model)
    test = scored.agg(F.count(F.lit(1)).alias("n"),
                      F.sqrt(F.avg(F.pow(F.col(LABEL) - F.col("prediction"), 2))).alias("rmse")).first()
    train_rows = train.count()
    row = (train_rows, int(test["n"]), terms["intercept"], *[terms[f] for f in FEATURES], test["rmse"])
    schema = ("train_rows long, test_rows long, intercept double, "
              + ", ".join(f"coef_{f} double" for f in FEATURES) + ", test_rmse double")
    return spark.createDataFrame([row], schema)


# ---------------------------------------------------------------- one model per ticker

_N = len(FEATURES)


def _solve(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Solve each group's centred normal equations (scaled to unit diagonal for conditioning)."""
    for pdf in parts:
        out = []
        for r in pdf.itertuples(index=False):
            sxx, sxy, mx = np.array(r.sxx, dtype=float).reshape(_N, _N), np.array(r.sxy, dtype=float), np.array(r.mx, dtype=float)
            scale = np.sqrt(np.where(np.diag(sxx) > 0, np.diag(sxx), 1.0))
            a = sxx / np.outer(scale, scale)
            b, *_ = np.linalg.lstsq(a, sxy / scale, rcond=None)
            coef = b / scale
            error = max(r.syy - 2 * coef @ sxy + coef @ sxx @ coef, 0.0)
            out.append((r[0], int(r.rows), float(r.my - coef @ mx), *map(float, coef), float(np.sqrt(error))))
        yield pd.DataFrame(out, columns=["group", "rows", "intercept", *[f"coef_{f}" for f in FEATURES], "rmse"])


def solve(moments: DataFrame, group: str) -> DataFrame:
    """Coefficients and in-sample RMSE of each row of ``moments``: its group (text), rows, and the means and covariances of its bars."""
    schema = "group string, rows long, intercept double, " + ", ".join(f"coef_{f} double" for f in FEATURES) + ", rmse double"
    return moments.mapInPandas(_solve, schema).withColumnRenamed("group", group)


def fit_per_group(bars: DataFrame, group: str = "ticker", min_rows: int = 20) -> DataFrame:
    """Least squares of close on the features, with in-sample RMSE, for every group with at least ``min_rows`` bars.

    One grouped pass gathers means and covariances, from which both the coefficients and the error follow.
    A group of any size is only ever summed, never collected into one task.
    """
    sums = bars.groupBy(group).agg(
        F.count(F.lit(1)).alias("rows"), F.avg(LABEL).alias("my"), F.var_pop(LABEL).alias("syy"),
        F.array(*[F.avg(f) for f in FEATURES]).alias("mx"),
        F.array(*[F.covar_pop(*sorted((f, g))) for f in FEATURES for g in FEATURES]).alias("sxx"),
        F.array(*[F.covar_pop(f, LABEL) for f in FEATURES]).alias("sxy")).where(F.col("rows") >= min_rows)
    return solve(sums, group)


def ml_fit_per_ticker(spark: SparkSession, root: str) -> DataFrame:
    """A separate least-squares model, with in-sample RMSE, for every ticker with 20 or more clean bars."""
    return fit_per_group(load_clean(spark, root)).select(
        "ticker", "rows", "intercept", *[f"coef_{f}" for f in FEATURES], "rmse")

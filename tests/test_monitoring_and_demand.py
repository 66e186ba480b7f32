"""Monthly model errors and demand forecasts against plain versions on small and given tables."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from quarry.plans import customers, demand, monitoring
from quarry.plans.ml import FEATURES, load_clean
from quarry.plans.silver import refined
from quarry.sources.tables import ORDERS, SALES


def test_monthly_errors_match_separate_fits(spark, odd):
    bars = load_clean(spark, odd).orderBy("date").toPandas()
    dates = sorted(set(bars["date"]))
    middle = dates[len(dates) // 2 - 1]
    since = demand.add_months(middle.replace(day=1), 1)
    x, y = np.column_stack([np.ones(len(bars)), bars[list(FEATURES)].to_numpy(float)]), bars["close"].to_numpy(float)
    month = np.array([d.replace(day=1) for d in bars["date"]])

    def error(before, of):
        scale = x[month < before].std(0) + x[month < before].mean(0)
        coef = np.linalg.lstsq(x[month < before] / scale, y[month < before], rcond=None)[0]
        return np.sqrt(np.mean((x[month == of] / scale @ coef - y[month == of]) ** 2))

    found = monitoring.price_model_monitoring(spark, odd).orderBy("month").collect()
    want = [(m, (month == m).sum(), error(since, m), error(m, m)) for m in sorted(set(month)) if m >= since]
    assert [tuple(r[:2]) for r in found] == [w[:2] for w in want] and len(want) > 5
    assert np.allclose([r[2:] for r in found], [w[2:] for w in want], rtol=1e-6)
    assert np.isclose(found[0][2], found[0][3], rtol=1e-6)


def test_one_trading_day_gives_no_months(spark, scratch):
    day = [("A", dt.date(2024, 1, 2), 1.0, 2.0, 0.5, 1.5, 10)]
    (spark.createDataFrame(day, "ticker string, date date, open double, high double, low double, close double, volume long")
     .write.parquet(f"{scratch}/daily_prices.parquet"))
    assert monitoring.price_model_monitoring(spark, scratch).collect() == []


def test_forecast_of_a_small_table(spark):
    m = dt.date
    units = [(1, m(2023, 1, 1), 31), (1, m(2023, 12, 1), 31), (1, m(2024, 1, 1), None), (2, m(2023, 12, 1), -40), (3, m(2024, 1, 1), 5)]
    monthly = spark.createDataFrame(units, "ProductId long, month date, units long")
    found = {(r[0], r[1]): r[2:] for r in demand.forecast_units(monthly, tested=1, memory=24).collect()}
    assert found == {(1, m(2024, 1, 1)): (0, 62 / 365 * 31), (1, m(2024, 2, 1)): (None, 62 / 396 * 29),
                     (2, m(2024, 1, 1)): (0, 0.0), (2, m(2024, 2, 1)): (None, 0.0)}
    assert demand.forecast_units(monthly.limit(0)).collect() == []


def test_forecast_beats_the_previous_month(spark, sf001):
    monthly = demand.monthly_units(refined(spark, sf001, SALES), refined(spark, sf001, ORDERS)).cache()
    found = demand.monthly_demand_forecast(spark, sf001).where("units IS NOT NULL")
    last = monthly.select("ProductId", F.add_months("month", 1).alias("month"), F.col("units").alias("last"))
    known = monthly.select("ProductId", "month", F.col("units").alias("sold"))
    both = found.join(last, ["ProductId", "month"], "left").join(known, ["ProductId", "month"], "left")
    error = both.agg(*[F.sqrt(F.avg(F.pow(F.col("units") - F.coalesce(c, F.lit(0)), 2))) for c in ("forecast", "last", "sold")]).first()
    assert found.count() >= 1000 and error[0] < 0.8 * error[1] and error[2] == 0


def test_equal_totals_get_equal_scores(spark):
    values = [5, 1, 1, 1, 9, 9, 7, -2, 5, 1]
    rows = spark.createDataFrame([(v, dt.date(2024, 1, 10 + v)) for v in values], "n long, day date")
    found = customers.score_fifths(rows, {"n": "score", "day": "day_score"}).collect()
    assert [r["score"] for r in found] == [1 + 5 * sum(w < r["n"] for w in values) // len(values) for r in found]
    assert all(r["score"] == r["day_score"] for r in found)
    assert customers.score_fifths(rows.limit(0), {"n": "score"}).collect() == []

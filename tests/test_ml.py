"""Regression: coefficients against NumPy least squares, repeatable split, per-ticker fits, saved models."""

import numpy as np
import pandas as pd
import pytest

from quarry.plans import ml


@pytest.fixture(scope="module")
def bars(spark):
    # Made-up bars with a known linear close and a little noise; two tickers, a null close and a copy.
    rng = np.random.default_rng(7)
    rows = []
    for t, n in (("AAA", 300), ("BBB", 25)):
        for i in range(n):
            o = 100 + rng.normal() * 5
            h, lo = o + abs(rng.normal()), o - abs(rng.normal())
            v = float(rng.integers(1000, 50000))
            c = 1.5 + 0.2 * o + 0.5 * h + 0.3 * lo + 2e-6 * v + rng.normal() * 0.01
            rows.append((t, pd.Timestamp("2024-01-01").date() + pd.Timedelta(days=i), o, h, lo, c, int(v)))
    rows.append(rows[0])
    rows.append(("AAA", pd.Timestamp("2030-01-01").date(), 1.0, 2.0, 0.5, None, 10))
    return spark.createDataFrame(rows, "ticker string, date date, open double, high double, low double, close double, volume long")


def lstsq(pdf):
    x = np.column_stack([np.ones(len(pdf)), pdf[["open", "high", "low", "volume"]].to_numpy(float)])
    return np.linalg.lstsq(x, pdf["close"].to_numpy(float), rcond=None)[0]


def test_fit_matches_numpy(spark, bars):
    clean = ml.clean_bars(bars)
    pdf = clean.toPandas()
    assert len(pdf) == 325
    model = ml.fit_pipeline(clean)
    c = ml.coefficients(model)
    want = lstsq(pdf)
    got = np.array([c["intercept"], c["open"], c["high"], c["low"], c["volume"]])
    assert np.allclose(got, want, rtol=1e-6, atol=1e-9)


def test_split_is_repeatable(spark, bars):
    clean = ml.clean_bars(bars)
    a = sorted(tuple(r) for r in clean.select("ticker", "date", ml.split_part().alias("p")).collect())
    b = sorted(tuple(r) for r in clean.repartition(7).select("ticker", "date", ml.split_part().alias("p")).collect())
    assert a == b
    share = sum(1 for r in a if r[2] == "test") / len(a)
    assert 0.1 < share < 0.3


def test_per_ticker_fits_match_numpy(spark, bars):
    clean = ml.clean_bars(bars)
    got = {r["ticker"]: r for r in ml.fit_per_group(clean).collect()}
    pdf = clean.toPandas()
    for t in ("AAA", "BBB"):
        g = pdf[pdf.ticker == t]
        want = lstsq(g)
        r = got[t]
        assert r["rows"] == len(g)
        assert np.allclose([r["intercept"], r["coef_open"], r["coef_high"], r["coef_low"], r["coef_volume"]], want, rtol=1e-5, atol=1e-7)
        x = np.column_stack([np.ones(len(g)), g[["open", "high", "low", "volume"]].to_numpy(float)])
        rmse = np.sqrt(np.mean((g["close"].to_numpy() - x @ want) ** 2))
        assert r["rmse"] == pytest.approx(rmse, rel=1e-4)


def test_reloaded_model_scores_the_same(spark, bars, scratch):
    clean = ml.clean_bars(bars)
    model = ml.fit_pipeline(clean)
    model.write().save(f"{scratch}/m")
    from pyspark.ml import PipelineModel
    again = PipelineModel.load(f"{scratch}/m")
    a = sorted((r["ticker"], r["date"], round(r["prediction"], 9)) for r in model.transform(clean).collect())
    b = sorted((r["ticker"], r["date"], round(r["prediction"], 9)) for r in again.transform(clean).collect())
    assert a == b


def test_assembled_vectors_hold_the_features_of_every_clean_bar(spark, sf001):
    clean = {(r["ticker"], r["date"]): r for r in spark.read.parquet(f"{sf001}/daily_prices.parquet").dropna(
        subset=["open", "high", "low", "volume", "close"]).distinct().collect()}
    got = ml.ml_assemble(spark, sf001).collect()
    assert len(got) == len(clean) > 100
    for r in got:
        bar = clean[r["ticker"], r["date"]]
        assert list(r["features"].toArray()) == [bar["open"], bar["high"], bar["low"], bar["volume"]]
        assert r["close"] == bar["close"]

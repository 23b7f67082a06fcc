"""Regression against NumPy least squares, forecasts against closed forms."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from aerolake.functions import series_models, smoothing, stats
from aerolake.operators import forecast, regression
from aerolake.plans import models
from conftest import data_dir


def test_exact_line(spark):
    rows = [(float(2 + 3 * x), float(x)) for x in range(20)]
    df = spark.createDataFrame(rows, "y double, x1 double")
    fit = regression.fit(df, ["x"])
    assert fit.intercept == pytest.approx(2.0, abs=1e-9)
    assert fit.coef[0] == pytest.approx(3.0, abs=1e-9)
    m = regression.metrics(spark, df, fit).first()
    assert m["n"] == 20 and m["r2"] == pytest.approx(1.0) and m["rmse"] == pytest.approx(0.0, abs=1e-6)


def test_collinear_design_fails(spark):
    df = spark.createDataFrame([(float(i), float(i), 2.0 * i) for i in range(10)], "y double, x1 double, x2 double")
    with pytest.raises(stats.SingularDesign):
        regression.fit(df, ["a", "b"])


def test_ols_matches_numpy(spark):
    base = data_dir("sf0.01")
    rows = models._design(spark, base)
    pdf = rows.toPandas()
    X = np.column_stack([np.ones(len(pdf))] + [pdf[f"x{i}"].to_numpy() for i in range(1, 8)])
    y = pdf["y"].to_numpy()
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    fit = regression.fit(rows)
    np.testing.assert_allclose([fit.intercept, *fit.coef], beta, rtol=1e-6, atol=1e-6)
    resid = y - X @ beta
    m = models.ols_metrics(spark, base).first()
    assert m["n"] == len(y)
    assert m["rmse"] == pytest.approx(math.sqrt(np.mean(resid ** 2)), rel=1e-6)
    assert m["r2"] == pytest.approx(1 - resid @ resid / np.sum((y - y.mean()) ** 2), rel=1e-6)
    coef = {r["term"]: r for r in models.ols_coefficients(spark, base).collect()}
    s2 = resid @ resid / (len(y) - 8)
    se = np.sqrt(np.diag(s2 * np.linalg.inv(X.T @ X)))
    assert coef["intercept"]["std_error"] == pytest.approx(se[0], rel=1e-5)
    assert coef["distance"]["std_error"] == pytest.approx(se[2], rel=1e-5)
    assert list(coef)[-1] == "intercept"
    res = models.ols_residuals(spark, base).agg(F.sum("residual")).first()[0]
    assert abs(res) < 1e-6 * len(y)


def test_residual_qq_matches_numpy(spark):
    base = data_dir("sf0.01")
    rows = models._design(spark, base)
    fit = regression.fit(rows)
    r = np.sort(regression.residuals(rows, fit).toPandas()["residual"].to_numpy())
    qq = {round(x["p"], 2): x for x in models.residual_qq(spark, base).collect()}
    assert len(qq) == 99
    for p in (0.01, 0.25, 0.5, 0.9, 0.99):
        # linear interpolation at position 1 + p(n - 1), as numpy's default
        assert qq[p]["observed"] == pytest.approx(np.quantile(r, p), rel=1e-9, abs=1e-9)
    assert qq[0.5]["theoretical"] == pytest.approx(0.0, abs=1e-12)
    assert qq[0.99]["theoretical"] == pytest.approx(2.3263478740, rel=1e-9)


def test_t_quantile():
    assert stats.t_quantile(0.975, 1) == pytest.approx(12.7062047362, rel=1e-8)
    assert stats.t_quantile(0.975, 10) == pytest.approx(2.2281388520, rel=1e-8)
    assert stats.t_quantile(0.975, 1e6) == pytest.approx(1.9599663, rel=1e-6)


def test_fit_by_group_matches_single_fits(spark):
    base = data_dir("sf0.01")
    rows = regression.design(models._gold(spark, base), keep=["airline_name"])
    per = models.regression_by_airline(spark, base)
    names = [r[0] for r in per.select("airline_name").distinct().limit(2).collect()]
    for name in names:
        single = regression.fit(rows.where(F.col("airline_name") == name))
        got = {r["term"]: r["estimate"] for r in per.where(F.col("airline_name") == name).collect()}
        assert got["intercept"] == pytest.approx(single.intercept, rel=1e-8, abs=1e-8)


def test_sample_is_exact_and_repeatable(spark):
    df = spark.range(5000).select(F.col("id"), (F.col("id") % 7).alias("k"))
    a = regression.uniform_sample(df, 1234, seed=7)
    b = regression.uniform_sample(df, 1234, seed=7)
    ids = [r["id"] for r in a.collect()]
    assert len(ids) == 1234 and len(set(ids)) == 1234
    assert sorted(ids) == sorted(r["id"] for r in b.collect())
    assert regression.uniform_sample(df, 10_000).count() == 5000


def test_sample_keeps_equal_rows_apart(spark):
    df = spark.createDataFrame([(1,)] * 300, "v int")
    assert regression.uniform_sample(df, 100, seed=1).count() == 100


def _split(spark, series):
    rows = [(uid, forecast.TRAIN_START.replace(month=m + 1), float(v), "train")
            for uid, values in series.items() for m, v in enumerate(values)]
    return spark.createDataFrame(rows, "unique_id string, ds date, y double, split string")


def test_mean_and_ses_closed_forms(spark):
    split = _split(spark, {"s": [10, 12, 11, 13], "c": [5, 5, 5]})
    mean = {(r["unique_id"]): r for r in forecast.mean_model(split).collect()}
    assert mean["s"]["y_hat"] == pytest.approx(11.5)
    assert mean["c"]["y_hat"] == 5.0 and mean["c"]["lo_90"] == mean["c"]["hi_90"] == 5.0
    ses = {r["unique_id"]: r["y_hat"] for r in forecast.ses_fixed(split).collect()}
    assert ses["s"] == pytest.approx(12.0) and ses["c"] == 5.0
    assert forecast.mean_model(split).count() == 18


def test_ses_optimized_is_least_squares(spark):
    values = [100, 130, 90, 160, 120, 150, 170, 110, 140]
    split = _split(spark, {"s": values})
    row = forecast.ses_optimized(split).first()
    y = np.array(values, float)
    grid = np.linspace(0.0001, 0.9999, 20001)
    best = min(smoothing.ses_sse(y, a) for a in grid)
    assert smoothing.ses_sse(y, row["alpha"]) <= best * (1 + 1e-6)
    level, _ = smoothing.ses_level(y, row["alpha"])
    assert row["y_hat"] == pytest.approx(level)


def test_fitted_models_forecast_constant_series(spark):
    split = _split(spark, {"c": [7] * 9, "s": [10, 12, 11, 13, 12, 14, 13, 15, 14]})
    out = forecast.fitted_forecasts(split).collect()
    assert len(out) == 2 * 3 * 9
    for r in out:
        if r["unique_id"] == "c":
            assert r["y_hat"] == pytest.approx(7.0) and r["lo_90"] == pytest.approx(7.0)
        assert r["lo_90"] <= r["y_hat"] <= r["hi_90"]


def test_noise_is_forecast_by_its_mean_in_every_unit(spark):
    rng = np.random.default_rng(3)
    noise = {f"{i}": rng.normal(50, 1, 9) for i in range(10)}
    split = _split(spark, noise | {f"{i} in thousandths": 1000 * y for i, y in noise.items()})
    first = {(r["model"], r["unique_id"]): r for r in forecast.fitted_forecasts(split).where("ds = DATE'2015-10-01'").collect()}
    for model in ("arima", "ets", "theta"):
        for i in noise:
            one, other = first[model, i], first[model, f"{i} in thousandths"]
            assert one["spec"] == other["spec"]
            assert other["y_hat"] == pytest.approx(1000 * one["y_hat"])
    means = [i for i in noise if first["arima", i]["spec"] == "ARIMA(0,0,0)"]
    assert len(means) >= 6
    for i in means:
        assert first["arima", i]["y_hat"] == pytest.approx(np.mean(noise[i]))


def test_smoothing_beats_a_grid_of_parameters():
    y = np.array([20, 23, 19, 25, 24, 28, 27, 26, 31], float)
    found = {f.spec: f.criterion for f in series_models.smoothing_forms(y, 3)}

    def errors(alpha, beta, damping, values, level, slope):
        out = []
        for value in values:
            expected = level + damping * slope
            out.append(value - expected)
            level, slope = expected + alpha * out[-1], damping * slope + beta * out[-1]
        return np.array(out)

    best = {}
    for damping in (0.0, 0.8, 0.9, 0.98, 1.0):
        spec, k = ("ETS(A,N,N)", 3) if not damping else ("ETS(A,A,N)", 5) if damping == 1 else ("ETS(A,Ad,N)", 6)
        for i in range(20):
            for j in range(i + 1 if damping else 1):
                how = i / 20, j / 20, damping
                starts = np.stack([errors(*how, 0 * y, 1, 0), errors(*how, 0 * y, 0, 1)], 1)
                plain = errors(*how, y, 0, 0)
                left = plain - starts @ np.linalg.lstsq(starts, plain, rcond=None)[0]
                criterion = 9 * np.log(left @ left / 9) + 2 * k * (1 + (k + 1) / (9 - k - 1))
                best[spec] = min(best.get(spec, np.inf), criterion)
    for spec, criterion in best.items():
        assert found[spec] <= criterion + 1e-6
    assert set(found) == {f"ETS({error},{trend},N)" for error in "AM" for trend in ("N", "A", "Ad")}


def test_errors_that_grow_with_the_level_are_relative():
    rng = np.random.default_rng(2)
    level, y = 10.0, []
    for _ in range(120):
        noise = rng.normal(0, 0.15)
        y.append(level * (1 + noise))
        level *= 1 + 0.6 * noise
    assert series_models.ets(np.array(y), 3).spec.startswith("ETS(M")
    assert all(f.spec.startswith("ETS(A") for f in series_models.smoothing_forms(np.array(y) - 30, 3))


def test_kalman_likelihood_is_that_of_the_covariance_matrix():
    ar, ma, n = np.array([[0.5, 0.3]]), np.array([[0.4]]), 12
    effects = np.zeros(2000)  # of one shock, ever later
    for j in range(2000):
        effects[j] = (j == 0) + (j == 1) * 0.4 + sum(c * effects[j - i] for i, c in enumerate(ar[0], 1) if j >= i)
    shared = [effects[:len(effects) - lag] @ effects[lag:] for lag in range(n)]
    covariance = np.array([[shared[abs(i - j)] for j in range(n)] for i in range(n)])
    y = np.random.default_rng(1).normal(size=n)
    found = series_models.kalman(np.stack([y, np.ones(n)], 1), ar, ma)
    assert (found.errors[:, 0, 0] ** 2).sum() == pytest.approx(y @ np.linalg.solve(covariance, y))
    assert np.log(found.variances).sum() == pytest.approx(np.linalg.slogdet(covariance)[1])
    ones = np.ones(n)
    assert series_models.constant(found.errors)[0][0] == pytest.approx(
        (ones @ np.linalg.solve(covariance, y)) / (ones @ np.linalg.solve(covariance, ones)))


def test_arima_finds_a_simulated_process():
    rng = np.random.default_rng(4)
    y = np.zeros(260)
    for i in range(2, len(y)):
        y[i] = 0.3 * y[i - 1] + 0.6 * y[i - 2] + rng.normal()
    y = y[60:] + 50
    fit = series_models.arima(y, 2)
    first = 50 + 0.3 * (y[-1] - 50) + 0.6 * (y[-2] - 50)
    assert int(fit.spec[6]) + int(fit.spec[10]) >= 2
    assert fit.forecast == pytest.approx([first, 50 + 0.3 * (first - 50) + 0.6 * (y[-1] - 50)], abs=0.4)
    assert fit.deviation == pytest.approx([1, math.sqrt(1 + 0.3 ** 2)], rel=0.1)


def test_short_and_flat_series_take_the_simplest_forms():
    for y in ([1, 2, 3], [5, 5, 5], [0] * 9):
        for fit, spec in ((series_models.arima, "ARIMA(0,0,0)"), (series_models.ets, "ETS(A,N,N)")):
            found = fit(np.array(y, float), 4)
            assert found.spec == spec and np.isfinite([*found.forecast, *found.deviation]).all()
            assert found.forecast[0] == pytest.approx(np.mean(y))


def test_mae_ranks(spark):
    split = spark.createDataFrame(
        [("s", forecast.TEST_START, 10.0, "test")], "unique_id string, ds date, y double, split string")
    fc = spark.createDataFrame(
        [("s", forecast.TEST_START, 12.0, "a"), ("s", forecast.TEST_START, 9.0, "b")],
        "unique_id string, ds date, y_hat double, model string")
    got = {r["model"]: (r["mae"], r["mae_rank"]) for r in forecast.test_mae(split, fc).collect()}
    assert got == {"a": (2.0, 2), "b": (1.0, 1)}


def test_missing_feature_policy(spark):
    df = spark.createDataFrame([(1.0, None), (2.0, 3.0), (None, 1.0)], "arrival_delay double, distance double")
    zero = regression.design(df, features=["distance"]).collect()
    drop = regression.design(df, features=["distance"], missing_features="drop").collect()
    assert sorted(tuple(r) for r in zero) == [(1.0, 0.0), (2.0, 3.0)]
    assert [tuple(r) for r in drop] == [(2.0, 3.0)]

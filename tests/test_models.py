"""Per-series models: known coefficients are recovered and decompositions add up."""

import numpy as np

from gridcast.operators import arima, decompose


def test_arma_errors_recover_regression_and_ar_terms():
    rng = np.random.default_rng(11)
    n = 3000
    x = rng.normal(size=n)
    u = np.zeros(n)
    e = rng.normal(scale=1.0, size=n)
    for t in range(2, n):
        u[t] = 0.6 * u[t - 1] - 0.2 * u[t - 2] + e[t]
    y = 50 + 3.0 * x + u
    X = np.column_stack([np.ones(n), x])
    m = arima.fit_arma_errors(X, y)
    assert np.allclose(m["beta"], [50, 3.0], atol=0.2)
    assert abs(m["ar"][0] - 0.6) < 0.1 and abs(m["ar"][1] + 0.2) < 0.1
    assert 0.8 < m["sigma2"] < 1.2
    point, se = arima.forecast_arma(m, X[:48])
    assert np.all(np.diff(se) >= -1e-12) and se[0] > 0


def test_one_unit_error_hardly_moves_the_arma_forecast():
    t = np.arange(24 * 60)
    season = np.column_stack([np.ones(len(t)), np.sin(2 * np.pi * t / 24)])
    y = 100 + 30 * season[:, 1] + np.random.default_rng(3).normal(size=len(t))
    wrong = y.copy()
    wrong[-30] *= 1000  # made-up reading in the wrong unit
    clean, robust = (arima.forecast_arma(arima.fit_arma_errors(season, v), season[:48])[0] for v in (y, wrong))
    assert np.abs(clean - robust).max() < 1.5
    constant = arima.fit_arma_errors(season, np.full(len(t), 5.0))
    assert np.allclose(arima.forecast_arma(constant, season[:48])[0], 5.0)


def test_stl_parts_sum_to_input_and_find_the_season():
    n = 48 * 30
    t = np.arange(n)
    season = 100 * np.sin(2 * np.pi * t / 48)
    y = 1000 + 0.5 * t + season
    y[500] += 5000                                   # one spike the robust pass should discount
    trend, seas, rem, w = decompose.stl(y)
    assert np.allclose(trend + seas + rem, y)
    core = slice(96, n - 96)
    assert np.corrcoef(seas[core], season[core])[0, 1] > 0.99
    assert w[500] < 0.1

"""Regression with seasonal ARMA errors, fitted per feeder in parallel.

The hourly design (temperature, holiday and weekend flags, weekly and annual
harmonics) is built in Spark. Each feeder's last `window_days` of hours before
its origin form one bounded group, fitted in NumPy inside `applyInPandas`:

1. readings far outside the rest, such as unit errors, count as missing, and missing
   hours are interpolated; least squares of load on the design gives the regression part;
2. the regression residuals u follow (2,0,2)x(1,0,1) with a daily season of 24
   hours, estimated by Hannan and Rissanen (1982): a long autoregression of u
   gives innovation estimates e, then u_t is regressed on the non-seasonal and
   seasonal lags of u and e that the multiplicative model contains;
3. forecasts run the ARMA recursion forward with future innovations set to 0,
   and the variance at step h is sigma^2 times the sum of squared psi weights.

This is a least-squares estimate, not state-space maximum likelihood; AIC and
BIC use the Gaussian likelihood of the final residuals.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEASON = 24
AR_LAGS = [1, 2, SEASON, SEASON + 1, SEASON + 2]      # (1 - a1 B - a2 B^2)(1 - A B^24)
MA_LAGS = [1, 2, SEASON, SEASON + 1, SEASON + 2]      # (1 + b1 B + b2 B^2)(1 + C B^24)
LONG_AR = 2 * SEASON + 2
OUTLIER = 15.0
Z80, Z95 = 1.2815515655446004, 1.959963984540054

FIT_SCHEMA = ("feeder_id bigint, origin_time timestamp, n_obs int, terms array<string>, "
              "coefficients array<double>, sigma2 double, aic double, bic double")
FORECAST_SCHEMA = ("feeder_id bigint, origin_time timestamp, hour_utc timestamp, step int, "
                   "y_pred double, lower_80 double, upper_80 double, lower_95 double, upper_95 double, "
                   "y_true double")


def _lagged(x: np.ndarray, lags: list[int], start: int) -> np.ndarray:
    return np.column_stack([x[start - k: len(x) - k] for k in lags])


def _fill(y: np.ndarray) -> np.ndarray:
    s = pd.Series(y)
    return s.interpolate(limit_direction="both").to_numpy() if s.notna().any() else np.zeros(len(y))


def without_outliers(X: np.ndarray, y: np.ndarray) -> np.ndarray:
    """y with NaN for readings over OUTLIER scaled median absolute deviations away, first from
    the median, then from a regression on X fitted without them."""
    fitted = np.full(len(y), np.nanmedian(y) if np.isfinite(y).any() else 0.0)
    for _ in range(2):
        off = np.abs(y - fitted)
        spread = 1.4826 * np.nanmedian(off) if np.isfinite(off).any() else 0.0
        if spread == 0:
            break
        y = np.where(off <= OUTLIER * spread, y, np.nan)
        known = np.isfinite(y)
        beta, *_ = np.linalg.lstsq(X[known], y[known], rcond=None)
        fitted = X @ beta
    return y


def fit_arma_errors(X: np.ndarray, y: np.ndarray) -> dict:
    """Regression coefficients, ARMA coefficients and innovation variance."""
    y = _fill(without_outliers(X, y))
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    u = y - X @ beta
    n = len(u)
    start_long = LONG_AR
    if n <= start_long + 2 * len(AR_LAGS) + 10:
        return {"beta": beta, "ar": np.zeros(len(AR_LAGS)), "ma": np.zeros(len(MA_LAGS)),
                "sigma2": float(np.var(u)), "u": u, "e": u.copy(), "n": n}
    # step 1: long autoregression for innovation estimates
    Z = _lagged(u, list(range(1, LONG_AR + 1)), start_long)
    phi, *_ = np.linalg.lstsq(Z, u[start_long:], rcond=None)
    e = np.zeros(n)
    e[start_long:] = u[start_long:] - Z @ phi
    # step 2: regress u on its own lags and the innovation lags
    s2 = start_long + max(AR_LAGS + MA_LAGS)
    W = np.column_stack([_lagged(u, AR_LAGS, s2), _lagged(e, MA_LAGS, s2)])
    coef, *_ = np.linalg.lstsq(W, u[s2:], rcond=None)
    ar, ma = coef[:len(AR_LAGS)], coef[len(AR_LAGS):]
    resid = u[s2:] - W @ coef
    e_final = np.zeros(n)
    e_final[s2:] = resid
    return {"beta": beta, "ar": ar, "ma": ma, "sigma2": float(np.mean(resid ** 2)), "u": u,
            "e": e_final, "n": n - s2}


def psi_weights(ar: np.ndarray, ma: np.ndarray, h: int) -> np.ndarray:
    """psi_0..psi_{h-1} of the ARMA with coefficients on AR_LAGS and MA_LAGS."""
    a = np.zeros(max(AR_LAGS) + 1)
    b = np.zeros(max(MA_LAGS) + 1)
    a[AR_LAGS] = ar
    b[MA_LAGS] = ma
    psi = np.zeros(h)
    psi[0] = 1.0
    for j in range(1, h):
        acc = b[j] if j < len(b) else 0.0
        for k in range(1, min(j, len(a) - 1) + 1):
            acc += a[k] * psi[j - k]
        psi[j] = acc
    return psi


def forecast_arma(model: dict, X_future: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Point forecasts and their standard errors for the rows of X_future."""
    h = len(X_future)
    u, e = list(model["u"]), list(model["e"])
    ar, ma = model["ar"], model["ma"]
    out = []
    for _ in range(h):
        t = len(u)
        val = sum(c * u[t - k] for c, k in zip(ar, AR_LAGS) if t - k >= 0)
        val += sum(c * e[t - k] for c, k in zip(ma, MA_LAGS) if t - k >= 0)
        u.append(val)
        e.append(0.0)
        out.append(val)
    point = X_future @ model["beta"] + np.array(out)
    se = np.sqrt(model["sigma2"] * np.cumsum(psi_weights(ar, ma, h) ** 2))
    return point, se


def _design(pdf: pd.DataFrame, exog: list[str]) -> np.ndarray:
    cols = [np.ones(len(pdf))] + [pdf[c].astype(float).fillna(pdf[c].astype(float).mean()).fillna(0.0)
                                   .to_numpy() for c in exog]
    return np.column_stack(cols)


def fit_group(exog: list[str]):
    """applyInPandas function: one feeder's window -> one coefficient row."""
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("hour_utc")
        hist = pdf[pdf["is_history"]]
        m = fit_arma_errors(_design(hist, exog), hist["nd_mw"].to_numpy(dtype=float))
        k = len(m["beta"]) + len(AR_LAGS) + len(MA_LAGS) + 1
        n = max(m["n"], 1)
        ll = -0.5 * n * (np.log(2 * np.pi * max(m["sigma2"], 1e-12)) + 1)
        terms = (["const", *exog] + [f"ar_L{k_}" for k_ in AR_LAGS] + [f"ma_L{k_}" for k_ in MA_LAGS])
        coefs = [*m["beta"], *m["ar"], *m["ma"]]
        return pd.DataFrame({
            "feeder_id": [pdf["feeder_id"].iloc[0]], "origin_time": [pdf["origin_time"].iloc[0]],
            "n_obs": [int(m["n"])], "terms": [terms], "coefficients": [[float(c) for c in coefs]],
            "sigma2": [m["sigma2"]], "aic": [2 * k - 2 * ll], "bic": [k * np.log(n) - 2 * ll]})
    return run


def forecast_group(exog: list[str]):
    """applyInPandas function: one feeder's window and future hours -> forecasts. The
    group refits its model, which costs less than shipping the residual history."""
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("hour_utc")
        hist, fut = pdf[pdf["is_history"]], pdf[~pdf["is_history"]]
        if fut.empty:
            return pd.DataFrame(columns=[c.split()[0] for c in FORECAST_SCHEMA.split(", ")])
        m = fit_arma_errors(_design(hist, exog), hist["nd_mw"].to_numpy(dtype=float))
        point, se = forecast_arma(m, _design(fut, exog))
        return pd.DataFrame({
            "feeder_id": fut["feeder_id"].to_numpy(), "origin_time": fut["origin_time"].to_numpy(),
            "hour_utc": fut["hour_utc"].to_numpy(), "step": np.arange(1, len(fut) + 1, dtype="int32"),
            "y_pred": point, "lower_80": point - Z80 * se, "upper_80": point + Z80 * se,
            "lower_95": point - Z95 * se, "upper_95": point + Z95 * se,
            "y_true": fut["nd_mw"].to_numpy(dtype=float)})
    return run


def windows(design: DataFrame, window_days: int = 90, horizon_hours: int = 48) -> DataFrame:
    """Per feeder: origin = last hour - horizon; history = the window before the origin on
    a complete hourly grid (missing hours as null load); future = the next hours."""
    last = design.groupBy("feeder_id").agg(F.max("hour_utc").alias("_last"))
    origin = F.col("_last") - F.make_dt_interval(F.lit(0), F.lit(horizon_hours - 1))
    bounds = last.select("feeder_id", origin.alias("origin_time"))
    hours = bounds.select("feeder_id", "origin_time", F.explode(F.sequence(
        F.col("origin_time") - F.make_dt_interval(F.lit(window_days)),
        F.col("origin_time") + F.make_dt_interval(F.lit(0), F.lit(horizon_hours - 1)),
        F.expr("interval 1 hour"))).alias("hour_utc"))
    j = hours.join(design, ["feeder_id", "hour_utc"], "left")
    return j.withColumn("is_history", F.col("hour_utc") < F.col("origin_time"))


def fit_models(windowed: DataFrame, exog: list[str]) -> DataFrame:
    return windowed.groupBy("feeder_id").applyInPandas(fit_group(exog), FIT_SCHEMA)


def forecast_models(windowed: DataFrame, exog: list[str]) -> DataFrame:
    return windowed.groupBy("feeder_id").applyInPandas(forecast_group(exog), FORECAST_SCHEMA)

"""Robust seasonal-trend decomposition by LOESS (Cleveland et al., 1990), per feeder.

Each feeder's last `days` of half-hours (ending at its last reading) are put on
a complete grid and gaps are interpolated linearly in Spark; every feeder is
then one bounded group decomposed in NumPy inside `applyInPandas`.

The procedure follows the paper: an inner loop alternates cycle-subseries
smoothing (seasonal LOESS), a low-pass filter of three moving averages and a
LOESS, and trend LOESS; an outer loop computes bisquare robustness weights from
the remainder. Windows: seasonal 7, trend the next odd integer at or above
1.5 * period / (1 - 1.5 / seasonal), low-pass the next odd integer above the
period; all local fits are linear. With the robust option there is one inner
pass per outer pass and 15 outer passes. trend + seasonal + remainder equals the
input exactly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.functions.clock import instant_of_slot, slot_of
from gridcast.operators.grid import fill_between

PERIOD = 48
SEASONAL = 7
OUTER = 15
INNER = 1
SCHEMA = ("feeder_id bigint, timestamp_utc timestamp, observed double, trend double, "
          "seasonal double, remainder double, robustness_weight double")


def _odd_at_least(x: float) -> int:
    n = int(np.ceil(x))
    return n if n % 2 else n + 1


def loess(y: np.ndarray, q: int, w: np.ndarray | None = None, x_out: np.ndarray | None = None) -> np.ndarray:
    """Local linear fit with tricube weights over the q nearest points, evaluated at x_out
    (positions on the same 0..n-1 axis, possibly outside it); all points at once."""
    n = len(y)
    x = np.arange(n, dtype=float)
    x_out = x if x_out is None else np.asarray(x_out, dtype=float)
    w = np.ones(n) if w is None else w
    span = min(q, n)
    lo = np.clip(np.floor(x_out - (span - 1) / 2), 0, n - span).astype(int)
    idx = lo[:, None] + np.arange(span)[None, :]
    xs, ys, ws = x[idx], y[idx], w[idx]
    h = np.maximum(x_out - xs[:, 0], xs[:, -1] - x_out)
    if q > n:  # a window longer than the series widens the bandwidth
        h = h + (q - n) / 2
    h = np.maximum(h, 1e-12) * 1.0000001
    r = np.abs(xs - x_out[:, None]) / h[:, None]
    tri = np.clip(1 - r ** 3, 0, None) ** 3
    k = ws * tri
    sw = k.sum(axis=1)
    zero = sw <= 0  # every neighbour was down-weighted to 0: fall back to distance weights
    if zero.any():
        k[zero] = tri[zero]
        sw[zero] = tri[zero].sum(axis=1)
    mx = (k * xs).sum(axis=1) / sw
    my = (k * ys).sum(axis=1) / sw
    dx = xs - mx[:, None]
    var = (k * dx * dx).sum(axis=1)
    cov = (k * dx * (ys - my[:, None])).sum(axis=1)
    slope = np.where(var > 1e-12, cov / np.where(var > 1e-12, var, 1.0), 0.0)
    return my + slope * (x_out - mx)


def _moving_average(y: np.ndarray, k: int) -> np.ndarray:
    c = np.cumsum(np.concatenate([[0.0], y]))
    return (c[k:] - c[:-k]) / k


def stl(y: np.ndarray, period: int = PERIOD, seasonal: int = SEASONAL, robust: bool = True):
    n = len(y)
    trend_w = _odd_at_least(1.5 * period / (1 - 1.5 / seasonal))
    low_w = _odd_at_least(period + 1)
    outer, inner = (OUTER, INNER) if robust else (0, 2)
    rw = np.ones(n)
    trend = np.zeros(n)
    season = np.zeros(n)
    for it in range(outer + 1):
        for _ in range(inner):
            detr = y - trend
            # cycle-subseries smoothing, each subseries extended by one period at both ends
            c = np.empty(n + 2 * period)
            for j in range(period):
                idx = np.arange(j, n, period)
                sub = detr[idx]
                ext = loess(sub, seasonal, rw[idx], np.arange(-1, len(sub) + 1, dtype=float))
                c[j::period][:len(ext)] = ext
            low = _moving_average(_moving_average(_moving_average(c, period), period), 3)
            low = loess(low, low_w)
            season = c[period:period + n] - low
            trend = loess(y - season, trend_w, rw)
        if it == outer:
            break
        r = np.abs(y - trend - season)
        h = 6 * np.median(r)
        rw = np.clip(1 - (r / h) ** 2, 0, None) ** 2 if h > 0 else np.ones(n)
    return trend, season, y - trend - season, rw


def _decompose(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("timestamp_utc")
    y = pdf["nd_mw"].to_numpy(dtype=float)
    if len(y) < 2 * PERIOD or np.isnan(y).any():
        return pd.DataFrame(columns=[c.split()[0] for c in SCHEMA.split(", ")])
    trend, season, rem, rw = stl(y)
    return pd.DataFrame({"feeder_id": pdf["feeder_id"].to_numpy(),
                         "timestamp_utc": pdf["timestamp_utc"].to_numpy(), "observed": y,
                         "trend": trend, "seasonal": season, "remainder": rem,
                         "robustness_weight": rw})


def last_days_interpolated(series: DataFrame, days: int = 60) -> DataFrame:
    """Each feeder's last `days` of half-hours, gaps interpolated linearly in time."""
    s = series.select("feeder_id", slot_of(F.col("timestamp_utc")).alias("slot"), "nd_mw")
    last = s.filter(F.col("nd_mw").isNotNull()).groupBy("feeder_id").agg(F.max("slot").alias("_hi"))
    recent = s.join(last, "feeder_id").filter(
        (F.col("slot") > F.col("_hi") - days * 48) & (F.col("slot") <= F.col("_hi"))).drop("_hi")
    filled = fill_between(recent, ["feeder_id"], "slot", ["nd_mw"], [])
    return filled.select("feeder_id", instant_of_slot(F.col("slot")).alias("timestamp_utc"), "nd_mw")


def decompose(series: DataFrame, days: int = 60) -> DataFrame:
    return last_days_interpolated(series, days).groupBy("feeder_id").applyInPandas(_decompose, SCHEMA)

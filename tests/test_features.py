"""Lag and rolling features against pandas, calendar parts across clock changes, and the
leakage property: values after a row never change its features."""

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from gridcast.functions.clock import wall_clock
from gridcast.operators.features import add_calendar_features, lag_features, rolling_features

T0 = dt.datetime(2024, 1, 1)


def _series(n=1500):
    """Two interleaved made-up feeders on a gap-free grid, with scattered nulls."""
    rows = []
    for f in (1, 2):
        for i in range(n):
            v = None if (i * 13 + f) % 37 == 0 else float(f * 1000 + i % 48 + i * 0.01)
            rows.append((f, T0 + dt.timedelta(minutes=30 * i), v))
    return rows


def _pandas(rows):
    pdf = pd.DataFrame(rows, columns=["feeder_id", "timestamp_utc", "nd_mw"]).sort_values(
        ["feeder_id", "timestamp_utc"])
    out = []
    for _, g in pdf.groupby("feeder_id"):
        g = g.copy()
        v = g["nd_mw"]
        for k in (1, 2, 48, 96, 336):
            g[f"demand_lag_{k}"] = v.shift(k)
        for n in (48, 336):
            prev = v.shift(1).rolling(n, min_periods=n)
            g[f"demand_rolling_mean_{n}"] = prev.mean()
            g[f"demand_rolling_std_{n}"] = prev.std()
        prev = v.shift(1).rolling(48, min_periods=48)
        g["demand_rolling_min_48"] = prev.min()
        g["demand_rolling_max_48"] = prev.max()
        out.append(g)
    return pd.concat(out).set_index(["feeder_id", "timestamp_utc"])


def test_lags_and_full_window_rolling_match_pandas(spark):
    rows = _series()
    df = spark.createDataFrame(rows, "feeder_id long, timestamp_utc timestamp, nd_mw double")
    got = lag_features(df).join(rolling_features(df).drop("nd_mw"), ["feeder_id", "timestamp_utc"])
    got = got.toPandas().set_index(["feeder_id", "timestamp_utc"]).sort_index()
    want = _pandas(rows).sort_index()
    for c in [c for c in want.columns if c.startswith("demand_")]:
        a, b = got[c].to_numpy(float), want[c].to_numpy(float)
        assert np.array_equal(np.isnan(a), np.isnan(b)), c
        assert np.allclose(a[~np.isnan(a)], b[~np.isnan(b)]), c


def test_future_values_do_not_change_features(spark):
    rows = _series(800)
    cut = T0 + dt.timedelta(minutes=30 * 600)
    changed = [(f, t, (v * 3 + 7) if (v is not None and t > cut) else v) for f, t, v in rows]
    schema = "feeder_id long, timestamp_utc timestamp, nd_mw double"

    def feats(r):
        df = spark.createDataFrame(r, schema)
        out = lag_features(df).join(rolling_features(df).drop("nd_mw"), ["feeder_id", "timestamp_utc"])
        return out.filter(F.col("timestamp_utc") <= cut).drop("nd_mw")

    a, b = feats(rows), feats(changed)
    assert a.count() == b.count() and a.exceptAll(b).count() == 0


def test_calendar_parts_on_clock_change_days(spark):
    ts = [dt.datetime(2024, 10, 26, 23, 0), dt.datetime(2024, 10, 27, 0, 0), dt.datetime(2024, 10, 27, 1, 0),
          dt.datetime(2024, 3, 31, 1, 0), dt.datetime(2024, 12, 28, 12, 0), dt.datetime(2024, 12, 29, 12, 0)]
    df = spark.createDataFrame([(1, t) for t in ts], "feeder_id long, timestamp_utc timestamp")
    df = df.withColumn("timestamp_local", wall_clock(F.col("timestamp_utc")))
    got = {r.timestamp_utc: r for r in add_calendar_features(df).collect()}
    a, b = got[dt.datetime(2024, 10, 27, 0, 0)], got[dt.datetime(2024, 10, 27, 1, 0)]
    assert (a.hour, a.minute, a.half_hour_slot) == (b.hour, b.minute, b.half_hour_slot) == (1, 0, 2)
    assert got[dt.datetime(2024, 10, 26, 23, 0)].hour == 0
    assert got[dt.datetime(2024, 3, 31, 1, 0)].hour == 2
    x = got[dt.datetime(2024, 12, 28, 12, 0)]
    assert (x.days_to_christmas, x.days_since_christmas, x.day_of_week, x.is_weekend) == (362, 3, 5, 1)
    assert got[dt.datetime(2024, 12, 29, 12, 0)].week_of_year == 52

"""Blocked windows give the frames of a window over the whole series."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from gridcast.operators.windows import frame_parts, full_frame_stat, windowed, with_trailing_stats


def test_blocked_lags_and_rolling_equal_plain_windows(spark):
    rows = [(k, s, None if (s * 7 + k) % 11 == 0 else float(s * (k + 1)))
            for k in (1, 2) for s in range(0, 700)]
    df = spark.createDataFrame(rows, "k long, slot long, v double")
    cols = {"lag_5": lambda w: F.lag("v", 5).over(w),
            "lead_3": lambda w: F.lead("v", 3).over(w),
            "mean_10": lambda w: full_frame_stat(F.avg("v"), F.col("v"), 10, w, -10, -1)}
    got = windowed(df, ["k"], "slot", cols, before=10, after=3, block=40)
    w = Window.partitionBy("k").orderBy("slot")
    want = df.select("*", *[fn(w).alias(n) for n, fn in cols.items()])
    assert got.count() == df.count()
    assert got.exceptAll(want.select(*got.columns)).count() == 0


def test_trailing_stats_equal_frames_over_all_rows(spark):
    rows = [(k, s, None if (s * 7 + k) % 101 == 0 else 0.1 if s > 500 else float(s * s % 97 * (k + 1)))
            for k in (1, 2) for s in range(700)]
    df = spark.createDataFrame(rows, "k long, slot long, v double")
    w = Window.partitionBy("k").orderBy("slot")
    names = {n: {f"{s}_{n}": s for s in ("mean", "std", "min", "max")} for n in (12, 48)}
    got = with_trailing_stats(df, w, "v", names)
    plain = {"mean": F.avg, "std": F.stddev_samp, "min": F.min, "max": F.max}
    want = df.select("*", *[full_frame_stat(plain[s]("v"), F.col("v"), n, w, -n, -1).alias(name)
                            for n, each in names.items() for name, s in each.items()])
    for a, b in zip(got.orderBy("k", "slot").collect(), want.orderBy("k", "slot").collect()):
        assert list(a)[2:] == pytest.approx(list(b)[2:], abs=1e-9)
    assert got.filter("std_48 = 0").count() > 0
    assert sum(frame_parts(336)) < 30


def test_steps_stay_small_enough_to_be_compiled():
    assert max(frame_parts(48)) <= 4 and frame_parts(336) == [4, 4, 3, 7]

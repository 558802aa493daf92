"""The four baselines against a brute-force reading of their rules."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from gridcast.operators.baselines import backtest, baseline_predictions

T0 = dt.datetime(2024, 1, 1)


def _series():
    """Two interleaved made-up feeders over 40 days with gaps, including a null at an origin."""
    rows = []
    for f in (1, 2):
        for i in range(40 * 48):
            t = T0 + dt.timedelta(minutes=30 * i)
            v = 1000 * f + 100 * np.sin(2 * np.pi * i / 48) + i * 0.1
            if (i % 97 == 3) or (f == 2 and t == dt.datetime(2024, 2, 1)):
                v = None
            rows.append((f, t, None if v is None else float(v)))
    return rows


def _brute(rows, origin, f):
    s = {t: v for ff, t, v in rows if ff == f}
    hist = [(t, v) for t, v in sorted(s.items()) if t <= origin and v is not None]
    if not hist:
        return {}
    a_t, a_v = hist[-1]
    out = {}
    for h in range(1, 97):
        tgt = a_t + dt.timedelta(minutes=30 * h)
        day = s.get(tgt - dt.timedelta(days=int(np.ceil(h / 48))))
        week = s.get(tgt - dt.timedelta(days=7))
        recent = [s.get(tgt - dt.timedelta(days=7 * k)) for k in range(1, 5)]
        recent = [x for x in recent if x is not None]
        out[tgt] = {"baseline_last_value": a_v, "baseline_yesterday": day, "baseline_last_week": week,
                    "baseline_recent_4wk_avg": float(np.mean(recent)) if recent else None,
                    "y": s.get(tgt), "n": len(hist)}
    return out


def test_baselines_match_brute_force(spark):
    rows = _series()
    series = spark.createDataFrame(rows, "feeder_id long, timestamp_utc timestamp, nd_mw double")
    origins = spark.createDataFrame(
        [(f, dt.datetime(2024, 1, d)) for f in (1, 2) for d in (3, 10, 20)] + [(2, dt.datetime(2024, 2, 1))],
        "feeder_id long, origin_time timestamp")
    got = baseline_predictions(series, origins).collect()
    want_n = 0
    for f, o in [(r.feeder_id, r.origin_time) for r in origins.collect()]:
        want = _brute(rows, o, f)
        want_n += 4 * len(want)
        for r in [g for g in got if g.feeder_id == f and g.origin_time == o]:
            exp = want[r.target_time][r.model]
            assert (r.y_pred is None and exp is None) or np.isclose(r.y_pred, exp), (f, o, r)
            assert (r.y_true is None) == (want[r.target_time]["y"] is None)
    assert len(got) == want_n
    # a null at the origin shifts the targets one step earlier
    shifted = [g for g in got if g.feeder_id == 2 and g.origin_time == dt.datetime(2024, 2, 1) and g.step == 1]
    assert shifted[0].target_time == dt.datetime(2024, 2, 1)


def test_backtest_needs_336_observations_and_drops_incomplete_rows(spark):
    rows = _series()
    series = spark.createDataFrame(rows, "feeder_id long, timestamp_utc timestamp, nd_mw double")
    origins = spark.createDataFrame([(1, dt.datetime(2024, 1, 3)), (1, dt.datetime(2024, 1, 10))],
                                    "feeder_id long, origin_time timestamp")
    b = backtest(series, origins)
    assert {r.origin_time for r in b.select("origin_time").distinct().collect()} == {dt.datetime(2024, 1, 10)}
    assert b.filter(F.col("y_pred").isNull() | F.col("y_true").isNull()).count() == 0


def test_results_do_not_depend_on_other_series_or_partitioning(spark):
    rows = _series()
    schema = "feeder_id long, timestamp_utc timestamp, nd_mw double"
    origins = spark.createDataFrame([(f, dt.datetime(2024, 1, d)) for f in (1, 2) for d in (10, 20)],
                                    "feeder_id long, origin_time timestamp")
    together = backtest(spark.createDataFrame(rows, schema), origins).filter("feeder_id = 1")
    alone = backtest(spark.createDataFrame([r for r in rows if r[0] == 1], schema),
                     origins.filter("feeder_id = 1"))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = backtest(spark.createDataFrame(rows, schema).repartition(5), origins).filter("feeder_id = 1")
        few_rows = few.collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    want = sorted(alone.collect())
    assert want and sorted(together.collect()) == want and sorted(few_rows) == want

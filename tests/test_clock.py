"""The settlement clock across both clock changes."""

import datetime as dt

from pyspark.sql import functions as F

from gridcast.functions.clock import (expected_periods, naive_local, period_of_instant,
                                      settlement_to_utc, wall_clock, wall_clock_exists)


def _utc(spark, date, periods):
    df = spark.createDataFrame([(dt.date.fromisoformat(date), p) for p in periods], "d date, p int")
    rows = df.select("p", settlement_to_utc(F.col("d"), F.col("p")).alias("ts"),
                     wall_clock(settlement_to_utc(F.col("d"), F.col("p"))).alias("local")).collect()
    return {r.p: (r.ts, r.local) for r in rows}


def test_spring_day_has_46_periods_and_skips_one_oclock(spark):
    got = _utc(spark, "2024-03-31", range(1, 47))
    assert got[1][0] == dt.datetime(2024, 3, 31, 0, 0)
    assert got[3][1] == dt.datetime(2024, 3, 31, 2, 0)   # local 01:00-01:59 does not exist
    assert got[46][0] == dt.datetime(2024, 3, 31, 22, 30)


def test_autumn_day_repeats_one_oclock(spark):
    got = _utc(spark, "2024-10-27", range(1, 51))
    assert got[3][1] == got[5][1] == dt.datetime(2024, 10, 27, 1, 0)
    assert got[3][0] == dt.datetime(2024, 10, 27, 0, 0)
    assert got[5][0] == dt.datetime(2024, 10, 27, 1, 0)
    assert got[50][0] == dt.datetime(2024, 10, 27, 23, 30)


def test_expected_periods(spark):
    df = spark.createDataFrame([(dt.date(2024, 3, 31),), (dt.date(2024, 10, 27),),
                                (dt.date(2024, 6, 1),), (dt.date(2025, 3, 30),)], "d date")
    got = dict(df.select("d", expected_periods(F.col("d")).alias("n")).collect())
    assert got == {dt.date(2024, 3, 31): 46, dt.date(2024, 10, 27): 50,
                   dt.date(2024, 6, 1): 48, dt.date(2025, 3, 30): 46}


def test_period_of_instant_inverts_settlement_to_utc(spark):
    pairs = [(dt.date(2024, 3, 31), p) for p in range(1, 47)]
    pairs += [(dt.date(2024, 10, 27), p) for p in range(1, 51)]
    pairs += [(dt.date(2024, 1, 15), p) for p in range(1, 49)]
    df = spark.createDataFrame(pairs, "d date, p int")
    ts = settlement_to_utc(F.col("d"), F.col("p"))
    back = df.select("d", "p", period_of_instant(ts).alias("p2"),
                     F.to_date(wall_clock(ts)).alias("d2"))
    assert back.filter((F.col("p") != F.col("p2")) | (F.col("d") != F.col("d2"))).count() == 0


def test_naive_local_in_spring_gap(spark):
    df = spark.createDataFrame([(dt.date(2024, 3, 31), p) for p in range(1, 7)]
                               + [(dt.date(2024, 10, 27), 3)], "d date, p int")
    n = naive_local(F.col("d"), F.col("p"))
    gone = {(r.d, r.p) for r in df.filter(~wall_clock_exists(n)).collect()}
    assert gone == {(dt.date(2024, 3, 31), 3), (dt.date(2024, 3, 31), 4)}

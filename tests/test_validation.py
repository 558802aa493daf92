"""One injected defect per check; the report never changes rows."""

import datetime as dt

from gridcast.functions.clock import settlement_to_utc
from gridcast.operators.quality import validation_report
from pyspark.sql import functions as F


def _clean(spark, rows):
    df = spark.createDataFrame(rows, "feeder_id long, arrival_seq long, settlement_date date, "
                                     "settlement_period int, nd_mw double")
    return df.withColumn("timestamp_utc", settlement_to_utc(F.col("settlement_date"), F.col("settlement_period")))


def test_each_defect_is_reported(spark):
    d = dt.date(2024, 1, 10)
    good = [(1, i, d, i, 20000.0) for i in range(1, 49)]
    bad = [(2, 1, d, 1, 20000.0), (2, 2, d, 3, -5.0),          # negative; period 2 missing
           (2, 3, d, 2, 90000000.0),                            # out of order, outside the envelope
           (2, 4, d, 4, None),                                  # null demand
           (2, 5, d, 49, 20000.0), (2, 6, dt.date(2024, 1, 11), 1, 20000.0)]  # 49 lands on next day's 1
    extra = [(3, i, d, i, 20000.0) for i in range(1, 50)]          # 49 distinct periods on a 48-period day
    rep = validation_report(_clean(spark, good + bad + extra), start="2024-01-01", end="2024-01-10",
                            with_schema=True)
    got = {(r.feeder_id, r.check_name): (r.n_failing, r.passed, r.ok) for r in rep.collect()}
    assert all(v[0] == 0 for (f, c), v in got.items() if f == 1 and c != "covers_requested_range")
    assert got[(1, "timestamps_ordered")][2] is True
    assert got[(2, "no_negative_demand")][0] == 1
    assert got[(2, "timestamps_ordered")][0] == 1
    assert got[(2, "units_consistent")][0] == 2
    assert got[(2, "null_demand")][0] == 1
    assert got[(2, "duplicate_timestamps")][0] == 2
    assert got[(2, "settlement_periods_valid")][0] == 0
    assert got[(3, "settlement_periods_valid")][0] == 1
    assert got[(2, "covers_requested_range")][0] == 1        # starts after 2024-01-01
    assert got[(2, "timezone_utc")][0] == 0 and got[(2, "required_columns")][0] == 0
    assert got[(2, "no_negative_demand")][2] is False and got[(3, "null_demand")][2] is False

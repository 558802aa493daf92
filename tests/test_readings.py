"""Parsing landed text readings and keeping the latest revision per settlement slot."""

import datetime as dt

from pyspark.sql import functions as F

from gridcast.functions.parsing import number_or_null, settlement_date, settlement_period
from gridcast.sources.readings import clean_readings, rejected_readings

RAW = ("feeder_id long, zone string, source_file string, arrival_seq long, received_at timestamp, "
       "settlement_date string, settlement_period string, nd string, tsd string, "
       "embedded_wind string, embedded_solar string, note string")


def _raw(spark, rows):
    t = dt.datetime(2024, 1, 1)
    full = [(f, "north", "north/demand_2024.csv", seq, t, d, p, nd, None, None, None, None)
            for f, seq, d, p, nd in rows]
    return spark.createDataFrame(full, RAW)


def test_number_parsing(spark):
    vals = ["12", " 12 ", "-5", "1.5e3", "", "NaN", "#N/A", "-", "null", None, "7.0", "abc"]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = [r.x for r in df.select(number_or_null(F.col("v")).alias("x")).collect()]
    assert got == [12.0, 12.0, -5.0, 1500.0, None, None, None, None, None, None, 7.0, None]


def test_date_and_period_parsing(spark):
    df = spark.createDataFrame(
        [("2024-03-31", "7"), ("15-JAN-2023", " 7 "), ("15-jan-2023", "7.0"), ("31-FEB-2023", "1"),
         ("", "1"), (None, "1"), ("2024-01-01", "0"), ("2024-01-01", "51"), ("2024-01-01", "x"),
         ("2024-01-01", "-1"), ("2024-01-01", "7.5"), ("2024-01-01", "50")], "d string, p string")
    got = [(r.d, r.p) for r in df.select(settlement_date(F.col("d")).alias("d"),
                                         settlement_period(F.col("p")).alias("p")).collect()]
    assert got == [(dt.date(2024, 3, 31), 7), (dt.date(2023, 1, 15), 7), (dt.date(2023, 1, 15), 7),
                   (None, 1), (None, 1), (None, 1), (dt.date(2024, 1, 1), None),
                   (dt.date(2024, 1, 1), None), (dt.date(2024, 1, 1), None),
                   (dt.date(2024, 1, 1), None), (dt.date(2024, 1, 1), None), (dt.date(2024, 1, 1), 50)]


def test_latest_revision_wins_and_copies_collapse(spark):
    raw = _raw(spark, [
        (1, 10, "2024-01-01", "1", "100"),
        (1, 10, "2024-01-01", "1", "100"),      # verbatim copy of a landed file
        (1, 30, "2024-01-01", "1", "130"),      # later revision
        (1, 20, "01-JAN-2024", "1", "120"),     # earlier revision in the old date format
        (1, 40, "2024-01-01", "2", "NaN"),
        (2, 5, "2024-01-01", "1.0", " 50 "),
        (2, 6, "bad", "1", "60"),
        (2, 7, "2024-01-01", "51", "70"),
    ])
    got = {(r.feeder_id, r.settlement_period): r.nd_mw for r in clean_readings(raw).collect()}
    assert got == {(1, 1): 130.0, (1, 2): None, (2, 1): 50.0}
    reasons = sorted(r.reject_reason for r in rejected_readings(raw).collect())
    assert reasons == ["settlement_period_not_1_to_50", "unparseable_settlement_date"]


def test_ingest_writes_partitioned_table_quarantine_and_counts(spark, scratch):
    from gridcast.sources.readings import ingest_readings
    raw = _raw(spark, [
        (1, 10, "2024-01-01", "1", "100"),
        (1, 10, "2024-01-01", "1", "100"),
        (1, 30, "2024-01-01", "1", "130"),
        (1, 40, "31-DEC-2023", "48", "90"),
        (2, 7, "2024-01-01", "51", "70"),
    ])
    clean, quarantine = f"{scratch}/clean", f"{scratch}/quarantine"
    for _ in range(2):                                  # a rerun replaces, never duplicates
        report = ingest_readings(raw, clean, quarantine, mode="overwrite")
    assert report == {"rows_read": 5, "rows_rejected": 1, "rows_deduplicated": 2, "rows_written": 2}
    back = spark.read.parquet(clean)
    assert sorted(r.year for r in back.select("year").collect()) == [2023, 2024]
    assert back.count() == 2 and spark.read.parquet(quarantine).count() == 1

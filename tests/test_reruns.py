"""Jobs that run again: after their source changed, or over an existing store."""

import pytest
from pyspark.sql import functions as F
from gridcast.plans import queries


def copy_tables(spark, source, target, readings=None):
    for name in ("feeders", "demand_readings", "weather_payloads", "holiday_feed", "issued_forecasts"):
        df = spark.read.parquet(f"{source}/{name}.parquet")
        if name == "demand_readings" and readings is not None:
            df = df.where(readings)
        df.write.mode("overwrite").parquet(f"{target}/{name}.parquet")


def test_new_source_files_give_new_rows(spark, data_dir, scratch):
    copy_tables(spark, f"{data_dir}/sf0.001", scratch)
    before = queries.ingest_demand_readings(spark, scratch).count()
    copy_tables(spark, f"{data_dir}/sf0.001", scratch, F.col("arrival_seq") % 4 == 0)
    after = queries.ingest_demand_readings(spark, scratch).count()
    assert 0 < after < before / 2

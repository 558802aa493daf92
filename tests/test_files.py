"""Landed CSVs with changing columns are aligned by name; JSON responses parse into the
typed readers' inputs."""

import json
import os

from gridcast.sources.files import parse_holiday_json, parse_weather_json, read_landed_csv
from gridcast.sources.holidays import holiday_calendar
from gridcast.sources.weather import station_hours


def test_csv_files_with_other_column_order_and_sets(spark, scratch):
    # made-up landed files: an older layout, then a newer one with reordered and extra columns
    old = "SETTLEMENT_DATE,SETTLEMENT_PERIOD,ND\n01-JAN-2023,1,900\n01-JAN-2023,2,910\n"
    new = "settlement_period,settlement_date,nd,tsd,embedded_wind\n1,2024-01-01,1000,1100,50\n"
    for name, body in [("demand_2023.csv", old), ("demand_2024.csv", new)]:
        with open(os.path.join(scratch, name), "w") as f:
            f.write(body)
    df = read_landed_csv(spark, [os.path.join(scratch, n) for n in ("demand_2023.csv", "demand_2024.csv")])
    got = {(r.settlement_date, r.settlement_period): r for r in df.collect()}
    assert got[("01-JAN-2023", "1")].nd == "900" and got[("01-JAN-2023", "1")].tsd is None
    assert got[("2024-01-01", "1")].nd == "1000" and got[("2024-01-01", "1")].embedded_wind == "50"
    assert got[("2024-01-01", "1")].source_file.endswith("demand_2024.csv")


def test_json_responses_feed_the_typed_readers(spark):
    weather = {"latitude": 51.5, "hourly": {
        "time": ["2024-01-01T00:00", "2024-01-01T01:00"], "temperature_2m": [5.0, None],
        "apparent_temperature": [3.0, 2.5], "precipitation": [0.0, 0.2], "cloud_cover": [80.0, 90.0],
        "wind_speed_10m": [4.0, 5.0]}}
    w = spark.createDataFrame([(1, 7, "2024-02-01 00:00:00", json.dumps(weather))],
                              "payload_id long, station_id long, fetched_at string, response string")
    w = parse_weather_json(w).withColumn("fetched_at", w.fetched_at.cast("timestamp"))
    rows = sorted(station_hours(w).collect())
    assert len(rows) == 2 and rows[1].temperature_2m is None and rows[1].precipitation == 0.2

    feed = {"england-and-wales": {"division": "england-and-wales", "events": [
        {"title": "New Year", "date": "2024-01-01", "notes": "", "bunting": True}]},
        "scotland": {"division": "scotland", "events": [
            {"title": "2nd January", "date": "2024-01-02", "notes": "", "bunting": True}]}}
    h = spark.createDataFrame([(1, "2024-02-01 00:00:00", "feed", json.dumps(feed))],
                              "fetch_id long, fetched_at string, source string, response string")
    h = parse_holiday_json(h).withColumn("fetched_at", h.fetched_at.cast("timestamp"))
    cal = {r.date.isoformat(): r for r in holiday_calendar(h).collect()}
    assert cal["2024-01-01"].is_england_wales_holiday == 1 and cal["2024-01-02"].is_scotland_holiday == 1
    assert cal["2024-01-02"].gb_holiday_weight == 0.084

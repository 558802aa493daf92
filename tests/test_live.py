"""Live demand, forecast weather and point-in-time backtests on small made-up rows."""

import datetime as dt

from gridcast.operators.live import forecast_context, live_series

T0 = dt.datetime(2025, 5, 31, 22)
HALF = dt.timedelta(minutes=30)
MESSAGES = "message_id long, feeder_id long, reading_time timestamp, received_at timestamp, demand_mw double"
RAW = ("feeder_id long, arrival_seq long, received_at timestamp, settlement_date string, settlement_period string, "
       "nd string, tsd string, embedded_wind string, embedded_solar string")


def test_live_values_continue_the_settled_series(spark):
    settled = [(1, T0, 10.0), (1, T0 + HALF, None), (1, T0 + 2 * HALF, 12.0)]
    sent = [(5, 1, T0 + HALF, T0, 99.0), (5, 1, T0 + HALF, T0, 99.0), (9, 1, T0 + HALF, T0, 11.5),  # corrected
            (6, 1, T0 + 2 * HALF, T0, 50.0),                                                         # settled wins
            (7, 1, T0 + 4 * HALF, T0, 14.0), (8, 1, T0 + 4 * HALF, T0, None),                        # taken back
            (10, 1, T0 + 5 * HALF, T0, float("nan")), (11, 1, T0 + 20 * HALF + dt.timedelta(seconds=1), T0, 1.0),
            (12, 2, T0, T0, -3.0)]
    series = spark.createDataFrame(settled, "feeder_id long, timestamp_utc timestamp, nd_mw double")
    want = [(1, T0, 10.0, "settled"), (1, T0 + HALF, 11.5, "live"), (1, T0 + 2 * HALF, 12.0, "settled"),
            (1, T0 + 3 * HALF, None, None), (1, T0 + 4 * HALF, None, None), (1, T0 + 5 * HALF, None, None), (2, T0, -3.0, "live")]
    for rows in (sent, sent[::-1]):
        got = live_series(series, spark.createDataFrame(rows, MESSAGES)).orderBy("feeder_id", "timestamp_utc")
        assert [tuple(r) for r in got.collect()] == want


def _forecast(spark, issued):
    """Made-up forecasts (id, issue time, first hour, temperatures) of station 7."""
    rows = []
    for number, at, first, temperatures in issued:
        hours = [(first + dt.timedelta(hours=i)).strftime("%Y-%m-%dT%H:%M") for i in range(len(temperatures))]
        other = [1.0] * len(hours)
        rows.append((number, 7, at, (hours, temperatures, other, other, other, other)))
    return spark.createDataFrame(rows, "forecast_id long, station_id long, issued_at timestamp, hourly struct<time: array<string>, "
                                 "temperature_2m: array<double>, apparent_temperature: array<double>, precipitation: array<double>, "
                                 "cloud_cover: array<double>, wind_speed_10m: array<double>>")


def test_context_uses_the_latest_forecast_issued_by_the_origin(spark):
    origin = dt.datetime(2025, 6, 1)
    early, late = origin - dt.timedelta(days=1), origin
    forecasts = [(1, early, origin, [5.0, 6.0, 7.0, 8.0]), (2, late, origin, [15.0, 17.0, None]), (3, late, origin, [10.0, 17.0])]
    feeders = spark.createDataFrame([(1, "a", 7), (2, "b", 8)], "feeder_id long, zone string, station_id long")
    calendar = spark.createDataFrame(
        [(dt.date(2025, 6, 2), "x", 1, 0, 0, 1, 0.5)], "date date, holiday_name string, is_england_wales_holiday int, is_scotland_holiday int, "
        "is_northern_ireland_holiday int, is_any_uk_holiday int, gb_holiday_weight double")
    context = forecast_context(_forecast(spark, forecasts), feeders, calendar, str(origin))
    rows = {(r.feeder_id, r.horizon_step): r for r in context.collect()}
    assert len(rows) == 192
    # Hour 0 from forecast 3 (the greater number), hour 2 null in the newest forecast, hour 3 from the old one.
    assert [rows[1, h].temperature_mean for h in (1, 2, 4, 6)] == [13.5, 17.0, 12.5, 8.0]
    assert rows[2, 1].temperature_mean is None and rows[1, 96].temperature_mean is None
    assert rows[1, 1].hour == 1 and rows[1, 1].day_of_week == 6 and rows[1, 1].is_weekend == 1
    assert rows[1, 45].is_bank_holiday == 0 and rows[1, 46].is_bank_holiday == 1  # midnight in London
    later = forecasts + [(4, origin + HALF, origin, [99.0] * 4)]
    again = forecast_context(_forecast(spark, later), feeders, calendar, str(origin))
    assert sorted(map(str, again.collect())) == sorted(map(str, rows.values()))


def _readings():
    """Made-up readings over 20 days: some received late, some revised late, one taken back."""
    rows, seq = [], 0
    for day in range(20):
        date = dt.date(2024, 7, 1) + dt.timedelta(days=day)
        for period in range(1, 49):
            seq += 1
            at = dt.datetime.combine(date, dt.time()) + period * HALF
            late = dt.timedelta(days=9) if (day + period) % 7 == 0 else HALF
            rows.append((1, seq, at + late, str(date), str(period), str(100 + seq % 53), None, None, None))
            if period % 11 == 0:
                rows.append((1, 10_000 + seq, at + dt.timedelta(days=7 + period % 3), str(date), str(period),
                             "-" if period == 33 else str(200 + seq % 31), None, None, None))
    rows.append((1, 5, dt.datetime(2024, 7, 3), "2024-06-30", "49", "7", None, None, None))  # shares an instant with period 1
    return rows + rows[:40]

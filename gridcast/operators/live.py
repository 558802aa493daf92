"""What is known at a forecast origin: live demand so far and the weather forecast ahead.

Settled readings arrive late, so forecasts start from a series that live telemetry continues.
The weather of the coming hours is taken from the latest forecast issued by the origin, never
from later forecasts or observations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.functions.calendar import is_weekend
from gridcast.functions.clock import STEP_SECONDS, instant_of_slot, local_date, slot_of, wall_clock
from gridcast.operators.grid import grid_between, holiday_dates, regional_weather, upsample_half_hourly
from gridcast.sources.weather import station_hours

CONTEXT_WEATHER = ["temperature_mean", "apparent_temperature_mean", "wind_speed_mean",
                   "precipitation_total", "cloud_cover_mean"]


def latest_messages(messages: DataFrame) -> DataFrame:
    """One live value per feeder and slot: the last message wins, even if it takes a value back.

    Messages that aren't timed on a half-hour are ignored, and values that are no number count
    as missing."""
    value = F.when(~F.isnan("demand_mw") & (F.abs("demand_mw") < float("inf")), F.col("demand_mw"))
    on_grid = F.unix_micros("reading_time") % (STEP_SECONDS * 1_000_000) == 0
    last = (messages.filter(on_grid).groupBy("feeder_id", slot_of(F.col("reading_time")).alias("slot"))
            .agg(F.max_by(F.struct(value.alias("v")), "message_id").alias("last")))
    return last.select("feeder_id", "slot", F.col("last.v").alias("live"))


def live_series(settled: DataFrame, messages: DataFrame) -> DataFrame:
    """Every half-hour of each feeder from the first to the last one that either source holds.

    `nd_mw` is the settled value, else the live one; `source` tells which. The order in which
    messages arrived doesn't matter."""
    both = (settled.select("feeder_id", slot_of(F.col("timestamp_utc")).alias("slot"), F.col("nd_mw").alias("settled"),
                           F.lit(None).cast("double").alias("live"))
            .unionByName(latest_messages(messages).withColumn("settled", F.lit(None).cast("double")))
            .groupBy("feeder_id", "slot").agg(F.max("settled").alias("settled"), F.max("live").alias("live")))
    bounds = both.groupBy("feeder_id").agg(F.min("slot").alias("_lo"), F.max("slot").alias("_hi"))
    source = F.when(F.col("settled").isNotNull(), "settled").when(F.col("live").isNotNull(), "live")
    return grid_between(bounds, ["feeder_id"]).join(both, ["feeder_id", "slot"], "left").select(
        "feeder_id", "timestamp_utc", F.coalesce("settled", "live").alias("nd_mw"), source.alias("source"))


def forecast_weather(forecasts: DataFrame, feeders: DataFrame, origin: str) -> DataFrame:
    """Half-hourly zone weather from the forecasts issued by the origin, the latest per hour."""
    known = forecasts.filter(F.col("issued_at") <= F.lit(origin).cast("timestamp")).select(
        "station_id", F.col("forecast_id").alias("payload_id"), F.col("issued_at").alias("fetched_at"), "hourly")
    return upsample_half_hourly(regional_weather(station_hours(known), feeders))


def forecast_context(forecasts: DataFrame, feeders: DataFrame, calendar: DataFrame, origin: str,
                     horizon: int = 96) -> DataFrame:
    """One row per feeder and step ahead: forecast weather of its zone, local clock and holiday."""
    start = slot_of(F.lit(origin).cast("timestamp"))
    steps = feeders.select("feeder_id", "zone", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon_step"))
    steps = steps.withColumn("forecast_for", instant_of_slot(start + F.col("horizon_step")))
    weather = forecast_weather(forecasts, feeders, origin).select(
        "zone", F.col("timestamp_utc").alias("forecast_for"), *CONTEXT_WEATHER)
    local = wall_clock(F.col("forecast_for"))
    # The holiday calendar is a fixed-size feed, so broadcasting it is bounded.
    return (steps.join(weather, ["zone", "forecast_for"], "left")
            .join(F.broadcast(holiday_dates(calendar)), local_date(F.col("forecast_for")) == F.col("_holiday_date"), "left")
            .select("feeder_id", F.col("horizon_step").cast("int").alias("horizon_step"), "forecast_for", *CONTEXT_WEATHER,
                    F.hour(local).alias("hour"), F.weekday(local).alias("day_of_week"), is_weekend(local).alias("is_weekend"),
                    F.coalesce("_is_holiday", F.lit(0)).alias("is_bank_holiday")))


def series_around_origin(live: DataFrame, context: DataFrame, ready: DataFrame, origin: str,
                         history: int) -> DataFrame:
    """The rows that features at `origin` need, for every ready feeder: `history` half-hours of
    demand up to the origin, and after it the context without demand. No later value is read."""
    start = slot_of(F.lit(origin).cast("timestamp"))
    horizon = context.select("feeder_id", F.col("forecast_for").alias("timestamp_utc"), "temperature_mean", "is_bank_holiday")
    grid = grid_between(ready.filter("ready").select("feeder_id", (start - history).alias("_lo"), (start + 96).alias("_hi")), ["feeder_id"])
    known = live.filter(F.col("timestamp_utc") <= F.lit(origin).cast("timestamp")).select("feeder_id", "timestamp_utc", "nd_mw")
    return (grid.drop("slot").join(known, ["feeder_id", "timestamp_utc"], "left")
            .join(horizon, ["feeder_id", "timestamp_utc"], "left")
            .withColumn("timestamp_local", wall_clock(F.col("timestamp_utc"))))

"""Regular half-hourly grids and the alignment of readings, weather and holidays.

A series lives on a gap-free grid of 30-minute slots: a missing reading is a row
with a null value. Slots are kept as whole steps since the epoch (`slot`), so
"k rows back" on the grid is the equi-join key `slot - k`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.functions.calendar import is_weekend
from gridcast.functions.clock import (instant_of_slot, local_date, period_of_instant, slot_of,
                                      wall_clock)
from gridcast.sources.holidays import CALENDAR_COLUMNS
from gridcast.sources.weather import VARIABLES

ZONE_WEATHER_COLUMNS = ["temperature_mean", "temperature_min", "temperature_max", "temperature_std",
                        "apparent_temperature_mean", "wind_speed_mean", "precipitation_total",
                        "cloud_cover_mean"]
# Weather columns whose absence marks a slot as missing weather (the spread is not one).
WEATHER_FLAG_COLUMNS = [c for c in ZONE_WEATHER_COLUMNS if c != "temperature_std"]
# Filled forward when upsampled: an hour's amount repeats at :30.
STEPWISE_WEATHER_COLUMNS = ["precipitation_total"]

PROCESSED_COLUMNS = ["feeder_id", "timestamp_utc", "timestamp_local", "settlement_date",
                     "settlement_period", "nd_mw", *WEATHER_FLAG_COLUMNS, "is_weekend",
                     "is_bank_holiday", "nd_mw_is_missing", "weather_is_missing"]


def slot_bounds(df: DataFrame, keys: list[str], ts: str = "timestamp_utc") -> DataFrame:
    return df.groupBy(*keys).agg(F.min(slot_of(F.col(ts))).alias("_lo"),
                                 F.max(slot_of(F.col(ts))).alias("_hi"))


def grid_between(bounds: DataFrame, keys: list[str]) -> DataFrame:
    """Every slot from `_lo` to `_hi` inclusive, per key."""
    return (bounds.select(*keys, F.explode(F.sequence("_lo", "_hi")).alias("slot"))
            .withColumn("timestamp_utc", instant_of_slot(F.col("slot"))))


def time_grid(clean: DataFrame, keys=("feeder_id",)) -> DataFrame:
    """Every half-hour from each series' first to last instant, with its slot."""
    keys = list(keys)
    return grid_between(slot_bounds(clean, keys), keys)


def regional_weather(hours: DataFrame, feeders: DataFrame) -> DataFrame:
    """Per (zone, hour), unweighted over the zone's stations, skipping nulls."""
    zone_stations = feeders.select("zone", "station_id").distinct()
    t, a, p, c, w = (F.col(v) for v in VARIABLES)
    joined = hours.join(zone_stations, "station_id")
    return joined.groupBy("zone", "timestamp_utc").agg(
        F.avg(t).alias("temperature_mean"),
        F.min(t).alias("temperature_min"),
        F.max(t).alias("temperature_max"),
        F.stddev_samp(t).alias("temperature_std"),
        F.avg(a).alias("apparent_temperature_mean"),
        F.avg(w).alias("wind_speed_mean"),
        F.coalesce(F.sum(p), F.lit(0.0)).alias("precipitation_total"),
        F.avg(c).alias("cloud_cover_mean"))


def fill_between(df: DataFrame, keys: list[str], order: str, linear: list[str],
                 stepwise: list[str]) -> DataFrame:
    """Fill nulls per key: `linear` columns interpolate in `order` between the nearest
    earlier and later values, `stepwise` columns carry the last value forward; leading
    nulls take the first later value and trailing nulls the last earlier one.

    Uses two running `last(ignorenulls)` windows (ascending and descending); a frame
    reaching to the unbounded end would be quadratic.
    """
    asc = Window.partitionBy(*keys).orderBy(F.col(order).asc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    desc = Window.partitionBy(*keys).orderBy(F.col(order).desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    def point(c):
        return F.when(F.col(c).isNotNull(), F.struct(F.col(order).alias("x"), F.col(c).alias("v")))

    # all ascending frames in one projection and all descending ones in the next, so the
    # plan holds one window (and one sort) per direction
    out = df.select("*", *[F.last(point(c), ignorenulls=True).over(asc).alias(f"_prev_{c}")
                           for c in linear + stepwise])
    out = out.select("*", *[F.last(point(c), ignorenulls=True).over(desc).alias(f"_next_{c}")
                            for c in linear + stepwise])
    for c in linear:
        prev, nxt = F.col(f"_prev_{c}"), F.col(f"_next_{c}")
        interp = prev["v"] + (nxt["v"] - prev["v"]) * (F.col(order) - prev["x"]) / (nxt["x"] - prev["x"])
        out = out.withColumn(c, F.coalesce(F.col(c), F.when(prev.isNotNull() & nxt.isNotNull(), interp),
                                           prev["v"], nxt["v"]))
    for c in stepwise:
        out = out.withColumn(c, F.coalesce(F.col(c), F.col(f"_prev_{c}")["v"], F.col(f"_next_{c}")["v"]))
    return out.drop(*[f"_{d}_{c}" for d in ("prev", "next") for c in linear + stepwise])


def upsample_half_hourly(hourly: DataFrame, keys=("zone",)) -> DataFrame:
    """Hourly rows to every 30 minutes from the first to the last hour per key."""
    keys = list(keys)
    grid = grid_between(slot_bounds(hourly, keys), keys)
    hourly = hourly.withColumn("slot", slot_of(F.col("timestamp_utc"))).drop("timestamp_utc")
    aligned = grid.join(hourly, keys + ["slot"], "left")
    linear = [c for c in ZONE_WEATHER_COLUMNS if c not in STEPWISE_WEATHER_COLUMNS]
    filled = fill_between(aligned, keys, "slot", linear, STEPWISE_WEATHER_COLUMNS)
    return filled.select(*keys, "timestamp_utc", *ZONE_WEATHER_COLUMNS)


def holiday_dates(calendar: DataFrame) -> DataFrame:
    """Local dates that count as working-calendar holidays (England and Wales or Scotland)."""
    cal = calendar.select(*CALENDAR_COLUMNS)
    return (cal.filter((F.col("is_england_wales_holiday") == 1) | (F.col("is_scotland_holiday") == 1))
            .select(F.col("date").alias("_holiday_date"), F.lit(1).alias("_is_holiday")))


def processed_series(clean: DataFrame, zone_weather: DataFrame, calendar: DataFrame,
                     feeders: DataFrame) -> DataFrame:
    """The gap-aware half-hourly table per feeder.

    Grid slots from each feeder's first to last reading; the reading at the exact
    instant (the earlier settlement date when a period 49/50 overlaps the next
    day); the zone's weather at that instant; weekend and holiday flags from the
    local date; missing-value flags. Nothing is imputed.
    """
    grid = time_grid(clean)
    at_instant = (clean.groupBy("feeder_id", "timestamp_utc")
                  .agg(F.min_by("nd_mw", "settlement_date").alias("nd_mw")))
    zones = feeders.select("feeder_id", "zone")
    g = (grid.join(at_instant, ["feeder_id", "timestamp_utc"], "left")
         .join(zones, "feeder_id", "left")
         .join(zone_weather.select("zone", "timestamp_utc", *WEATHER_FLAG_COLUMNS),
               ["zone", "timestamp_utc"], "left"))
    g = (g.withColumn("timestamp_local", wall_clock(F.col("timestamp_utc")))
         .withColumn("settlement_date", local_date(F.col("timestamp_utc")))
         .withColumn("settlement_period", period_of_instant(F.col("timestamp_utc"))))
    # The holiday calendar is a fixed-size feed, so broadcasting it is bounded.
    g = g.join(F.broadcast(holiday_dates(calendar)),
               F.col("settlement_date") == F.col("_holiday_date"), "left")
    weather_missing = F.lit(False)
    for c in WEATHER_FLAG_COLUMNS:
        weather_missing = weather_missing | F.col(c).isNull()
    return g.select(
        "feeder_id", "timestamp_utc", "timestamp_local", "settlement_date", "settlement_period",
        "nd_mw", *WEATHER_FLAG_COLUMNS,
        is_weekend(F.col("timestamp_local")).alias("is_weekend"),
        F.coalesce(F.col("_is_holiday"), F.lit(0)).alias("is_bank_holiday"),
        F.col("nd_mw").isNull().cast("int").alias("nd_mw_is_missing"),
        weather_missing.cast("int").alias("weather_is_missing"))


def processed_report(processed: DataFrame) -> DataFrame:
    """Per feeder: grid rows, slots missing demand, slots missing weather, holiday slots."""
    return processed.groupBy("feeder_id").agg(
        F.count(F.lit(1)).alias("grid_rows"),
        F.sum("nd_mw_is_missing").cast("long").alias("missing_demand"),
        F.sum("weather_is_missing").cast("long").alias("missing_weather"),
        F.sum("is_bank_holiday").cast("long").alias("holiday_slots"))

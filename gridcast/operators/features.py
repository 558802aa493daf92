"""Leakage-safe features on the gap-free half-hourly grid.

Lags and trailing statistics only look at earlier rows (the rolling statistics
exclude the current row); calendar parts come from the local wall clock. All
windows are blocked per feeder and time, see `gridcast.operators.windows`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.functions.calendar import (CYCLICAL_PERIODS, calendar_columns, cyclical,
                                         days_since_christmas, days_to_christmas, degree_columns,
                                         fourier_columns, season)
from gridcast.functions.clock import slot_of
from gridcast.operators.windows import (BLOCK_COLUMN, OWN_BLOCK_COLUMN, block_window, own_rows, with_blocks,
                                        with_trailing_stats)

KEYS = ["feeder_id"]
DEMAND_LAGS = (1, 2, 48, 96, 336)
# Trailing window length -> statistics; the shortest window gets four.
DEMAND_ROLLING = {48: ("mean", "std", "min", "max"), 336: ("mean", "std")}
TEMPERATURE_LAG = 48
TEMPERATURE_WINDOW = 48

CALENDAR_FEATURES = ["hour", "minute", "half_hour_slot", "day_of_week", "day_of_month",
                     "day_of_year", "week_of_year", "month", "quarter", "year", "is_weekend",
                     "days_to_christmas", "days_since_christmas"]


def with_slot(df: DataFrame) -> DataFrame:
    return df.withColumn("slot", slot_of(F.col("timestamp_utc")))


def calendar_feature_columns(local="timestamp_local") -> dict:
    parts = calendar_columns(F.col(local))
    d = F.to_date(F.col(local))
    parts["days_to_christmas"] = days_to_christmas(d)
    parts["days_since_christmas"] = days_since_christmas(d)
    return parts


def add_calendar_features(df: DataFrame, local="timestamp_local", replace=True) -> DataFrame:
    cols = calendar_feature_columns(local)
    if replace:
        df = df.drop(*[c for c in cols if c in df.columns])
    return df.select("*", *[c.alias(n) for n, c in cols.items()])


def demand_lag_columns(value="nd_mw", lags=DEMAND_LAGS) -> dict:
    return {f"demand_lag_{k}": (value, k) for k in lags}


def demand_rolling_stats(rolling=None) -> dict:
    rolling = DEMAND_ROLLING if rolling is None else rolling
    return {n: {f"demand_rolling_{s}_{n}": s for s in stats} for n, stats in rolling.items()}


TEMPERATURE_LAGS = {f"temperature_lag_{TEMPERATURE_LAG}": ("temperature_mean", TEMPERATURE_LAG)}
TEMPERATURE_STATS = {TEMPERATURE_WINDOW: {f"temperature_rolling_mean_{TEMPERATURE_WINDOW}": "mean"}}


def max_lookback(lags=DEMAND_LAGS, rolling=None) -> int:
    rolling = DEMAND_ROLLING if rolling is None else rolling
    return max(list(lags) + list(rolling) + [TEMPERATURE_LAG, TEMPERATURE_WINDOW])


def add_window_features(series: DataFrame, before: int, lags: dict | None = None, demand: dict | None = None,
                        temperature: dict | None = None) -> DataFrame:
    """Add `lags` (name -> column and rows back), trailing statistics of the `demand` before each row,
    and those of the `temperature` up to and including it. All windows share one shuffle and sort."""
    w = block_window(KEYS, "slot")
    out = with_blocks(with_slot(series), "slot", before)
    out = out.select("*", *[F.lag(c, k).over(w).alias(name) for name, (c, k) in (lags or {}).items()])
    if demand:
        out = with_trailing_stats(out, w, "nd_mw", demand)
    if temperature:
        out = with_trailing_stats(out, w, "temperature_mean", temperature, last=0)
    return own_rows(out).drop("slot")


def lag_features(series: DataFrame) -> DataFrame:
    return add_window_features(series, max(DEMAND_LAGS), demand_lag_columns())


def rolling_features(series: DataFrame) -> DataFrame:
    return add_window_features(series, max(DEMAND_ROLLING), demand=demand_rolling_stats())


def exogenous_windows(series: DataFrame) -> DataFrame:
    return add_window_features(series, max(TEMPERATURE_LAG, TEMPERATURE_WINDOW), TEMPERATURE_LAGS,
                               temperature=TEMPERATURE_STATS)


def degree_features(df: DataFrame, temperature="temperature_mean") -> DataFrame:
    return df.select("*", *[c.alias(n) for n, c in degree_columns(F.col(temperature)).items()])


def feature_table(processed: DataFrame) -> DataFrame:
    """Processed columns plus calendar, lag, rolling, degree and temperature-window
    features; every window shares one blocked partitioning, so one shuffle and sort."""
    out = add_window_features(processed, max_lookback(), {**demand_lag_columns(), **TEMPERATURE_LAGS},
                              demand_rolling_stats(), TEMPERATURE_STATS)
    out = add_calendar_features(out)
    return degree_features(out)


def cyclical_features(calendar: DataFrame) -> DataFrame:
    cols = []
    for name, period in CYCLICAL_PERIODS.items():
        s, c = cyclical(F.col(name), period)
        cols += [s.alias(f"{name}_sin"), c.alias(f"{name}_cos")]
    return calendar.select("*", *cols)


def first_slot(series: DataFrame, slot="slot") -> DataFrame:
    return series.groupBy(*KEYS).agg(F.min(slot).alias("_first_slot"))


# Weekly and annual harmonics on a half-hourly step index.
HALF_HOURLY_FOURIER = {"weekly": (336, 3), "annual": (17532, 2)}
HOURLY_FOURIER = {"weekly": (168, 3), "annual": (8766, 2)}


def fourier_features(series: DataFrame, time_col="timestamp_utc", step_seconds=1800,
                     spec=None) -> DataFrame:
    """Step count t from each feeder's first row, and sin/cos harmonics of t."""
    spec = HALF_HOURLY_FOURIER if spec is None else spec
    s = series.withColumn("_t_slot", slot_of(F.col(time_col), step_seconds))
    s = s.join(first_slot(s, "_t_slot"), KEYS)
    s = s.withColumn("t", (F.col("_t_slot") - F.col("_first_slot")).cast("long"))
    extra = {}
    for name, (period, harmonics) in spec.items():
        extra.update(fourier_columns(F.col("t"), name, period, harmonics))
    return s.select("*", *[c.alias(n) for n, c in extra.items()]).drop("_t_slot", "_first_slot")


def profile_keys(series: DataFrame, local="timestamp_local") -> DataFrame:
    lt = F.col(local)
    return series.select(
        "*",
        (F.hour(lt) + F.minute(lt) / 60.0).alias("time_of_day"),
        F.to_date(lt).alias("local_date"),
        F.year(lt).alias("year"),
        F.month(lt).alias("month"),
        F.weekday(lt).alias("day_of_week"),
        season(F.month(lt)).alias("season"))


def fill_gaps(series: DataFrame, end_exclusive: str, features=("temperature_mean", "wind_speed_mean"),
              target="nd_mw") -> DataFrame:
    """Within the range before `end_exclusive`: features by the last earlier value, else
    the first later one, else 0; the target by its mean over the range per feeder."""
    rng = series.filter(F.col("timestamp_utc") < F.lit(end_exclusive).cast("timestamp"))
    asc = Window.partitionBy(*KEYS).orderBy("timestamp_utc").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    desc = Window.partitionBy(*KEYS).orderBy(F.col("timestamp_utc").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    means = rng.groupBy(*KEYS).agg(F.avg(target).alias("_target_mean"))
    out = rng.join(means, KEYS, "left")
    out = out.select("*", *[F.last(c, ignorenulls=True).over(asc).alias(f"_prev_{c}") for c in features])
    out = out.select("*", *[F.last(c, ignorenulls=True).over(desc).alias(f"_next_{c}") for c in features])
    for c in features:
        out = out.withColumn(c, F.coalesce(F.col(c), F.col(f"_prev_{c}"), F.col(f"_next_{c}"), F.lit(0.0)))
    out = out.drop(*[f"_{d}_{c}" for d in ("prev", "next") for c in features])
    return (out.withColumn(target, F.coalesce(F.col(target), F.col("_target_mean")))
            .drop("_target_mean"))


def scaling_stats(series: DataFrame, columns, end_exclusive: str | None = None) -> DataFrame:
    """Per feeder mean and population std of each column, before `end_exclusive` if given;
    a zero std becomes 1."""
    train = series
    if end_exclusive is not None:
        train = series.filter(F.col("timestamp_utc") < F.lit(end_exclusive).cast("timestamp"))
    aggs = []
    for c in columns:
        aggs += [F.avg(c).alias(f"{c}_m"), F.stddev_pop(c).alias(f"{c}_s")]
    stats = train.groupBy(*KEYS).agg(*aggs)
    for c in columns:
        stats = stats.withColumn(f"{c}_s", F.when(F.col(f"{c}_s") == 0, F.lit(1.0))
                                 .otherwise(F.col(f"{c}_s")))
    return stats


def standardize(series: DataFrame, stats: DataFrame, columns) -> DataFrame:
    joined = series.join(stats, KEYS, "left")
    return joined.select("*", *[((F.col(c) - F.col(f"{c}_m")) / F.col(f"{c}_s")).alias(f"{c}_z")
                                for c in columns])


def unstandardize(scaled: DataFrame, stats: DataFrame, columns) -> DataFrame:
    joined = scaled.join(stats, KEYS, "left")
    return joined.select("*", *[(F.col(f"{c}_z") * F.col(f"{c}_s") + F.col(f"{c}_m")).alias(f"{c}_restored")
                                for c in columns])


def sequence_windows(series: DataFrame, value="nd_mw", input_len=336, output_len=96) -> DataFrame:
    """Stride-1 (inputs, outputs) windows of `value`; null values stay as null elements.

    Each time block is gathered once, with the rows its windows reach into, and windows are slices of it."""
    length = input_len + output_len
    blocks = (with_blocks(with_slot(series), "slot", 0, length - 1).groupBy(*KEYS, BLOCK_COLUMN)
              .agg(F.sort_array(F.collect_list(F.struct("timestamp_utc", F.col(value).alias("v")))).alias("_rows"),
                   F.count_if(F.col(BLOCK_COLUMN) == F.col(OWN_BLOCK_COLUMN)).alias("_own")))
    windows = F.least(F.col("_own"), F.size("_rows") - length + 1).cast("int")
    starts = (blocks.select(*KEYS, F.col("_rows.timestamp_utc").alias("_times"), F.col("_rows.v").alias("_values"),
                            windows.alias("_windows")).filter("_windows > 0")
              .select("*", F.explode(F.sequence(F.lit(1), F.col("_windows"))).alias("_at")))
    return starts.select(*KEYS, F.element_at("_times", F.col("_at")).alias("window_start"),
                         F.slice("_values", F.col("_at"), input_len).alias("inputs"),
                         F.slice("_values", F.col("_at") + input_len, output_len).alias("outputs"))


def latest_window(series: DataFrame, origin: str, history=336, future=96) -> DataFrame:
    """The last `history` rows at or before `origin` and the first `future` rows after it.

    On a gap-free grid these are slot ranges, so a per-feeder bounds join and a
    filter replace any ranking window."""
    s = with_slot(series)
    o = F.floor(F.unix_seconds(F.lit(origin).cast("timestamp")) / 1800).cast("long")
    bounds = s.groupBy(*KEYS).agg(F.min("slot").alias("_lo"), F.max("slot").alias("_hi"))
    s = s.join(bounds, KEYS)
    anchor = F.least(F.col("_hi"), o)
    start = F.greatest(F.col("_lo"), o + 1)
    hist = (F.col("slot") <= anchor) & (F.col("slot") > anchor - history)
    fut = (F.col("slot") >= start) & (F.col("slot") < start + future)
    return (s.filter(hist | fut)
            .select(*KEYS, "timestamp_utc",
                    F.when(hist, "history").otherwise("future").alias("role"),
                    F.when(hist, anchor - F.col("slot") + 1)
                    .otherwise(F.col("slot") - start + 1).cast("int").alias("position"),
                    "nd_mw"))


# Feature-table columns that describe time or identity rather than model inputs.
KEY_COLUMNS = {"feeder_id"}
TIME_COLUMNS = {"timestamp_utc", "timestamp_local", "settlement_date", "settlement_period"}
TARGET_COLUMN = "nd_mw"
ORIGIN_PREFIXES = ("demand_lag_", "demand_rolling_")


def feature_role(name: str) -> str:
    if name in KEY_COLUMNS:
        return "key"
    if name in TIME_COLUMNS:
        return "time"
    if name == TARGET_COLUMN:
        return "target"
    if name.endswith("_is_missing"):
        return "flag"
    if name.startswith(ORIGIN_PREFIXES):
        return "origin"
    return "target_time"


def feature_roles(features: DataFrame) -> DataFrame:
    rows = [(c, feature_role(c)) for c in features.columns]
    return features.sparkSession.createDataFrame(rows, "column_name string, role string")

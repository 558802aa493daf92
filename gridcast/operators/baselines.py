"""Seasonal baselines from many forecast origins at once.

For an origin, the anchor is the last non-null value at or before it, and
targets are anchor + h steps. Models:

* last value: the anchor value at every step;
* seasonal naive, season s: the value at target - ceil(h/s)*s steps;
* recent average: the mean of the non-null values at target - k*s, k = 1..n.

The series is extended by the horizon past each feeder's last row, and the
seasonal sources of every target are lag columns of one blocked window pass.
Each (origin, step) then needs one equi-join to its target row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.functions.clock import instant_of_slot, slot_of
from gridcast.operators.grid import grid_between
from gridcast.operators.windows import windowed

KEYS = ["feeder_id"]
DAY = 48
WEEK = 336
RECENT_WEEKS = 4
MIN_HISTORY = 336

# Model names of the baseline suite.
LAST_VALUE = "baseline_last_value"
YESTERDAY = "baseline_yesterday"
LAST_WEEK = "baseline_last_week"
RECENT_AVERAGE = "baseline_recent_4wk_avg"
BASELINES = [LAST_VALUE, YESTERDAY, LAST_WEEK, RECENT_AVERAGE]


def anchors(series: DataFrame, origins: DataFrame, value="nd_mw") -> DataFrame:
    """Per (feeder, origin): anchor slot and value, and the count of non-null values
    at or before the origin. An as-of lookup: running count and last non-null per feeder
    (bounded by the feeder's span), read at the origin rows."""
    s = series.select(*KEYS, slot_of(F.col("timestamp_utc")).alias("slot"), F.col(value).alias("v"))
    w = Window.partitionBy(*KEYS).orderBy("slot").rowsBetween(Window.unboundedPreceding, 0)
    point = F.when(F.col("v").isNotNull(), F.struct(F.col("slot").alias("s"), F.col("v").alias("v")))
    running = s.select(*KEYS, "slot", F.count("v").over(w).alias("n_history"),
                       F.last(point, ignorenulls=True).over(w).alias("_anchor"))
    o = origins.select(*KEYS, "origin_time", slot_of(F.col("origin_time")).alias("slot"))
    return (o.join(running, KEYS + ["slot"])
            .select(*KEYS, "origin_time", F.col("slot").alias("origin_slot"), "n_history",
                    F.col("_anchor.s").alias("anchor_slot"), F.col("_anchor.v").alias("anchor_value")))


def seasonal_sources(series: DataFrame, horizon: int = 96, value="nd_mw",
                     recent_weeks: int = RECENT_WEEKS) -> DataFrame:
    """Series extended `horizon` steps past each feeder's end, with the value and its
    lags at one day, two days and 1..recent_weeks weeks."""
    s = series.select(*KEYS, slot_of(F.col("timestamp_utc")).alias("slot"), F.col(value).alias("v"))
    bounds = s.groupBy(*KEYS).agg(F.min("slot").alias("_lo"),
                                  (F.max("slot") + horizon).alias("_hi"))
    ext = grid_between(bounds, KEYS).drop("timestamp_utc").join(s, KEYS + ["slot"], "left")
    lags = sorted({DAY, 2 * DAY, *[k * WEEK for k in range(1, recent_weeks + 1)]})
    cols = {f"v_{k}": (lambda w, k=k: F.lag("v", k).over(w)) for k in lags}
    return windowed(ext, KEYS, "slot", cols, before=max(lags))


def prediction_sets(series: DataFrame, origins: DataFrame, horizon: int = 96,
                    min_history: int = 0, value="nd_mw") -> DataFrame:
    """One row per (feeder_id, origin_time, step) with target_time, forecast_horizon, y_true (the
    value at the target) and a column for each baseline. Write this form: it has a quarter of the
    rows that `by_model` makes of it."""
    if horizon > 2 * DAY:
        raise ValueError("baseline lags cover horizons up to two days")
    a = anchors(series, origins, value).filter(F.col("anchor_slot").isNotNull())
    if min_history:
        a = a.filter(F.col("n_history") >= min_history)
    a = a.select(*KEYS, "origin_time", "origin_slot", "anchor_slot", "anchor_value",
                 F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    a = a.withColumn("slot", F.col("anchor_slot") + F.col("step"))
    src = seasonal_sources(series, horizon, value)
    j = a.join(src, KEYS + ["slot"])
    week_lags = [F.col(f"v_{k * WEEK}") for k in range(1, RECENT_WEEKS + 1)]
    n_recent = sum(F.when(c.isNotNull(), 1).otherwise(0) for c in week_lags)
    s_recent = sum(F.coalesce(c, F.lit(0.0)) for c in week_lags)
    return j.select(
        *KEYS, "origin_time", "step",
        instant_of_slot(F.col("slot")).alias("target_time"),
        (F.col("slot") - F.col("origin_slot")).cast("int").alias("forecast_horizon"),
        F.col("v").alias("y_true"),
        F.col("anchor_value").alias(LAST_VALUE),
        F.when(F.col("step") <= DAY, F.col(f"v_{DAY}")).otherwise(F.col(f"v_{2 * DAY}")).alias(YESTERDAY),
        F.col(f"v_{WEEK}").alias(LAST_WEEK),
        F.when(n_recent > 0, s_recent / n_recent).alias(RECENT_AVERAGE))


def by_model(sets: DataFrame) -> DataFrame:
    """Long table (model, y_pred, feeder_id, origin_time, step, target_time, forecast_horizon,
    y_true) for all four baselines."""
    preds = F.array(*[F.struct(F.lit(m).alias("model"), F.col(m).alias("y_pred")) for m in BASELINES])
    return sets.select(F.inline(preds), *KEYS, "origin_time", "step", "target_time", "forecast_horizon", "y_true")


def baseline_predictions(series: DataFrame, origins: DataFrame, horizon: int = 96,
                         min_history: int = 0, value="nd_mw") -> DataFrame:
    """The predictions of all four baselines, one row per model and target."""
    return by_model(prediction_sets(series, origins, horizon, min_history, value))


def scored_pairs(predictions: DataFrame) -> DataFrame:
    """The rows that have both a prediction and an actual value."""
    return (predictions.filter(F.col("y_pred").isNotNull() & F.col("y_true").isNotNull())
            .select("model", *KEYS, "origin_time", "target_time", "forecast_horizon",
                    "y_pred", "y_true"))


def backtest(series: DataFrame, origins: DataFrame, horizon: int = 96,
             min_history: int = MIN_HISTORY) -> DataFrame:
    """Baselines joined to actuals; rows missing either value are dropped."""
    return scored_pairs(baseline_predictions(series, origins, horizon, min_history))

"""Time splits, expanding folds, forecast origins and supervised (origin, horizon) rows.

Origins and folds are small tables; every origin of every feeder is a row of one
join, never a driver loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions.clock import slot_of

KEYS = ["feeder_id"]

# Half-open UTC ranges of the chronological split.
DEFAULT_SPLITS = [("train", "2023-01-01", "2024-07-01"),
                  ("validation", "2024-07-01", "2025-01-01"),
                  ("test", "2025-01-01", "2025-07-01")]


def ts(value: str):
    return F.lit(value).cast("timestamp")


def split_label(time_col: str = "timestamp_utc", splits=DEFAULT_SPLITS):
    expr = None
    for name, start, end in splits:
        cond = (F.col(time_col) >= ts(start)) & (F.col(time_col) < ts(end))
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr


def chronological_split(series: DataFrame, splits=DEFAULT_SPLITS) -> DataFrame:
    return series.withColumn("split", split_label("timestamp_utc", splits))


def expanding_folds(spark: SparkSession, train_start: str, first_val_month: str,
                    last_val_month: str, gap_days: int = 0) -> DataFrame:
    """One fold per month start m (inclusive range): train [train_start, m - gap),
    validation [m, m + 1 month); fold_id counts from 0."""
    months = F.sequence(F.to_date(F.lit(first_val_month)), F.to_date(F.lit(last_val_month)),
                        F.expr("interval 1 month"))
    folds = spark.range(1).select(F.posexplode(months).alias("fold_id", "m"))
    return folds.select(
        F.col("fold_id").cast("int").alias("fold_id"),
        ts(train_start).alias("train_start"),
        F.date_sub("m", gap_days).cast("timestamp").alias("train_end"),
        F.col("m").cast("timestamp").alias("val_start"),
        F.add_months("m", 1).cast("timestamp").alias("val_end"))


def fold_assignment(series: DataFrame, folds: DataFrame, time_col="timestamp_utc") -> DataFrame:
    """(row, fold, role) for every fold whose train or validation range holds the row.

    The fold table has one row per month of the requested range, a size fixed by
    the parameters, so it is broadcast."""
    t = F.col(time_col)
    in_train = (t >= F.col("train_start")) & (t < F.col("train_end"))
    in_val = (t >= F.col("val_start")) & (t < F.col("val_end"))
    joined = series.join(F.broadcast(folds), in_train | in_val)
    return joined.withColumn("role", F.when(in_val, "validation").otherwise("train"))


def forecast_origins(series: DataFrame, start: str, end: str, per_day: int = 1,
                     first_origin_hour: int = 0, time_col="timestamp_utc") -> DataFrame:
    """Per feeder: day + first_origin_hour + k*24/per_day hours inside [start, end) and
    inside the feeder's own first..last instant."""
    if per_day < 1:
        raise ValueError("per_day must be at least 1")
    every = 86400 // per_day if 86400 % per_day == 0 else 86400 / per_day
    bounds = series.groupBy(*KEYS).agg(F.min(time_col).alias("_lo"), F.max(time_col).alias("_hi"))
    first = F.unix_seconds(ts(start)) + first_origin_hour * 3600
    last = F.unix_seconds(ts(end)) - 1
    lo = F.greatest(F.unix_seconds("_lo"), F.unix_seconds(ts(start)))
    hi = F.least(F.unix_seconds("_hi"), last)
    # first origin on or after lo, on the origin lattice
    k0 = F.ceil((lo - first) / F.lit(every))
    k1 = F.floor((hi - first) / F.lit(every))
    origins = bounds.filter(k1 >= k0).select(
        *KEYS, F.explode(F.sequence(k0.cast("long"), k1.cast("long"))).alias("_k"))
    origins = origins.select(
        *KEYS, F.timestamp_seconds(first + F.col("_k") * F.lit(every)).alias("origin_time"))
    return origins.withColumn("hour", F.hour("origin_time"))


def horizon_steps(n: int = 96):
    return F.explode(F.sequence(F.lit(1), F.lit(n))).alias("forecast_horizon")


def horizon_targets(origins: DataFrame, horizon: int = 96) -> DataFrame:
    return (origins.select(*KEYS, "origin_time", horizon_steps(horizon))
            .withColumn("target_time", F.timestamp_seconds(
                F.unix_seconds("origin_time") + F.col("forecast_horizon") * 1800)))


def horizon_samples(features: DataFrame, origin_cols: list[str], target_cols: list[str],
                    horizons: int = 96, origin_step: int = 1, target: str | None = "nd_mw",
                    origins: DataFrame | None = None, tasks: int | None = None) -> DataFrame:
    """One row per (origin, h): `origin_cols` and `demand_origin` from the origin row,
    `target_cols` and the label `y` from the row h steps later. Origins are every
    `origin_step`-th row from each feeder's first, or the given (feeder, origin_time)
    table. Pairs past a feeder's last row are omitted.

    Time is cut into blocks of `horizons` slots. An origin meets the rows of its own block and of
    the next one, so each row is shuffled once or twice and not once for every horizon.

    Rows are small until the join makes `horizons` of each, so Spark may deal them to a few tasks
    only. `tasks` sets their number."""
    f = features.withColumn("slot", slot_of(F.col("timestamp_utc")))
    if origins is None:
        first = f.groupBy(*KEYS).agg(F.min("slot").alias("_first"))
        o = f.join(first, KEYS).filter(((F.col("slot") - F.col("_first")) % origin_step) == 0)
    else:
        o = f.join(origins.select(*KEYS, F.col("origin_time").alias("timestamp_utc")),
                   KEYS + ["timestamp_utc"], "left_semi")
    block = F.floor(F.col("slot") / horizons).cast("long")
    o = o.select(*KEYS, F.col("slot").alias("_o_slot"),
                 F.col("timestamp_utc").alias("origin_time"),
                 F.col("nd_mw").alias("demand_origin"), *origin_cols,
                 F.explode(F.array(block, block + 1)).alias("_block"))
    tcols = list(target_cols) + ([F.col(target).alias("y")] if target else [])
    t = f.select(*KEYS, block.alias("_block"), "slot", F.col("timestamp_utc").alias("target_time"), *tcols)
    ahead = F.col("slot") - F.col("_o_slot")
    if tasks:
        o, t = (side.repartition(tasks, *KEYS, "_block") for side in (o, t))
    return (o.join(t, KEYS + ["_block"]).filter(ahead.between(1, horizons))
            .withColumn("forecast_horizon", ahead.cast("int")).drop("_block", "slot", "_o_slot"))

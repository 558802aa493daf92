"""Named jobs over one folder of landed tables.

Each function takes a Spark session and the folder holding the raw tables, and
returns a lazy DataFrame with the job's documented columns. Jobs that also write
results put them beside the run's derived tables.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions.calendar import horizon_bucket, is_weekend
from gridcast.functions.clock import (expected_periods as expected_period_count, instant_of_slot, naive_local,
                                      period_of_instant, settlement_to_utc, slot_at, slot_of, wall_clock,
                                      wall_clock_exists, local_date)
from gridcast.operators import backtest as bt
from gridcast.operators import baselines as bl
from gridcast.operators import features as ft
from gridcast.operators.grid import holiday_dates, time_grid as grid_of
from gridcast.operators.quality import periods_per_day as periods_of, validation_report
from gridcast.plans.inputs import Inputs
from gridcast.session import layer_folder
from gridcast.sources.readings import CLEAN_COLUMNS

log = logging.getLogger(__name__)

# Backtest origins run daily over the year before the data ends; the test half-year
# starts in 2025; issuing happens at one fixed origin.
BACKTEST_START, BACKTEST_END = "2024-07-01", "2025-07-01"
TEST_START = "2025-01-01"
TRAIN_END = "2024-07-01"
CALIBRATION_END = "2025-01-01"
ISSUE_ORIGIN = "2025-06-01 00:00:00"
ISSUE_MODEL, ISSUE_MODEL_VERSION = bl.LAST_WEEK, "1.0.0"
FOLD_TRAIN_START, FOLD_FIRST_MONTH, FOLD_LAST_MONTH = "2023-01-01", "2024-07-01", "2025-06-01"
TRIM_START, TRIM_END = "2024-01-01", "2024-12-31"
TUNING_TRIALS = 20
TEMPERATURE_DRIVERS = ["temperature_mean", "temperature_min", "temperature_max",
                       "apparent_temperature_mean"]


def _series(inp: Inputs) -> DataFrame:
    return inp.processed.select("feeder_id", "timestamp_utc", "nd_mw")


# --- ingestion -------------------------------------------------------------------------------

def ingest_demand_readings(spark: SparkSession, folder: str) -> DataFrame:
    return Inputs(spark, folder).clean.select(*CLEAN_COLUMNS)


def ingest_weather_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """The hourly station table (written once per run); rejected payloads are written
    with their reason to a quarantine beside it."""
    from gridcast.sources.weather import rejected_payloads
    inp = Inputs(spark, folder)
    rejected_payloads(inp.raw("weather_payloads")).write.mode("overwrite").parquet(
        f"{inp.layer_folder()}/weather_quarantine")
    return inp.station_weather


def regional_weather(spark: SparkSession, folder: str) -> DataFrame:
    return Inputs(spark, folder).zone_weather_hourly


def upsample_weather(spark: SparkSession, folder: str) -> DataFrame:
    return Inputs(spark, folder).zone_weather


def ingest_holiday_feed(spark: SparkSession, folder: str) -> DataFrame:
    return Inputs(spark, folder).calendar


def prepare_processed_series(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Validates the clean readings first (a failed check stops the run only when
    `strict`), then writes the processed table by year and a per-feeder report of grid
    rows, missing demand, missing weather and holiday slots."""
    from gridcast.operators.grid import processed_report
    inp = Inputs(spark, folder)
    report = validation_report(inp.clean)
    report.write.mode("overwrite").json(f"{inp.layer_folder()}/validation_report")
    if strict and spark.read.json(f"{inp.layer_folder()}/validation_report").filter("NOT ok").limit(1).count():
        raise ValueError("validation failed: see the validation report")
    processed_report(inp.processed).write.mode("overwrite").parquet(f"{inp.layer_folder()}/processed_report")
    return inp.processed


def validate_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Checks per feeder, written as a JSON report and returned."""
    inp = Inputs(spark, folder)
    path = f"{inp.layer_folder()}/validation_report"
    validation_report(inp.clean).write.mode("overwrite").json(path)
    return spark.read.schema(
        "feeder_id bigint, check_name string, severity string, n_failing bigint, passed boolean, "
        "ok boolean").json(path)


def clean_series(spark: SparkSession, folder: str) -> DataFrame:
    """Whole-row duplicates among parsed readings, per feeder."""
    p = Inputs(spark, folder).parsed.withColumn(
        "timestamp_utc", settlement_to_utc(F.col("settlement_date"), F.col("settlement_period")))
    cols = ["feeder_id", "timestamp_utc", "settlement_date", "settlement_period", "nd_mw"]
    distinct_rows = p.groupBy(*cols).agg(F.count(F.lit(1)).alias("_c"))
    return distinct_rows.groupBy("feeder_id").agg(
        F.sum("_c").alias("rows_in"),
        (F.sum("_c") - F.count(F.lit(1))).alias("duplicates_removed"),
        F.count(F.lit(1)).alias("rows_out"))


def trim_date_range(spark: SparkSession, folder: str) -> DataFrame:
    c = Inputs(spark, folder).clean
    lo = F.lit(TRIM_START).cast("timestamp")
    hi = F.date_add(F.lit(TRIM_END).cast("date"), 1).cast("timestamp")
    # An instant's settlement date is its local date or, for periods 49-50, the day before,
    # so only these settlement-year partitions are read.
    years = F.col("year").between(int(TRIM_START[:4]) - 1, int(TRIM_END[:4]))
    return (c.filter(years & (F.col("timestamp_utc") >= lo) & (F.col("timestamp_utc") < hi))
            .select("feeder_id", "settlement_date", "settlement_period", "timestamp_utc", "nd_mw"))


def time_grid(spark: SparkSession, folder: str) -> DataFrame:
    return grid_of(Inputs(spark, folder).clean).select("feeder_id", "timestamp_utc")


# --- settlement clock ------------------------------------------------------------------------

def _pairs(inp: Inputs) -> DataFrame:
    return inp.parsed.select("settlement_date", "settlement_period").distinct()


def settlement_to_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    p = _pairs(Inputs(spark, folder))
    ts = settlement_to_utc(F.col("settlement_date"), F.col("settlement_period"))
    return p.select("settlement_date", "settlement_period", ts.alias("timestamp_utc"),
                    wall_clock(ts).alias("timestamp_local"))


def timestamp_to_settlement(spark: SparkSession, folder: str) -> DataFrame:
    t = Inputs(spark, folder).processed.select("timestamp_utc").distinct()
    return t.select("timestamp_utc", local_date(F.col("timestamp_utc")).alias("settlement_date"),
                    period_of_instant(F.col("timestamp_utc")).alias("settlement_period"))


def expected_periods(spark: SparkSession, folder: str) -> DataFrame:
    d = _pairs(Inputs(spark, folder)).select("settlement_date").distinct()
    n = expected_period_count(F.col("settlement_date"))
    return d.select("settlement_date", n.alias("expected_periods"),
                    (n != 48).cast("int").alias("is_clock_change_day"))


def duplicate_local_times(spark: SparkSession, folder: str) -> DataFrame:
    p = Inputs(spark, folder).processed.select("feeder_id", "timestamp_utc", "timestamp_local")
    counts = (p.groupBy("feeder_id", "timestamp_local").agg(F.count(F.lit(1)).alias("n_same_local"))
              .filter(F.col("n_same_local") > 1))
    return p.join(counts, ["feeder_id", "timestamp_local"]).select(
        "feeder_id", "timestamp_utc", "timestamp_local", "n_same_local")


def nonexistent_local_times(spark: SparkSession, folder: str) -> DataFrame:
    p = _pairs(Inputs(spark, folder)).withColumn(
        "naive_local", naive_local(F.col("settlement_date"), F.col("settlement_period")))
    return p.filter(~wall_clock_exists(F.col("naive_local")))


def periods_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return periods_of(Inputs(spark, folder).clean)


# --- calendar and features -------------------------------------------------------------------

def calendar_features(spark: SparkSession, folder: str) -> DataFrame:
    p = Inputs(spark, folder).processed.select("feeder_id", "timestamp_utc", "timestamp_local")
    return ft.add_calendar_features(p).select("feeder_id", "timestamp_utc", *ft.CALENDAR_FEATURES)


def anniversary_distance(spark: SparkSession, folder: str) -> DataFrame:
    d = (Inputs(spark, folder).processed.select(F.to_date("timestamp_local").alias("local_date"))
         .distinct())
    from gridcast.functions.calendar import days_since_christmas, days_to_christmas
    return d.select("local_date", days_to_christmas(F.col("local_date")).alias("days_to_christmas"),
                    days_since_christmas(F.col("local_date")).alias("days_since_christmas"))


def cyclical_encoding(spark: SparkSession, folder: str) -> DataFrame:
    cal = calendar_features(spark, folder)
    out = ft.cyclical_features(cal)
    names = [f"{c}_{f}" for c in ft.CYCLICAL_PERIODS for f in ("sin", "cos")]
    return out.select("feeder_id", "timestamp_utc", *names)


def fourier_terms(spark: SparkSession, folder: str) -> DataFrame:
    p = Inputs(spark, folder).processed.select("feeder_id", "timestamp_utc")
    out = ft.fourier_features(p)
    names = [c for c in out.columns if c.startswith(("weekly_", "annual_"))]
    return out.select("feeder_id", "timestamp_utc", "t", *names)


def degree_features(spark: SparkSession, folder: str) -> DataFrame:
    p = Inputs(spark, folder).processed.select("feeder_id", "timestamp_utc", "temperature_mean")
    return ft.degree_features(p).drop("temperature_mean")


def profile_keys(spark: SparkSession, folder: str) -> DataFrame:
    p = Inputs(spark, folder).processed.select("feeder_id", "timestamp_utc", "timestamp_local")
    return ft.profile_keys(p).drop("timestamp_local")


def horizon_buckets(spark: SparkSession, folder: str) -> DataFrame:
    s = Inputs(spark, folder).raw("issued_forecasts").select("horizon_step").distinct()
    return s.select("horizon_step", horizon_bucket(F.col("horizon_step")).alias("bucket"))


def holiday_flags(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    d = inp.processed.select(F.to_date("timestamp_local").alias("local_date")).distinct()
    h = holiday_dates(inp.calendar)
    return (d.join(F.broadcast(h), F.col("local_date") == F.col("_holiday_date"), "left")
            .select("local_date", F.coalesce("_is_holiday", F.lit(0)).alias("is_bank_holiday"),
                    is_weekend(F.col("local_date")).alias("is_weekend")))


def lag_features(spark: SparkSession, folder: str) -> DataFrame:
    s = _series(Inputs(spark, folder))
    return ft.lag_features(s).drop("nd_mw")


def rolling_features(spark: SparkSession, folder: str) -> DataFrame:
    return ft.rolling_features(_series(Inputs(spark, folder))).drop("nd_mw")


def exogenous_windows(spark: SparkSession, folder: str) -> DataFrame:
    p = Inputs(spark, folder).processed.select("feeder_id", "timestamp_utc", "temperature_mean")
    return ft.exogenous_windows(p).drop("temperature_mean")


def _features(inp: Inputs) -> DataFrame:
    """The feature table, written partitioned by UTC year and overwritten per run."""
    from gridcast.session import written_layer

    def write(path):
        (ft.feature_table(inp.processed).withColumn("_year", F.year("timestamp_utc"))
         .write.mode("overwrite").partitionBy("_year").parquet(path))
    return written_layer(inp.spark, inp.scope, "features", write).drop("_year")


FEATURE_TABLE_COLUMNS = ["feeder_id", "timestamp_utc", "nd_mw", "demand_lag_1", "demand_lag_48",
                         "demand_rolling_mean_48", "demand_rolling_mean_336", "hour", "day_of_week",
                         "heating_degree", "temperature_lag_48"]


def build_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    return _features(Inputs(spark, folder)).select(*FEATURE_TABLE_COLUMNS)


def _incomplete_columns(columns: list[str]) -> list[str]:
    return [c for c in columns if c == "nd_mw" or c.startswith(("demand_lag_", "demand_rolling_"))
            or c in ft.CALENDAR_FEATURES or "temperature" in c
            or c in ("heating_degree", "cooling_degree")]


def drop_incomplete(spark: SparkSession, folder: str) -> DataFrame:
    f = _features(Inputs(spark, folder))
    numbers = {name for name, kind in f.dtypes if kind == "double"}
    # One condition a column: a row is given up at its first missing value.
    for c in _incomplete_columns(f.columns):
        f = f.filter(F.col(c).isNotNull() & ~F.isnan(c) if c in numbers else F.col(c).isNotNull())
    return f.select("feeder_id", "timestamp_utc", "nd_mw")


def feature_roles(spark: SparkSession, folder: str) -> DataFrame:
    return ft.feature_roles(ft.feature_table(Inputs(spark, folder).processed))


def fill_gaps(spark: SparkSession, folder: str) -> DataFrame:
    p = Inputs(spark, folder).processed.select("feeder_id", "timestamp_utc", "nd_mw", "temperature_mean",
                                               "wind_speed_mean")
    return ft.fill_gaps(p, TRAIN_END)


def standardize_features(spark: SparkSession, folder: str) -> DataFrame:
    p = Inputs(spark, folder).processed.select("feeder_id", "timestamp_utc", "nd_mw", "temperature_mean")
    cols = ["nd_mw", "temperature_mean"]
    stats = ft.scaling_stats(p, cols, TRAIN_END)
    return ft.standardize(p, stats, cols).select("feeder_id", "timestamp_utc", "nd_mw_z", "temperature_mean_z")


def sequence_windows(spark: SparkSession, folder: str) -> DataFrame:
    return ft.sequence_windows(fill_gaps(spark, folder))


def latest_window(spark: SparkSession, folder: str) -> DataFrame:
    return ft.latest_window(_series(Inputs(spark, folder)), ISSUE_ORIGIN)


# --- samples, splits, folds, origins ---------------------------------------------------------

SAMPLE_ORIGIN_COLUMNS = ["demand_lag_1", "demand_rolling_mean_48"]
SAMPLE_TARGET_COLUMNS = ["hour", "day_of_week", "temperature_mean", "is_bank_holiday"]
SAMPLE_COLUMNS = ["feeder_id", "origin_time", "target_time", "forecast_horizon", "demand_origin",
                  *SAMPLE_ORIGIN_COLUMNS, *SAMPLE_TARGET_COLUMNS]


def horizon_samples(spark: SparkSession, folder: str) -> DataFrame:
    f = _features(Inputs(spark, folder))
    s = bt.horizon_samples(f, SAMPLE_ORIGIN_COLUMNS, SAMPLE_TARGET_COLUMNS, origin_step=2)
    return s.select(*SAMPLE_COLUMNS, "y")


def origin_samples(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    f = _features(inp)
    origins = inp.feeders.select("feeder_id", F.lit(ISSUE_ORIGIN).cast("timestamp").alias("origin_time"))
    s = bt.horizon_samples(f, SAMPLE_ORIGIN_COLUMNS, SAMPLE_TARGET_COLUMNS, target=None, origins=origins)
    return s.select(*SAMPLE_COLUMNS)


def downsample(spark: SparkSession, folder: str) -> DataFrame:
    p = Inputs(spark, folder).processed
    return _hourly(p)


def _hourly(p: DataFrame) -> DataFrame:
    h = p.withColumn("hour_utc", F.date_trunc("hour", "timestamp_utc"))
    return (h.groupBy("feeder_id", "hour_utc").agg(
        F.avg("nd_mw").alias("nd_mw"), F.avg("temperature_mean").alias("temperature_mean"),
        F.max("is_bank_holiday").alias("is_bank_holiday"), F.max("is_weekend").alias("is_weekend"))
        .filter(F.col("nd_mw").isNotNull()))


def exogenous_design(spark: SparkSession, folder: str) -> DataFrame:
    h = _hourly(Inputs(spark, folder).processed)
    out = ft.fourier_features(h, time_col="hour_utc", step_seconds=3600, spec=ft.HOURLY_FOURIER)
    names = [c for c in out.columns if c.startswith(("weekly_", "annual_"))]
    return out.select("feeder_id", "hour_utc", "temperature_mean", "is_bank_holiday", "is_weekend", *names)


def chronological_split(spark: SparkSession, folder: str) -> DataFrame:
    p = Inputs(spark, folder).processed.select("feeder_id", "timestamp_utc")
    return bt.chronological_split(p)


def _folds(spark: SparkSession) -> DataFrame:
    return bt.expanding_folds(spark, FOLD_TRAIN_START, FOLD_FIRST_MONTH, FOLD_LAST_MONTH)


def fold_assignment(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    p = inp.processed.select("feeder_id", "timestamp_utc")
    return bt.fold_assignment(p, _folds(inp.spark)).select("feeder_id", "timestamp_utc", "fold_id", "role")


def forecast_origins(spark: SparkSession, folder: str) -> DataFrame:
    p = Inputs(spark, folder).processed.select("feeder_id", "timestamp_utc")
    return bt.forecast_origins(p, BACKTEST_START, BACKTEST_END, per_day=4)


def _daily_origins(inp: Inputs) -> DataFrame:
    p = inp.processed.select("feeder_id", "timestamp_utc")
    return bt.forecast_origins(p, BACKTEST_START, BACKTEST_END, per_day=1).select("feeder_id", "origin_time")


def horizon_targets(spark: SparkSession, folder: str) -> DataFrame:
    return bt.horizon_targets(_daily_origins(Inputs(spark, folder))).select(
        "feeder_id", "origin_time", "forecast_horizon", "target_time")


# --- baselines and backtests -----------------------------------------------------------------

def _forecasts(inp: Inputs) -> DataFrame:
    return bl.by_model(inp.layer("baseline_forecasts",
                                 lambda: bl.prediction_sets(_series(inp), _daily_origins(inp))))


def last_value_forecast(spark: SparkSession, folder: str) -> DataFrame:
    p = _forecasts(Inputs(spark, folder)).filter(F.col("model") == bl.LAST_VALUE)
    return p.select("feeder_id", "origin_time", "step", "target_time", "y_pred")


def seasonal_naive_forecast(spark: SparkSession, folder: str) -> DataFrame:
    p = _forecasts(Inputs(spark, folder)).filter(F.col("model").isin(bl.YESTERDAY, bl.LAST_WEEK))
    season = F.when(F.col("model") == bl.YESTERDAY, F.lit(bl.DAY)).otherwise(F.lit(bl.WEEK))
    return p.select("feeder_id", "origin_time", "step", "target_time", "y_pred", season.alias("season"))


def seasonal_average_forecast(spark: SparkSession, folder: str) -> DataFrame:
    p = _forecasts(Inputs(spark, folder)).filter(F.col("model") == bl.RECENT_AVERAGE)
    return p.select("feeder_id", "origin_time", "step", "target_time", "y_pred")


def _backtest(inp: Inputs) -> DataFrame:
    return bl.scored_pairs(bl.by_model(inp.layer("backtest", lambda: bl.prediction_sets(
        _series(inp), _daily_origins(inp), min_history=bl.MIN_HISTORY).filter("y_true is not null"))))


# --- issued forecasts, intervals, stores ------------------------------------------------------


SCORE_METRICS = ("mae", "rmse", "bias", "wape", "mape")


def live_series(spark: SparkSession, folder: str) -> DataFrame:
    """Settled demand continued by live telemetry, so that forecasts start from the latest value."""
    return Inputs(spark, folder).live


def _context(inp: Inputs) -> DataFrame:
    from gridcast.operators.live import forecast_context as context_of
    return context_of(inp.raw("weather_forecasts"), inp.feeders, inp.calendar, ISSUE_ORIGIN)


def forecast_context(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast weather, local clock and holidays of the 48 hours after the issue origin, from
    weather forecasts issued by then."""
    return _context(Inputs(spark, folder))


# The issued seasonal model reads demand alone.
ISSUE_MODEL_METADATA = {"features": ["nd_mw"], "target": "nd_mw"}


# --- profiles ---------------------------------------------------------------------------------


APPROX_QUANTILES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def approx_load_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Bounded-memory quantile sketches per zone: rank error within 1% of n."""
    inp = Inputs(spark, folder)
    s = _series(inp).filter(F.col("nd_mw").isNotNull()).join(inp.feeders.select("feeder_id", "zone"),
                                                             "feeder_id")
    g = s.groupBy("zone").agg(F.percentile_approx("nd_mw", APPROX_QUANTILES, 1000).alias("_v"),
                              F.count(F.lit(1)).alias("n"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in APPROX_QUANTILES]).alias("q"), F.col("_v").alias("value"))
    return g.select("zone", F.inline(pairs), "n").select("zone", "q", "value", "n")


def mean_profile(spark: SparkSession, folder: str) -> DataFrame:
    p = ft.profile_keys(Inputs(spark, folder).processed)
    v = F.col("nd_mw")
    return p.groupBy("feeder_id", "time_of_day").agg(
        F.avg(v).alias("mean_all"),
        F.avg(F.when(F.col("is_weekend") == 0, v)).alias("mean_weekday"),
        F.avg(F.when(F.col("is_weekend") == 1, v)).alias("mean_weekend"),
        F.avg(F.when(F.col("is_bank_holiday") == 1, v)).alias("mean_holiday"),
        F.avg(F.when(F.col("is_bank_holiday") == 0, v)).alias("mean_non_holiday"))


def clock_change_days(spark: SparkSession, folder: str) -> DataFrame:
    p = Inputs(spark, folder).processed.withColumn("_d", F.to_date("timestamp_local"))
    days = (p.groupBy("feeder_id", "_d").agg(F.count(F.lit(1)).alias("n_day_rows"))
            .filter(F.col("n_day_rows").isin(46, 50)).withColumnRenamed("_d", "change_date"))
    # each change day reaches from the day before to two days after: four local dates
    around = days.select("feeder_id", "change_date", "n_day_rows",
                         F.explode(F.sequence(F.date_sub("change_date", 1), F.date_add("change_date", 2)))
                         .alias("_d"))
    return (p.join(around, ["feeder_id", "_d"])
            .select("feeder_id", "change_date", "timestamp_utc", "nd_mw", "n_day_rows"))


# --- streaming ---------------------------------------------------------------------------------

def _stream_root(inp: Inputs, name: str) -> str:
    """Where a stream keeps its outputs and checkpoint: one place for an application and folder,
    so that a later call goes on where the last one stopped."""
    return f"{layer_folder(inp.spark, inp.folder)}/stream-{name}"


def _landed_stream(inp: Inputs, table: str) -> DataFrame:
    from gridcast.streaming.readings import readings_stream
    return readings_stream(inp.spark, f"{inp.folder.rstrip('/')}/{table}.parque[t]", inp.raw(table).schema)


def stream_demand_readings(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Incremental ingest of the landed readings; the clean table once the stream caught up.

    Name a lasting `root` to resume from its checkpoint in another application."""
    from gridcast.streaming.readings import clean_table, run_ingest
    inp = Inputs(spark, folder)
    root = root or _stream_root(inp, "readings")
    run_ingest(_landed_stream(inp, "demand_readings"), root)
    return clean_table(inp.spark, root)


def stream_forecast_readiness(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Readiness at the issue origin, kept current in keyed state while readings stream in."""
    from gridcast.streaming.days import current_readiness, run_readiness
    inp = Inputs(spark, folder)
    root = root or _stream_root(inp, "readiness")
    run_readiness(_landed_stream(inp, "demand_readings"), root, ISSUE_ORIGIN)
    return current_readiness(inp.spark, root, inp.feeders, ISSUE_ORIGIN)


def stream_accuracy_monitor(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Daily accuracy and band coverage per model version, kept current while forecasts,
    readings and revisions stream in."""
    from gridcast.streaming.days import current_accuracy, run_accuracy
    inp = Inputs(spark, folder)
    root = root or _stream_root(inp, "accuracy")
    run_accuracy(_landed_stream(inp, "demand_readings"), _landed_stream(inp, "issued_forecasts"), root)
    return current_accuracy(inp.spark, root)


# --- learned models ----------------------------------------------------------------------------

# Boosted trees: train before the validation half-year, stop early inside it, test after it.
BOOSTED_ORIGIN_STEP = 2
BOOSTED_MODEL = "boosted_trees"


def _test_origins(inp: Inputs) -> DataFrame:
    p = inp.processed.select("feeder_id", "timestamp_utc")
    return bt.forecast_origins(p, TEST_START, BACKTEST_END, per_day=1).select("feeder_id", "origin_time")


# --- per-feeder statistical models --------------------------------------------------------------

ARIMA_WINDOW_DAYS, ARIMA_HORIZON_HOURS = 90, 48
ARIMA_EXOG = ["temperature_mean", "is_bank_holiday", "is_weekend",
              *[f"weekly_{f}_{j}" for j in (1, 2, 3) for f in ("sin", "cos")],
              *[f"annual_{f}_{j}" for j in (1, 2) for f in ("sin", "cos")]]


def _arima_windows(inp: Inputs) -> DataFrame:
    from gridcast.operators import arima
    known = ["temperature_mean", "is_bank_holiday", "is_weekend"]
    windowed = arima.windows(_hourly(inp.processed).select("feeder_id", "hour_utc", "nd_mw", *known),
                             ARIMA_WINDOW_DAYS, ARIMA_HORIZON_HOURS)
    # harmonics come last, so that hours without load have them too
    return ft.fourier_features(windowed, time_col="hour_utc", step_seconds=3600, spec=ft.HOURLY_FOURIER)


def seasonal_arima_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Per feeder, regression on the hourly design with (2,0,2)x(1,0,1,24) errors over the
    90 days before its last two days: coefficients, innovation variance, AIC, BIC."""
    from gridcast.operators import arima
    return arima.fit_models(_arima_windows(Inputs(spark, folder)), ARIMA_EXOG)


def seasonal_arima_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """The next 48 hours after each feeder's fitting window, with 80% and 95% bands and
    the actual load for scoring."""
    from gridcast.operators import arima
    return arima.forecast_models(_arima_windows(Inputs(spark, folder)), ARIMA_EXOG)


def seasonal_decomposition(spark: SparkSession, folder: str) -> DataFrame:
    """Robust STL with a daily period over each feeder's last 60 interpolated days."""
    from gridcast.operators.decompose import decompose
    return decompose(_series(Inputs(spark, folder)), days=60)

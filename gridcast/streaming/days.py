"""Live readiness and forecast accuracy from keyed state: one group per feeder and UTC day.

A day's state holds the newest revision of each of its settlement slots and, for accuracy, the
forecasts that were issued for it. A batch wakes only the days it touches. Each of them reports
its totals anew, and the newest report of a day replaces the one before it, so a revision takes
back what was counted, however late it comes. State is never dropped, for any day can still be
revised. It lies in Spark's state store and grows with settled slots and issued forecasts.

Reports are written to a fresh folder for each attempt at a batch. A repeated batch starts from
the same state and reports the same totals, so restarts neither lose nor repeat anything.
"""

from __future__ import annotations

import json
import math
import uuid

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from gridcast.functions.clock import settlement_to_utc
from gridcast.operators.issue import readiness_from_counts
from gridcast.sources.issued import ISSUED_VALUES
from gridcast.sources.readings import parsed_readings
from gridcast.streaming.readings import finish, read_log

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# A day's readings and forecasts as JSON, which keeps doubles exactly.
STATE = "day string"
READING = "at long, settled long, seq long, mw double"
FORECAST = ("model_name string, model_version string, created long, at long, step int, "
            + ", ".join(f"{c} double" for c in ISSUED_VALUES) + ", conflict boolean")
READINESS_REPORT = "feeder_id long, day date, n_observed long, last_observed timestamp"
ACCURACY_REPORT = ("feeder_id long, day date, model_name string, model_version string, n long, "
                   "absolute double, signed double, n_banded long, n_covered long")
READINESS, ACCURACY = "readiness", "accuracy"


def reading_events(raw: DataFrame) -> DataFrame:
    """Parsed readings as events of their UTC day. `settled` orders settlement dates, and tells
    apart two slots that share an instant."""
    at = settlement_to_utc(F.col("settlement_date"), F.col("settlement_period"))
    return parsed_readings(raw).where("feeder_id is not null and arrival_seq is not null").select(
        "feeder_id", F.to_date(at).alias("day"), F.struct(
            F.unix_micros(at).alias("at"), F.unix_date("settlement_date").cast("long").alias("settled"),
            F.col("arrival_seq").cast("long").alias("seq"), F.col("nd_mw").alias("mw")).alias("reading"))


def forecast_events(issued: DataFrame) -> DataFrame:
    """Issued forecasts as events of the UTC day they are for."""
    return issued.where("feeder_id is not null and forecast_for is not null").select(
        "feeder_id", F.to_date("forecast_for").alias("day"), F.struct(
            "model_name", "model_version", F.unix_micros("forecast_created_at").alias("created"),
            F.unix_micros("forecast_for").alias("at"), F.col("horizon_step").cast("int").alias("step"),
            *ISSUED_VALUES, F.lit(False).alias("conflict")).alias("forecast"))


def held(state) -> tuple[list, list]:
    """The readings and forecasts that a day's state holds."""
    return json.loads(state.get[0]) if state.exists else ([], [])


def hold(state, readings: dict, forecasts: dict) -> None:
    state.update((json.dumps([list(readings.values()), [(*k, *v) for k, v in forecasts.items()]]),))


def present(event) -> bool:
    """Whether a row holds this kind of event; a missing one may arrive as a row of nulls."""
    return event is not None and event["at"] is not None


def known(value) -> bool:
    return value is not None and not math.isnan(value)


def newest_readings(held, arrived) -> dict:
    """The revision with the greatest seq for each (instant, settlement date)."""
    newest = {(r[0], r[1]): tuple(r) for r in held}
    for r in arrived:
        slot = (r["at"], r["settled"])
        if slot not in newest or r["seq"] > newest[slot][2]:
            newest[slot] = (r["at"], r["settled"], r["seq"], r["mw"])
    return newest


def demand_by_instant(newest: dict) -> dict:
    """Known demand at each instant; of two slots that share one, the earlier settlement date counts."""
    first = {}
    for at, settled in sorted(newest, reverse=True):
        first[at] = newest[at, settled][3]
    return {at: mw for at, mw in first.items() if known(mw)}


def unique_forecasts(held, arrived) -> dict:
    """Forecasts by key. Repeats count once; a key seen with other values is marked for good."""
    unique = {tuple(f[:5]): tuple(f[5:]) for f in held}
    for f in arrived:
        key = tuple(f[c] for c in ("model_name", "model_version", "created", "at", "step"))
        values = tuple(f[c] if known(f[c]) else None for c in ISSUED_VALUES)
        before = unique.setdefault(key, (*values, False))
        if before[:-1] != values:
            unique[key] = (*before[:-1], True)
    return unique


def day_accuracy(demand: dict, forecasts: dict) -> dict:
    """Totals by (model name, version): forecasts, absolute and signed error, those with a 95%
    band, and those inside it. Models without a scored forecast report zeros."""
    totals = {}
    for (name, version, _, at, _), (point, _, _, low, high, conflict) in forecasts.items():
        t = totals.setdefault((name, version), [0, 0.0, 0.0, 0, 0])
        if conflict or point is None or at not in demand:
            continue
        actual = demand[at]
        t[0] += 1
        t[1] += abs(actual - point)
        t[2] += point - actual
        if low is not None and high is not None:
            t[3] += 1
            t[4] += low <= actual <= high
    return totals


def start_reports(days: DataFrame, root: str, name: str) -> None:
    """Run a stream of day reports over everything available now, then stop."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.parquet(f"{root}/{name}/batch_id={batch_id}/attempt={uuid.uuid4().hex}")

    spark = days.sparkSession
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        query = (days.writeStream.outputMode("update").foreachBatch(write_batch)
                 .option("checkpointLocation", f"{root}/{name}_checkpoint").trigger(availableNow=True).start())
    finally:
        spark.conf.set(STATE_STORE, before)
    finish(query)


def latest_reports(spark: SparkSession, root: str, name: str, schema: str, keys: list[str]) -> DataFrame:
    """The newest report for each of `keys`."""
    log = read_log(spark, root, name)
    if log is None:
        return spark.createDataFrame([], schema)
    values = [c for c in log.columns if c not in (*keys, "batch_id", "attempt")]
    return (log.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_newest"))
            .select(*keys, "_newest.*"))


def run_readiness(readings: DataFrame, root: str, origin: str) -> None:
    """Bring readiness at `origin` up to date with a stream of raw readings."""
    def report(key, frames, state):
        readings, _ = held(state)
        newest = newest_readings(readings, (r for f in frames for r in f["reading"]))
        hold(state, newest, {})
        seen = demand_by_instant(newest)
        yield pd.DataFrame({"feeder_id": [key[0]], "day": [key[1]], "n_observed": [len(seen)],
                            "last_observed": [pd.Timestamp(max(seen), unit="us") if seen else pd.NaT]})

    until = F.unix_micros(F.lit(origin).cast("timestamp"))
    events = reading_events(readings).where(F.col("reading.at") <= until)
    start_reports(events.groupBy("feeder_id", "day").applyInPandasWithState(
        report, READINESS_REPORT, STATE, "update", GroupStateTimeout.NoTimeout), root, READINESS)


def current_readiness(spark: SparkSession, root: str, feeders: DataFrame, origin: str) -> DataFrame:
    """Readiness per feeder over everything seen so far."""
    days = latest_reports(spark, root, READINESS, READINESS_REPORT, ["feeder_id", "day"])
    observed = days.groupBy("feeder_id").agg(
        F.sum("n_observed").alias("n_observed"), F.max("last_observed").alias("last_observed"))
    return readiness_from_counts(feeders, observed, origin)


def run_accuracy(readings: DataFrame, issued: DataFrame, root: str) -> None:
    """Bring forecast accuracy up to date with a stream of raw readings and one of issued
    forecasts, in whatever order they meet."""
    def report(key, frames, state):
        readings, forecasts = held(state)
        rows = [row for f in frames for row in zip(f["reading"], f["forecast"])]
        newest = newest_readings(readings, (r for r, _ in rows if present(r)))
        unique = unique_forecasts(forecasts, (f for _, f in rows if present(f)))
        hold(state, newest, unique)
        totals = day_accuracy(demand_by_instant(newest), unique)
        yield pd.DataFrame([(*key, *model, *t) for model, t in totals.items()], columns=columns)

    def struct(fields):
        return f"struct<{fields.replace(' ', ':').replace(',:', ',')}>"

    columns = [c.split()[0] for c in ACCURACY_REPORT.split(", ")]
    events = reading_events(readings).withColumn("forecast", F.lit(None).cast(struct(FORECAST))).unionByName(
        forecast_events(issued).withColumn("reading", F.lit(None).cast(struct(READING))))
    start_reports(events.groupBy("feeder_id", "day").applyInPandasWithState(
        report, ACCURACY_REPORT, STATE, "update", GroupStateTimeout.NoTimeout), root, ACCURACY)


def current_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy and 95% coverage per model version and UTC day over everything seen so far."""
    days = latest_reports(spark, root, ACCURACY, ACCURACY_REPORT,
                          ["feeder_id", "day", "model_name", "model_version"])
    n, banded = F.sum("n"), F.sum("n_banded")
    return (days.where("n > 0").groupBy("model_name", "model_version", "day")
            .agg(n.alias("n"), (F.sum("absolute") / n).alias("mae"), (F.sum("signed") / n).alias("bias"),
                 banded.alias("n_banded"),
                 F.when(banded > 0, F.sum("n_covered") / banded).alias("coverage_95")))

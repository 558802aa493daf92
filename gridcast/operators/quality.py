"""Data-quality checks on clean readings, one row per (feeder, check); rows are not changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.functions.clock import expected_periods, slot_of

# Plausible demand envelope in MW; values outside it suggest a unit error.
ENVELOPE_MW = (1000.0, 70000.0)

# (check name, severity) in report order.
CHECKS = [("timestamps_ordered", "fail"), ("no_negative_demand", "fail"),
          ("duplicate_timestamps", "warn"), ("missing_timestamps", "warn"),
          ("settlement_periods_valid", "fail"), ("units_consistent", "warn"),
          ("null_demand", "info")]


def periods_per_day(clean: DataFrame) -> DataFrame:
    """Distinct periods per (feeder, settlement date) against the day's expected count."""
    g = clean.groupBy("feeder_id", "settlement_date").agg(
        F.count_distinct("settlement_period").alias("n_periods"))
    exp = expected_periods(F.col("settlement_date"))
    return g.select("feeder_id", "settlement_date", "n_periods", exp.alias("expected_periods"),
                    F.greatest(F.col("n_periods") - exp, F.lit(0)).cast("long").alias("n_excess"))


REQUIRED_COLUMNS = ["timestamp_utc", "settlement_date", "settlement_period", "nd_mw"]


def schema_checks(df: DataFrame) -> list[tuple[str, str, int]]:
    """(check, severity, failing) from the schema alone, before any job runs: the four
    required columns exist, demand is numeric, and the time column is a UTC instant
    (`TIMESTAMP`, not a wall-clock `TIMESTAMP_NTZ`)."""
    types = {f.name: f.dataType.typeName() for f in df.schema.fields}
    missing = [c for c in REQUIRED_COLUMNS if c not in types]
    numeric = types.get("nd_mw") in ("double", "float", "integer", "long", "decimal", "short")
    return [("required_columns", "fail", len(missing)),
            ("demand_numeric", "fail", 0 if numeric else 1),
            ("timezone_utc", "fail", 0 if types.get("timestamp_utc") == "timestamp" else 1)]


def coverage_check(clean: DataFrame, start: str | None, end: str | None) -> DataFrame:
    """Per feeder, 1 when the readings do not reach from 00:00 UTC of `start` to 00:00 UTC
    of `end` (either bound optional), else 0."""
    g = clean.groupBy("feeder_id").agg(F.min("timestamp_utc").alias("_lo"), F.max("timestamp_utc").alias("_hi"))
    short = F.lit(False)
    if start:
        short = short | (F.col("_lo") > F.lit(start).cast("date").cast("timestamp"))
    if end:
        short = short | (F.col("_hi") < F.lit(end).cast("date").cast("timestamp"))
    return g.select("feeder_id", short.cast("long").alias("covers_requested_range"))


def validation_report(clean: DataFrame, order: str = "arrival_seq", start: str | None = None,
                      end: str | None = None, with_schema: bool = False) -> DataFrame:
    """Counts of failing rows per feeder and check; `ok` when no fail-level check fails.

    Out-of-order rows need the previous row in arrival order, a per-feeder window
    over the deduplicated table (at most one row per settlement slot). With a `start`
    or `end`, the coverage check (warn) is added; `with_schema` adds the schema checks,
    decided from the schema before any job runs."""
    w = Window.partitionBy("feeder_id").orderBy(order)
    ts = F.col("timestamp_utc")
    flagged = clean.withColumn("_backward", (ts < F.lag(ts).over(w)).cast("int"))
    per_ts = flagged.groupBy("feeder_id", "timestamp_utc").agg(F.count(F.lit(1)).alias("_c"))
    dup = per_ts.groupBy("feeder_id").agg(
        F.sum(F.when(F.col("_c") > 1, F.col("_c")).otherwise(0)).alias("duplicate_timestamps"),
        F.count(F.lit(1)).alias("_distinct_ts"),
        F.min(slot_of(ts)).alias("_lo"), F.max(slot_of(ts)).alias("_hi"))
    nd = F.col("nd_mw")
    lo, hi = ENVELOPE_MW
    rows = flagged.groupBy("feeder_id").agg(
        F.coalesce(F.sum("_backward"), F.lit(0)).alias("timestamps_ordered"),
        F.count_if(nd < 0).alias("no_negative_demand"),
        F.count_if((nd < lo) | (nd > hi)).alias("units_consistent"),
        F.count_if(nd.isNull()).alias("null_demand"))
    excess = periods_per_day(clean).groupBy("feeder_id").agg(
        F.sum("n_excess").alias("settlement_periods_valid"))
    wide = (rows.join(dup, "feeder_id").join(excess, "feeder_id")
            .withColumn("missing_timestamps", F.col("_hi") - F.col("_lo") + 1 - F.col("_distinct_ts")))
    checks_used = list(CHECKS)
    if start or end:
        wide = wide.join(coverage_check(clean, start, end), "feeder_id")
        checks_used.append(("covers_requested_range", "warn"))
    if with_schema:
        for name, sev, failing in schema_checks(clean):
            wide = wide.withColumn(name, F.lit(failing))
            checks_used.append((name, sev))
    checks = F.array(*[F.struct(F.lit(name).alias("check_name"), F.lit(sev).alias("severity"),
                                F.col(name).cast("long").alias("n_failing")) for name, sev in checks_used])
    long = wide.select("feeder_id", F.inline(checks)).withColumn("passed", F.col("n_failing") == 0)
    verdict = Window.partitionBy("feeder_id")
    return long.withColumn("ok", F.bool_and(F.col("passed") | (F.col("severity") != "fail")).over(verdict))

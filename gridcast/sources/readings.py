"""Landed settlement readings: parse, quarantine, keep the latest revision per slot.

Every value in the raw table is text. A row is kept when its settlement date
and period parse; measures that are not numbers become null. Revisions of a
(feeder, date, period) arrive later with a larger `arrival_seq`, and whole
files may be landed twice, so the row with the greatest `arrival_seq` wins.
The winner is picked with a grouped `max_by`, which is combined map-side:
repeated files collapse before the shuffle however many copies there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from gridcast.functions.clock import settlement_to_utc
from gridcast.functions.parsing import number_or_null, settlement_date, settlement_period

KEY = ["feeder_id", "settlement_date", "settlement_period"]

# Raw text measure -> typed column name.
MEASURES = {"nd": "nd_mw", "tsd": "tsd_mw",
            "embedded_wind": "embedded_wind_mw", "embedded_solar": "embedded_solar_mw"}

CLEAN_COLUMNS = ["feeder_id", "timestamp_utc", "settlement_date", "settlement_period",
                 "nd_mw", "tsd_mw", "embedded_wind_mw", "embedded_solar_mw"]

REJECT_BAD_DATE = "unparseable_settlement_date"
REJECT_BAD_PERIOD = "settlement_period_not_1_to_50"


def with_parsed_fields(raw: DataFrame) -> DataFrame:
    """Typed date, period and measures next to the raw columns, plus a reject reason."""
    d = settlement_date(F.col("settlement_date"))
    p = settlement_period(F.col("settlement_period"))
    return (raw
            .withColumn("_date", d)
            .withColumn("_period", p)
            .withColumn("reject_reason",
                        F.when(F.col("_date").isNull(), F.lit(REJECT_BAD_DATE))
                        .when(F.col("_period").isNull(), F.lit(REJECT_BAD_PERIOD))))


def parsed_readings(raw: DataFrame) -> DataFrame:
    """Rows whose date and period parse, typed, before any deduplication."""
    parsed = with_parsed_fields(raw).filter(F.col("reject_reason").isNull())
    return parsed.select(
        "feeder_id", "arrival_seq",
        F.col("_date").alias("settlement_date"),
        F.col("_period").alias("settlement_period"),
        *[number_or_null(F.col(src)).alias(dst) for src, dst in MEASURES.items()])


def rejected_readings(raw: DataFrame) -> DataFrame:
    """Raw rows that fail parsing, unchanged, with the reason."""
    return (with_parsed_fields(raw).filter(F.col("reject_reason").isNotNull())
            .drop("_date", "_period"))


def latest_revisions(parsed: DataFrame) -> DataFrame:
    """One row per (feeder, date, period): the greatest arrival_seq wins.

    Rows equal in arrival_seq are verbatim copies, so ties are harmless. Keeps
    arrival_seq for checks that need arrival order.
    """
    seq = F.col("arrival_seq")
    clean = (parsed.groupBy(*KEY)
             .agg(F.max(seq).alias("arrival_seq"),
                  *[F.max_by(c, seq).alias(c) for c in MEASURES.values()]))
    return clean.withColumn(
        "timestamp_utc", settlement_to_utc(F.col("settlement_date"), F.col("settlement_period")))


def clean_readings(raw: DataFrame) -> DataFrame:
    """The deduplicated settlement table, with arrival_seq kept for ordering checks."""
    return latest_revisions(parsed_readings(raw))


def ingest_readings(raw: DataFrame, clean_path: str, quarantine_path: str,
                    mode: str = "errorifexists") -> dict:
    """Write the clean table partitioned by year and the quarantine; return row counts.

    The clean table keeps `arrival_seq` for checks that need arrival order.

    With `mode="overwrite"` a rerun replaces both outputs rather than duplicating them;
    by default an existing output is an error, so nothing is replaced unasked.
    Counts come from observations on the writing jobs, not from extra scans.
    """
    read_obs = Observation("readings_read")
    written_obs = Observation("readings_written")
    rejected_obs = Observation("readings_rejected")
    observed = raw.observe(read_obs, F.count(F.lit(1)).alias("n"))
    parsed = parsed_readings(observed)
    clean = (latest_revisions(parsed).select(*CLEAN_COLUMNS, "arrival_seq")
             .withColumn("year", F.year("settlement_date"))
             .observe(written_obs, F.count(F.lit(1)).alias("n")))
    clean.write.mode(mode).partitionBy("year").parquet(clean_path)
    (rejected_readings(raw).observe(rejected_obs, F.count(F.lit(1)).alias("n"))
     .write.mode(mode).parquet(quarantine_path))
    n_read = read_obs.get["n"]
    n_rejected = rejected_obs.get["n"]
    n_written = written_obs.get["n"]
    return {"rows_read": n_read, "rows_rejected": n_rejected,
            "rows_deduplicated": n_read - n_rejected - n_written, "rows_written": n_written}

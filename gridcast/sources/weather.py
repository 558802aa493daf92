"""Landed hourly weather responses: one typed row per station and hour.

Each response holds parallel arrays under `hourly`. A response with a missing
block, a missing variable or arrays of unequal length is quarantined whole.
Stations are re-fetched, so per (station, hour) the latest fetch wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The five hourly variables of a response, in the order they are reported.
VARIABLES = ["temperature_2m", "apparent_temperature", "precipitation",
             "cloud_cover", "wind_speed_10m"]

STATION_COLUMNS = ["station_id", "timestamp_utc", *VARIABLES]


def _reject_reason() -> F.Column:
    h = F.col("hourly")
    reason = F.when(h.isNull(), F.lit("missing_hourly_block"))
    reason = reason.when(h["time"].isNull(), F.lit("missing_time"))
    for v in VARIABLES:
        reason = reason.when(h[v].isNull(), F.lit(f"missing_{v}"))
    n = F.size(h["time"])
    same = F.lit(True)
    for v in VARIABLES:
        same = same & (F.size(h[v]) == n)
    return reason.when(~same, F.lit("array_length_mismatch"))


def rejected_payloads(payloads: DataFrame) -> DataFrame:
    return (payloads.withColumn("reject_reason", _reject_reason())
            .filter(F.col("reject_reason").isNotNull())
            .select("payload_id", "station_id", "fetched_at", "reject_reason"))


def station_hours(payloads: DataFrame) -> DataFrame:
    """Accepted responses flattened to rows, latest fetch per (station, hour)."""
    accepted = payloads.filter(_reject_reason().isNull())
    rows = accepted.select(
        "station_id", "payload_id", "fetched_at",
        F.inline(F.arrays_zip(F.col("hourly.time").alias("time"),
                              *[F.col(f"hourly.{v}").alias(v) for v in VARIABLES])))
    rows = (rows.withColumn("timestamp_utc",
                            F.try_to_timestamp(F.col("time"), F.lit("yyyy-MM-dd'T'HH:mm")))
            .filter(F.col("timestamp_utc").isNotNull()))
    order = F.struct("fetched_at", "payload_id")
    latest = rows.groupBy("station_id", "timestamp_utc").agg(
        F.max_by(F.struct(*VARIABLES), order).alias("v"))
    return latest.select("station_id", "timestamp_utc", *[F.col(f"v.{v}").alias(v) for v in VARIABLES])

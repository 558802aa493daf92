"""Incremental ingest of landed readings with Structured Streaming.

Readings arrive in arrival order, in batches of any size, and a revision of a
settlement slot may come weeks after the slot. Each micro-batch is parsed with
the batch rules, reduced to its latest revision per (feeder, date, period), and
written to its own `batch_id=N` folder of a revision log; rejected rows go to a
quarantine folder of the same batch. The clean table is the log read with the
greatest `arrival_seq` winning per key (merge on read), so it equals the batch
ingest over everything seen, whatever the batch sizes or lateness.

Each batch attempt writes to a fresh `batch_id=N/attempt=<id>` folder, and the
checkpoint records which input files were consumed, so stopping and restarting
neither loses nor repeats rows: a batch replayed after a failure only adds copies
of rows already logged, which the latest-per-key merge (and a distinct read of the
quarantine) collapses. Nothing is ever deleted. The job keeps no streaming state:
the log is the state, so it scales with storage rather than with executor memory.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridcast.functions.clock import settlement_to_utc
from gridcast.sources.readings import (CLEAN_COLUMNS, KEY, MEASURES, latest_revisions,
                                       parsed_readings, rejected_readings)

REVISIONS = "revisions"
QUARANTINE = "quarantine"
CHECKPOINT = "checkpoint"


def readings_stream(spark: SparkSession, files: str, schema, max_files_per_trigger: int | None = None
                    ) -> DataFrame:
    """A stream over landed reading files; `files` is a folder or a glob of Parquet files."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(files)


def read_log(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """All batches of one output, or None before the first."""
    try:
        return spark.read.parquet(f"{root}/{name}")
    except Exception as e:  # nothing written yet
        if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
            return None
        raise


def clean_table(spark: SparkSession, root: str) -> DataFrame:
    """The clean settlement table over every revision written so far."""
    log = read_log(spark, root, REVISIONS)
    seq = F.col("arrival_seq")
    latest = log.groupBy(*KEY).agg(F.max(seq).alias("arrival_seq"),
                                   *[F.max_by(c, seq).alias(c) for c in MEASURES.values()])
    return latest.withColumn(
        "timestamp_utc", settlement_to_utc(F.col("settlement_date"), F.col("settlement_period"))
    ).select(*CLEAN_COLUMNS)


def quarantine_table(spark: SparkSession, root: str) -> DataFrame | None:
    """Rejected rows with their reason; copies from replayed batches count once."""
    log = read_log(spark, root, QUARANTINE)
    return None if log is None else log.drop("batch_id", "attempt").dropDuplicates()


def start_ingest(stream: DataFrame, root: str, available_now: bool = True) -> StreamingQuery:
    """Start the incremental ingest into `root` (revision log, quarantine, checkpoint)."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.sparkSession.conf.set("spark.sql.session.timeZone", "UTC")
        part = f"batch_id={batch_id}/attempt={uuid.uuid4().hex}"
        latest_revisions(parsed_readings(batch)).write.parquet(f"{root}/{REVISIONS}/{part}")
        rejected_readings(batch).write.parquet(f"{root}/{QUARANTINE}/{part}")

    writer = (stream.writeStream.foreachBatch(write_batch)
              .option("checkpointLocation", f"{root}/{CHECKPOINT}"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def run_ingest(stream: DataFrame, root: str) -> None:
    """Consume everything available now, then stop."""
    finish(start_ingest(stream, root))


def finish(query: StreamingQuery) -> None:
    """Wait for a query to end, and pass on its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()

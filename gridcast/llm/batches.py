"""Batch sizes for operators that run Python over whole texts."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import SparkSession

from gridcast.session import prepare_session

# Rows of text sent to Python at once. At a few kilobytes a row this is a few megabytes.
TEXT_ROWS = 1000


def prepare_texts(spark: SparkSession) -> SparkSession:
    """Prepare the session and bound how many rows of text one Arrow batch holds, so that a
    worker's memory follows the longest texts and not the table."""
    prepare_session(spark)
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if int(spark.conf.get(key)) > TEXT_ROWS:
        spark.conf.set(key, str(TEXT_ROWS))
    return spark


def slices(text: str, size: int, overlap: int = 0) -> Iterator[str]:
    """Cut a long text into slices of at most `size` that share `overlap` characters."""
    if len(text) <= size:
        yield text
        return
    for start in range(0, len(text) - overlap, size - overlap):
        yield text[start:start + size]

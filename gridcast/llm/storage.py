"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from gridcast.session import shared_dir


def stored(df: DataFrame) -> DataFrame:
    """Write `df` as Parquet to a new folder beside the checkpoints and read it from there, so
    that later steps neither repeat its work nor depend on the executors that did it."""
    path = f"{shared_dir(df.sparkSession)}/corpus-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

"""Landed text files: demand CSVs whose columns change by year, and JSON responses.

Reading many CSV files in one scan takes the header of the first file and aligns
every other file by position, so a file with another column order or another
column set is silently misread. Files are therefore grouped by their own header
line (read from the file system, not by a Spark job), each group is one scan, and
the groups are combined by column name. Every value stays text, as landed, with
the source file name next to it. Header names are normalised (trimmed,
lower-cased, spaces to underscores) before grouping.

Weather and holiday responses that land as JSON text are parsed with `from_json`
into the nested schemas the typed readers expect.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

WEATHER_HOURLY_SCHEMA = ("struct<time:array<string>, temperature_2m:array<double>, "
                         "apparent_temperature:array<double>, precipitation:array<double>, "
                         "cloud_cover:array<double>, wind_speed_10m:array<double>>")
HOLIDAY_PAYLOAD_SCHEMA = ("map<string, struct<division:string, events:array<struct<title:string, "
                          "date:string, notes:string, bunting:boolean>>>>")


def normalise_name(name: str) -> str:
    return "_".join(name.strip().strip('"').lower().split())


def header_of(spark: SparkSession, path: str) -> tuple[str, ...]:
    """The first line of a file, split on commas, through the Hadoop file system."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    stream = p.getFileSystem(conf).open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        line = reader.readLine() or ""
    finally:
        stream.close()
    return tuple(normalise_name(c) for c in line.lstrip("﻿").split(","))


def read_landed_csv(spark: SparkSession, paths: list[str]) -> DataFrame:
    """All files as one table of text columns aligned by name, plus `source_file`.
    Columns a file lacks are null."""
    groups: dict[tuple[str, ...], list[str]] = {}
    for path in paths:
        groups.setdefault(header_of(spark, path), []).append(path)
    frames = []
    for header, files in groups.items():
        schema = StructType([StructField(c, StringType()) for c in header])
        df = (spark.read.option("header", True).option("enforceSchema", True).schema(schema)
              .csv(files))
        frames.append(df.withColumn("source_file", F.col("_metadata.file_path")))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def parse_weather_json(text: DataFrame, column: str = "response") -> DataFrame:
    """Raw weather responses as JSON text -> the `hourly` struct of parallel arrays, with
    the other top-level fields kept as they are."""
    return text.withColumn("hourly", F.from_json(F.get_json_object(column, "$.hourly"),
                                                 WEATHER_HOURLY_SCHEMA))


def parse_holiday_json(text: DataFrame, column: str = "response") -> DataFrame:
    """Raw holiday responses as JSON text -> `payload`, division name to its events."""
    return text.withColumn("payload", F.from_json(column, HOLIDAY_PAYLOAD_SCHEMA))

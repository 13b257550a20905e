"""File-stream sources for the job's logs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

DOWNLOADS_SCHEMA = T.StructType([
    T.StructField("download_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("error", T.StringType()),
    T.StructField("content", T.BinaryType()),
])

INDEX_PAGES_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("site", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("html", T.StringType()),
])


def watch_path(path: str) -> str:
    """A path a file stream can watch: folders and globs as given, one file as a one-file glob."""
    if any(ch in path for ch in "*?[") or not os.path.isfile(path):
        return path
    head, name = os.path.split(path)
    return os.path.join(head, f"{name[:-1]}[{name[-1]}]")


def stream_table(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(watch_path(path))


def downloads_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return stream_table(spark, path, DOWNLOADS_SCHEMA, max_files_per_trigger)


def index_pages_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return stream_table(spark, path, INDEX_PAGES_SCHEMA, max_files_per_trigger)

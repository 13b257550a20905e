"""Shared pieces of the reports: table loading and the run calendar."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusmeter.functions.dates import date_in_zone
from corpusmeter.sources.tables import read_table

# Reports that stamp a date take it from ``as_of``; their runners pin it so a
# report computed twice over the same tables is the same report.
DEFAULT_AS_OF = _dt.date(2024, 1, 1)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def run_calendar(run_steps: DataFrame) -> DataFrame:
    """Per run: earliest start (any step or attempt), its zone, and the run date in that zone."""
    per_run = run_steps.groupBy("run_id").agg(
        F.min("started_at").alias("started_at"),
        F.min("time_zone").alias("time_zone"),
        F.min("min_bytes").alias("min_bytes"),
    )
    return per_run.withColumn("run_date", date_in_zone("started_at", F.col("time_zone")))


def latest_run(downloads: DataFrame) -> Column:
    """The largest run_id of the download log, as a scalar subquery."""
    return downloads.agg(F.max("run_id")).scalar()


# DuckDB building blocks for the check statements of the reports: the
# successful attempts (copies dropped), the current version per URL, and the
# word list of a decoded body.
SUCCESSFUL_SQL = "SELECT DISTINCT * FROM downloads WHERE http_status = 200 AND content IS NOT NULL"
CURRENT_SQL = (
    f"SELECT * FROM ({SUCCESSFUL_SQL}) "
    "QUALIFY row_number() OVER (PARTITION BY url ORDER BY requested_at DESC, download_id DESC) = 1"
)
WORDS_SQL = "list_filter(regexp_split_to_array(decode(content), '[ \\n]'), lambda x: x <> '')"

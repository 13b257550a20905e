"""Row counts used by the start-up self-test."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def distinct_row_count(df: DataFrame) -> DataFrame:
    """Distinct whole rows; NULL equals NULL, as in grouping."""
    return df.distinct().agg(F.count(F.lit(1)).alias("distinct_row_count"))

"""The start-up self-test over the smoke table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusmeter.operators.checks import distinct_row_count, row_count
from corpusmeter.plans.common import table
from corpusmeter.session import new_work_dir
from corpusmeter.sources.sinks import write_parquet

SMOKE_COLUMNS = ["id", "weight", "height", "age", "gender"]


def smoke_self_test(smoke_rows: DataFrame, path: str, partitions: int = 4) -> DataFrame:
    """Write the table in ``partitions`` parts (overwriting), read it back and count it."""
    spark = smoke_rows.sparkSession
    write_parquet(smoke_rows.select(*SMOKE_COLUMNS), path, partitions)
    back = spark.read.parquet(path)
    counts = row_count(back).select("row_count")
    distinct = distinct_row_count(back).scalar()
    return counts.select(F.col("row_count").cast("long"), distinct.cast("long").alias("distinct_row_count"))


def run_smoke_self_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    return smoke_self_test(table(spark, tables_dir, "smoke_rows"), new_work_dir(spark, "smoke_self_test"))


SMOKE_SELF_TEST_SQL = """
SELECT (SELECT count(*) FROM smoke_rows)::BIGINT AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM smoke_rows))::BIGINT AS distinct_row_count
"""


def smoke_id_conflicts(smoke_rows: DataFrame) -> DataFrame:
    """Ids whose rows are not all identical, with their row and distinct-row counts."""
    rec = F.struct("weight", "height", "age", "gender")
    return (
        smoke_rows.groupBy("id")
        .agg(F.count(F.lit(1)).cast("long").alias("rows"), F.count_distinct(rec).cast("long").alias("distinct_rows"))
        .where(F.col("distinct_rows") > 1)
    )


def run_smoke_id_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return smoke_id_conflicts(table(spark, tables_dir, "smoke_rows"))


SMOKE_ID_CONFLICTS_SQL = """
SELECT id, count(*)::BIGINT AS rows, count(DISTINCT (weight, height, age, gender))::BIGINT AS distinct_rows
FROM smoke_rows GROUP BY id HAVING count(DISTINCT (weight, height, age, gender)) > 1
"""

"""Result tables merged per micro-batch.

A merge reads only the partitions the batch touches, replaces the rows
whose keys the batch carries (or combines them with ``combine``), cuts the
lineage with a written table and overwrites just those partitions.  Replaying a
batch gives the same partitions again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusmeter.operators.skew import cut


def stored_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None if nothing has been written there; other errors are raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def in_partitions(stored: DataFrame, batch: DataFrame, partition_col: str) -> DataFrame:
    """The rows of ``stored`` in the partitions that ``batch`` touches.

    The partition values are few and go into the filter as constants, so only
    these folders are read."""
    values = [r[0] for r in batch.select(partition_col).distinct().collect()]
    known = F.col(partition_col).isin([v for v in values if v is not None])
    return stored.where(known | F.col(partition_col).isNull() if None in values else known)


def append_new(batch: DataFrame, path: str, id_col: str, time_col: str) -> None:
    """Append the rows whose id is not stored yet, partitioned by the UTC day of ``time_col``.

    Copies of a row have equal times, so only the batch's own days are searched
    and no row comes too late.  A replayed batch adds nothing."""
    spark = batch.sparkSession
    micros = F.coalesce(F.unix_micros(time_col), F.lit(0))
    batch = cut(batch.dropDuplicates([id_col]).withColumn("day", F.date_from_unix_date(F.floor(micros / 86_400_000_000).cast("int"))))
    stored = stored_table(spark, path)
    if stored is not None:
        known = in_partitions(stored, batch, "day").select(F.col(id_col).alias("_known"), F.col("day").alias("_day"))
        batch = batch.join(known, F.col(id_col).eqNullSafe(F.col("_known")) & (F.col("day") == F.col("_day")), "left_anti")
    batch.write.mode("append").partitionBy("day").parquet(path)


def merge_partitions(
    batch: DataFrame,
    path: str,
    keys: list[str],
    partition_col: str,
    combine: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
) -> None:
    """Upsert ``batch`` into the table at ``path``, partitioned by ``partition_col``.

    Without ``combine`` a batch row replaces the stored row with its keys;
    with it, ``combine(stored_rows_of_touched_partitions, batch)`` returns the
    new content of those partitions."""
    spark = batch.sparkSession
    batch = cut(batch)
    existing = stored_table(spark, path)
    if existing is not None:
        stored = in_partitions(existing, batch, partition_col)
        if combine is None:
            kept = stored.select(*batch.columns).join(batch.select(*keys), keys, "left_anti")
            merged = kept.unionByName(batch)
        else:
            merged = combine(stored, batch)
    else:
        merged = batch if combine is None else combine(batch.limit(0), batch)
    merged = cut(merged)
    (
        merged.repartition(partition_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )


def bucket_of(col: str, buckets: int) -> F.Column:
    """A stable partition bucket for a key column."""
    return F.pmod(F.xxhash64(F.col(col)), F.lit(buckets)).cast("int")

"""Writers.

* ``write_parquet`` -- round-robin into ``partitions`` files, replacing the target.
* ``write_ordered_parquet`` -- one file holding the rows in a total order, with
  the sort key dropped; for small outputs that readers consume in order.
* ``write_sorted_parquet`` -- the same order spread over range-partitioned
  files whose names follow the order; for outputs too big for one task.
* ``write_partitioned`` -- a table partitioned by columns, replacing only the
  partitions present in the new data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_parquet(df: DataFrame, path: str, partitions: int = 4) -> str:
    df.repartition(partitions).write.mode("overwrite").parquet(path)
    return path


def write_ordered_parquet(df: DataFrame, path: str, order_by: list, columns: list | None = None) -> str:
    """One part file sorted by ``order_by``; only ``columns`` are kept."""
    cols = columns or df.columns
    (
        df.repartition(1)
        .sortWithinPartitions(*order_by)
        .select(*cols)
        .write.mode("overwrite")
        .parquet(path)
    )
    return path


def write_sorted_parquet(df: DataFrame, path: str, order_by: list, columns: list | None = None) -> str:
    """A global sort written as many files: part-00000 holds the first range, and so on."""
    cols = columns or df.columns
    df.orderBy(*order_by).select(*cols).write.mode("overwrite").parquet(path)
    return path


def write_partitioned(df: DataFrame, path: str, partition_by: list[str], sort_within: list | None = None) -> str:
    """Write partitioned by ``partition_by``; existing partitions absent from ``df`` are kept.

    The rows of a large partition are written by several tasks."""
    out = df.hint("rebalance", *partition_by)
    if sort_within:
        out = out.sortWithinPartitions(*sort_within)
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )
    return path


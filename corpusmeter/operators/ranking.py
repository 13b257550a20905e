"""Ordering, ranks and top-k selections."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpusmeter.functions.names import file_number
from corpusmeter.session import checkpoint_root

LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def order_by_file_number(df: DataFrame, name_col: str = "file_name", extra: list | None = None) -> DataFrame:
    """Numeric file-number order (2 before 10), NULL first, ties by name."""
    return df.orderBy(file_number(name_col).asc_nulls_first(), F.col(name_col).asc(), *(extra or []))


def top_k(df: DataFrame, order: list, k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based rank.

    Spark takes the top ``k`` per partition before merging, so only
    ``k * partitions`` rows move; the rank is assigned over those ``k`` rows."""
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, keys: list[str], order: list, k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group with a 1-based rank.

    A ``row_number() <= k`` filter lets Spark insert a per-partition group
    limit below the shuffle, so a large group sends at most ``k`` rows per
    map task."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= k)


def global_rank(df: DataFrame, order: list, rank_col: str = "rank") -> DataFrame:
    """A 1-based rank over the whole DataFrame without funnelling it into one task.

    The rows are range-partitioned and sorted, numbered within their
    partition, and checkpointed so the numbering is fixed; each partition's
    offset is the total row count of the partitions before it, a table with
    one row per partition."""
    checkpoint_root(df.sparkSession)
    numbered = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftright(F.col("_mid"), LOCAL_BITS)
    local = F.col("_mid").bitwiseAND(F.lit((1 << LOCAL_BITS) - 1))
    sizes = numbered.groupBy(part.alias("_pid")).agg((F.max(local) + 1).alias("_n"))
    offsets = sizes.withColumn(
        "_off",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    )
    joined = numbered.join(F.broadcast(offsets), part == F.col("_pid"))
    return joined.withColumn(rank_col, (F.col("_off") + local + 1).cast("long")).drop("_mid", "_pid", "_n", "_off")


def with_previous(df: DataFrame, keys: list[str], order: list[str], columns: list[str], previous: str = "previous") -> DataFrame:
    """The rows that follow another of their group, with ``columns`` of the one before as a struct.

    Rows are numbered over the whole DataFrame and joined with their
    predecessor, so that a group of any size is spread over tasks."""
    ranked = global_rank(df, [*keys, *order], "_rank")
    before = ranked.select(*keys, (F.col("_rank") + 1).alias("_rank"), F.struct(*columns).alias(previous))
    return ranked.join(before, [*keys, "_rank"]).drop("_rank")

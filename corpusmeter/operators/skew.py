"""Joins that keep a key with very many rows from gathering in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusmeter.session import new_work_dir

HOT_KEYS = 1000
LEAST_ROWS = 100


def cut(df: DataFrame) -> DataFrame:
    """The rows of ``df``, written to the shared checkpoint folder and read back.

    Unlike a checkpoint, the written table tells the optimizer its true size.
    A checkpoint hands on the size estimated for its plan; in a loop of joins
    that estimate squares with every round until planning never ends."""
    path = new_work_dir(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, how: str = "inner", totals: tuple[int, int] | None = None) -> DataFrame:
    """Join many rows to one row per ``key``, splitting the keys with many rows.

    ``groups`` has one row per key, with the key's number of rows in ``size``;
    it is read more than once, so pass a written table (``cut``).  A key with
    over about one in a thousand of all rows is split: its row in ``groups`` is
    repeated for each part, and its rows are dealt over the parts.  There are
    at most two thousand such keys, so their list can be broadcast.  Without any,
    this is a plain join.  ``totals`` gives the sum and the maximum of ``size``
    if they are known."""
    total, largest = totals or groups.agg(F.sum(size), F.max(size)).first()
    limit = max((total or 0) // HOT_KEYS, LEAST_ROWS)
    limit = 1 << (limit.bit_length() - 1)  # with few different limits, compiled code is used again
    if (largest or 0) <= limit:
        return rows.join(groups, key, how)
    parts = F.ceil(F.col(size) / limit).cast("int")
    hot = groups.where(F.col(size) > limit).select(key, parts.alias("_parts"))
    others = [c for c in rows.columns if c != key and rows.schema[c].dataType.simpleString() in ("bigint", "int", "string", "binary")]
    deal = F.pmod(F.xxhash64(*others), F.col("_parts")) if others else F.floor(F.rand(7) * F.col("_parts"))
    dealt = rows.join(F.broadcast(hot), key, "left").withColumn("_part", F.coalesce(deal, F.lit(0)).cast("int"))
    last = F.when(F.col(size) > limit, parts - 1).otherwise(0)
    copies = groups.withColumn("_part", F.explode(F.sequence(F.lit(0), last)))
    return dealt.drop("_parts").join(copies, [key, "_part"], how).drop("_part")

"""Folder listings and the corpus size gate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusmeter.functions.names import is_visible_corpus_path

DEFAULT_MIN_BYTES = 12_000_000


def visible_files(listing: DataFrame, path_col: str = "path") -> DataFrame:
    """File entries a file source would read: not directories, no hidden or '_' segment."""
    out = listing
    if "is_dir" in listing.columns:
        out = out.where(~F.col("is_dir"))
    return out.where(is_visible_corpus_path(path_col))


def corpus_size(listing: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Total bytes (NULL sizes ignored; 0 for no files), per key if given."""
    total = F.coalesce(F.sum("size_bytes"), F.lit(0)).cast("long").alias("total_bytes")
    return listing.groupBy(*(keys or [])).agg(total)


def size_gate(listing: DataFrame, min_bytes: int = DEFAULT_MIN_BYTES) -> DataFrame:
    """One row ``(total_bytes, passed)``; equality passes."""
    return corpus_size(listing).withColumn("passed", F.col("total_bytes") >= F.lit(min_bytes))

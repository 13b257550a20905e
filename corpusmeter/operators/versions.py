"""Choosing rows from the download log.

The log may hold several identical copies of one attempt (same
``download_id``), several attempts per URL and several URLs per file name.
All selections here are aggregates, never windows, so a hot key (one URL,
one file name, one group of copies) is combined on the map side before the
shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusmeter.functions import text as T
from corpusmeter.functions.names import base_name

# Recency order of attempts: later request first, ties by the larger id.
RECENCY = ("requested_at", "download_id")


def successful(downloads: DataFrame) -> DataFrame:
    """Attempts that returned HTTP 200 with a body."""
    return downloads.where((F.col("http_status") == 200) & F.col("content").isNotNull())


def with_content(downloads: DataFrame) -> DataFrame:
    """Attempts that stored a body, whatever the status."""
    return downloads.where(F.col("content").isNotNull())


def distinct_by_id(df: DataFrame, id_col: str = "download_id") -> DataFrame:
    """One row per id; copies of an attempt are identical, so any copy will do.

    Apply it to the narrowest projection the query needs: the copies of
    per-body measures shuffle instead of the bodies."""
    return df.dropDuplicates([id_col])


def latest_per_key(
    df: DataFrame,
    keys: list[str],
    payload: list,
    order: tuple | list = RECENCY,
    alias: str = "_latest",
) -> DataFrame:
    """One row per key holding ``payload`` from the row with the greatest ``order``.

    ``max_by`` is combined map-side, so a key holding a large share of rows
    reaches the reducers as at most one row per map task."""
    order_struct = F.struct(*[F.col(c) if isinstance(c, str) else c for c in order])
    value = F.struct(*[F.col(c) if isinstance(c, str) else c for c in payload])
    return df.groupBy(*keys).agg(F.max_by(value, order_struct).alias(alias)).select(*keys, f"{alias}.*")


def current_versions(downloads: DataFrame, payload: list) -> DataFrame:
    """The current corpus: per URL, its latest successful attempt (``payload`` columns)."""
    return latest_per_key(successful(downloads), ["url"], payload)


def with_body_measures(df: DataFrame, names: list[str], content: str = "content") -> DataFrame:
    """Add the named measures of each body.

    The decoded text and its word array are computed once in a projection
    and shared by all requested measures."""
    needs_words = any(n in ("word_count", "unique_word") for n in names)
    out = df.withColumn("_text", T.decode_utf8(content))
    if needs_words:
        out = out.withColumn("_words", T.words("_text"))
    exprs = {
        "text": F.col("_text"),
        "n_bytes": T.byte_length(content),
        "file_size": T.char_length("_text"),
        "word_count": T.word_count("_words") if needs_words else None,
        "unique_word": T.unique_word_count("_words") if needs_words else None,
        "sha256_hexdigest": T.content_sha256("_text"),
        "file_name": base_name("url"),
    }
    for n in names:
        out = out.withColumn(n, exprs[n])
    return out.drop("_text", "_words")

"""Approximate summaries: distinct counts, quantiles and heavy hitters.

Distinct counts use Spark's theta sketches, which stay exact while the
number of distinct values is below the sketch's nominal size.  Quantiles use
``percentile_approx``, whose rank error is at most ``N / accuracy``.  Heavy
hitters use ``approx_top_k``: each task keeps a summary of bounded size, and
the summaries are merged, so no task sees every distinct word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_LG_NOM_ENTRIES = 14
DEFAULT_ACCURACY = 10_000
DEFAULT_TRACKED = 10_000


def approx_distinct(col, lg_nom_entries: int = DEFAULT_LG_NOM_ENTRIES) -> Column:
    """Estimated distinct count; exact below 2**lg_nom_entries distinct values."""
    c = F.col(col) if isinstance(col, str) else col
    return F.theta_sketch_estimate(F.theta_sketch_agg(c, lg_nom_entries)).cast("long")


def approx_quantiles(col, quantiles: list[float], accuracy: int = DEFAULT_ACCURACY) -> Column:
    """Array of approximate quantiles (rank error at most N / accuracy)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.percentile_approx(c, quantiles, accuracy)


def heavy_hitters(tokens: DataFrame, k: int, word_col: str = "word", weight_col: str | None = None, tracked: int = DEFAULT_TRACKED) -> DataFrame:
    """``(word, est_count)`` of the ``k`` most frequent words.

    ``tokens`` holds one row per token, or one row per (body, word) with its
    count in ``weight_col``.  Estimates are exact while there are at most
    ``tracked`` distinct words; beyond that an estimate is off by less than
    ``4 * W / tracked`` for ``W`` tokens in all."""
    words = tokens.select(F.col(word_col).alias("word"))
    if weight_col:
        words = tokens.select(F.explode(F.array_repeat(F.col(word_col), F.col(weight_col).cast("int"))).alias("word"))
    top = words.agg(F.expr(f"approx_top_k(word, {int(k)}, {int(tracked)})").alias("top"))
    return top.select(F.inline("top")).toDF("word", "est_count")

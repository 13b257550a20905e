"""Checking a corpus against a published list of file digests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusmeter.plans.common import latest_run
from corpusmeter.plans.profile import folder_state


def verify_published_hashes(downloads: DataFrame, published: DataFrame, run=None) -> DataFrame:
    """Which published digests the folder after run ``run`` (default: the latest) lacks, and which it has besides.

    ``published`` has a digest per row in its first column, as often as files
    should have it; order, letter case, blank entries and white space around
    digests don't matter.  Returns one row per digest: how often it is
    ``expected`` and ``found``, a ``status`` (``missing``, ``unexpected`` or
    ``match``) and the sorted names of the files that have it."""
    files = folder_state(downloads, latest_run(downloads) if run is None else run, ["sha256_hexdigest"])
    found = files.groupBy("sha256_hexdigest").agg(F.count(F.lit(1)).alias("found"), F.array_sort(F.collect_list("file_name")).alias("file_names"))
    digest = F.lower(F.regexp_replace(F.col(published.columns[0]), r"^\s+|\s+$", "")).alias("sha256_hexdigest")
    expected = published.select(digest).where("sha256_hexdigest != ''").groupBy("sha256_hexdigest").agg(F.count(F.lit(1)).alias("expected"))
    both = expected.join(found, "sha256_hexdigest", "full").fillna(0, ["expected", "found"])
    status = F.when(F.col("found") < F.col("expected"), "missing").when(F.col("found") > F.col("expected"), "unexpected").otherwise("match")
    return both.select("sha256_hexdigest", "expected", "found", status.alias("status"), F.coalesce("file_names", F.array().cast("array<string>")).alias("file_names"))

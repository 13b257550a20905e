"""Acquisition: fetch URLs on the cluster and the whole collection job."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusmeter.functions import text as T
from corpusmeter.operators.gate import DEFAULT_MIN_BYTES
from corpusmeter.operators.links import download_manifest
from corpusmeter.operators.skew import cut
from corpusmeter.plans.common import table
from corpusmeter.plans.profile import PROFILE_COLUMNS, SizeGateError, text_file_profile, write_profile_files
from corpusmeter.session import new_work_dir
from corpusmeter.sources.fetch import fetch_urls

FETCH_PARTITIONS = 16
STEP_LOG = "step string, started_at timestamp, finished_at timestamp, succeeded boolean, error string"


def fetch_download_urls(downloads: DataFrame, partitions: int = FETCH_PARTITIONS, **fetch_options) -> DataFrame:
    """Fetch every distinct URL of the download log again, on the executors."""
    urls = downloads.select("url").distinct()
    return fetch_urls(urls, partitions=partitions, **fetch_options)


def run_fetch_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refetch the log's URLs once into a table and return it with byte sizes."""
    out = f"{new_work_dir(spark, 'fetch_urls')}/fetched"
    fetch_download_urls(table(spark, tables_dir, "downloads"), timeout=10.0).write.mode("overwrite").parquet(out)
    fetched = spark.read.parquet(out)
    return fetched.select("url", "http_status", T.byte_length("content").alias("n_bytes"), "error", "fetched_at")


def collect_corpus(
    index_pages: DataFrame,
    out_path: str,
    min_bytes: int = DEFAULT_MIN_BYTES,
    fetch: Callable[[DataFrame], DataFrame] | None = None,
    **fetch_options,
) -> dict:
    """The acquisition job: pages -> manifest -> fetch -> written table -> size gate.

    The fetched table is written once, then read back, so the gate and every
    later step see the same bytes even if tasks are retried.  The gate
    counts the bytes of the fetched bodies; equality passes.  ``fetch`` turns
    the manifest into fetched rows; the default requests the URLs."""
    spark = index_pages.sparkSession
    if fetch is None:
        fetch = partial(fetch_urls, **{"partitions": FETCH_PARTITIONS, **fetch_options})
    fetch(download_manifest(index_pages)).write.mode("overwrite").parquet(out_path)
    stored = spark.read.parquet(out_path)
    total = stored.agg(F.coalesce(F.sum(T.byte_length("content")), F.lit(0))).first()[0]
    return {"path": out_path, "total_bytes": int(total), "min_bytes": min_bytes, "passed": total >= min_bytes}


def _logged(spark: SparkSession, out_dir: str, step: str, work: Callable):
    """Run one step and append its outcome to the table ``<out_dir>/steps``."""
    started, error = dt.datetime.now(dt.timezone.utc), None
    try:
        return work()
    except Exception as e:
        error = f"{type(e).__name__}: {e}"
        raise
    finally:
        row = (step, started, dt.datetime.now(dt.timezone.utc), error is None, error)
        spark.createDataFrame([row], STEP_LOG).write.mode("append").parquet(f"{out_dir}/steps")


def collect_and_profile(
    index_pages: DataFrame, out_dir: str, min_bytes: int = DEFAULT_MIN_BYTES, as_of=None, **collect_options
) -> DataFrame:
    """Collect the text files that index pages link, then profile every file that arrived.

    Below ``out_dir`` it writes ``fetched`` (every URL, failures with their
    error), ``hashes.pq`` and ``data.pq`` (files served with status 200) and
    ``steps`` (outcome of each step).  If the bodies total fewer than
    ``min_bytes`` it fails with ``SizeGateError`` and profiles nothing.
    Returns one row per linked file name; a file not served has NULL measures."""
    spark = index_pages.sparkSession

    def collect():
        got = collect_corpus(index_pages, f"{out_dir}/fetched", min_bytes, **collect_options)
        if not got["passed"]:
            raise SizeGateError(f"collected {got['total_bytes']} bytes, below the minimum of {min_bytes}")

    def profile():
        stored = spark.read.parquet(f"{out_dir}/fetched")
        served = (F.col("http_status") == 200) & F.col("content").isNotNull()
        text = F.when(served, T.decode_utf8("content"))
        files = stored.select("file_name", "url", F.coalesce(served, F.lit(False)).alias("fetched"), text.alias("text"))
        carried = {"url": F.col("url"), "fetched": F.col("fetched"), "sha256_hexdigest": T.content_sha256("text")}
        rows = cut(text_file_profile(files, as_of, extra=carried))
        write_profile_files(rows.where("fetched"), out_dir)
        return rows.select("file_name", "url", "fetched", *PROFILE_COLUMNS, "sha256_hexdigest")

    _logged(spark, out_dir, "collect", collect)
    return _logged(spark, out_dir, "profile", profile)


def run_collect_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the acquisition job over the index pages; return the fetched rows with the gate verdict."""
    out = f"{new_work_dir(spark, 'collect_corpus')}/fetched"
    verdict = collect_corpus(table(spark, tables_dir, "index_pages"), out, timeout=10.0)
    stored = spark.read.parquet(out)
    return stored.select(
        "file_name", "url", "http_status", T.byte_length("content").alias("n_bytes"), "error",
        F.lit(verdict["total_bytes"]).cast("long").alias("corpus_bytes"),
        F.lit(verdict["passed"]).alias("gate_passed"),
    )

"""Keeping downloaded bodies: each distinct one once, and a folder free of saved error pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusmeter.functions import text as T
from corpusmeter.functions.names import base_name
from corpusmeter.operators.skew import cut
from corpusmeter.operators.versions import RECENCY, distinct_by_id, with_content
from corpusmeter.plans.common import table
from corpusmeter.session import new_work_dir
from corpusmeter.streaming.tables import stored_table


def _bodies_of(downloads: DataFrame, chosen: DataFrame) -> DataFrame:
    """``chosen`` with the ``content`` of its ``download_id``; only these bodies are shuffled, copies once."""
    bodies = with_content(downloads).select("download_id", "content").join(chosen.select("download_id").distinct(), "download_id", "left_semi")
    return chosen.join(distinct_by_id(bodies), "download_id")


# --- the content store --------------------------------------------------------------------

def add_to_content_store(downloads: DataFrame, path: str) -> None:
    """Add a download log to the store at ``path``: a ``bodies`` and a ``log`` table.

    ``bodies`` holds each distinct body once under its SHA-256; ``log`` holds
    each attempt once and names its body.  Bodies and attempts already stored
    are left out, so runs may come in any order and an addition may be repeated."""
    spark = downloads.sparkSession
    digest = F.sha2(F.col("content"), 256).alias("content_sha256")
    log = distinct_by_id(downloads.select(*[c for c in downloads.columns if c != "content"], digest))
    known_log, known_bodies = stored_table(spark, f"{path}/log"), stored_table(spark, f"{path}/bodies")
    if known_log is not None:
        log = log.join(known_log.select("download_id"), "download_id", "left_anti").select(log.columns)
    log = cut(log)
    new = log.where("content_sha256 IS NOT NULL").groupBy("content_sha256").agg(F.min("download_id").alias("download_id"))
    if known_bodies is not None:
        new = new.join(known_bodies.select("content_sha256"), "content_sha256", "left_anti")
    _bodies_of(downloads, cut(new)).select("content_sha256", "content").write.mode("append").parquet(f"{path}/bodies")
    log.write.mode("append").parquet(f"{path}/log")


def read_stored_log(spark: SparkSession, path: str) -> DataFrame:
    """The download log as it was, with each attempt's body."""
    log, bodies = spark.read.parquet(f"{path}/log"), spark.read.parquet(f"{path}/bodies")
    return log.join(bodies, "content_sha256", "left").drop("content_sha256")


def damaged_bodies(spark: SparkSession, path: str) -> DataFrame:
    """Digests that the log names and whose stored body is missing or has another digest."""
    log, bodies = spark.read.parquet(f"{path}/log"), spark.read.parquet(f"{path}/bodies")
    sound = bodies.where(F.sha2(F.col("content"), 256) == F.col("content_sha256")).select("content_sha256")
    return log.where("content_sha256 IS NOT NULL").select("content_sha256").distinct().join(sound, "content_sha256", "left_anti")


def content_store_report(spark: SparkSession, path: str) -> DataFrame:
    """Per stored body: its size, the attempts and URLs that returned it, and the first of them."""
    used = spark.read.parquet(f"{path}/log").where("content_sha256 IS NOT NULL").groupBy("content_sha256").agg(
        F.count(F.lit(1)).alias("attempts"), F.count_distinct("url").alias("urls"), F.min("download_id").alias("first_download_id"))
    sizes = spark.read.parquet(f"{path}/bodies").select("content_sha256", T.byte_length("content").alias("n_bytes"))
    return sizes.join(used, "content_sha256").select("content_sha256", "n_bytes", "attempts", "urls", "first_download_id")


def run_content_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the whole download log, verify the store and report its bodies."""
    path = new_work_dir(spark, "content_store")
    add_to_content_store(table(spark, tables_dir, "downloads"), path)
    if not damaged_bodies(spark, path).isEmpty():
        raise RuntimeError(f"the content store at {path} does not give back every body")
    return content_store_report(spark, path)


CONTENT_STORE_SQL = """
SELECT sha256(content) AS content_sha256, any_value(octet_length(content))::BIGINT AS n_bytes,
       count(DISTINCT download_id)::BIGINT AS attempts, count(DISTINCT url)::BIGINT AS urls, min(download_id) AS first_download_id
FROM downloads WHERE content IS NOT NULL GROUP BY content
"""


# --- the download folder without saved error pages ----------------------------------------

def folder_bodies(downloads: DataFrame) -> DataFrame:
    """Per file name, the attempt whose body a flat folder keeps and the last good one."""
    ok = F.coalesce(F.col("http_status") == 200, F.lit(False))
    rows = with_content(downloads).select(
        base_name("url").alias("file_name"), "download_id", "requested_at", "http_status", "url", T.byte_length("content").alias("n_bytes"))
    return rows.groupBy("file_name").agg(
        F.max_by(F.struct("download_id", "http_status"), F.struct(*RECENCY)).alias("kept"),
        F.max_by(F.struct("download_id", "url", "n_bytes"), F.when(ok, F.struct(*RECENCY))).alias("good"))


def overwritten_files(folder: DataFrame) -> DataFrame:
    """Files that hold a saved error page, with the last good body of the name (NULL: fetch it anew)."""
    return folder.where(F.coalesce(F.col("kept.http_status") != 200, F.lit(True))).select(
        "file_name", F.col("kept.download_id").alias("bad_download_id"), F.col("kept.http_status").alias("bad_status"),
        F.col("good.download_id").alias("good_download_id"), F.col("good.url").alias("good_url"), F.col("good.n_bytes").alias("good_bytes"))


def write_repaired_folder(downloads: DataFrame, folder: DataFrame, path: str) -> str:
    """Write ``(file_name, content)`` with the last good body of every name that has one."""
    chosen = folder.where("good IS NOT NULL").select("file_name", F.col("good.download_id").alias("download_id"))
    _bodies_of(downloads, chosen).select("file_name", "content").write.mode("overwrite").parquet(path)
    return path


def run_repair_overwritten_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the repaired folder and report the files that were damaged."""
    downloads = table(spark, tables_dir, "downloads")
    folder = cut(folder_bodies(downloads))
    write_repaired_folder(downloads, folder, new_work_dir(spark, "repaired_folder"))
    return overwritten_files(folder)


REPAIR_OVERWRITTEN_FILES_SQL = """
WITH b AS (SELECT DISTINCT download_id, requested_at, http_status, url, octet_length(content)::BIGINT AS n,
                  regexp_extract(url, '[^/]*$') AS file_name FROM downloads WHERE content IS NOT NULL),
k AS (SELECT * FROM b QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY requested_at DESC, download_id DESC) = 1),
g AS (SELECT * FROM b WHERE http_status = 200
      QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY requested_at DESC, download_id DESC) = 1)
SELECT k.file_name, k.download_id AS bad_download_id, k.http_status AS bad_status,
       g.download_id AS good_download_id, g.url AS good_url, g.n AS good_bytes
FROM k LEFT JOIN g USING (file_name) WHERE k.http_status IS DISTINCT FROM 200
"""

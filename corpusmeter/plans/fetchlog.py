"""Health of the download log: outcomes, retries, broken URLs, copies, collisions, orphans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusmeter.functions import text as T
from corpusmeter.functions.names import base_name
from corpusmeter.operators.links import extract_links, filter_links, raw_urls
from corpusmeter.operators.versions import RECENCY, distinct_by_id, latest_per_key
from corpusmeter.plans.common import table
from corpusmeter.session import new_work_dir

ATTEMPT_COLUMNS = ["download_id", "run_id", "page_id", "url", "requested_at", "http_status", "error"]


def attempts(downloads: DataFrame, with_bytes: bool = False) -> DataFrame:
    """One row per attempt (copies dropped) without the body; ``n_bytes`` if asked."""
    cols = [F.col(c) for c in ATTEMPT_COLUMNS]
    if with_bytes:
        cols.append(T.byte_length("content").alias("n_bytes"))
    return distinct_by_id(downloads.select(*cols))


def fetch_outcomes_by_site_run(downloads: DataFrame, index_pages: DataFrame) -> DataFrame:
    """Per (run, site): attempts by outcome, distinct URLs and bytes of the good ones."""
    rows = attempts(downloads, with_bytes=True).join(index_pages.select("page_id", "site"), "page_id", "left")
    ok = F.col("http_status") == 200
    return rows.groupBy("run_id", "site").agg(
        F.count(F.lit(1)).cast("long").alias("attempts"),
        F.count_if(ok).cast("long").alias("ok"),
        F.count_if(F.col("http_status").isNotNull() & ~ok).cast("long").alias("error_status"),
        F.count_if(F.col("http_status").isNull()).cast("long").alias("no_response"),
        F.count_distinct("url").cast("long").alias("urls"),
        F.coalesce(F.sum(F.when(ok, F.col("n_bytes"))), F.lit(0)).cast("long").alias("ok_bytes"),
    )


def run_fetch_outcomes_by_site_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fetch_outcomes_by_site_run(table(spark, tables_dir, "downloads"), table(spark, tables_dir, "index_pages"))


def retry_outcomes(downloads: DataFrame) -> DataFrame:
    """Per (run, url): attempts, first request time, how the last attempt ended, any success."""
    rows = attempts(downloads)
    last = F.max_by(F.struct("http_status", "error"), F.struct(*RECENCY))
    return rows.groupBy("run_id", "url").agg(
        F.count(F.lit(1)).cast("long").alias("attempts"),
        F.min("requested_at").alias("first_requested_at"),
        last.alias("_last"),
        F.bool_or(F.coalesce(F.col("http_status") == 200, F.lit(False))).alias("succeeded"),
    ).select(
        "run_id", "url", "attempts", "first_requested_at",
        F.col("_last.http_status").alias("final_status"), F.col("_last.error").alias("final_error"), "succeeded",
    )


def run_retry_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retry_outcomes(table(spark, tables_dir, "downloads"))


def broken_download_urls(downloads: DataFrame) -> DataFrame:
    """URLs holding '://' more than once (an absolute link given the raw-host prefix)."""
    rows = attempts(downloads.where(F.size(F.split("url", "://", -1)) > 2))
    return rows.groupBy("url").agg(
        F.count(F.lit(1)).cast("long").alias("attempts"),
        F.count("http_status").cast("long").alias("responses"),
        F.count_distinct("run_id").cast("long").alias("runs"),
    )


def run_broken_download_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return broken_download_urls(table(spark, tables_dir, "downloads"))


BROKEN_DOWNLOAD_URLS_SQL = """
WITH a AS (SELECT DISTINCT download_id, run_id, url, http_status FROM downloads)
SELECT url, count(*)::BIGINT AS attempts, count(http_status)::BIGINT AS responses,
       count(DISTINCT run_id)::BIGINT AS runs
FROM a WHERE len(string_split(url, '://')) > 2 GROUP BY url
"""


def _fingerprint() -> F.Column:
    """Every column of a log row; the body enters as its length and SHA-256."""
    body = F.struct(T.byte_length("content").alias("n"), F.sha2(F.col("content"), 256).alias("h"))
    return F.struct(*[F.col(c) for c in ATTEMPT_COLUMNS], body.alias("body"))


def duplicate_download_rows(downloads: DataFrame) -> DataFrame:
    """Download ids written on more than one row, and whether all their copies agree.

    Rows are compared on every column, NULL equal to NULL; the body is
    compared through its length and SHA-256, so no body crosses the shuffle."""
    fp = downloads.select("download_id", _fingerprint().alias("fp"))
    return (
        fp.groupBy("download_id")
        .agg(F.count(F.lit(1)).cast("long").alias("copies"), F.min("fp").alias("_lo"), F.max("fp").alias("_hi"))
        .where(F.col("copies") > 1)
        .select("download_id", "copies", F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical"))
    )


def write_deduplicated_log(downloads: DataFrame, path: str) -> str:
    """The download log with one row per download id."""
    distinct_by_id(downloads).write.mode("overwrite").parquet(path)
    return path


def run_duplicate_download_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the log without its copies and report the copies."""
    downloads = table(spark, tables_dir, "downloads")
    write_deduplicated_log(downloads, new_work_dir(spark, "deduplicated_log"))
    return duplicate_download_rows(downloads)


DUPLICATE_DOWNLOAD_ROWS_SQL = """
SELECT download_id, count(*)::BIGINT AS copies, count(DISTINCT (run_id, page_id, url, requested_at, http_status, error, content)) = 1 AS identical
FROM downloads GROUP BY download_id HAVING count(*) > 1
"""


def name_collisions(downloads: DataFrame) -> DataFrame:
    """Per (run, file name) written by two or more URLs: the URLs and the one whose body stays."""
    rows = distinct_by_id(
        downloads.select("download_id", "run_id", "url", "requested_at", F.col("content").isNotNull().alias("has_body"))
    ).withColumn("file_name", base_name("url"))
    kept = F.max_by(F.col("url"), F.when(F.col("has_body"), F.struct(*RECENCY)))
    groups = rows.groupBy("run_id", "file_name").agg(
        F.count_distinct("url").cast("long").alias("n_urls"),
        F.array_sort(F.collect_set("url")).alias("urls"),
        kept.alias("kept_url"),
    )
    return groups.where(F.col("n_urls") >= 2)


def run_name_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return name_collisions(table(spark, tables_dir, "downloads"))


def expected_urls(index_pages: DataFrame, suffix: str = ".txt", remove: str = "/blob") -> DataFrame:
    """``(page_id, url)``: the raw-content URL of every text-file link of every page."""
    links = filter_links(extract_links(index_pages, ["page_id", "site"]), suffix)
    return raw_urls(links, F.concat(F.lit("https://raw."), F.col("site")), remove).select("page_id", "url").distinct()


def orphan_downloads(downloads: DataFrame, index_pages: DataFrame) -> DataFrame:
    """Attempts that do not trace back to a text-file link of the page they cite."""
    rows = attempts(downloads).select("download_id", "url", "page_id")
    pages = index_pages.select("page_id", F.col("html").isNull().alias("_no_html"))
    linked = expected_urls(index_pages).withColumn("_linked", F.lit(True))
    traced = rows.join(pages, "page_id", "left").join(linked, ["page_id", "url"], "left")
    reason = (
        F.when(F.col("page_id").isNull() | F.col("_no_html").isNull(), F.lit("no_page"))
        .when(F.col("_no_html"), F.lit("page_without_html"))
        .when(F.col("_linked").isNull(), F.lit("not_linked"))
    )
    return traced.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "download_id", "url", "page_id", "reason"
    )


def run_orphan_downloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orphan_downloads(table(spark, tables_dir, "downloads"), table(spark, tables_dir, "index_pages"))


FETCH_OUTCOMES_BY_SITE_RUN_SQL = """
WITH a AS (SELECT DISTINCT * FROM downloads)
SELECT a.run_id, p.site, count(*)::BIGINT AS attempts,
       count(*) FILTER (WHERE a.http_status = 200)::BIGINT AS ok,
       count(*) FILTER (WHERE a.http_status IS NOT NULL AND a.http_status <> 200)::BIGINT AS error_status,
       count(*) FILTER (WHERE a.http_status IS NULL)::BIGINT AS no_response,
       count(DISTINCT a.url)::BIGINT AS urls,
       coalesce(sum(octet_length(a.content)) FILTER (WHERE a.http_status = 200), 0)::BIGINT AS ok_bytes
FROM a LEFT JOIN index_pages p USING (page_id) GROUP BY a.run_id, p.site
"""

RETRY_OUTCOMES_SQL = """
WITH a AS (SELECT DISTINCT download_id, run_id, url, requested_at, http_status, error FROM downloads)
SELECT run_id, url, count(*)::BIGINT AS attempts, min(requested_at) AS first_requested_at,
       arg_max({'s': http_status, 'e': error}, (requested_at, download_id)).s AS final_status,
       arg_max({'s': http_status, 'e': error}, (requested_at, download_id)).e AS final_error,
       coalesce(bool_or(http_status = 200), false) AS succeeded
FROM a GROUP BY run_id, url
"""

NAME_COLLISIONS_SQL = """
WITH a AS (SELECT DISTINCT download_id, run_id, url, requested_at, content IS NOT NULL AS has_body,
                  regexp_extract(url, '[^/]*$') AS file_name FROM downloads)
SELECT run_id, file_name, count(DISTINCT url)::BIGINT AS n_urls, list_sort(list(DISTINCT url)) AS urls,
       arg_max(url, (requested_at, download_id)) FILTER (WHERE has_body) AS kept_url
FROM a GROUP BY run_id, file_name HAVING count(DISTINCT url) >= 2
"""

"""How the crawler treats its hosts, and which linked files it no longer gets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusmeter.operators.versions import distinct_by_id, latest_per_key
from corpusmeter.plans.common import table
from corpusmeter.plans.fetchlog import expected_urls


def crawl_politeness_by_site(index_pages: DataFrame, downloads: DataFrame) -> DataFrame:
    """Per host and UTC hour: requests, the busiest minute and the share of failures.

    Page fetches and download attempts both count.  Requests are summed per
    minute first, so a busy host reaches the second sum as 60 rows an hour."""
    files = distinct_by_id(downloads.select("download_id", "url", F.col("requested_at").alias("at"), "http_status"))
    requests = index_pages.select("url", F.col("fetched_at").alias("at"), "http_status").unionByName(files.drop("download_id"))
    scheme_end = F.instr("url", "://")
    host = F.when(scheme_end > 0, F.substring_index(F.substr(F.col("url"), scheme_end + 3), "/", 1))
    failed = F.coalesce(F.col("http_status") != 200, F.lit(True))
    minutes = requests.groupBy(host.alias("host"), F.floor(F.unix_seconds("at") / 60).alias("minute")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(failed).alias("failed"))
    return minutes.groupBy("host", F.timestamp_seconds(F.floor(F.col("minute") / 60) * 3600).alias("hour")).agg(
        F.sum("n").alias("requests"), F.max("n").alias("peak_per_minute"), (F.sum("failed") / F.sum("n")).alias("error_share"))


def run_crawl_politeness_by_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    return crawl_politeness_by_site(table(spark, tables_dir, "index_pages"), table(spark, tables_dir, "downloads"))


CRAWL_POLITENESS_BY_SITE_SQL = """
WITH r AS (
  SELECT url, fetched_at AS sent_at, http_status FROM index_pages
  UNION ALL
  SELECT url, requested_at, http_status FROM (SELECT DISTINCT download_id, url, requested_at, http_status FROM downloads)
), m AS (
  SELECT CASE WHEN contains(url, '://') THEN string_split(substr(url, instr(url, '://') + 3), '/')[1] END AS host,
         date_trunc('minute', sent_at) AS minute, count(*) AS n,
         count(*) FILTER (WHERE http_status IS NULL OR http_status <> 200) AS failed
  FROM r GROUP BY ALL
)
SELECT host, date_trunc('hour', minute) AS hour, sum(n)::BIGINT AS requests, max(n)::BIGINT AS peak_per_minute,
       sum(failed) / sum(n) AS error_share
FROM m GROUP BY host, date_trunc('hour', minute)
"""


def current_pages(index_pages: DataFrame) -> DataFrame:
    """``page_id`` of the latest good fetch of each page; a query part and one final slash do not tell pages apart."""
    page = F.regexp_replace(F.substring_index("url", "?", 1), "/$", "")
    good = index_pages.where((F.col("http_status") == 200) & F.col("html").isNotNull())
    return latest_per_key(good.select(page.alias("page"), "fetched_at", "page_id"), ["page"], ["page_id"], ["fetched_at", "page_id"]).select("page_id")


def stale_urls(index_pages: DataFrame, downloads: DataFrame, min_failed_runs: int = 1) -> DataFrame:
    """File URLs that their page still links and that have failed in the last ``min_failed_runs`` runs or more.

    Retries within a run count once.  Links are read where the pages lie; only
    their URLs are joined to the choice of current pages."""
    linked = expected_urls(index_pages).join(current_pages(index_pages), "page_id").select("url").distinct()
    good = (F.col("http_status") == 200) & F.col("content").isNotNull()
    runs = downloads.groupBy("url", "run_id").agg(F.bool_or(F.coalesce(good, F.lit(False))).alias("good"))
    per_url = runs.groupBy("url").agg(
        F.max(F.when(F.col("good"), F.col("run_id"))).alias("last_success_run"),
        F.collect_list(F.when(~F.col("good"), F.col("run_id"))).alias("failed"),  # one entry a run at most
        F.max("run_id").alias("last_run"))
    since = F.filter("failed", lambda run: F.col("last_success_run").isNull() | (run > F.col("last_success_run")))
    return (per_url.withColumn("failed_runs", F.size(since).cast("long")).where(F.col("failed_runs") >= min_failed_runs)
            .join(linked, "url").select("url", "last_success_run", "failed_runs", "last_run"))


def run_stale_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stale_urls(table(spark, tables_dir, "index_pages"), table(spark, tables_dir, "downloads"))

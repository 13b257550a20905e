"""Index pages: their links, link changes, the download manifest and fetch summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpusmeter.functions.html import anchor_hrefs
from corpusmeter.functions.names import base_name, page_key
from corpusmeter.operators.links import download_manifest as _download_manifest
from corpusmeter.operators.links import extract_links
from corpusmeter.plans.common import table


def page_links(index_pages: DataFrame) -> DataFrame:
    """Every anchor href of every page, in page order, duplicates kept."""
    return extract_links(index_pages).select("page_id", "pos", "href")


def run_page_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return page_links(table(spark, tables_dir, "index_pages"))


def page_link_counts(index_pages: DataFrame, suffix: str = ".txt") -> DataFrame:
    """Per page: anchors with an href, text-file links and their distinct names."""
    pages = index_pages.where(F.col("html").isNotNull()).select("page_id", "site", anchor_hrefs("html").alias("h"))
    txt = F.filter("h", lambda x: F.endswith(x, F.lit(suffix)))
    return pages.select(
        "page_id",
        "site",
        F.size("h").cast("long").alias("anchors"),
        F.size(txt).cast("long").alias("txt_links"),
        F.size(F.array_distinct(F.transform(txt, lambda x: base_name(x)))).cast("long").alias("distinct_txt_names"),
    )


def run_page_link_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return page_link_counts(table(spark, tables_dir, "index_pages"))


def download_manifest(index_pages: DataFrame) -> DataFrame:
    """The raw-content URL to download per file name; the last link for a name wins."""
    return _download_manifest(index_pages)


def run_download_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return download_manifest(table(spark, tables_dir, "index_pages"))


def page_fetch_summary(index_pages: DataFrame) -> DataFrame:
    """Index page fetches per site and HTTP status."""
    return index_pages.groupBy("site", "http_status").agg(
        F.count(F.lit(1)).cast("long").alias("pages"),
        F.count("html").cast("long").alias("with_html"),
        F.count_distinct("url").cast("long").alias("distinct_urls"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )


def run_page_fetch_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return page_fetch_summary(table(spark, tables_dir, "index_pages"))


PAGE_FETCH_SUMMARY_SQL = """
SELECT site, http_status, count(*)::BIGINT AS pages, count(html)::BIGINT AS with_html,
       count(DISTINCT url)::BIGINT AS distinct_urls, min(fetched_at) AS first_fetched_at,
       max(fetched_at) AS last_fetched_at
FROM index_pages GROUP BY site, http_status
"""


def page_link_changes(index_pages: DataFrame, suffix: str = ".txt") -> DataFrame:
    """Text-file links that appeared or disappeared between consecutive fetches of a page."""
    fetches = index_pages.where(F.col("html").isNotNull() & (F.col("http_status") == 200)).select(
        "page_id", "fetched_at", "html", page_key("url").alias("page_key")
    )
    w = Window.partitionBy("page_key").orderBy("fetched_at", "page_id")
    pairs = fetches.select(
        "page_key", F.lag("page_id").over(w).alias("from_page_id"), F.col("page_id").alias("to_page_id")
    ).where(F.col("from_page_id").isNotNull())
    links = (
        extract_links(fetches, ["page_id"])
        .where(F.endswith(F.col("href"), F.lit(suffix)))
        .select("page_id", "href")
        .distinct()
    )
    later = pairs.join(links.withColumnRenamed("page_id", "to_page_id"), "to_page_id").withColumn("_in_to", F.lit(True))
    earlier = pairs.join(links.withColumnRenamed("page_id", "from_page_id"), "from_page_id").withColumn(
        "_in_from", F.lit(True)
    )
    both = later.join(earlier, ["page_key", "from_page_id", "to_page_id", "href"], "full")
    change = F.when(F.col("_in_from").isNull(), F.lit("added")).when(F.col("_in_to").isNull(), F.lit("removed"))
    return both.withColumn("change", change).where(F.col("change").isNotNull()).select(
        "page_key", "from_page_id", "to_page_id", "href", "change"
    )


def run_page_link_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return page_link_changes(table(spark, tables_dir, "index_pages"))

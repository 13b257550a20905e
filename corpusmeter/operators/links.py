"""Links on index pages and the download manifest built from them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusmeter.functions.html import anchor_hrefs
from corpusmeter.functions.names import base_name, rewrite_url


def extract_links(pages: DataFrame, keys: list[str] | None = None, html_col: str = "html") -> DataFrame:
    """One row per href-bearing anchor, ``pos`` 0-based in page order, duplicates kept."""
    keys = keys or ["page_id"]
    return (
        pages.where(F.col(html_col).isNotNull())
        .select(*keys, F.posexplode(anchor_hrefs(html_col)).alias("pos", "href"))
        .withColumn("pos", F.col("pos").cast("int"))
    )


def filter_links(links: DataFrame, suffix: str = ".txt", href_col: str = "href") -> DataFrame:
    """Keep hrefs that end with ``suffix`` exactly (whole href, case-sensitive)."""
    return links.where(F.endswith(F.col(href_col), F.lit(suffix)))


def raw_urls(links: DataFrame, prefix, remove: str = "/blob") -> DataFrame:
    """Add ``url`` (prefixed, ``remove`` deleted) and its base ``file_name``."""
    return links.withColumn("url", rewrite_url("href", prefix, remove)).withColumn("file_name", base_name("url"))


def last_link_per_name(links: DataFrame, order: tuple = ("page_id", "pos")) -> DataFrame:
    """Of the URLs sharing a file name the last one (greatest ``order``) wins."""
    ordering = F.struct(*order)
    return links.groupBy("file_name").agg(F.max_by("url", ordering).alias("url"))


def download_manifest(
    pages: DataFrame,
    prefix=None,
    suffix: str = ".txt",
    remove: str = "/blob",
) -> DataFrame:
    """Index pages in, ``(file_name, url)`` out.

    ``prefix`` defaults to ``"https://raw." || site`` per page; give a string
    to use one prefix for every page."""
    links = filter_links(extract_links(pages, keys=["page_id", "site"] if prefix is None else ["page_id"]), suffix)
    pre = F.concat(F.lit("https://raw."), F.col("site")) if prefix is None else prefix
    return last_link_per_name(raw_urls(links, pre, remove)).select("file_name", "url")

"""What index pages promise against what was downloaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusmeter.functions import text as T
from corpusmeter.functions.addresses import resolved_address
from corpusmeter.functions.html import listed_files
from corpusmeter.functions.names import rewrite_url
from corpusmeter.operators.links import extract_links
from corpusmeter.operators.skew import cut
from corpusmeter.operators.versions import distinct_by_id, with_content
from corpusmeter.plans.common import table

TEXT_FILE = r"(?i)^[^?#]*\.txt(?:[?#]|\z)"
ROUNDING = 52  # bytes by which a size listed as 0.1 KB may differ from the file's


def _requested_url():
    """The URL at which the download job asks for a link of a site."""
    return rewrite_url("href", F.concat(F.lit("https://raw."), F.col("site"))).alias("url")


def missed_text_files(index_pages: DataFrame, downloads: DataFrame) -> DataFrame:
    """Text files that pages link but none of whose links was ever downloaded.

    A file is told by its full address, so links that are written differently
    count together.  Returns per ``address`` the ``pages`` that link it, the
    ``attempts`` to download it and the ``reason``: ``not_requested`` or ``failed``."""
    links = extract_links(index_pages, ["page_id", "site", F.col("url").alias("page")]).where(F.col("href").rlike(TEXT_FILE))
    links = cut(links.select("page_id", resolved_address("page", "href").alias("address"), _requested_url()).distinct())
    got = (F.col("http_status") == 200) & F.col("content").isNotNull()
    tries = downloads.select("url", "download_id", F.coalesce(got, F.lit(False)).alias("got")).distinct()
    tries = tries.groupBy("url").agg(F.count(F.lit(1)).alias("n"), F.bool_or("got").alias("got"))
    files = links.select("address", "url").distinct().join(tries, "url", "left").groupBy("address").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("attempts"), F.coalesce(F.bool_or("got"), F.lit(False)).alias("got"))
    pages = links.select("address", "page_id").distinct().groupBy("address").agg(F.count(F.lit(1)).alias("pages"))
    return files.where("NOT got").join(pages, "address").select(
        "address", "pages", "attempts", F.when(F.col("attempts") == 0, "not_requested").otherwise("failed").alias("reason"))


def run_missed_text_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return missed_text_files(table(spark, tables_dir, "index_pages"), table(spark, tables_dir, "downloads"))


def check_listed_sizes(index_pages: DataFrame, downloads: DataFrame) -> DataFrame:
    """Each download whose index page lists the file with a size, and whether its body has that size.

    ``verdict`` is ``error_page`` unless the status was 200, else ``equal``,
    ``shorter`` or ``longer``.  The size listed last on the page counts."""
    listed = index_pages.select("page_id", "site", F.posexplode(listed_files("html")).alias("pos", "file")).select("page_id", "site", "pos", "file.*")
    listed = listed.select("page_id", _requested_url(), "pos", "listed_kb").groupBy("page_id", "url").agg(F.max_by("listed_kb", "pos").alias("listed_kb"))
    bodies = distinct_by_id(with_content(downloads).select("download_id", "page_id", "url", "http_status", T.byte_length("content").alias("n_bytes")))
    more = F.col("n_bytes") - 1024 * F.col("listed_kb")
    verdict = (
        F.when(F.coalesce(F.col("http_status") != 200, F.lit(True)), "error_page")
        .when(F.abs(more) <= ROUNDING, "equal").when(more < 0, "shorter").otherwise("longer")
    )
    return bodies.join(listed, ["page_id", "url"]).select("download_id", "url", "listed_kb", "n_bytes", verdict.alias("verdict"))


def run_check_listed_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return check_listed_sizes(table(spark, tables_dir, "index_pages"), table(spark, tables_dir, "downloads"))

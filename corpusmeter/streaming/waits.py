"""How long files take from the first page that links them to their first download, kept up to date from both logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from corpusmeter.operators.links import extract_links, filter_links, raw_urls
from corpusmeter.operators.skew import cut
from corpusmeter.session import new_work_dir
from corpusmeter.streaming.jobs import AVAILABLE_NOW, RESULT_BUCKETS, _finish
from corpusmeter.streaming.sources import downloads_stream, index_pages_stream
from corpusmeter.streaming.tables import bucket_of, in_partitions, merge_partitions, stored_table

WAITS_TABLE = "url string, first_seen_at timestamp, first_file_at timestamp, wait_seconds double, failed_attempts long"


def _events(pages: DataFrame, downloads: DataFrame) -> DataFrame:
    """Links (without a ``download_id``) and attempts, as rows of one kind."""
    links = raw_urls(filter_links(extract_links(pages, ["site", "fetched_at"])), F.concat(F.lit("https://raw."), F.col("site")))
    links = links.select("url", F.lit(None).cast("long").alias("download_id"), F.col("fetched_at").alias("at"), F.lit(False).alias("got"))
    got = F.coalesce((F.col("http_status") == 200) & F.col("content").isNotNull(), F.lit(False))
    return links.unionByName(downloads.select("url", "download_id", F.col("requested_at").alias("at"), got.alias("got")))


def _first_of_each(events: DataFrame) -> DataFrame:
    """One row per attempt, and per URL the first page that links it."""
    return events.groupBy("url", "bucket", "download_id").agg(F.min("at").alias("at"), F.bool_or("got").alias("got"))


def waiting_times(events: DataFrame) -> DataFrame:
    """Per linked URL: when it was first linked and first downloaded after that, and how many attempts failed in between."""
    seen = events.where("download_id IS NULL").select("url", "bucket", F.col("at").alias("first_seen_at"))
    tries = events.where("download_id IS NOT NULL").select("url", "at", "got")
    after = seen.join(tries.withColumnRenamed("url", "_url"), (F.col("url") == F.col("_url")) & (F.col("at") >= F.col("first_seen_at")), "left")
    files = after.where("got").groupBy("url").agg(F.min("at").alias("first_file_at"))
    counted = after.join(files, "url", "left").groupBy("url", "bucket", "first_seen_at", "first_file_at").agg(
        F.count_if(F.col("at").isNotNull() & (F.col("first_file_at").isNull() | (F.col("at") < F.col("first_file_at")))).alias("failed_attempts"))
    wait = (F.unix_micros("first_file_at") - F.unix_micros("first_seen_at")) / 1e6
    return counted.select("url", "first_seen_at", "first_file_at", wait.alias("wait_seconds"), "failed_attempts", "bucket")


def start_link_to_file(pages: DataFrame, downloads: DataFrame, facts_path: str, out_path: str, checkpoint: str, trigger=AVAILABLE_NOW) -> StreamingQuery:
    """Keep the waiting time of every linked text file up to date at ``out_path``.

    ``facts_path`` holds the attempts and first links seen so far, without
    bodies.  A batch adds its own and computes the URLs it touches anew, so
    rows may come late, repeatedly or in any order, and a batch may be replayed."""

    def merge(batch: DataFrame, _epoch: int) -> None:
        batch = cut(batch)  # pages are parsed once
        merge_partitions(batch, facts_path, ["url"], "bucket", combine=lambda stored, new: _first_of_each(stored.select(new.columns).unionByName(new)))
        facts = stored_table(batch.sparkSession, facts_path)
        if facts is None:  # an empty batch
            return
        touched = in_partitions(facts, batch, "bucket").join(batch.select("url").distinct(), "url", "left_semi")
        merge_partitions(waiting_times(touched), out_path, ["url"], "bucket")

    events = _events(pages, downloads).withColumn("bucket", bucket_of("url", RESULT_BUCKETS))
    return events.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint).trigger(**trigger).start()


def read_waits(spark: SparkSession, out_path: str) -> DataFrame:
    """The result table; without rows if no page has linked a text file so far."""
    stored = stored_table(spark, out_path)
    empty = spark.createDataFrame([], WAITS_TABLE)
    return empty if stored is None else stored.select(empty.columns)


def run_stream_link_to_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = new_work_dir(spark, "stream_link_to_file")
    pages, downloads = index_pages_stream(spark, f"{tables_dir}/index_pages.parquet"), downloads_stream(spark, f"{tables_dir}/downloads.parquet")
    _finish(start_link_to_file(pages, downloads, f"{work}/facts", f"{work}/out", f"{work}/checkpoint"))
    return read_waits(spark, f"{work}/out")

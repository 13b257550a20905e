"""The streaming jobs.

Every ``start_*`` function starts a query and returns it; ``trigger`` is
passed to ``writeStream.trigger`` (``{"availableNow": True}`` processes what
is there and stops, ``{"processingTime": "1 minute"}`` keeps running).  The
``run_*`` functions run a job over a tables folder once and return its
result table, each in a fresh folder under the checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from corpusmeter.functions import text as T
from corpusmeter.functions.dates import run_date
from corpusmeter.functions.names import base_name, url_host
from corpusmeter.operators.links import extract_links, filter_links, raw_urls
from corpusmeter.plans.common import DEFAULT_AS_OF
from corpusmeter.session import new_work_dir
from corpusmeter.streaming.sources import downloads_stream, index_pages_stream
from corpusmeter.streaming.tables import append_new, bucket_of, in_partitions, merge_partitions, stored_table

# Hourly windows stay open this long for late rows.
WINDOW_DELAY = "7 days"
RESULT_BUCKETS = 16
AVAILABLE_NOW = {"availableNow": True}


def _finish(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# --- append-only outputs ------------------------------------------------------------------

def _start_append(stream: DataFrame, rows, out_path: str, checkpoint: str, trigger) -> StreamingQuery:
    """Append ``rows(batch)`` of every batch, one row per attempt id, however late it comes."""

    def append(batch: DataFrame, _epoch: int) -> None:
        append_new(rows(batch), out_path, "download_id", "requested_at")

    return stream.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint).trigger(**trigger).start()


def start_dedup_downloads(stream: DataFrame, out_path: str, checkpoint: str, trigger=AVAILABLE_NOW) -> StreamingQuery:
    """One row per attempt id, copies dropped, written append-only."""
    return _start_append(stream, lambda batch: batch, out_path, checkpoint, trigger)


def run_stream_dedup_downloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = new_work_dir(spark, "stream_dedup_downloads")
    _finish(start_dedup_downloads(downloads_stream(spark, f"{tables_dir}/downloads.parquet"), f"{work}/out", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/out").select(
        "download_id", "run_id", "page_id", "url", "requested_at", "http_status", "error", "content"
    )


def body_profiles(downloads: DataFrame, as_of=None) -> DataFrame:
    """The profile of each stored body, with its request time."""
    w = T.words(T.decode_utf8("content"))
    return downloads.where(F.col("content").isNotNull()).select(
        "download_id",
        "requested_at",
        base_name("url").alias("file_name"),
        T.char_length(T.decode_utf8("content")).alias("file_size"),
        T.word_count(w).alias("word_count"),
        T.unique_word_count(w).alias("unique_word"),
        run_date(as_of).alias("today_date"),
    )


def start_file_profile(stream: DataFrame, out_path: str, checkpoint: str, as_of=None, trigger=AVAILABLE_NOW) -> StreamingQuery:
    """The per-file profile of each new stored body, appended to a table of days."""
    return _start_append(stream, lambda batch: body_profiles(batch, as_of), out_path, checkpoint, trigger)


def run_stream_file_profile(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    work = new_work_dir(spark, "stream_file_profile")
    stream = downloads_stream(spark, f"{tables_dir}/downloads.parquet")
    _finish(start_file_profile(stream, f"{work}/out", f"{work}/checkpoint", as_of))
    return spark.read.parquet(f"{work}/out").select(
        "download_id", "file_name", "file_size", "word_count", "unique_word", "today_date"
    )


# --- tables updated in place --------------------------------------------------------------

HOURLY_COLUMNS = ["window_start", "host", "attempts", "failures"]


def start_fetch_errors_hourly(stream: DataFrame, out_path: str, checkpoint: str, trigger=AVAILABLE_NOW) -> StreamingQuery:
    """Hourly attempts and failures per host; windows stay open for late rows.

    The aggregate runs in update mode and every batch's changed windows are
    merged into the result table, partitioned by the window's day."""
    attempts = (
        stream.withWatermark("requested_at", WINDOW_DELAY)
        .dropDuplicatesWithinWatermark(["download_id"])
        .select(
            F.window("requested_at", "1 hour").alias("w"),
            url_host("url").alias("host"),
            F.coalesce(F.col("http_status") != 200, F.lit(True)).alias("failed"),
        )
    )
    hourly = attempts.groupBy("w", "host").agg(
        F.count(F.lit(1)).cast("long").alias("attempts"), F.count_if("failed").cast("long").alias("failures")
    )

    def merge(batch: DataFrame, _epoch: int) -> None:
        rows = batch.select(F.col("w.start").alias("window_start"), "host", "attempts", "failures").withColumn(
            "day", F.date_from_unix_date(F.floor(F.unix_seconds("window_start") / 86_400).cast("int"))
        )
        merge_partitions(rows, out_path, ["window_start", "host"], "day")

    return (
        hourly.writeStream.outputMode("update")
        .foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def run_stream_fetch_errors_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = new_work_dir(spark, "stream_fetch_errors_hourly")
    _finish(start_fetch_errors_hourly(downloads_stream(spark, f"{tables_dir}/downloads.parquet"), f"{work}/out", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/out").select(*HOURLY_COLUMNS)


RUN_BYTES_COLUMNS = ["run_id", "files", "urls", "total_bytes"]


def start_corpus_bytes_per_run(
    stream: DataFrame, facts_path: str, out_path: str, checkpoint: str, trigger=AVAILABLE_NOW
) -> StreamingQuery:
    """Running size of each run's successful corpus, updated in place per run.

    Each batch appends its new successful attempts to a fact table
    partitioned by run (ids already stored are skipped, so a replayed batch
    adds nothing), then recounts only the runs the batch touched."""

    def merge(batch: DataFrame, _epoch: int) -> None:
        good = batch.where((F.col("http_status") == 200) & F.col("content").isNotNull()).select(
            "run_id", "download_id", "url", T.byte_length("content").alias("n_bytes")
        ).dropDuplicates(["download_id"])

        def add_new(stored: DataFrame, new: DataFrame) -> DataFrame:
            return stored.unionByName(new.join(stored.select("download_id"), "download_id", "left_anti"))

        merge_partitions(good, facts_path, ["download_id"], "run_id", combine=add_new)
        facts = stored_table(batch.sparkSession, facts_path)
        if facts is None:  # no successful attempt so far
            return
        facts = in_partitions(facts, good, "run_id")
        per_run = facts.groupBy("run_id").agg(
            F.count(F.lit(1)).cast("long").alias("files"),
            F.count_distinct("url").cast("long").alias("urls"),
            F.sum("n_bytes").cast("long").alias("total_bytes"),
        )
        merge_partitions(per_run, out_path, ["run_id"], "run_id")

    return stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint).trigger(**trigger).start()


def run_stream_corpus_bytes_per_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = new_work_dir(spark, "stream_corpus_bytes_per_run")
    stream = downloads_stream(spark, f"{tables_dir}/downloads.parquet")
    _finish(start_corpus_bytes_per_run(stream, f"{work}/facts", f"{work}/out", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/out").select(F.col("run_id").cast("long"), *RUN_BYTES_COLUMNS[1:])


NEW_LINK_COLUMNS = ["url", "file_name", "first_page_id", "first_seen_at"]


def start_new_links(pages: DataFrame, out_path: str, checkpoint: str, trigger=AVAILABLE_NOW) -> StreamingQuery:
    """Each text-file URL once, with the earliest (fetch time, page) that revealed it.

    Pages may arrive out of order, so a URL already stored is replaced when a
    later batch brings an earlier page."""

    def merge(batch: DataFrame, _epoch: int) -> None:
        links = filter_links(extract_links(batch, ["page_id", "site", "fetched_at"]))
        urls = raw_urls(links, F.concat(F.lit("https://raw."), F.col("site")))
        first = urls.groupBy("url").agg(F.min(F.struct("fetched_at", "page_id")).alias("f")).select(
            "url",
            base_name("url").alias("file_name"),
            F.col("f.page_id").alias("first_page_id"),
            F.col("f.fetched_at").alias("first_seen_at"),
            bucket_of("url", RESULT_BUCKETS).alias("bucket"),
        )

        def earliest(stored: DataFrame, new: DataFrame) -> DataFrame:
            both = stored.unionByName(new)
            best = both.groupBy("url", "bucket").agg(
                F.min(F.struct("first_seen_at", "first_page_id", "file_name")).alias("b")
            )
            return best.select("url", "b.file_name", "b.first_page_id", "b.first_seen_at", "bucket")

        merge_partitions(first, out_path, ["url"], "bucket", combine=earliest)

    return pages.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint).trigger(**trigger).start()


def run_stream_new_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = new_work_dir(spark, "stream_new_links")
    _finish(start_new_links(index_pages_stream(spark, f"{tables_dir}/index_pages.parquet"), f"{work}/out", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/out").select(*NEW_LINK_COLUMNS)


# --- late rows ----------------------------------------------------------------------------

LATE_COLUMNS = ["download_id", "run_id", "url", "requested_at", "watermark", "batch_id"]


def start_late_rows(stream: DataFrame, late_path: str, state_path: str, checkpoint: str,
                    delay: str = "1 day", trigger=AVAILABLE_NOW) -> StreamingQuery:
    """Report rows whose request time is behind the event-time watermark when they arrive.

    The watermark of a batch is the latest request time of all earlier
    batches minus ``delay``, as in Spark's own event-time handling.  It is
    kept in a one-row table; late rows are appended with the watermark they
    missed instead of being dropped."""

    def handle(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        state = stored_table(spark, state_path)
        prior = None if state is None else state.where(F.col("batch_id") < epoch).agg(F.max("max_event")).first()[0]
        rows = batch.select("download_id", "run_id", "url", "requested_at").dropDuplicates(["download_id"])
        if prior is not None:
            mark = F.lit(prior) - F.expr(f"INTERVAL {delay}")
            late = rows.where(F.col("requested_at") < mark).withColumn("watermark", mark).withColumn(
                "batch_id", F.lit(epoch).cast("long")
            )
            merge_partitions(late, late_path, ["download_id"], "batch_id")
        latest = batch.agg(F.max("requested_at").alias("m")).first()[0]
        top = latest if prior is None or (latest is not None and latest > prior) else prior
        state_row = spark.createDataFrame([(epoch, top)], "batch_id long, max_event timestamp")
        merge_partitions(state_row, state_path, ["batch_id"], "batch_id")

    return stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint).trigger(**trigger).start()


# --- check statements (DuckDB) --------------------------------------------------------------

STREAM_FILE_PROFILE_SQL = """
WITH bodies AS (SELECT DISTINCT download_id, url, decode(content) AS text FROM downloads WHERE content IS NOT NULL),
w AS (SELECT download_id, list_filter(regexp_split_to_array(text, '[ \\n]'), lambda x: x <> '') AS ws FROM bodies)
SELECT b.download_id, regexp_extract(b.url, '[^/]*$') AS file_name, CAST(length(b.text) AS BIGINT) AS file_size,
       CAST(nullif(len(w.ws), 0) AS BIGINT) AS word_count, CAST(nullif(len(list_distinct(w.ws)), 0) AS BIGINT) AS unique_word,
       DATE '2024-01-01' AS today_date
FROM bodies b JOIN w USING (download_id)
"""

STREAM_DEDUP_DOWNLOADS_SQL = "SELECT DISTINCT * FROM downloads"

STREAM_FETCH_ERRORS_HOURLY_SQL = """
WITH a AS (SELECT DISTINCT download_id, url, requested_at, http_status FROM downloads)
SELECT time_bucket(INTERVAL 1 HOUR, requested_at) AS window_start,
       CASE WHEN strpos(url, '://') > 0 THEN split_part(substr(url, strpos(url, '://') + 3), '/', 1) END AS host,
       count(*)::BIGINT AS attempts, count(*) FILTER (WHERE http_status IS NULL OR http_status <> 200)::BIGINT AS failures
FROM a GROUP BY ALL
"""

STREAM_CORPUS_BYTES_PER_RUN_SQL = """
WITH a AS (SELECT DISTINCT download_id, run_id, url, octet_length(content) AS n FROM downloads
           WHERE http_status = 200 AND content IS NOT NULL)
SELECT run_id, count(*)::BIGINT AS files, count(DISTINCT url)::BIGINT AS urls, sum(n)::BIGINT AS total_bytes
FROM a GROUP BY run_id
"""

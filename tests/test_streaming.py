"""Streams stopped and restarted over a growing folder give the batch result, once."""

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from corpusmeter.plans.profile import file_profile
from corpusmeter.sources.tables import read_table
from corpusmeter.streaming.jobs import (
    start_corpus_bytes_per_run,
    start_dedup_downloads,
    start_file_profile,
    start_new_links,
)
from corpusmeter.streaming.sources import downloads_stream, index_pages_stream


def _finish(q):
    q.awaitTermination()
    assert q.exception() is None


def _split(df, folder, parts, key):
    """Write the table as ``parts`` files by position of ``key`` (arrival order)."""
    rows = df.withColumn("_k", F.ntile(parts).over(Window.orderBy(key)))
    for k in range(1, parts + 1):
        rows.where(F.col("_k") == k).drop("_k").coalesce(1).write.parquet(os.path.join(folder, f"part={k:03d}"))


def test_file_profile_stream_resumes_without_loss_or_repeats(spark, sf001, work_dir):
    # files arrive in request-time order, as the fetch log is written
    log = read_table(spark, sf001, "downloads")
    # copies of every tenth row arrive again in the last file, to be ignored
    repeated = log.where(F.col("download_id") % 10 == 0)
    src = os.path.join(work_dir, "src")
    _split(log, os.path.join(work_dir, "first"), 2, "requested_at")
    os.makedirs(src)
    out, ck = os.path.join(work_dir, "out"), os.path.join(work_dir, "ck")
    os.rename(os.path.join(work_dir, "first", "part=001"), os.path.join(src, "part=001"))
    _finish(start_file_profile(downloads_stream(spark, f"{src}/*/*.parquet"), out, ck, "2024-01-01"))
    os.rename(os.path.join(work_dir, "first", "part=002"), os.path.join(src, "part=002"))
    repeated.coalesce(1).write.parquet(os.path.join(src, "part=003"))
    _finish(start_file_profile(downloads_stream(spark, f"{src}/*/*.parquet"), out, ck, "2024-01-01"))
    columns = ["download_id", "file_name", "file_size", "word_count", "unique_word", "today_date"]
    got = sorted(tuple(r) for r in spark.read.parquet(out).select(*columns).collect())
    want = sorted(tuple(r) for r in file_profile(log, "2024-01-01").collect())
    assert got == want


def test_bytes_per_run_and_dedup_streams(spark, sf001, work_dir):
    log = read_table(spark, sf001, "downloads")
    src = os.path.join(work_dir, "src")
    _split(log, src, 3, "requested_at")
    log.limit(20).coalesce(1).write.parquet(os.path.join(src, "part=009"))
    stream = downloads_stream(spark, f"{src}/*/*.parquet", max_files_per_trigger=1)
    _finish(start_corpus_bytes_per_run(stream, f"{work_dir}/facts", f"{work_dir}/out", f"{work_dir}/ck"))
    got = sorted(tuple(r) for r in spark.read.parquet(f"{work_dir}/out").select("run_id", "files", "urls", "total_bytes").collect())
    good = log.where((F.col("http_status") == 200) & F.col("content").isNotNull()).dropDuplicates(["download_id"])
    want = sorted(tuple(r) for r in good.groupBy("run_id").agg(
        F.count(F.lit(1)), F.count_distinct("url"), F.sum(F.octet_length("content")).cast("long")).collect())
    assert got == want
    dstream = downloads_stream(spark, f"{src}/*/*.parquet", max_files_per_trigger=1)
    _finish(start_dedup_downloads(dstream, f"{work_dir}/dedup", f"{work_dir}/ck2"))
    dedup = spark.read.parquet(f"{work_dir}/dedup")
    assert dedup.count() == dedup.select("download_id").distinct().count() == log.select("download_id").distinct().count()


def test_new_links_stream_keeps_earliest_page(spark, sf001, work_dir):
    pages = read_table(spark, sf001, "index_pages")
    src = os.path.join(work_dir, "src")
    # later fetches arrive first, so the merge must move URLs back to earlier pages
    _split(pages.withColumn("_neg", -F.unix_micros("fetched_at")), src, 3, "_neg")
    stream = index_pages_stream(spark, f"{src}/*/*.parquet", max_files_per_trigger=1)
    _finish(start_new_links(stream, f"{work_dir}/out", f"{work_dir}/ck"))
    got = {r.url: (r.first_page_id, r.first_seen_at) for r in spark.read.parquet(f"{work_dir}/out").collect()}
    from corpusmeter.plans.fetchlog import expected_urls

    exp = expected_urls(pages).join(pages.select("page_id", "fetched_at"), "page_id")
    want = {r.url: (r.f.page_id, r.f.fetched_at) for r in exp.groupBy("url").agg(F.min(F.struct("fetched_at", "page_id")).alias("f")).collect()}
    assert got == want


def test_rows_that_come_two_months_late_are_kept_once(spark, sf001, work_dir):
    log = read_table(spark, sf001, "downloads").where("content IS NOT NULL").limit(30)
    src = os.path.join(work_dir, "src")
    log.withColumn("requested_at", F.expr("timestamp'2026-06-01'")).coalesce(1).write.parquet(f"{src}/part=001")
    late = log.limit(5).withColumns({"download_id": F.col("download_id") + 10**9, "requested_at": F.expr("timestamp'2026-04-01'")})
    late.coalesce(1).write.parquet(f"{src}/part=002")
    late.coalesce(1).write.parquet(f"{src}/part=003")
    stream = downloads_stream(spark, f"{src}/*/*.parquet", max_files_per_trigger=1)
    _finish(start_file_profile(stream, f"{work_dir}/out", f"{work_dir}/ck", "2024-01-01"))
    ids = [r.download_id for r in spark.read.parquet(f"{work_dir}/out").collect()]
    assert len(ids) == len(set(ids)) == log.select("download_id").distinct().count() + late.select("download_id").distinct().count()


def test_bytes_per_run_starts_with_a_batch_of_failures(spark, sf001, work_dir):
    log = read_table(spark, sf001, "downloads")
    src = os.path.join(work_dir, "src")
    log.where("http_status != 200").coalesce(1).write.parquet(f"{src}/part=001")
    log.where("http_status = 200").coalesce(1).write.parquet(f"{src}/part=002")
    stream = downloads_stream(spark, f"{src}/*/*.parquet", max_files_per_trigger=1)
    _finish(start_corpus_bytes_per_run(stream, f"{work_dir}/facts", f"{work_dir}/out", f"{work_dir}/ck"))
    assert spark.read.parquet(f"{work_dir}/out").count() == log.where("http_status = 200 AND content IS NOT NULL").select("run_id").distinct().count()

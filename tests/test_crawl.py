"""Stale links and the content store on small tables made up for these tests."""

import datetime as dt

from corpusmeter.plans import bodies, crawl

DAY = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
LOG = "download_id long, run_id long, url string, requested_at timestamp, http_status int, content binary"


def log(spark, rows):
    return spark.createDataFrame([(i, run, url, DAY + dt.timedelta(days=run, seconds=i), status, body) for i, run, url, status, body in rows], LOG)


def test_stale_urls_counts_failed_runs_since_the_last_success(spark):
    page = '<a href="/o/r/blob/m/a.txt"></a><a href="/o/r/blob/m/b.txt"></a><a href="/o/r/blob/m/c.txt"></a>'
    old = page + '<a href="/o/r/blob/m/gone.txt"></a>'
    pages = spark.createDataFrame(
        [(1, "s.test", "https://s.test/o/r/", DAY, 200, old), (2, "s.test", "https://s.test/o/r?tab=files", DAY + dt.timedelta(days=1), 200, page),
         (3, "s.test", "https://s.test/o/r", DAY + dt.timedelta(days=2), 503, "busy")],
        "page_id long, site string, url string, fetched_at timestamp, http_status int, html string")
    url = "https://raw.s.test/o/r/m/%s.txt"
    downloads = log(spark, [
        (1, 1, url % "a", 200, b"x"), (2, 2, url % "a", 503, b"busy"), (3, 2, url % "a", None, None), (4, 3, url % "a", 404, b""),
        (5, 1, url % "b", 404, b""), (6, 2, url % "b", 200, b"x"), (7, 1, url % "c", None, None), (8, 1, url % "gone", 404, b"")])
    got = {tuple(r) for r in crawl.stale_urls(pages, downloads).collect()}
    assert got == {(url % "a", 1, 2, 3), (url % "c", None, 1, 1)}
    assert [r.url for r in crawl.stale_urls(pages, downloads, 2).collect()] == [url % "a"]


def test_content_store_gives_back_the_log_and_stores_only_new_bodies(spark, work_dir):
    first = [(1, 1, "u/a", 200, b"x"), (1, 1, "u/a", 200, b"x"), (2, 1, "u/b", 200, b"\xff"), (3, 1, "u/c", None, None)]
    later = [(4, 2, "u/a", 200, b"x"), (5, 2, "u/b", 404, b"")]
    for rows in (later, first, first + later):
        bodies.add_to_content_store(log(spark, rows), work_dir)
    assert spark.read.parquet(f"{work_dir}/bodies").count() == 3
    assert bodies.damaged_bodies(spark, work_dir).isEmpty()
    back = bodies.read_stored_log(spark, work_dir).select("download_id", "url", "content").collect()
    assert sorted((r[0], r[1], r[2] and bytes(r[2]) or r[2]) for r in back) == sorted({(r[0], r[2], r[4]) for r in first + later})


def test_repaired_folder_holds_the_last_good_body(spark, work_dir):
    downloads = log(spark, [(1, 1, "u/a", 200, b"good"), (2, 2, "v/a", 404, b"page"), (3, 1, "u/b", 200, b""), (4, 1, "u/c", 500, b"page")])
    folder = bodies.folder_bodies(downloads)
    bodies.write_repaired_folder(downloads, folder, f"{work_dir}/out")
    assert {(r[0], bytes(r[1])) for r in spark.read.parquet(f"{work_dir}/out").collect()} == {("a", b"good"), ("b", b"")}
    assert {r.file_name: r.good_download_id for r in bodies.overwritten_files(folder).collect()} == {"a": 1, "c": None}

"""Line changes, backfilled runs and waiting times over small logs made up for the tests."""

import datetime as dt
import glob
import random
from collections import Counter

import pyarrow.parquet as pq

from corpusmeter.operators.ranking import with_previous
from corpusmeter.plans.backfill import backfill_run_profiles
from corpusmeter.plans.changes import file_line_changes
from corpusmeter.streaming.sources import INDEX_PAGES_SCHEMA, downloads_stream, index_pages_stream
from corpusmeter.streaming.waits import read_waits, start_link_to_file
from tests.fixtures import DOWNLOADS_SCHEMA, T0


def at(minutes: int) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def test_previous_row_of_each_group(spark):
    draw = random.Random(3)
    rows = [(draw.choice("aab"), i) for i in range(200)]
    got = with_previous(spark.createDataFrame(rows, "k string, i long").repartition(7), ["k"], ["i"], ["i"])
    want = {(k, a, b) for k in "ab" for a, b in zip([i for x, i in rows if x == k], [i for x, i in rows if x == k][1:])}
    assert {(r.k, r.previous.i, r.i) for r in got.collect()} == want


def test_line_changes_against_counting(spark):
    draw = random.Random(4)
    rows = [(i, 1, 1, draw.choice("uv"), at(draw.randrange(9)), draw.choice([200, 200, 200, 404, None]), None,
             draw.choice([None, b"", *["\n".join(draw.choices(["a", "A", "é", "a\r", ""], k=draw.randrange(1, 5))).encode() for _ in range(5)], b"a\xff"])) for i in range(60)]
    want = set()
    for url in "uv":
        good = sorted((r[4], r[0], Counter(r[7].decode("utf-8", "replace").split("\n"))) for r in rows if r[3] == url and r[5] == 200 and r[7] is not None)
        for (_, a, before), (_, b, after) in zip(good, good[1:]):
            want |= {(url, a, b, line, before[line], after[line]) for line in before | after if before[line] != after[line]}
    log = spark.createDataFrame(rows + rows[::2] + rows[::4], DOWNLOADS_SCHEMA)
    got = [tuple(r) for r in file_line_changes(log).collect()]
    assert len(got) == len(want) and set(got) == want
    assert file_line_changes(log.where("false")).collect() == []


def test_backfilled_tables(spark, tmp_path):
    def row(i, run, name, body):
        return i, run, 1, f"https://x/{name}", at(i), 200, None, body

    log = [row(1, 1, "f_10.txt", b"a b"), row(2, 1, "f_2.txt", b""), row(3, 3, "f_2.txt", b"long text"), row(4, 3, "notes.txt", b"x"), row(5, 3, "f_1.txt", None)]
    steps = spark.createDataFrame([(r, dt.datetime(2026, 1, 2, 3), "EST", 10) for r in (0, 1, 2, 3)], "run_id long, started_at timestamp, time_zone string, min_bytes long")
    out = str(tmp_path / "out")
    # With a low minimum all runs but the first pass; the rerun with the runs' own minimum leaves only the last.
    first = backfill_run_profiles(spark.createDataFrame(log + log[:1], DOWNLOADS_SCHEMA), steps, out, min_bytes=1)
    assert sorted((r.run_id, r.files, r.total_bytes, r.total_words, r.passed) for r in first.collect()) == [
        (0, 0, 0, 0, False), (1, 2, 3, 2, True), (2, 2, 3, 2, True), (3, 3, 13, 5, True)]
    assert {r.run_id for r in spark.read.parquet(f"{out}/digests").collect()} == {1, 2, 3}
    again = backfill_run_profiles(spark.createDataFrame(log, DOWNLOADS_SCHEMA), steps, out)
    assert [r.run_id for r in again.where("passed").collect()] == [3]
    assert {str(r.today_date) for r in again.collect()} == {"2026-01-01"}
    names = [r["file_name"] for part in sorted(glob.glob(f"{out}/profiles/run_id=3/*.parquet")) for r in pq.ParquetFile(part).read().to_pylist()]
    assert names == ["notes.txt", "f_2.txt", "f_10.txt"]
    assert len(glob.glob(f"{out}/*/run_id=*")) == 2 and spark.read.parquet(f"{out}/digests").count() == 3


def test_waiting_times_do_not_depend_on_arrival(spark, tmp_path):
    def page(i, minute, *names):
        return i, "s", "https://s/", at(minute), 200, "".join(f'<a href="/{n}">x</a>' for n in names)

    def attempt(i, minute, name, status):
        return i, 1, 1, f"https://raw.s/{name}", at(minute), status, None, b"x"

    pages = [page(1, 10, "a.txt", "b.txt"), page(2, 5, "a.txt"), page(3, 20, "c.txt", "d.TXT")]
    log = [attempt(1, 4, "a.txt", 200), attempt(2, 6, "a.txt", 404), attempt(3, 7, "a.txt", None), attempt(4, 8, "a.txt", 200), attempt(5, 9, "a.txt", 404),
           attempt(6, 11, "b.txt", 500), attempt(7, 1, "z.txt", 200)]
    want = {"a.txt": (at(5), at(8), 180.0, 2), "b.txt": (at(10), None, None, 1), "c.txt": (at(20), None, None, 0)}
    folders = {name: str(tmp_path / name) for name in ("pages", "log", "facts", "out", "checkpoint")}

    def run(new_pages, new_rows):
        spark.createDataFrame(new_pages, INDEX_PAGES_SCHEMA).coalesce(1).write.mode("append").parquet(folders["pages"])
        spark.createDataFrame(new_rows, DOWNLOADS_SCHEMA).coalesce(1).write.mode("append").parquet(folders["log"])
        streams = index_pages_stream(spark, folders["pages"]), downloads_stream(spark, folders["log"])
        start_link_to_file(*streams, folders["facts"], folders["out"], folders["checkpoint"]).awaitTermination()
        return {r.url.rsplit("/")[-1]: tuple(r)[1:] for r in read_waits(spark, folders["out"]).collect()}

    assert run([], log[3:]) == {}
    assert run(pages[:1], log[:1])["a.txt"] == (at(10), None, None, 0)
    assert run(pages[1:] + pages[:1], log[1:4]) == want

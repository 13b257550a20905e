import glob
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from corpusmeter.plans.profile import text_file_profile
from corpusmeter.sources.fetch import fetch_urls
from corpusmeter.sources.files import list_files, read_text_files
from corpusmeter.sources.sinks import write_ordered_parquet, write_partitioned
from corpusmeter.operators.ranking import order_by_file_number
from corpusmeter.functions.names import file_number
from tests.fixtures import CORPUS


def _stage(folder):
    for name, content, *_ in CORPUS:
        with open(os.path.join(folder, name), "wb") as f:
            f.write(content)
    deep = os.path.join(folder, "a", "b")
    os.makedirs(deep)
    os.replace(os.path.join(folder, "f_6.txt"), os.path.join(deep, "f_6.txt"))


def test_read_text_files_keeps_empty_files_and_names(spark, work_dir):
    _stage(work_dir)
    files = read_text_files(spark, f"{work_dir}/*.txt")
    got = {r.file_name: r.text for r in files.collect()}
    assert got["f_1.txt"] == ""
    assert got["my file+11.txt"] == "x"
    assert got["f_7.txt"] == "a\ufffdb"
    profile = {r.file_name: r for r in text_file_profile(files).collect()}
    assert profile["f_2.txt"].word_count is None
    assert "f_6.txt" not in got  # the pattern names files of the folder itself
    everything = {r.path: r.text for r in read_text_files(spark, work_dir).collect()}
    assert len(everything) == 12 and f"file:{work_dir}/a/b/f_6.txt" in everything


def test_list_files_recursive_sizes(spark, work_dir):
    _stage(work_dir)
    listing = list_files(spark, work_dir)
    rows = {r.file_name: r.size_bytes for r in listing.collect()}
    assert len(rows) == 12 and sum(rows.values()) == 64
    assert rows["f_1.txt"] == 0 and rows["f_6.txt"] == 7
    assert {r.file_name for r in list_files(spark, f"{work_dir}/{{a/b,x}}/f_[5-7].txt").collect()} == {"f_6.txt"}
    single = list_files(spark, os.path.join(work_dir, "a", "b", "f_6.txt")).collect()
    assert [(r.file_name, r.size_bytes) for r in single] == [("f_6.txt", 7)]


def test_fetch_file_urls_opt_in(spark, work_dir):
    _stage(work_dir)
    urls = [(f"file://{work_dir}/f_0.txt",), (f"file://{work_dir}/missing.txt",)]
    df = spark.createDataFrame(urls, "url string")
    blocked = {r.url: r for r in fetch_urls(df).collect()}
    assert all(r.content is None and r.error for r in blocked.values())
    got = {r.url: r for r in fetch_urls(df, allowed_schemes=("file",)).collect()}
    assert got[urls[0][0]].content == b"a b a\n"
    assert got[urls[1][0]].content is None and got[urls[1][0]].error


def test_ordered_single_file_and_overwrite(spark, work_dir):
    names = ["f_10.txt", "notes.txt", "f_2.txt", "v2_part10.txt", "f_-3.txt"]
    df = spark.createDataFrame([(n, i) for i, n in enumerate(names)], "file_name string, v int").repartition(3)
    out = os.path.join(work_dir, "ordered")
    order = [file_number("file_name").asc_nulls_first(), F.col("file_name")]
    write_ordered_parquet(df, out, order, ["file_name"])
    write_ordered_parquet(df, out, order, ["file_name"])
    parts = glob.glob(os.path.join(out, "part-*.parquet"))
    assert len(parts) == 1
    table = pq.read_table(parts[0])
    assert table.column_names == ["file_name"]
    assert table.column("file_name").to_pylist() == ["notes.txt", "f_2.txt", "v2_part10.txt", "f_-3.txt", "f_10.txt"]
    assert [r.file_name for r in order_by_file_number(df).collect()] == table.column("file_name").to_pylist()


def test_partitioned_write_replaces_only_given_partitions(spark, work_dir):
    out = os.path.join(work_dir, "parts")
    first = spark.createDataFrame([("2026-01-01", 1), ("2026-01-02", 2)], "d string, v int")
    write_partitioned(first, out, ["d"])
    write_partitioned(spark.createDataFrame([("2026-01-02", 3)], "d string, v int"), out, ["d"])
    got = sorted((r.d, r.v) for r in spark.read.parquet(out).select(F.col("d").cast("string"), "v").collect())
    assert got == [("2026-01-01", 1), ("2026-01-02", 3)]

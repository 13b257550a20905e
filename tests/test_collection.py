"""Whole jobs from pages or a folder to the two output files."""

import glob
import hashlib
import os

import pyarrow.parquet as pq
import pytest

from corpusmeter.plans.acquire import collect_and_profile
from corpusmeter.plans.fetchlog import write_deduplicated_log
from corpusmeter.plans.profile import SizeGateError, profile_text_folder, write_validated
from tests.fixtures import CORPUS, corpus_downloads


def _stage(folder):
    for name, content, *_ in CORPUS:
        with open(os.path.join(folder, name), "wb") as f:
            f.write(content)


def _written(path):
    [part] = glob.glob(os.path.join(path, "part-*.parquet"))
    return pq.read_table(part)


def _check_outputs(out, n):
    data, hashes = _written(f"{out}/data.pq").to_pylist(), _written(f"{out}/hashes.pq").to_pylist()
    contents = {name: content.decode("utf-8", "replace").encode() for name, content, *_ in CORPUS}
    assert len(data) == len(hashes) == n
    for row, digest in zip(data, hashes):
        assert digest["sha256_hexdigest"] == hashlib.sha256(contents[row["file_name"]]).hexdigest()


def test_folder_profile(spark, tmp_path):
    folder = tmp_path / "texts"
    folder.mkdir()
    _stage(folder)
    size = sum(len(content) for _, content, *_ in CORPUS)
    out = str(tmp_path / "out")
    with pytest.raises(SizeGateError):
        profile_text_folder(spark, str(folder), out, min_bytes=size + 1)
    assert not os.path.exists(out)
    rows = {r.file_name: r for r in profile_text_folder(spark, str(folder), out, min_bytes=size).collect()}
    assert {(n, r.file_size, r.word_count, r.unique_word) for n, r in rows.items()} == {c[:1] + c[2:5] for c in CORPUS}
    _check_outputs(out, len(CORPUS))


def test_pages_to_profile_over_file_urls(spark, tmp_path):
    _stage(tmp_path)
    names = [c[0] for c in CORPUS if " " not in c[0]]
    html = "".join(f'<a href="/{n}">x</a>' for n in [*names, "missing.txt"])
    pages = spark.createDataFrame([(1, "test", html)], "page_id long, site string, html string")
    # The manifest puts a web prefix before each link; here the files are on disk.
    from pyspark.sql import functions as F

    from corpusmeter.sources.fetch import fetch_urls

    def fetch(manifest):
        local = manifest.withColumn("url", F.concat(F.lit(f"file://{tmp_path}/"), "file_name"))
        return fetch_urls(local, allowed_schemes=("file",), threads_per_task=3)

    with pytest.raises(SizeGateError):
        collect_and_profile(pages, str(tmp_path / "small"), fetch=fetch)
    assert not (tmp_path / "small" / "data.pq").exists()
    [step] = spark.read.parquet(str(tmp_path / "small" / "steps")).collect()
    assert (step.step, step.succeeded) == ("collect", False)
    out = str(tmp_path / "out")
    rows = {r.file_name: r for r in collect_and_profile(pages, out, min_bytes=1, fetch=fetch).collect()}
    assert set(rows) == {*names, "missing.txt"}
    assert not rows["missing.txt"].fetched and rows["missing.txt"].word_count is None
    assert rows["f_1.txt"].fetched and rows["f_1.txt"].file_size == 0
    _check_outputs(out, len(names))
    assert spark.read.parquet(f"{out}/steps").where("succeeded").count() == 2


def test_validated_bodies_and_log_without_copies(spark, tmp_path):
    log = corpus_downloads(spark)
    corpus, quarantine = write_validated(log, str(tmp_path / "corpus"), str(tmp_path / "quarantine"))
    bad = {r.download_id: r.reason for r in spark.read.parquet(quarantine).collect()}
    assert bad == {101: "empty", 102: "no_words", 107: "invalid_utf8"}
    assert {r.download_id for r in spark.read.parquet(corpus).collect()} == set(range(100, 112)) - set(bad)
    assert spark.read.parquet(write_deduplicated_log(log, str(tmp_path / "log"))).count() == len(CORPUS)


def test_writing_a_run_again_keeps_other_runs_of_its_day(spark, tmp_path):
    from corpusmeter.plans.profile import write_profile_by_run

    table = spark.sql(
        """SELECT DATE '2026-01-01' AS run_date, run_id, run_id * 10 AS download_id, 'u' AS url,
                  1L AS file_size, 1L AS word_count, 1L AS unique_word FROM VALUES (1L), (2L) AS runs(run_id)"""
    )
    path = write_profile_by_run(table, str(tmp_path / "t"))
    write_profile_by_run(table.where("run_id = 2"), path)
    assert sorted(r.run_id for r in spark.read.parquet(path).collect()) == [1, 2]

import datetime as dt
import hashlib

from pyspark.sql import functions as F

from corpusmeter.functions import (
    base_name,
    date_in_zone,
    file_number,
    rewrite_url,
    size_bucket,
    url_host,
)
from corpusmeter.functions.html import parse_hrefs
from corpusmeter.plans.profile import file_hashes, file_profile, encoding_profile, read_corpus_files
from tests.fixtures import CORPUS, FILE_NAMES, LINK_FRAGMENTS, corpus_downloads


def test_file_profile_edge_corpus(spark):
    out = {r.file_name: r for r in file_profile(corpus_downloads(spark), "2024-01-01").collect()}
    assert len(out) == len(CORPUS)
    for name, _content, size, words, unique, _digest in CORPUS:
        r = out[name]
        assert (r.file_size, r.word_count, r.unique_word) == (size, words, unique), name
        assert r.today_date == dt.date(2024, 1, 1)


def test_digests_cover_decoded_text(spark):
    out = {r.file_name: r for r in file_hashes(corpus_downloads(spark)).collect()}
    for name, content, *_x, digest in CORPUS:
        assert out[name].sha256_hexdigest.startswith(digest), name
        expected = hashlib.sha256(content.decode("utf-8", "replace").encode("utf-8")).hexdigest()
        assert out[name].sha256_hexdigest == expected
    assert out["f_10.txt"].file_number == 10
    assert out["my file+11.txt"].file_number == 11


def test_file_number_rules(spark):
    df = spark.createDataFrame([(n,) for n, _ in FILE_NAMES], "file_name string")
    got = dict(df.select("file_name", file_number("file_name").alias("n")).collect())
    assert got == dict(FILE_NAMES)


def test_read_corpus_files_keeps_empty_and_flags_replacement(spark):
    rows = {r.file_name: r for r in read_corpus_files(corpus_downloads(spark)).collect()}
    assert rows["f_1.txt"].text == "" and rows["f_1.txt"].n_bytes == 0
    assert rows["f_7.txt"].text == "a\ufffdb" and rows["f_7.txt"].replaced
    assert not rows["f_8.txt"].replaced and rows["f_8.txt"].text.startswith("\ufeff")


def test_encoding_profile_counts(spark):
    rows = {r.download_id: r for r in encoding_profile(corpus_downloads(spark)).collect()}
    by_name = {name: rows[100 + i] for i, (name, *_x) in enumerate(CORPUS)}
    assert by_name["f_7.txt"].replacements == 1 and not by_name["f_7.txt"].valid_utf8
    assert by_name["f_8.txt"].has_bom and by_name["f_8.txt"].non_ascii == 1
    assert by_name["f_9.txt"].nbsp == 1 and by_name["f_3.txt"].tabs == 1
    assert by_name["f_6.txt"].n_bytes == 7 and by_name["f_6.txt"].n_chars == 3
    for r in rows.values():
        assert r.n_chars <= r.n_bytes


def test_url_and_name_helpers(spark):
    df = spark.createDataFrame(
        [("https://raw.a.test/o/r/x.txt", "/o/blobs/f.txt"), ("https://raw.a.testhttps://b.test/y", "/x/blob/y")],
        "url string, href string",
    )
    rows = df.select(
        base_name("url").alias("b"), url_host("url").alias("h"), rewrite_url("href", "https://raw.t").alias("r")
    ).collect()
    assert [tuple(r) for r in rows] == [
        ("x.txt", "raw.a.test", "https://raw.t/os/f.txt"),
        ("y", "raw.a.testhttps:", "https://raw.t/x/y"),
    ]


def test_date_in_zone_fixed_and_daylight_saving(spark):
    df = spark.createDataFrame([(dt.datetime(2021, 7, 1, 4, 30),)], "ts timestamp")
    row = df.select(
        date_in_zone("ts", "EST").alias("est"),
        date_in_zone("ts", "America/New_York").alias("ny"),
        date_in_zone("ts", "UTC").alias("utc"),
    ).first()
    assert row.est == dt.date(2021, 6, 30)
    assert row.ny == dt.date(2021, 7, 1)
    assert row.utc == dt.date(2021, 7, 1)


def test_size_bucket_powers_of_two(spark):
    sizes = [0, 1, 2, 3, 4, 7, 8, 1023, 1024, 1 << 40]
    df = spark.createDataFrame([(s,) for s in sizes], "n long")
    got = [r.b for r in df.select(size_bucket("n").alias("b")).collect()]
    assert got == [0 if s == 0 else s.bit_length() for s in sizes]


def test_anchor_parser_rules():
    html = "\n".join(f for f, _ in LINK_FRAGMENTS)
    hrefs = parse_hrefs(html)
    assert hrefs == [
        "/o/r/blob/m/f_0.txt", "/o/r/blob/dev/f_0.txt", "/o/r/blob/m/F.TXT", "/o/r/blob/m/f_1.txt?raw=1",
        "/o/blobs/f_2.txt", "https://x.test/f_3.txt", "/a.txt", "/b.txt", "/c&d.txt", "/2.txt",
    ]


def test_words_split_only_on_space_and_lf(spark):
    df = spark.createDataFrame([("a\tb\r\nc\u00a0d  e",)], "t string")
    from corpusmeter.functions import words

    assert df.select(words("t").alias("w")).first().w == ["a\tb\r", "c\u00a0d", "e"]
    assert df.select(F.size(words(F.lit(" \n "))).alias("n")).first().n == 0

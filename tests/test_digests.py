"""The digest check over a made-up log."""

import datetime as dt
import hashlib

from corpusmeter.operators.tokens import drop_empty_tokens, join_file_attributes
from corpusmeter.plans.digests import verify_published_hashes


def sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def test_missing_unexpected_and_repeated_digests(spark):
    bodies = [(1, 1, "a.txt", b"one"), (2, 1, "b.txt", b"one"), (3, 1, "c.txt", b"two"), (4, 2, "c.txt", b"three"), (4, 2, "c.txt", b"three"), (5, 2, "d.txt", None)]
    log = spark.createDataFrame([(i, run, f"https://x/{name}", dt.datetime(2026, 1, i), 200, body) for i, run, name, body in bodies],
                                "download_id long, run_id long, url string, requested_at timestamp, http_status int, content binary")
    listed = spark.createDataFrame([(f" {sha(b'one').upper()}\t",), (sha(b"two"),), ("",), (None,), (" \n",)], "digest string")
    got = {r.sha256_hexdigest: tuple(r)[1:] for r in verify_published_hashes(log, listed).collect()}
    assert got == {
        sha(b"one"): (1, 2, "unexpected", ["a.txt", "b.txt"]),
        sha(b"two"): (1, 0, "missing", []),
        sha(b"three"): (0, 1, "unexpected", ["c.txt"]),
    }
    before = {r.sha256_hexdigest: r.status for r in verify_published_hashes(log, listed, run=1).collect()}
    assert before == {sha(b"one"): "unexpected", sha(b"two"): "match"}


def test_tokens_of_other_splitters_and_attributes_of_files(spark):
    tokens = spark.createDataFrame([("a", "x"), ("a", ""), ("b", "")], "file_name string, word string")
    assert [tuple(r) for r in drop_empty_tokens(tokens).collect()] == [("a", "x")]
    hashes = spark.createDataFrame([("a", "digest", 4, "2026-01-01")], "file_name string, sha256_hexdigest string, file_number int, today_date string")
    stats = join_file_attributes(tokens.select("file_name").distinct(), hashes)
    assert stats.columns == ["file_name", "today_date", "file_number"]
    assert sorted(map(tuple, stats.collect())) == [("a", "2026-01-01", 4), ("b", None, None)]

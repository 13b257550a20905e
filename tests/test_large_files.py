"""Files in parts against the same files read whole."""

import hashlib
import random

import pytest

from corpusmeter.operators.parts import profile_parts, split_into_parts
from corpusmeter.sources.fetch import fetch_parts, whole_files
from tests.fixtures import CORPUS


def whole(content: bytes) -> tuple:
    text = content.decode("utf-8", "replace")
    words = [w for w in text.replace("\n", " ").split(" ") if w]
    return len(content), len(text), len(words) or None, len(set(words)) or None, hashlib.sha256(text.encode()).hexdigest()


def random_bodies(n: int) -> list[bytes]:
    draw = random.Random(5)
    pieces = [b"a", b"bc", b" ", b"\n", b"\r", "é".encode(), "😀".encode(), b"\xff", b"\xf0\x9f", b"\xed\xa0\x80", b"\xe2\x82"]
    return [b"".join(draw.choice(pieces) for _ in range(draw.randrange(60))) for _ in range(n)]


@pytest.mark.parametrize("part_bytes,words_in_memory", [(1, 2), (7, 1000), (7, 0), (1 << 20, 1000)])
def test_parts_give_the_profile_of_the_whole_file(spark, part_bytes, words_in_memory):
    bodies = dict(enumerate([c[1] for c in CORPUS] + random_bodies(40)))
    files = spark.createDataFrame([*bodies.items(), (999, None)], "id long, content binary")
    parts = split_into_parts(files, ["id"], part_bytes)
    shuffled = parts.unionByName(parts.where("id % 3 = 0")).orderBy("part", "content")  # some parts twice, none in order
    got = {r.id: tuple(r)[1:] for r in profile_parts(shuffled, "id", words_in_memory).collect()}
    assert got == {i: (max(-(-len(b) // part_bytes), 1), *whole(b)) for i, b in bodies.items()}


def test_a_file_without_a_middle_part_has_no_measures(spark):
    parts = spark.createDataFrame([("a", 0, b"x"), ("a", 2, b"y"), ("b", 0, b"z"), (None, 0, b"z")], "name string, part long, content binary")
    got = {r.name: tuple(r)[1:] for r in profile_parts(parts, "name").collect()}
    assert got["a"] == (3, None, None, None, None, None)
    assert got["b"] == got[None] == (1, *whole(b"z"))
    assert profile_parts(parts.where("false"), "name").collect() == []


def test_bodies_above_the_part_size_are_fetched_whole(spark, tmp_path):
    bodies = {"long.txt": b"word \xc3\xa9" * 1000, "exact.txt": b"x" * 64, "empty.txt": b""}
    for name, body in bodies.items():
        (tmp_path / name).write_bytes(body)
    urls = [f"file://{tmp_path}/{name}" for name in [*bodies, "missing.txt"]] + ["ftp://x/y.txt", None]
    fetch_parts(spark.createDataFrame([(u,) for u in urls], "url string"), 64, allowed_schemes=("file",)).write.parquet(str(tmp_path / "parts"))
    parts = spark.read.parquet(str(tmp_path / "parts"))
    assert {r.url.rsplit("/")[-1] for r in parts.where("error IS NOT NULL").collect()} == {"missing.txt", "y.txt"}
    got = {r.url.rsplit("/")[-1]: tuple(r)[2:] for r in profile_parts(whole_files(parts), "url").collect()}
    assert got == {name: whole(body) for name, body in bodies.items()}

"""Links and listed sizes against downloads; pages and bodies are made up for the tests."""

import pytest

from corpusmeter.functions.addresses import resolve
from corpusmeter.functions.html import parse_listed_files
from corpusmeter.plans.completeness import check_listed_sizes, missed_text_files

PAGES = "page_id long, site string, url string, html string"
LOG = "download_id long, page_id long, url string, http_status int, content binary"


@pytest.mark.parametrize("href,address", [
    ("g", "http://a/b/c/g"), ("./g/", "http://a/b/c/g/"), ("/g", "http://a/g"), ("//g", "http://g"), ("g?y#s", "http://a/b/c/g"),
    ("", "http://a/b/c/d;p"), (".", "http://a/b/c/"), ("..", "http://a/b/"), ("../../g", "http://a/g"), ("../../../../g", "http://a/g"),
    ("/./g", "http://a/g"), ("/../g", "http://a/g"), ("g..", "http://a/b/c/g.."), ("./../g", "http://a/b/g"), ("g/../h", "http://a/b/c/h"),
    ("g;x=1/../y", "http://a/b/c/y"), ("http:g", "http:g"), ("https://x/a/../b//c", "https://x/b//c"), ("x//y", "http://a/b/c/x//y"),
])
def test_addresses_of_the_standard(href, address):
    assert resolve("http://a/b/c/d;p?q", href) == address


def test_relative_link_on_a_page_without_a_path():
    assert resolve("https://host", "a.txt") == "https://host/a.txt"


def test_missed_files(spark):
    html = '<a href="/r/blob/a.txt">a</a><a href="b.TXT?raw=1">b</a><a href="../r/b.TXT">b</a><!-- <a href="no.txt"> --><a href="x.txt.gz">x</a><a href="/c.txt">c</a>'
    pages = spark.createDataFrame([(1, "s", "https://s/r/", html), (2, "s", "https://s/r/", html), (3, "s", "https://s/r/", None)], PAGES)
    log = spark.createDataFrame([
        (1, 1, "https://raw.s/r/a.txt", 200, b""), (2, 1, "https://raw.s/c.txt", 404, b"none"), (2, 1, "https://raw.s/c.txt", 404, b"none"),
        (3, 1, "https://raw.s/c.txt", None, None), (4, 1, "https://raw.s/c.txt", 200, None)], LOG)
    assert sorted(map(tuple, missed_text_files(pages, log).collect())) == [("https://s/c.txt", 2, 3, "failed"), ("https://s/r/b.TXT", 2, 0, "not_requested")]
    arrived = log.unionByName(spark.createDataFrame([(5, 1, "https://raw.s../r/b.TXT", 200, b"b")], LOG))
    assert [r.address for r in missed_text_files(pages, arrived).collect()] == ["https://s/c.txt"]


def test_listed_files_of_a_page():
    html = """<a href="/0.txt">0</a><table><TR><td><a href="/1.txt">1</a><td CLASS="n size">1.5&nbsp;KB
      <tr><td><a href="/2.txt">2</a></td><td class="size">big</td></tr><tr><td class=size>3 KB</td><td><a href="/3.txt">3</a><a name="x"></td></tr>
      <!-- <tr><td><a href="/4.txt"></td><td class="size">4.0 KB</td></tr> --></table><a href="/5.txt">5</a>"""
    assert parse_listed_files(html) == [("/1.txt", 1.5), ("/3.txt", 3.0)]
    assert parse_listed_files(None) is None and parse_listed_files("") == []


def test_downloads_against_listed_sizes(spark):
    row = '<tr><td><a href="/blob/{}.txt">x</a></td><td class="size">{} KB</td></tr>'
    html = "<table>" + "".join(row.format(*x) for x in [("a", 9.9), ("a", "1.0"), ("b", "1.0"), ("c", "0.0")]) + "</table>"
    pages = spark.createDataFrame([(1, "s", "https://s/", html), (2, "s", "https://s/", None)], PAGES)
    bodies = [("a", 200, 1076), ("a", 200, 1077), ("b", 200, 971), ("b", None, 1024), ("b", 404, 1024), ("c", 200, 0), ("d", 200, 5)]
    rows = [(i, 1, f"https://raw.s/{name}.txt", status, b"x" * n) for i, (name, status, n) in enumerate(bodies)]
    rows += [rows[0], (8, 2, *rows[0][2:]), (9, 1, "https://raw.s/a.txt", 200, None)]
    got = {r.download_id: (r.listed_kb, r.verdict) for r in check_listed_sizes(pages, spark.createDataFrame(rows, LOG)).collect()}
    assert got == {0: (1.0, "equal"), 1: (1.0, "longer"), 2: (1.0, "shorter"), 3: (1.0, "error_page"), 4: (1.0, "error_page"), 5: (0.0, "equal")}

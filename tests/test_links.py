from pyspark.sql import functions as F

from corpusmeter.operators.links import download_manifest
from corpusmeter.plans.fetchlog import orphan_downloads
from corpusmeter.plans.links import page_link_changes, page_link_counts, page_links
from tests.fixtures import LINK_FRAGMENTS, T0, DOWNLOADS_SCHEMA

import datetime as dt


def _page(spark, page_id=1, site="test", fragments=None, url="https://test/o/r", fetched_at=T0, status=200):
    html = "<html><body>\n" + "\n".join(fragments if fragments is not None else [f for f, _ in LINK_FRAGMENTS]) + "\n</body></html>"
    return spark.createDataFrame(
        [(page_id, site, url, fetched_at, status, html)],
        "page_id long, site string, url string, fetched_at timestamp, http_status int, html string",
    )


def test_manifest_from_fixture_fragments(spark):
    got = {r.file_name: r.url for r in download_manifest(_page(spark), prefix=F.lit("https://raw.test")).collect()}
    expected = {}
    for _frag, url in LINK_FRAGMENTS:
        if url:
            expected[url.rsplit("/", 1)[-1]] = url
    assert got == expected
    assert got["f_0.txt"] == "https://raw.test/o/r/dev/f_0.txt"


def test_manifest_default_prefix_uses_site(spark):
    got = {r.file_name: r.url for r in download_manifest(_page(spark)).collect()}
    assert got["a.txt"] == "https://raw.test/a.txt"


def test_page_links_positions_and_counts(spark):
    pages = _page(spark)
    links = [(r.pos, r.href) for r in page_links(pages).orderBy("pos").collect()]
    assert [p for p, _ in links] == list(range(10))
    counts = page_link_counts(pages).first()
    assert (counts.anchors, counts.txt_links, counts.distinct_txt_names) == (10, 8, 7)


def test_page_link_changes_between_fetches(spark):
    first = _page(spark, 1, fragments=['<a href="/x/a.txt">', '<a href="/x/b.txt">'], url="https://test/o/r/")
    second = _page(spark, 2, fragments=['<a href="/x/b.txt">', '<a href="/x/c.txt">'], url="https://test/o/r?tab=files",
                   fetched_at=T0 + dt.timedelta(days=1))
    failed = _page(spark, 3, fragments=['<a href="/x/z.txt">'], fetched_at=T0 + dt.timedelta(days=2), status=503)
    got = {(r.from_page_id, r.to_page_id, r.href, r.change) for r in page_link_changes(first.union(second).union(failed)).collect()}
    assert got == {(1, 2, "/x/a.txt", "removed"), (1, 2, "/x/c.txt", "added")}


def test_orphan_downloads_reasons(spark):
    pages = _page(spark, 1, fragments=['<a href="/o/r/blob/m/f.txt">']).union(
        spark.createDataFrame([(2, "test", "https://test/x", T0, 404, None)], "page_id long, site string, url string, fetched_at timestamp, http_status int, html string")
    )
    rows = [
        (1, 1, 1, "https://raw.test/o/r/m/f.txt", T0, 200, None, b"x"),
        (2, 1, 1, "https://raw.test/o/r/m/g.txt", T0, 200, None, b"x"),
        (3, 1, 2, "https://raw.test/o/r/m/f.txt", T0, 200, None, b"x"),
        (4, 1, None, "https://raw.test/o/r/m/f.txt", T0, None, "timed out", None),
        (5, 1, 9, "https://raw.test/o/r/m/f.txt", T0, 200, None, b"x"),
        (5, 1, 9, "https://raw.test/o/r/m/f.txt", T0, 200, None, b"x"),
    ]
    dl = spark.createDataFrame(rows, DOWNLOADS_SCHEMA)
    got = {r.download_id: r.reason for r in orphan_downloads(dl, pages).collect()}
    assert got == {2: "not_linked", 3: "page_without_html", 4: "no_page", 5: "no_page"}

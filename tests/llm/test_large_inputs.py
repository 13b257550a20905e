"""Long inputs and whole tables through the registered reports. All data are made up for the tests."""

import numpy as np
import pytest

from corpusmeter.llm import language, near_dedup, ngram_model, personal_data, url_rules, web_archive


def test_many_matches_in_one_text(spark):
    n = 50_000
    text = "".join(f"é a{i}@b.org," for i in range(n))
    (row,) = personal_data.find_personal_data(spark.createDataFrame([(text,)], "text string")).collect()
    assert [(s.start, s.end) for s in row.personal_data[::9999]] == [
        (at, at + len(f"a{i}@b.org")) for i in range(0, n, 9999) for at in [text.index(f" a{i}@") + 1]]
    assert len(row.personal_data) == n


def test_many_labels_in_one_host(spark):
    rules = spark.createDataFrame(url_rules.RULES, "host string, path string, verdict string")
    urls = spark.createDataFrame([("http://" + "a." * 50_000 + "Example.com/en/x",), ("http://com",), ("http://xcom/",)], "url string")
    assert {r.host[-12:]: r.rule for r in url_rules.judge_urls(urls, rules).collect()} == {".example.com": "example.com/en/", "com": None, "xcom": None}


def test_a_search_in_stored_columns_copies_no_column(tmp_path):
    rows = np.zeros(1000, ngram_model.STORED_PAIR)
    rows["key"], rows["n"] = np.arange(1000) * 7, np.arange(1000)
    name = ngram_model.save_columns(f"file://{tmp_path}", rows)
    table = ngram_model.map_columns(f"file://{tmp_path}", name, ngram_model.STORED_PAIR)
    for column in table.values():
        assert column.flags.aligned and column.flags.c_contiguous and not column.flags.owndata
    stored = ngram_model.StoredTable(f"file://{tmp_path}", 1 << 1, {0: name}, ngram_model.STORED_PAIR)
    assert stored.look_up(np.array([0, 7, 8, 6993, 9999], np.uint64))["n"].tolist() == [0, 1, 0, 999, 0]


@pytest.fixture()
def tables(docs, spark, work_dir):
    docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"]).write.parquet(f"{work_dir}/documents.parquet")
    pages = [(i, f"http://x.org/{i}", html) for i, html in enumerate(["<p>one</p>", "<p>two</p>", "<p>one</p>", "", None, "é" * 50_000, "<p>one</p>"])]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{work_dir}/pages.parquet")
    return work_dir


def test_languages_of_a_table_are_learnt_from_four_fifths(spark, tables, monkeypatch):
    from zlib import crc32

    learnt = []
    train = language.train
    monkeypatch.setattr(language, "train", lambda docs: learnt.extend(r.text for r in docs.collect()) or train(docs))
    rows = language.run_predict_languages(spark, tables).collect()
    texts = {r.doc_id: r for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    assert len(rows) == len(texts)
    right = 0
    for r in rows:
        assert r.held_out == (crc32(str(r.doc_id).encode()) % 5 == 0) and 0 <= r.score <= 1
        right += r.lang_pred == texts[r.doc_id].lang
        if not any(c.isalpha() for c in texts[r.doc_id].text or ""):
            assert r.lang_pred == "und"
    assert sorted(map(str, learnt)) == sorted(str(texts[r.doc_id].text) for r in rows if not r.held_out)
    assert right > 0.9 * len(rows)


def test_archived_pages_equal_a_dictionary(spark, tables):
    import base64
    import hashlib

    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{tables}/pages.parquet").collect()}
    last = {payload: max(i for i, p in pages.items() if p == payload) for payload in pages.values()}
    expected = [(i, len(p), base64.b32encode(hashlib.sha1(p).digest()).decode(), "response" if last[p] == i else "revisit", None if last[p] == i else last[p])
                for i, p in pages.items()]
    got = web_archive.run_archive_pages(spark, tables).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    assert sorted(map(tuple, got.collect())) == sorted(expected)


def test_near_duplicates_of_a_table_hold_all_similar_pairs(spark, tables):
    from tests.llm.test_duplicates import similarity

    rows = {r.doc_id: r for r in near_dedup.run_near_duplicates(spark, tables).collect()}
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{tables}/documents.parquet").collect() if len(r.text or "") < 2000}
    for a in texts:
        for b in texts:
            if a < b and texts[a].strip() and similarity(texts[a], texts[b]) >= 0.85:
                assert rows[a].class_id == rows[b].class_id

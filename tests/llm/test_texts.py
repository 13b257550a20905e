"""Personal data, URL rules, web archives, the n-gram model and the pipeline."""

import math
import re
from collections import Counter

import numpy as np

import corpus_pipeline
from corpusmeter.llm import ngram_model, personal_data, url_rules, web_archive
from corpusmeter.session import new_work_dir

# Contact details and numbers below are made up; the card number is a published test number.
TEXTS = [
    "mail é😀 a.b@c.example.org, or x@y; 10.0.0.1 and 300.1.1.1 and 1.2.3.4.5",
    "card 4111 1111 1111 1111 or 4111-1111-1111-1112, call +49 (30) 123-4567 89 or phone 212-555-0147",
    "a@b.cd.x@y.org 12 34 4111111111111111 4 +1 2", "IBAN GB82 WEST 1234 5698 7654 32 GB83WEST12345698765432",
    "1" * 50_000, "a" * 100_000 + "@", None, "", "+" * 1000,
]
PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
    "card": (r"[0-9]([ -]?[0-9])+", lambda v: 13 <= len(re.sub(r"\D", "", v)) <= 19 and luhn(re.sub(r"\D", "", v))),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda v: 9 <= len(re.sub(r"\D", "", v)) <= 15),
}


def luhn(digits: str) -> bool:
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def test_personal_data_has_the_spans_of_plain_patterns(spark, clashing, nothing):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    for r in personal_data.find_personal_data(docs).collect():
        text = (r.text or "") if len(r.text or "") < 2000 else ""  # plain patterns take too long on long runs
        expected = [(k, m.start(), m.end()) for k, (p, ok) in PLAIN.items() for m in re.finditer(p, text) if ok(m[0])]
        assert [(s.kind, s.start, s.end) for s in r.personal_data if s.kind in PLAIN] == expected
        assert all(s.value == r.text[s.start : s.end] for s in r.personal_data)
    others = {(r.doc_id, s.kind, s.value) for r in personal_data.find_personal_data(docs).collect() for s in r.personal_data if s.kind not in PLAIN}
    assert others == {(1, "local_phone", "212-555-0147"), (3, "iban", "GB82 WEST 1234 5698 7654 32")}
    assert personal_data.find_personal_data(clashing).count() == clashing.count()
    assert personal_data.find_personal_data(nothing).count() == 0


def test_the_longest_rule_decides(spark):
    urls = {"http://WWW.Example.com/en/x?q=/fr/": ("www.example.com/en/", "allow"), "https://a.example.com/en/": ("example.com/en/", "block"),
            "x://shop.net/fr/#top": ("net/fr/", "block"), "x://shop.net/de/": (None, "allow"), "http://notexample.com/en/": ("com/", "allow"),
            "http://example.com": (None, "allow"), "example.com/en/": (None, "allow"), None: (None, "allow"), "": (None, "allow")}
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate([*urls, *urls])], "page_id long, url string, rule string")
    rules = spark.createDataFrame(url_rules.RULES + [(None, "/", "block")], "host string, path string, verdict string")
    rows = url_rules.judge_urls(pages, rules).collect()
    assert len(rows) == 2 * len(urls)
    assert all((r.rule, r.verdict) == urls[r.url] for r in rows)
    assert url_rules.judge_urls(pages.limit(0), rules).count() == 0
    assert {r.verdict for r in url_rules.judge_urls(pages, rules.limit(0), default="block").collect()} == {"block"}


def test_archives_give_back_every_page(spark):
    html = ["<p>one</p>", "<p>one</p>", "WARC/1.0\r\n\r\n\r\n\r\nnot a record", "", None, "é" * 50_000]
    pages = spark.createDataFrame([(i, f"http://a.test/{i}\r\nX: y", h) for i, h in enumerate(html)], "page_id long, url string, html string").repartition(2)
    path = new_work_dir(spark, "archives")
    web_archive.write_archives(pages, path)
    captures = web_archive.assemble_captures(web_archive.read_archives(spark, path)).collect()
    got = {r.metadata.fields: r for r in captures}
    assert len(got) == len(html) and all(r.request.concurrent_to == r.capture.record_id for r in captures)
    kinds = {i: got[f"page-id: {i}"].capture.type for i in range(len(html))}
    assert kinds == {0: "revisit", 1: "response", 2: "response", 3: "revisit", 4: "response", 5: "response"}
    for i in (1, 2, 4, 5):
        assert bytes(got[f"page-id: {i}"].capture.payload).decode() == (html[i] or "")


def test_model_counts_words_exactly_and_adds_up_to_one(spark, docs, corpus, nothing):
    model = ngram_model.train(docs)
    texts = [(t or "").lower().encode().split() + [b""] for _, t, *_ in corpus]
    counts = Counter(w for t in texts for w in t)
    n, v = sum(counts.values()), len(counts)
    assert (model.tokens, model.vocabulary) == (n, v)
    expected = Counter((len(t), round(sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in t), 3)) for t in texts)
    assert Counter((r.n_tokens, round(r.base_score, 3)) for r in ngram_model.score(docs, model).collect()) == expected

    tables = [ngram_model.map_columns(model.folder, name, ngram_model.WORD) for _, name in sorted(model.words.items())]
    words = np.zeros(sum(len(t["key"]) for t in tables), ngram_model.WORD)
    for field in ngram_model.WORD.names:
        words[field] = np.concatenate([t[field] for t in tables])
    words = words[words["n"] > 0]
    first = words[words["starts"].argmax()]
    pairs = ngram_model.pair_key(np.repeat(first["key"], len(words)), words["key"])
    order = pairs.argsort()
    seen = model.pair_count(pairs[order], *model.open()[1:]).astype(float)
    total = model.pair_probability(seen, np.repeat(first, len(words)), words[order]).sum()
    assert 0.99 < total <= 1.0001  # the rest is for words never seen
    assert ngram_model.score(nothing, ngram_model.train(nothing)).count() == 0


def test_a_bigram_seen_once_is_likelier_than_one_never_seen(spark):
    model = ngram_model.train(spark.createDataFrame([(1, "red fox"), (2, "old dog")], "doc_id long, text string"))
    texts = spark.createDataFrame([(1, "red fox"), (2, "red dog")], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in ngram_model.score(texts, model).collect()}
    assert scores[1] > scores[2] + 0.1


def test_pipeline_keeps_clean_documents_and_survives_odd_ones(spark, corpus, docs, work_dir):
    tables = f"{work_dir}/tables"
    item = "nothing of this is in the corpus at all, not even these words"
    leak = spark.createDataFrame([(None, f"he said {item} and the river", "en", "a", 9)], docs.schema)
    docs.unionByName(leak).write.parquet(f"{tables}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tables}/benchmark.parquet")
    result = corpus_pipeline.run(spark, tables).collect()
    assert {r.shard for r in result} <= set(range(16)) and len(result) > 100
    assert not any(r.text is None or not r.text.strip() for r in result)
    assert not any(item in r.text for r in result)
    clean = corpus_pipeline.drop_benchmark_copies(spark, docs.unionByName(leak), tables)
    assert clean.where("doc_id IS NULL").count() == sum(r[0] is None for r in corpus)  # the leak has no id either

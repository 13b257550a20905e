"""Reports without a DuckDB check statement, checked against brute force in Python."""

import hashlib
import math
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from corpusmeter.plans.corpus import (
    approx_distinct_words,
    approx_file_size_quantiles,
    approx_top_words,
    content_mirror_groups,
    current_terms,
    tfidf_top_terms,
    top_words_per_file,
)
from corpusmeter.plans.profile import folder_state_diff, term_frequencies
from corpusmeter.sources.tables import read_table
from tests.fixtures import CORPUS, corpus_downloads


def _words(b):
    t = b.decode("utf-8", "replace")
    return [w for w in t.replace("\n", " ").split(" ") if w]


def _log(spark, d):
    rows = {r.download_id: r for r in read_table(spark, d, "downloads").collect()}
    return list(rows.values())


def _current(rows):
    cur = {}
    for r in rows:
        if r.http_status == 200 and r.content is not None:
            k = (r.requested_at, r.download_id)
            if r.url not in cur or k > cur[r.url][0]:
                cur[r.url] = (k, r)
    return {u: v[1] for u, v in cur.items()}


def test_approx_reports_within_their_bounds(spark, sf001):
    rows = _log(spark, sf001)
    cur = _current(rows)
    sizes = sorted(len(r.content) for r in cur.values())
    n = len(sizes)
    for r in approx_file_size_quantiles(read_table(spark, sf001, "downloads")).collect():
        target = math.ceil(r.q * n)
        tol = max(1, int(0.01 * n))
        ranks = [i + 1 for i, v in enumerate(sizes) if v == r.n_bytes]
        assert any(abs(k - target) <= tol for k in ranks)
    counts = Counter(w for r in cur.values() for w in _words(bytes(r.content)))
    total = sum(counts.values())
    top = approx_top_words(read_table(spark, sf001, "downloads")).collect()
    assert len(top) == 20
    for r in top:
        assert abs(r.est_count - counts[r.word]) <= 0.001 * total
    twentieth = sorted(counts.values(), reverse=True)[19]
    must = {w for w, c in counts.items() if c > twentieth + 0.002 * total}
    assert must <= {r.word for r in top}


def test_approx_distinct_words_per_site(spark, sf001):
    rows = _log(spark, sf001)
    pages = {r.page_id: r.site for r in read_table(spark, sf001, "index_pages").collect()}
    per_site = defaultdict(set)
    urls = Counter()
    for r in _current(rows).values():
        site = pages.get(r.page_id)
        urls[site] += 1
        per_site[site].update(_words(bytes(r.content)))
    got = approx_distinct_words(read_table(spark, sf001, "downloads"), read_table(spark, sf001, "index_pages")).collect()
    assert {r.site: r.urls for r in got} == dict(urls)
    for r in got:
        exact = len(per_site[r.site])
        assert abs(r.est_distinct_words - exact) <= (0 if exact < 1000 else 0.05 * exact)


def test_folder_state_diff_brute_force(spark, sf001):
    rows = _log(spark, sf001)
    runs = sorted({r.run_id for r in rows})
    a, b = runs[len(runs) // 3], runs[-1]

    def state(limit):
        s = {}
        for r in rows:
            if r.content is None or r.run_id > limit:
                continue
            name = r.url.rsplit("/", 1)[-1]
            k = (r.requested_at, r.download_id)
            if name not in s or k > s[name][0]:
                s[name] = (k, bytes(r.content))
        return {n: v[1] for n, v in s.items()}

    sa, sb = state(a), state(b)
    digest = lambda c: hashlib.sha256(c.decode("utf-8", "replace").encode()).hexdigest()
    expected = set()
    for name, content in sb.items():
        if name not in sa:
            expected.add((name, "added", None, len(content)))
        elif digest(sa[name]) != digest(content):
            expected.add((name, "changed", len(sa[name]), len(content)))
    got = {tuple(r) for r in folder_state_diff(read_table(spark, sf001, "downloads"), a, b).collect()}
    assert got == expected


def test_content_mirror_groups_brute_force(spark, data_root):
    d = f"{data_root}/sf0.1"
    rows = _log(spark, d)
    by_digest = defaultdict(set)
    for r in rows:
        if r.http_status == 200 and r.content is not None:
            by_digest[hashlib.sha256(bytes(r.content).decode("utf-8", "replace").encode()).hexdigest()].add(r.url)
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for urls in by_digest.values():
        urls = sorted(urls)
        for u in urls[1:]:
            parent[find(u)] = find(urls[0])
        find(urls[0])
    comps = defaultdict(set)
    for u in parent:
        comps[find(u)].add(u)
    expected = {(u, min(c), len(c)) for c in comps.values() if len(c) >= 2 for u in c}
    got = {tuple(r) for r in content_mirror_groups(read_table(spark, d, "downloads")).collect()}
    assert got == expected


def test_word_reports_do_not_shuffle_bodies(spark, sf001):
    from corpusmeter.plans import corpus
    from corpusmeter.sources.tables import read_table

    downloads = read_table(spark, sf001, "downloads")
    for report in (corpus.document_frequency, corpus.corpus_word_frequencies, corpus.top_words_per_file, corpus.tfidf_top_terms):
        plan = report(downloads)._jdf.queryExecution().executedPlan().toString()
        below = [line for line in plan.splitlines() if "content#" in line and ("Exchange" in line or "Sort" in line or "Aggregate" in line)]
        assert not below


def test_terms_of_repeated_log_rows_count_once(spark):
    log = corpus_downloads(spark)
    terms = [(r.url.rsplit("/", 1)[1], r.n_words, r.word, r.n) for r in current_terms(log.union(log.where("download_id > 105"))).collect()]
    counts = {name: Counter(_words(content)) for name, content, *_ in CORPUS}
    assert sorted(terms) == sorted((name, c.total(), word, n) for name, c in counts.items() for word, n in c.items())


def test_tfidf_ranks_terms_without_their_urls(spark):
    top = tfidf_top_terms(corpus_downloads(spark))
    plan = top._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "Sort [" in line and "url#" in line]
    counts = {f"https://raw.test/o/r/{name}": Counter(_words(content)) for name, content, *_ in CORPUS if _words(content)}
    df = Counter(word for c in counts.values() for word in c)
    expected = {}
    for url, c in counts.items():
        scores = sorted((-(n / c.total()) * math.log(len(counts) / df[word]), word) for word, n in c.items())
        expected |= {(url, rank): word for rank, (_score, word) in enumerate(scores[:3], 1)}
    assert {(r.url, r["rank"]): r.word for r in top.collect()} == expected


def test_top_words_per_file_with_repeated_log_rows(spark):
    log = corpus_downloads(spark)
    got = {(r.url.rsplit("/", 1)[1], r["rank"], r.word, r.n) for r in top_words_per_file(log.union(log), 2).collect()}
    ranked = {name: sorted(Counter(_words(content)).items(), key=lambda t: (-t[1], t[0]))[:2] for name, content, *_ in CORPUS}
    assert got == {(name, i, word, n) for name, top in ranked.items() for i, (word, n) in enumerate(top, 1)}


def test_term_frequencies_with_repeated_rows_and_rows_without_id(spark):
    log = corpus_downloads(spark)
    unknown = log.where("download_id < 104").withColumn("download_id", F.lit(None).cast("long"))
    no_body = log.limit(1).withColumns({"download_id": F.lit(999).cast("long"), "content": F.lit(None).cast("binary")})
    terms = term_frequencies(log.union(log.where("download_id > 105")).union(unknown).union(no_body))
    expected = Counter({(100 + i, word): n for i, (_name, content, *_) in enumerate(CORPUS) for word, n in Counter(_words(content)).items()})
    for content in (CORPUS[0][1], *(c[1] for c in CORPUS[:4])):  # the log has its first row twice
        expected.update((None, word) for word in _words(content))
    assert sorted(map(tuple, terms.collect()), key=str) == sorted(((*key, n) for key, n in expected.items()), key=str)
    # Words of rows that come once reach the result without an aggregate above them.
    assert "Generate" in terms._jdf.queryExecution().executedPlan().toString().partition("Aggregate")[0]

"""Line removal, ranked search and spelling variants against plain Python. All texts are made up for the tests."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pytest

from corpusmeter.llm.line_dedup import drop_repeated_lines, run_drop_repeated_lines
from corpusmeter.llm.ranked_search import SharedSums, rank_documents, run_rank_documents
from corpusmeter.llm.spelling import count_words, spelling_variants

WHITE = " \t\n\x0b\x0c\r"
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


@pytest.fixture(scope="module")
def lined(corpus):
    """The corpus with lines that documents share, in several spellings and more than once in some."""
    rnd = random.Random(3)
    notices = ["All rights reserved by the river", "\tALL rights reserved by the RIVER \r", "Über uns und unsere Straße", "  über uns und unsere straße", "ÜBER uns und unsere Straße", "short", ""]
    rows = [(r[0], "\n".join(rnd.choices([r[1], *notices], k=rnd.randint(1, 9))), r[2], r[3], r[4]) if r[1] and len(r[1]) < 999 else r for r in corpus]
    return rows + [(None, notices[0], None, None, None), (None, "only rows without an id hold this line", None, None, None)] + [
        (None, "only rows without an id hold this line\n" + str(i), None, None, None) for i in range(3)]


def kept_lines(rows):
    """``{(doc_id, text): (lines, dropped, text that stays)}``"""
    def key(line):
        return line.strip(WHITE).translate(UPPER)

    held = defaultdict(set)
    for row in rows:
        for line in (row[1] or "").split("\n"):
            held[key(line)].add((row[0], row[1]))
    out = {}
    for doc, text, *_ in rows:
        lines = (text or "").split("\n")
        stays = []
        for line in lines:
            holders = held[key(line)]
            largest = max((d for d, _ in holders if d is not None), default=None)
            if len(key(line)) < 20 or len(holders) < 3 or doc == largest:
                stays.append(line)
        out[doc, text] = (len(lines), len(lines) - len(stays), "\n".join(stays))
    return out


def test_lines_held_by_several_documents_stay_in_one(spark, lined):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    docs = spark.createDataFrame(lined, schema).selectExpr("*", "text AS before", "'x' AS n", "1 AS pos").repartition(4)
    got = drop_repeated_lines(docs)
    assert got.columns == [*docs.columns, "lines_total", "lines_dropped"]
    expected = kept_lines(lined)
    rows = got.collect()
    assert len(rows) == len(lined)
    assert sum(r.lines_dropped for r in rows) > 100
    for r in rows:
        assert (r.lines_total, r.lines_dropped, r.text) == expected[r.doc_id, r.before]


def test_line_report_of_a_table(spark, lined, nothing, work_dir):
    rows = [r for r in lined if r[0] is not None]
    spark.createDataFrame(rows, nothing.schema).write.parquet(f"{work_dir}/some/documents.parquet")
    nothing.write.parquet(f"{work_dir}/none/documents.parquet")
    got = run_drop_repeated_lines(spark, f"{work_dir}/some")
    assert got.dtypes == [("doc_id", "bigint"), ("n_lines", "bigint"), ("n_dropped", "bigint"), ("kept_sha256", "string")]
    expected = kept_lines(rows)
    assert sorted(map(tuple, got.collect())) == sorted(
        (d, *expected[d, t][:2], hashlib.sha256(expected[d, t][2].encode()).hexdigest()) for d, t, *_ in rows)
    assert run_drop_repeated_lines(spark, f"{work_dir}/none").collect() == []


def ranking(rows, items, k):
    docs = [(doc, Counter(TERM.findall((text or "").translate(UPPER)))) for doc, text, *_ in rows]
    n, total = sum(bool(c) for _, c in docs), sum(sum(c.values()) for _, c in docs)
    df = Counter(term for _, c in docs for term in c)
    out = []
    for item, text in items:
        terms = Counter(TERM.findall((text or "").translate(UPPER)))
        scores = []
        for doc, counts in docs:
            m = 75 + 25 * sum(counts.values()) * n // max(total, 1)
            score = sum(times * math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 12 * m))
                        for t, times in terms.items() if t in counts)
            scores.append((-score, doc is None, doc or 0))
        out += [(item, rank, None if missing else doc, -score) for rank, (score, missing, doc) in enumerate(sorted(s for s in scores if s[0] < 0)[:k], 1)]
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def items(corpus):
    rnd = random.Random(5)
    made = [(i, " ".join(rnd.choice(corpus[rnd.randint(0, 150)][1].split()) for _ in range(rnd.randint(1, 40)))) for i in range(30)]
    return made + [(50, None), (51, ""), (52, "?!"), (53, "wordnowhere"), (54, "The the THE river"), made[2], (None, "no id HERE"), (2, "river")]


def test_ranked_documents_equal_a_full_search(spark, docs, corpus, items, nothing):
    table = spark.createDataFrame(items, "item_id long, text string")
    got = sorted((tuple(r) for r in rank_documents(docs.selectExpr("*", "'x' AS id", "2 AS terms"), table, k=7).collect()), key=str)
    assert got == ranking(corpus, set(items), 7)
    assert rank_documents(nothing, table).collect() == []
    assert rank_documents(docs, table.where("item_id = 50")).collect() == []


def test_ranking_of_a_table(spark, docs, corpus, items, work_dir):
    docs.write.parquet(f"{work_dir}/documents.parquet")
    spark.createDataFrame(items[:9], "item_id long, text string").write.parquet(f"{work_dir}/benchmark.parquet")
    got = run_rank_documents(spark, work_dir)
    assert got.dtypes == [("item_id", "bigint"), ("rank", "int"), ("doc_id", "bigint"), ("score", "bigint")]
    assert sorted(map(tuple, got.collect()), key=str) == ranking(corpus, items[:9], 20)


def test_shared_sums_add_less_than_the_items_do_alone():
    import numpy as np

    rnd = random.Random(2)
    groups = [rnd.sample(range(300), 12) for _ in range(8)]
    items = [np.array(sum(rnd.sample(groups, 3), []) + [rnd.randrange(300)] * 3) for _ in range(60)] + [np.zeros(0, int)]
    sums = SharedSums(items)
    values = np.arange(300)[:, None] ** 2 + np.arange(4)
    assert (sums(values[sums.leaves]) == [values[x].sum(axis=0) for x in items[:-1]]).all()
    additions = sum(len(left) for left, _ in sums.levels) + len(sums.parts) - len(sums.items)
    assert additions < sum(len(x) - 1 for x in items[:-1]) / 3


def variants(n):
    near, pattern = defaultdict(set), defaultdict(set)
    for w in n:
        for p in range(len(w)):
            pattern[w[:p], w[p + 1 :]].add(w)
            if (shorter := w[:p] + w[p + 1 :]) in n:
                near[w].add(shorter)
                near[shorter].add(w)
    for (a, b), group in pattern.items():
        for w in group:
            near[w] |= {x for x in group if x != w and len(x) == len(w)}
    form = {}
    for w in n:
        if near[w] and n[best := min(near[w], key=lambda x: (-n[x], x))] >= 10 * n[w]:
            form[w] = best
    out = []
    for w in n:
        root = w
        while root in form:
            root = form[root]
        out.append((w, form.get(w), root, n[w], len(near[w]), n[form[w]] if w in form else None))
    return sorted(out)


def test_spelling_variants_equal_a_full_comparison(spark):
    rnd = random.Random(4)
    words = {"".join(rnd.choices("aàb😀", k=rnd.randint(7, 9))): rnd.choice([2, 3, 30, 400, 5000]) for _ in range(700)}
    words |= {"a" * k: 10 ** (k % 5) * 2 for k in range(7, 60)}  # each is the next one's node
    long = "".join(rnd.choices("abc", k=30_000))
    words |= {long: 50, long[:20_000] + long[20_001:]: 2, long + "a": 3, "z" + long: 2}
    got = spelling_variants(spark.createDataFrame([*words.items(), (None, 4), ("", 9)], "word string, n int").repartition(3))
    assert got.dtypes == [("word", "string"), ("form", "string"), ("root", "string"), ("n", "bigint"), ("n_near", "bigint"), ("form_n", "bigint")]
    small = {w: n for w, n in words.items() if len(w) < 99}
    rows = {r.word: tuple(r) for r in got.collect()}
    assert sorted(r for w, r in rows.items() if len(w) < 99) == variants(small)
    assert rows[long] == (long, None, long, 50, 3, None)
    assert all(rows[w][1:3] == (long, long) for w in words if len(w) > 99 and w != long)


def test_words_are_counted_and_may_be_missing(spark):
    rows = [("message",)] * 25 + [("mesage",)] * 9 + [("messages",)] * 2 + [("massage",)] + [(None,)] * 3
    counts = count_words(spark.createDataFrame(rows, "word string"))
    assert sorted(map(tuple, counts.collect())) == [("message", 25), ("messages", 2)]
    assert spelling_variants(counts.where("n < 0")).collect() == []
    assert sorted(map(tuple, spelling_variants(counts).collect())) == [("message", None, "message", 25, 1, None), ("messages", "message", "message", 2, 1, 25)]

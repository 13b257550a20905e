"""Exact and near duplicates, and benchmark copies."""

import hashlib
import random
import string

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from corpusmeter.llm import decontaminate, exact_dedup, near_dedup
from tests.llm.conftest import prose

FOLD = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def test_exact_duplicates_equal_a_dictionary(docs, corpus, clashing, nothing):
    groups = {}
    for i, text, *_ in corpus:
        groups.setdefault((text or "").translate(FOLD), []).append(i)
    for frame in (docs, clashing):
        rows = exact_dedup.exact_duplicates(frame).collect()
        assert len(rows) == len(corpus) and sum(r.kept for r in rows) == len(groups)
        by_digest = {hashlib.sha256(t.encode()).hexdigest(): ids for t, ids in groups.items()}
        for r in rows:
            ids = by_digest[r.text_sha256]
            assert (r.keep_id, r.group_size) == (max((i for i in ids if i is not None), default=None), len(ids))
    assert exact_dedup.exact_duplicates(nothing).count() == 0


def test_tables_beyond_memory_are_spilled_and_complete():
    rnd = random.Random(2)
    texts = [str(rnd.randint(0, 3000)).encode() * 20 for _ in range(20_000)]
    records = [(hashlib.sha256(t).digest(), t, 1, i) for i, t in enumerate(texts)]
    merged = {content: (n, last) for _, content, n, last in exact_dedup.merge_equal(records, memory=5000)}
    assert merged == {t: (texts.count(t), len(texts) - 1 - texts[::-1].index(t)) for t in set(texts)}


def test_different_texts_with_one_digest_are_not_merged():
    with pytest.raises(ValueError, match="digest"):
        list(exact_dedup.merge_equal([(b"0" * 32, b"one", 1, 1), (b"0" * 32, b"two", 1, 2)]))


def similarity(a: str, b: str) -> float:
    sets = [{tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))} for w in (a.lower().split(), b.lower().split())]
    return len(sets[0] & sets[1]) / len(sets[0] | sets[1])


@pytest.fixture()
def copies():
    """Texts with edited copies, one text having more copies than fit in a cell."""
    rnd = random.Random(3)
    rows = []
    for group, size in enumerate([600, 5, 4, 3, 2, 2] + [1] * 60):
        base = prose(rnd, "en", 200).split()
        for k in range(size):
            words = list(base)
            if k:
                words[rnd.randrange(len(words))] = "changed"
            rows.append((len(rows), group, " ".join(words)))
    return rows


def test_near_duplicates_form_the_groups_they_were_made_from(spark, copies):
    docs = spark.createDataFrame([(i, t) for i, _, t in copies], "doc_id long, text string").repartition(4)
    group = {i: g for i, g, _ in copies}
    first = {}
    for i, g, _ in copies:
        first.setdefault(g, i)
    rows = near_dedup.near_duplicates(docs).collect()
    assert {r.doc_id: r.class_id for r in rows} == {i: first[g] for i, g in group.items()}


def test_only_texts_that_are_similar_enough_are_linked(spark):
    rnd = random.Random(4)
    base = prose(rnd, "de", 120).split()
    far = [w if i % 12 else "anders" for i, w in enumerate(base)]
    docs = spark.createDataFrame([(1, " ".join(base)), (2, " ".join(far)), (3, " ".join(base[:-3]))], "doc_id long, text string")
    assert similarity(" ".join(base), " ".join(far)) < 0.7
    assert {r.doc_id: r.class_id for r in near_dedup.near_duplicates(docs).collect()} == {1: 1, 2: 2, 3: 1}


def test_one_document_of_each_class_is_kept(docs, clashing, nothing):
    for frame in (docs, clashing):
        classes = near_dedup.near_duplicates(frame)
        kept = near_dedup.keep_one(frame, classes)
        assert kept.columns == frame.columns
        assert kept.count() == classes.select("class_id", "class_size", "text_key").where("kept").distinct().count()
        assert kept.where("doc_id = 3").count() == 1  # repeated rows and a copy in capitals
    assert near_dedup.near_duplicates(nothing).count() == 0


def test_benchmark_items_are_found_and_clean_documents_left_alone(spark, docs, clashing, nothing):
    rnd = random.Random(5)
    items = [(i, " ".join("".join(rnd.choices(string.ascii_lowercase, k=6)) for _ in range(30)) + ".") for i in range(5)]
    benchmark = spark.createDataFrame(items + [(8, None), (9, "")], "item_id long, text string")
    leaks = [(2000 + i, prose(rnd, "en", 50) + " " + t.upper() + " " + prose(rnd, "en", 20)) for i, t in items]
    words = items[0][1].split()
    words[3:25:7] = ["other"] * len(words[3:25:7])
    leaks.append((2010, "He said " + " ".join(words)))
    planted = docs.select("doc_id", "text").unionByName(spark.createDataFrame(leaks, "doc_id long, text string"))
    found = {(r.doc_id, r.item_id) for r in decontaminate.benchmark_copies(planted, benchmark).collect()}
    assert found == {(2000 + i, i) for i, _ in items} | {(2010, 0)}
    assert decontaminate.benchmark_copies(clashing, benchmark).count() == 0
    assert decontaminate.benchmark_copies(nothing, benchmark).count() == 0
    assert decontaminate.benchmark_copies(docs, benchmark.limit(0)).count() == 0


def test_short_items_inside_long_texts_are_found(spark, docs):
    rnd = random.Random(5)
    items = [(n, " ".join(f"{rnd.choice('bdgkmprt')}{rnd.choice('aeiou')}{rnd.randint(0, 99)}" for _ in range(n))) for n in range(4, 16)]
    items += [(50, "月亮离地球有多远呢"), (51, "富士山の高さは何メートルですか")]
    texts = [(3000 + 20 * i + k, f"{prose(rnd, 'en', 40 + k)} {item} {prose(rnd, 'en', 40)}") for i, item in items for k in range(8)]
    texts += [(9000, "有人问月亮离地球有多远呢没有人回答这个问题"), (9001, "昨天下午我们在公园里看见了很多人")]  # made up for the test
    planted = docs.select("doc_id", "text").unionByName(spark.createDataFrame(texts, "doc_id long, text string"))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontaminate.benchmark_copies(planted, benchmark).collect()}
    assert found == {(3000 + 20 * i + k, i) for i, _ in items for k in range(8)} | {(9000, 50)}


def test_runs_near_short_items_are_those_of_plain_sums():
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(1 << decontaminate.FEATURE_BITS, 8)).astype(np.float32)
    texts = [" ".join(f"w{k}" for k in range(first, first + n)) for first, n in ((0, 4), (3, 7), (20, 15))]
    items = decontaminate.Items([1, 2, 3], texts, vectors)
    words = np.concatenate([items.words[2], rng.integers(1 << 63, size=5000, dtype=np.uint64), items.words[0], items.words[1]])
    rows, expected = vectors[decontaminate.features(words)].astype(np.float64), set()
    for i, own in enumerate(items.words):
        piece = vectors[decontaminate.features(own)].sum(axis=0)
        runs = np.array([rows[q : q + len(own)].sum(axis=0) for q in range(len(words) - len(own) + 1)])
        near = runs @ piece >= decontaminate.COSINE * np.linalg.norm(runs, axis=1) * np.linalg.norm(piece)
        expected |= {(q, len(own), i) for q in np.flatnonzero(near).tolist()}
    assert {(0, 15, 2), (5015, 4, 0), (5019, 7, 1)} <= expected
    assert set(items.near_runs(words, vectors)) == expected


def test_very_short_items_must_occur_word_for_word(spark, docs):
    texts = [(9100, "It was the Purple Zebra again."), (9101, "purple and zebra"), (9102, "zebra purple"), (9103, "quokka"), (9104, "他去了北京大学"), (9105, "她去了北方")]
    planted = docs.select("doc_id", "text").unionByName(spark.createDataFrame(texts, "doc_id long, text string"))
    benchmark = spark.createDataFrame([(1, "purple zebra"), (2, "Quokka!"), (3, "北京"), (4, "?!")], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.overlap) for r in decontaminate.benchmark_copies(planted, benchmark).collect()}
    assert found == {(9100, 1, 1.0), (9103, 2, 1.0), (9104, 3, 1.0)}


def test_paraphrases_are_found_through_the_singular_directions(spark, monkeypatch):
    """Every word has a twin used in the same places; a paraphrase swaps every other word, but not the answer."""
    rnd = random.Random(8)
    topics = [[(f"{a}{k}", f"{b}{k}") for k in rnd.sample(range(100, 999), 40)] for a, b in [(f"w{t}x", f"v{t}y") for t in range(20)]]
    rows = [(i, " ".join(rnd.choice(rnd.choice(topics[i % 20])) for _ in range(120))) for i in range(800)]
    items, leaks = [], []
    for i in range(60):
        question, answer = rnd.choices(topics[i % 20], k=28), " ".join(x[0] for x in rnd.choices(topics[i % 20], k=2))
        items.append((i, " ".join(x[0] for x in question) + ". " + answer + "."))
        leaks.append((5000 + i, " ".join(x[k % 2] for k, x in enumerate(question)) + " " + answer))
    docs = spark.createDataFrame(rows + leaks, "doc_id long, text string").repartition(4)
    benchmark = spark.createDataFrame(items, "item_id long, text string")

    def found():
        return {(r.doc_id, r.item_id) for r in decontaminate.benchmark_copies(docs, benchmark).collect()}

    planted = {(5000 + i, i) for i in range(60)}
    by_meaning = found()
    assert by_meaning <= planted and len(by_meaning) >= 54

    def random_vectors(docs, text, idf):
        x = np.random.default_rng(1).normal(size=(len(idf), decontaminate.RANK + decontaminate.SKETCH))
        return (decontaminate.unit_rows(x) * idf[:, None]).astype(np.float32)

    monkeypatch.setattr(decontaminate, "fit_word_vectors", random_vectors)
    assert len(found()) <= len(by_meaning) / 2


def test_texts_beyond_a_cells_bytes_are_still_grouped(spark, copies, monkeypatch):
    monkeypatch.setattr(near_dedup, "CELL_BYTES", 5000)
    rows = [r for r in copies if r[1]][:25] + copies[:60]
    docs = spark.createDataFrame([(i, t) for i, _, t in rows], "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in near_dedup.near_duplicates(docs).collect()}
    assert got == {i: min(k for k, h, _ in rows if h == g) for i, g, _ in rows}


def test_missing_ids_and_many_copies_of_one_text(spark):
    rnd = random.Random(6)
    text = prose(rnd, "en", 60)
    rows = [(None if k % 2 else k, text) for k in range(700)] + [(None, text + " end"), (None, prose(rnd, "de", 50)), (None, None), (None, "")]
    got = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(5)).collect()
    assert len(got) == len(rows)
    assert sorted((r.class_size, r.class_id is None) for r in got) == sorted([(701, False)] * 701 + [(1, True)] + [(2, True)] * 2)


def test_texts_of_very_few_words_are_compared(spark):
    texts = ["Hello", "hello!", "two words", "Two words.", "three short words", "other"]
    for some in (texts[:2], texts[2:]):
        rows = spark.createDataFrame(list(enumerate(some)), "doc_id long, text string").repartition(1)
        got = {r.doc_id: r.class_id for r in near_dedup.near_duplicates(rows).collect()}
        assert got == {i: min(k for k, t in enumerate(some) if t.lower().strip("!.") == some[i].lower().strip("!.")) for i in got} and len(got) == len(some)


def test_singular_directions_are_fitted_on_all_texts(spark, monkeypatch):
    """Each text has words of its own; the matrix must equal one made from all of them, those with equal hashed words counted once."""
    texts = [" ".join(f"w{i}k{k}" for k in range(i % 20 + 1)) for i in range(6000)]
    copied = set(texts[:50])
    docs = spark.createDataFrame(list(enumerate(texts + texts[:50] + [None, ""])), "doc_id long, text string").repartition(3)
    hasher = decontaminate.WordHasher(letters_only=True, characters=True)
    size = 1 << decontaminate.FEATURE_BITS
    idf, directions = np.linspace(1, 2, size, dtype=np.float32), np.random.default_rng(2).normal(size=(size, 3))
    expected, df, counted = np.zeros(directions.shape), np.zeros(size), set()
    for t in texts:
        found = decontaminate.features(hasher(*decontaminate.text_buffer(pa.array([t])))[0])
        df[np.unique(found)] += 1 + (t in copied)
        if found.tobytes() in counted:
            continue
        counted.add(found.tobytes())
        for at in range(0, len(found), decontaminate.BLOCK):
            block = found[at : at + decontaminate.BLOCK]
            np.add.at(expected, block, idf[block][:, None] * (idf[block] @ directions[block]))
    seen = []
    fit = decontaminate.fit_word_vectors
    monkeypatch.setattr(decontaminate, "fit_word_vectors", lambda table, words, idf: seen.append((table, words, idf)) or fit(table, words, idf))
    decontaminate.benchmark_copies(docs, spark.createDataFrame([(1, "an item of five words")], "item_id long, text string"))
    table, words, weights = seen[0]
    assert table.count() == len(counted) > 5900
    assert np.allclose(weights, np.log((1 + len(texts) + 52) / (1 + df)).clip(0.05), atol=1e-5)
    assert np.allclose(decontaminate.times_covariance(table, words, idf, directions), expected, atol=1e-3)
    assert np.allclose(decontaminate.spread_along(table, words, idf, directions), directions.T @ expected, rtol=1e-4, atol=1)


def test_the_pipeline_keeps_one_of_two_short_texts(spark):
    docs = spark.createDataFrame([(1, "Hello"), (2, "hello!")], "doc_id long, text string")
    assert [r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()] == [1]

import os
import random
from collections import Counter

from pyspark.sql import functions as F

from corpusmeter.operators.components import connected_components
from corpusmeter.operators.gate import corpus_size, size_gate, visible_files
from corpusmeter.operators.ranking import global_rank, top_k_per_group
from corpusmeter.operators.sketches import approx_distinct, heavy_hitters
from corpusmeter.operators.tokens import join_file_stats, term_frequencies, tokenize, unique_word_counts, word_counts
from corpusmeter.operators.versions import latest_per_key
from corpusmeter.plans.profile import text_file_profile
from tests.fixtures import CORPUS


def test_global_rank_matches_sorted_positions(spark):
    rnd = random.Random(7)
    keys = [(rnd.choice([None, rnd.randint(0, 50)]), f"n{i:04d}") for i in range(700)]
    df = spark.createDataFrame(keys, "k int, name string").repartition(5)
    ranked = global_rank(df, [F.col("k").asc_nulls_first(), F.col("name")])
    got = {r.name: r["rank"] for r in ranked.collect()}
    expected = sorted(keys, key=lambda t: (t[0] is not None, t[0] if t[0] is not None else 0, t[1]))
    assert got == {name: i + 1 for i, (_k, name) in enumerate(expected)}


def test_top_k_per_group_ties_by_word(spark):
    rows = [("u", "b", 2), ("u", "a", 2), ("u", "c", 5), ("v", "x", 1)]
    df = spark.createDataFrame(rows, "url string, word string, n long")
    got = [tuple(r) for r in top_k_per_group(df, ["url"], [F.col("n").desc(), F.col("word")], 2)
           .orderBy("url", "rank").select("url", "rank", "word").collect()]
    assert got == [("u", 1, "c"), ("u", 2, "a"), ("v", 1, "x")]


def test_latest_per_key_with_hot_key(spark):
    # one key holds most rows; the latest by (t, id) must win
    rows = [("hot", t, i, f"p{i}") for i, t in enumerate([5, 9, 9, 1, 3] * 40)] + [("cold", 1, 999, "c")]
    df = spark.createDataFrame(rows, "k string, t long, id long, payload string").repartition(7)
    got = dict((r.k, r.payload) for r in latest_per_key(df, ["k"], ["payload"], ("t", "id")).collect())
    best = max((t, i) for (_k, t, i, _p) in rows if _k == "hot")
    assert got == {"hot": f"p{best[1]}", "cold": "c"}


def test_relational_profile_equals_array_profile(spark):
    files = spark.createDataFrame(
        [(name, content.decode("utf-8", "replace")) for name, content, *_ in CORPUS], "file_name string, text string"
    )
    toks = tokenize(files)
    terms = term_frequencies(toks)
    sizes = files.select("file_name", F.length("text").cast("long").alias("file_size"))
    relational = join_file_stats(sizes, word_counts(terms), unique_word_counts(terms))
    arrays = text_file_profile(files, "2024-01-01").drop("today_date")
    assert sorted(map(tuple, relational.collect())) == sorted(map(tuple, arrays.select(*relational.columns).collect()))


def test_term_frequencies_of_word_arrays(spark):
    texts = [(1, ["b", "a", "b", "é", "B"]), (2, []), (3, None), (None, ["a"]), (4, ["a", "a"]), (4, ["a"]), (5, ["😀"] * 3)]
    terms = term_frequencies(spark.createDataFrame(texts, "id long, words array<string>"), ["id"])
    expected = [(key, word, n) for key, words in texts for word, n in Counter(words or []).items()]
    assert Counter(map(tuple, terms.collect())) == Counter(expected)
    assert terms.columns == ["id", "word", "n"]
    plan = terms._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Aggregate" not in plan


def test_most_frequent_words_of_arrays_and_of_single_tokens(spark):
    texts = [(1, ["b", "a", "b", "a", "c", "B", "c", "b"]), (2, ["z"]), (3, []), (4, None), (None, ["y", "x"])]
    arrays = spark.createDataFrame(texts, "id long, words array<string>")
    single = arrays.select("id", F.explode("words").alias("word"))
    ranked = {key: sorted(Counter(words or []).items(), key=lambda t: (-t[1], t[0]))[:2] for key, words in texts}
    expected = {(key, word, n) for key, top in ranked.items() for word, n in top}
    for tokens in (arrays, single):
        assert {tuple(r) for r in term_frequencies(tokens, ["id"], 2).collect()} == expected


def test_connected_components_against_union_find(spark):
    rnd = random.Random(3)
    edges = [(f"u{rnd.randint(0, 40):02d}", f"d{rnd.randint(0, 30):02d}") for _ in range(60)]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, d in edges:
        parent[find(u)] = find(d)
    comps = {}
    for u, _d in edges:
        comps.setdefault(find(u), set()).add(u)
    expected = {u: min(c) for c in comps.values() for u in c}
    df = spark.createDataFrame(edges, "url string, digest string")
    got = {r.url: r.label for r in connected_components(df, "url", "digest").collect()}
    assert got == expected


def test_components_join_a_long_chain_and_a_hub(spark):
    chain = [(f"c{i:04d}", f"d{i:04d}") for i in range(300)] + [(f"c{i + 1:04d}", f"d{i:04d}") for i in range(299)]
    hub = [(f"h{i:04d}", "shared") for i in range(3000)]
    df = spark.createDataFrame(chain + hub, "url string, digest string").repartition(4)
    got = {r.url: r.label for r in connected_components(df, "url", "digest").collect()}
    assert got == {u: "c0000" if u[0] == "c" else "h0000" for u, _ in chain + hub}


def test_heavy_hitters_error_bound(spark):
    rnd = random.Random(11)
    words = [f"w{min(int(rnd.paretovariate(1.2)), 500)}" for _ in range(20000)]
    df = spark.createDataFrame([(w,) for w in words], "word string").repartition(6)
    true = Counter(words)
    est = {r.word: r.est_count for r in heavy_hitters(df, 20, tracked=100).collect()}
    bound = 4 * len(words) / 100
    assert len(est) == 20
    assert all(abs(n - true[w]) <= bound for w, n in est.items())
    twentieth = sorted(true.values(), reverse=True)[19]
    assert {w for w, c in true.items() if c > twentieth + 2 * bound} <= set(est)


def test_approx_distinct_exact_when_small(spark):
    df = spark.createDataFrame([(f"x{i % 937}",) for i in range(5000)], "w string")
    assert df.agg(approx_distinct("w")).first()[0] == 937


def test_size_gate_boundaries(spark):
    listing = spark.createDataFrame(
        [("/srv/corpus/s/o/r/a.txt", False, 40), ("/srv/corpus/s/o/r/b.txt", False, 24),
         ("/srv/corpus/s/o/r/.fetch-state", False, 100), ("/srv/corpus/s/_partial/x.part", False, 100),
         ("/srv/corpus/s/o/r", True, 4096), ("/srv/corpus/s/o/r/c.txt", False, None)],
        "path string, is_dir boolean, size_bytes long",
    )
    files = visible_files(listing)
    assert files.count() == 3
    assert [tuple(size_gate(files, m).first()) for m in (63, 64, 65)] == [(64, True), (64, True), (64, False)]
    empty = files.where(F.lit(False))
    assert tuple(size_gate(empty, 1).first()) == (0, False)
    assert corpus_size(files).first()[0] == 64


def test_text_profile_plan_has_no_shuffle_and_no_python(spark, capsys):
    from corpusmeter.operators.schema import PROFILE_SCHEMA, project_schema

    files = spark.createDataFrame([("a.txt", "x y x")], "file_name string, text string")
    df = project_schema(text_file_profile(files, "2024-01-01"), PROFILE_SCHEMA)
    df.explain(mode="formatted")
    plan = capsys.readouterr().out
    assert "Exchange" not in plan
    assert "EvalPython" not in plan
    assert df.schema == PROFILE_SCHEMA
    assert tuple(df.first())[1:4] == (5, 3, 2)


def test_weighted_heavy_hitters_match_token_form(spark):
    rows = [("a", 5), ("b", 2), ("a", 1), ("c", 1)]
    df = spark.createDataFrame(rows, "word string, n long")
    got = {r.word: r.est_count for r in heavy_hitters(df, 10, weight_col="n").collect()}
    assert got == {"a": 6, "b": 2, "c": 1}

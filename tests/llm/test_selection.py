"""Mixing, sharding and language identification."""

import random
from collections import Counter

import numpy as np

from corpusmeter.llm import language, mixing, sharding


def targets_by_rounds(sizes, weights, limit=3):
    """Share by weight, hold whoever is above the limit, share the excess again."""
    held, everything = {}, sum(sizes.values())
    while True:
        free = [s for s in sizes if s not in held]
        left, weight = everything - sum(held.values()), sum(weights[s] for s in free)
        above = [s for s in free if left * weights[s] / weight > limit * sizes[s]]
        if not above:
            return held | {s: left * weights[s] / weight for s in free}
        held |= {s: limit * sizes[s] for s in above}


def test_targets_equal_repeated_sharing(spark):
    sizes = {"a": 5, "b": 4000, "c": 60, "d": 900, None: 30, "e": 2}
    weights = dict(zip(["a", "b", "c", "d", "e", None], [1.0, 2.0, 3.0, 1.0, 2.0, 3.0]))
    table = mixing.cyclic_weights(spark.createDataFrame(list(sizes.items()), "source string, source_size long"))
    got = {r.source: r for r in mixing.source_targets(table).collect()}
    assert {s: r.weight for s, r in got.items()} == weights
    for s, target in targets_by_rounds(sizes, weights).items():
        assert abs(got[s].target - target) < 1e-6


def test_mix_comes_near_its_targets_and_is_reproducible(docs, clashing, nothing):
    rows = mixing.repeats(docs, mixing.plan_mixture(docs)).collect()
    taken, target, size = Counter(), {}, {}
    for r in rows:
        assert 0 <= r.mix_copies <= 3
        taken[r.source] += r.mix_copies * r.mix_size
        target[r.source], size[r.source] = r.mix_target, r.mix_source_size
    largest = max(r.mix_size for r in rows)
    for s in target:
        assert abs(taken[s] - target[s]) <= (largest / 2 if s == "a" else 0.05 * size[s])
    again = mixing.repeats(clashing, mixing.plan_mixture(clashing))
    assert Counter((r.doc_id, r.mix_copies) for r in again.collect()) == Counter((r.doc_id, r.mix_copies) for r in rows)
    assert mixing.repeats(nothing, mixing.plan_mixture(nothing)).count() == 0


def test_shards_are_even_without_gaps_and_keep_copies_together(spark, clashing, nothing):
    rows = [(i, f"group {i % 40}" if i < 400 else f"alone {i}") for i in range(1501)] + [(None, None), (None, None), (7, "group 7")]
    placed = sharding.balanced_shards(spark.createDataFrame(rows, "doc_id long, text string"), "text", shards=5).collect()
    slots = {}
    for r in placed:
        slots.setdefault(r.shard, []).append(r.slot)
    assert sorted(slots) == list(range(5)) and sum(map(len, slots.values())) == len(rows)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    homes = {}
    for r in placed:
        if r.text and r.text.startswith("group"):
            homes.setdefault(r.text, set()).add(r.shard)
    assert all(len(h) == 1 for h in homes.values())
    assert sharding.balanced_shards(clashing, "text").count() == clashing.count()
    assert sharding.balanced_shards(nothing, "text").count() == 0


def test_a_group_larger_than_a_shard_is_spread(spark):
    rows = spark.range(900).selectExpr("id AS doc_id", "if(id < 500, 'copied', string(id)) AS text")
    counts = Counter(r.shard for r in sharding.balanced_shards(rows, "text", shards=4).collect())
    assert set(counts.values()) == {225}


def test_groups_that_fit_in_a_shard_stay_whole(spark):
    pairs = spark.range(3000).selectExpr("id AS doc_id", "if(id < 2970, id div 2, id) AS text")
    large = spark.range(3000).selectExpr("id AS doc_id", "if(id < 1000, -1, if(id < 2900, id div 2, id)) AS text")
    for rows, spread in ((pairs, 1), (large, 7)):
        placed = sharding.balanced_shards(rows, "text").collect()
        counts, homes = Counter(r.shard for r in placed), {}
        assert len(placed) == 3000 and set(counts.values()) == {187, 188}
        for r in placed:
            homes.setdefault(r.text, set()).add(r.shard)
        assert len(homes.pop(-1, [0])) <= spread
        assert all(len(h) == 1 for h in homes.values())


def test_languages_are_told_and_unknown_texts_rejected(docs, nothing):
    model = language.train(docs)
    rows = language.identify(docs, model).collect()
    told = [r for r in rows if r.lang and r.text and len(r.text.split()) > 5]
    assert sum(r.lang == r.lang_pred for r in told) >= 0.97 * len(told)
    for r in rows:
        if not r.text or not any(c.isalpha() for c in r.text):
            assert (r.lang_pred, r.lang_score, r.lang_rejected) == ("und", 0.0, True)
        assert 0 <= r.lang_score <= 1
    assert language.train(nothing) is None
    assert {r.lang_pred for r in language.identify(docs, None).collect()} == {"und"}


def test_neighbours_meet_in_even_shards_more_often_than_by_hash(spark):
    """A random graph: values that two or three documents share, mostly within one of 40 circles."""
    rnd = random.Random(7)
    shared = {i: set() for i in range(4000)}
    for value in range(6000):
        circle = rnd.randrange(40)
        for i in rnd.sample(range(circle * 100, circle * 100 + 100), rnd.choice([2, 3])) if rnd.random() < 0.9 else rnd.sample(range(4000), 2):
            shared[i].add(value)
    rows = [(i, f"text {i}", sorted(v), "old") for i, v in shared.items()] + [(4000 + i, "text 17", [], "old") for i in range(5)] + [(None, None, None, None)] * 3
    docs = spark.createDataFrame(rows, "doc_id long, text string, lines array<long>, shard string").repartition(4)
    placed = sharding.balanced_shards(docs, "text", shards=8, shared="lines").collect()
    sizes = Counter(r.shard for r in placed)
    assert len(placed) == len(rows) and sorted(sizes) == list(range(8)) and max(sizes.values()) - min(sizes.values()) <= 1
    assert len({r.shard for r in placed if r.text == "text 17"}) == 1
    home = {r.doc_id: r.shard for r in placed}
    holders = {}
    for i, values in shared.items():
        for v in values:
            holders.setdefault(v, []).append(i)
    together = sum(len({home[i] for i in ids}) == 1 for ids in holders.values()) / len(holders)
    assert together > 0.4  # 0.1 by hash


def test_wishes_of_a_group_take_one_shuffle(spark):
    """Each round sends the votes of all shared values to the groups once; summing them up moves nothing again."""
    held = [(1, 1, 0, 3, [0, 2], [1, 2]), (1, 1, 0, 2, [0, 2], [1, 1]), (2, 4, 2, 3, [0, 2], [1, 2])]
    wishes = sharding._wishes(spark.createDataFrame(held, "_group long, _n long, _shard int, _m long, _near array<int>, _k array<int>").repartition(2).localCheckpoint())
    assert {(r["_group"], r["_near"]): r["_w"] for r in wishes.collect()} == {(1, 0): 0, (1, 2): 2, (2, 0): 0.5, (2, 2): 0.5}
    best = wishes.groupBy("_group", "_n", "_shard").agg({"_w": "max"})
    assert best._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1


def test_pairs_stay_whole_when_nearly_all_rows_are_in_pairs(spark):
    rows = [(i, f"pair {i // 2}", [i // 6]) for i in range(9900)] + [(10_000 + i, f"alone {i}", None) for i in range(103)]
    placed = sharding.balanced_shards(spark.createDataFrame(rows, "doc_id long, text string, near array<long>"), "text", shared="near").collect()
    sizes = Counter(r.shard for r in placed)
    assert max(sizes.values()) - min(sizes.values()) <= 1
    homes = {}
    for r in placed:
        homes.setdefault(r.text, set()).add(r.shard)
    assert sum(len(h) > 1 for h in homes.values()) <= 32


def test_one_text_held_many_times_does_not_fill_the_training_sample(spark, monkeypatch):
    """Every different text is used once, to train or to calibrate; the texts that learn together stay near the stated number."""
    taught, judged = [], []
    deal, calibrate = language.deal_classes, language._calibrate
    monkeypatch.setattr(language, "deal_classes", lambda *a: taught.extend(deal(*a).collect()) or deal(*a))
    monkeypatch.setattr(language, "_calibrate", lambda texts, *a: judged.extend(texts.distinct().collect()) or calibrate(texts, *a))
    one = [(f"the same text {k}", "en") for k in range(3) for _ in range(3000)]
    others = [(f"text {k} of many", "en" if k % 2 else "de") for k in range(9000)]
    language.train(spark.createDataFrame(one + others, "text string, lang string").repartition(4))
    assert sorted([(r.text, r.lang) for r in taught] + [(r.text, r.lang) for r in judged]) == sorted(set(one + others))
    seen = Counter(r["class"] for r in taught)
    assert len(seen) == 2 and all(1500 < n < 4300 for n in seen.values())


def test_a_rare_language_is_learnt_by_every_class(spark):
    """Words made up for the test; one text in a thousand is of the third language, and many texts are very short."""
    rnd = random.Random(3)
    words = {name: ["".join(rnd.choice(letters) for _ in range(rnd.randint(2, 6))) for _ in range(80)]
             for name, letters in {"aa": "abcdefgh", "bb": "efghijkl", "cc": "ijklmnab"}.items()}
    make = lambda name: (" ".join(rnd.choice(words[name]) for _ in range(rnd.choice([1, 2, 30, 60]))), name)
    rows = [make("aa" if k % 3 else "bb") for k in range(12_000)] + [make("cc") for _ in range(12)]
    docs = spark.createDataFrame(rows, "text string, lang string").repartition(4)
    model = language.train(docs)
    assert np.abs(model.table).max() < 1000
    unseen = [(" ".join(rnd.choice(words[name]) for _ in range(40)), name) for name in words for _ in range(50)]
    told = language.identify(spark.createDataFrame(unseen, "text string, lang string"), model).collect()
    right = Counter(r.lang for r in told if r.lang_pred == r.lang)
    assert all(right[name] >= 45 for name in words)

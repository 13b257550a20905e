"""Small corpora made up for the tests."""

import random

import pytest

WORDS = {
    "en": "the of and river stone walks under bright early morning while seven people carry heavy boxes home again".split(),
    "de": "der die und straße läuft über morgen früh während sieben leute schwere kisten nach hause tragen wieder".split(),
}
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(rnd: random.Random, lang: str, n: int) -> str:
    return " ".join(rnd.choice(WORDS[lang]) + str(rnd.randint(0, 40)) * rnd.randint(0, 1) for _ in range(n))


@pytest.fixture(scope="session")
def corpus():
    """``(doc_id, text, lang, source, n_chars)`` rows with odd ones among them: null
    and empty texts, null ids, repeated rows, a very long word and a very long text."""
    rnd = random.Random(1)
    rows = [(i, prose(rnd, lang, rnd.randint(8, 90)), lang, rnd.choice(["a", "b", "ö", None]), 0)
            for i in range(160) for lang in [rnd.choice(["en", "en", "de"])]]
    odd = [(900, None, None, None, None), (901, "", "en", "a", 0), (902, " \t\n", "en", "a", 3), (903, "?!... 12", "en", "b", 8), (None, "no id here", "en", "a", 10),
           (None, None, None, None, None), (904, "x" * 200_000, "en", "b", 1), (905, prose(rnd, "en", 30_000), "en", "a", 1), rows[3], rows[3], (906, rows[3][1].upper(), "en", "a", 1)]
    return rows + odd


@pytest.fixture()
def docs(spark, corpus):
    return spark.createDataFrame(corpus, SCHEMA).repartition(3)


@pytest.fixture()
def clashing(docs):
    """The same documents with further columns whose names the operators use themselves."""
    for name in ("size", "node", "label", "shard", "slot", "copies", "target", "lang_pred", "text_key", "class_id", "n", "digest", "keep_id", "overlap", "item_id"):
        docs = docs.selectExpr("*", f"'other' AS {name}")
    return docs


@pytest.fixture()
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)

"""Group spelling variants: words one edit apart, each led to its most frequent neighbour.

The words form a trie whose nodes are hashed prefixes.  Its edge table is
distributed: an edge leaves a node by one character and carries the hash of
what follows.  A state ``(word, position, node, edits)`` joins the edges of its
node and spends its one edit there, by taking another character or one more;
the rest of both words must then agree, which ends the state in a neighbour.
The trie is worked through in bands of levels.  After each band only words go
on whose node other words share, so the frontier soon runs dry, and each band
is twice as deep as the last one, so very long words take few rounds.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusmeter.llm.hashed_words import mix, powers_and_inverses
from corpusmeter.operators.skew import cut

LEAST_LENGTH = 7
LEAST_COUNT = 2
TIMES = 10  # a word leads to a neighbour at least this many times as frequent
FIRST_BAND = 12
LETTERS = r"[A-Za-zÀ-ÿ]"


class Spellings:
    """Hashes of any part of some words, from running sums over their code points."""

    def __init__(self, words: pa.Array):
        text = words.to_pylist()
        self.codes = np.frombuffer("".join(text).encode("utf-32-le"), np.uint32).astype(np.uint64)
        self.starts = np.concatenate([[0], np.cumsum([len(w) for w in text])]).astype(np.int64)
        powers, self.inverse = powers_and_inverses(len(self.codes) + 1)
        self.sums = np.zeros(len(self.codes) + 1, np.uint64)
        np.cumsum(mix(self.codes + np.uint64(0x9E3779B97F4A7C15)) * powers[:-1], out=self.sums[1:])

    def part(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return mix((self.sums[b] - self.sums[a]) * self.inverse[a])

    def positions(self, low: int, high: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Word and place of all positions from ``low`` to before ``high``; ``end`` is 1 to count the one after the last character."""
        n = np.clip(np.diff(self.starts) + end - low, 0, high - low)
        word = np.repeat(np.arange(len(n)), n)
        return word, self.starts[:-1][word] + low + np.arange(len(word)) - np.repeat(np.cumsum(n) - n, n)

    def keys(self, word: np.ndarray, at: np.ndarray, rest: np.ndarray) -> np.ndarray:
        """One number for a position's level, its node and the rest of the word."""
        start = self.starts[:-1][word]
        level = (at - start).astype(np.uint64)
        return mix(self.part(start, at) * np.uint64(0xD6E8FEB86659FD93) + self.part(rest, self.starts[1:][word]) + level).view(np.int64)


def _edges(frontier: DataFrame, low: int, high: int) -> DataFrame:
    """``(key, near, first)`` for each edge of these levels; ``first`` is false after an equal character."""
    def walk(batches):
        for batch in batches:
            s = Spellings(batch.column(1))
            word, at = s.positions(low, high, 0)
            first = (at == s.starts[:-1][word]) | (s.codes[at] != s.codes[at - 1])
            yield pa.RecordBatch.from_arrays([pa.array(s.keys(word, at, at + 1)), batch.column(0).take(pa.array(word)), pa.array(first)], ["key", "near", "first"])

    return frontier.select("id", "word").mapInArrow(walk, "key long, near long, first boolean")


def _states(frontier: DataFrame, low: int, high: int) -> DataFrame:
    """``(key, id, longer)``: each word at each of these levels, about to take another character or one more."""
    def walk(batches):
        for batch in batches:
            s = Spellings(batch.column(1))
            for longer in (False, True):
                word, at = s.positions(low, high, int(longer))
                keys = s.keys(word, at, at if longer else at + 1)
                yield pa.RecordBatch.from_arrays([pa.array(keys), batch.column(0).take(pa.array(word)), pa.array(np.full(len(at), longer))], ["key", "id", "longer"])

    return frontier.select("id", "word").mapInArrow(walk, "key long, id long, longer boolean")


def _shared(frontier: DataFrame, depth: int) -> DataFrame:
    """The words that share their node at this depth with another word."""
    deep = frontier.where(F.length("word") >= depth).withColumn("node", F.xxhash64(F.substring("word", 1, depth)))
    nodes = deep.groupBy("node").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("node")
    return deep.join(nodes, "node", "left_semi").select("id", "word")


def neighbours(words: DataFrame) -> DataFrame:
    """``(id, near)`` for all words of ``(id, word)`` that one inserted, deleted or replaced
    code point turns into each other, both ways.  Ids and words must be different."""
    frontier, low, high, found = words.select("id", "word"), 0, FIRST_BAND, None
    while found is None or not frontier.isEmpty():
        ends = _states(frontier, low, high).join(_edges(frontier, low, high), "key").where("id != near AND (first OR NOT longer)")
        both = F.when(F.col("longer"), F.array(F.struct("id", "near"), F.struct(F.col("near").alias("id"), F.col("id").alias("near")))).otherwise(F.array(F.struct("id", "near")))
        ends = cut(ends.select(F.inline(both)))
        found = ends if found is None else found.unionByName(ends)
        frontier, low, high = cut(_shared(frontier, high)), high, 2 * high
    return found


def count_words(occurrences: DataFrame, word: str = "word", least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """``(word, n)`` for the words long and frequent enough."""
    counts = occurrences.where(F.length(word) >= least_length).groupBy(F.col(word).alias("word")).agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") >= least_count)


def spelling_variants(counts: DataFrame, times: int = TIMES) -> DataFrame:
    """Each word of ``(word, n)`` with the neighbour it is taken to be a variant of.

    Returns ``word``, ``form`` (its most frequent neighbour, the first in code
    point order of equals, if at least ``times`` as frequent; else null),
    ``root`` (where following the forms ends; the word itself without one),
    ``n``, ``n_near`` (its neighbours) and ``form_n``.  Words must be different;
    null and empty ones are left out.  Words may have any length."""
    words = cut(counts.where("word != ''").select("word", F.col("n").cast("long").alias("n")))
    words = cut(words.select(F.monotonically_increasing_id().alias("id"), "word", "n"))
    near = neighbours(words).join(words.select(F.col("id").alias("near"), F.col("word").alias("form"), F.col("n").alias("form_n")), "near")
    best = near.groupBy("id").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best"))
    leads = -F.col("best.less") >= times * F.col("n")
    rows = cut(words.join(best, "id", "left").select(
        "word", F.when(leads, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(leads, -F.col("best.less")).alias("form_n")))
    roots = _follow(rows.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    return rows.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _follow(links: DataFrame) -> DataFrame:
    """``(word, root)`` with each link led on to the end of its chain; every round doubles the steps taken."""
    links = cut(links)
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        stepped = cut(links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        links = stepped.drop("moved")
        if stepped.where("moved").isEmpty():
            return links

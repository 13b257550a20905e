"""The documents that match each of many items best, with sums that items share computed once.

A document's score for an item is the sum of what each of the item's terms
scores there.  Items have terms in common, so the sums over shared terms are
mined first: with the terms of every item in the same order, pairs of
neighbours that several items hold become a node of their own, round after
round.  The result is a graph in which each node adds two others.  Tasks work
through blocks of documents: they fill in the scores of single terms, add up
every node once for the whole block, and take each item's score from the nodes
it is made of.  Only the best documents per item leave a task.

Texts are read once, to count the terms that occur in any item.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusmeter.llm.hashed_words import WordHasher, slices, text_buffer
from corpusmeter.operators.ranking import top_k_per_group
from corpusmeter.operators.skew import cut
from corpusmeter.sources.tables import read_table

BEST = 20
ITEM_BATCH = 2000  # items whose sums are planned and computed together
BLOCK_VALUES = 1 << 21  # 64-bit values that a task holds for a block of documents
SLICE_BYTES = 1 << 21
NOT_IN_TERMS = bytes(b for b in range(128) if not chr(b).isalnum())
NO_ID = np.iinfo(np.int64).max  # stands for a null id, which comes last


def _terms(column: pa.Array, hasher: WordHasher):
    """Hashed terms of some texts in slices: first row, number of rows, terms, and where each text's begin."""
    data, offsets = text_buffer(column)
    for a, b in slices(offsets, SLICE_BYTES):
        part = offsets[a : b + 1]
        yield a, b - a, *hasher(data[part[0] : part[-1]], part - part[0])


def vocabulary(items: DataFrame, text: str) -> np.ndarray:
    """The sorted hashes of all terms of the items: eight bytes for each different one."""
    def collect(batches):
        hasher = WordHasher(separators=NOT_IN_TERMS)
        for batch in batches:
            for _a, _n, terms, _starts in _terms(batch.column(0), hasher):
                yield pa.RecordBatch.from_arrays([pa.array(np.unique(terms).view(np.int64))], ["term"])

    found = items.select(text).mapInArrow(collect, "term long").distinct().toArrow().column(0).to_numpy()
    return np.sort(found.view(np.uint64))


def count_terms(docs: DataFrame, known: np.ndarray, id_col: str, text: str) -> DataFrame:
    """``(id, n, terms, counts)``: each document's terms in all, and how often it holds which of the ``known`` ones."""
    def count(batches):
        hasher = WordHasher(separators=NOT_IN_TERMS)
        likely = np.zeros(1 << 20, bool)
        likely[known >> np.uint64(44)] = True
        for batch in batches:
            for a, n, terms, starts in _terms(batch.column(1), hasher):
                at = np.flatnonzero(likely[terms >> np.uint64(44)])
                place = np.minimum(np.searchsorted(known, terms[at]), max(len(known) - 1, 0))
                hit = known[place] == terms[at] if len(at) else np.zeros(0, bool)
                row = np.searchsorted(starts, at[hit], side="right") - 1
                pairs, counts = np.unique(row * max(len(known), 1) + place[hit], return_counts=True)
                ends = np.searchsorted(pairs, np.arange(n + 1) * max(len(known), 1)).astype(np.int32)
                lists = [pa.ListArray.from_arrays(pa.array(ends), pa.array(x.astype(np.int32))) for x in (pairs % max(len(known), 1), counts)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, n), pa.array(np.diff(starts)), *lists], ["id", "n", "terms", "counts"])

    return docs.select(F.col(id_col).cast("long").alias("id"), text).mapInArrow(count, "id long, n long, terms array<int>, counts array<int>")


class SharedSums:
    """Sums over the terms of items, with partial sums that several items share computed once."""

    def __init__(self, items: list[np.ndarray]):
        """``items`` holds the term numbers of each item, repeats included."""
        item = np.repeat(np.arange(len(items)), [len(x) for x in items])
        terms = np.concatenate([*items, np.zeros(0, np.int64)]).astype(np.int64)
        self.leaves, part = np.unique(terms, return_inverse=True)
        spread = np.bincount(part, minlength=len(self.leaves))
        order = np.lexsort((part, -spread[part], item))  # the same order in every item, common terms first
        part = part[order]
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        self.size = len(self.leaves)
        while True:
            pair = part[:-1] * self.size + part[1:]
            pair[item[1:] != item[:-1]] = -1
            kinds, kind, times = np.unique(pair, return_inverse=True, return_counts=True)
            rank = np.where(kinds >= 0, times * (len(kinds) + 1) + np.arange(len(kinds)), 0)[kind] * (times[kind] > 1)
            around = np.concatenate([[0], rank, [0]])
            taken = np.flatnonzero((rank > around[:-2]) & (rank >= around[2:]))  # of overlapping pairs the most common one
            if not len(taken):
                break
            made, number = np.unique(kind[taken], return_inverse=True)
            self.levels.append((kinds[made] // self.size, kinds[made] % self.size))
            part[taken] = self.size + number
            part, item = np.delete(part, taken + 1), np.delete(item, taken + 1)
            self.size += len(made)
        self.parts = part
        self.items, self.starts = np.unique(item, return_index=True)  # items without terms have no sum

    def __call__(self, leaves: np.ndarray) -> np.ndarray:
        """Sums for each of ``self.items``, from a row of values for each of ``self.leaves``."""
        values = np.empty((self.size, leaves.shape[1]), leaves.dtype)
        values[: len(leaves)] = leaves
        at = len(leaves)
        for left, right in self.levels:
            np.add(values[left], values[right], out=values[at : at + len(left)])
            at += len(left)
        return np.add.reduceat(values[self.parts], self.starts, axis=0)


def best_of(item: np.ndarray, score: np.ndarray, doc: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` rows of each item with the highest scores, equal ones by document."""
    order = np.lexsort((doc, -score, item))
    item = item[order]
    first = np.searchsorted(item, item)
    order = order[np.arange(len(item)) - first < k]
    return item[np.arange(len(item)) - first < k], score[order], doc[order]


def score_documents(counted: DataFrame, sums: SharedSums, weights: np.ndarray, n_docs: int, n_terms: int, k: int) -> DataFrame:
    """``(item, doc_id, score)`` with the best ``k`` documents per item of each task."""
    number = np.full(int(sums.leaves.max()) + 2, -1)
    number[sums.leaves] = np.arange(len(sums.leaves))
    own = weights[sums.leaves]
    rows = max(16, BLOCK_VALUES // (sums.size + len(sums.parts) + len(sums.items)))

    def search(batches):
        best = tuple(np.zeros(0, np.int64) for _ in range(3))
        least = np.ones(len(sums.items), np.int64)
        for batch in batches:
            for at in range(0, len(batch), rows):
                part = batch.slice(at, rows)
                ids = part.column(0).fill_null(NO_ID).to_numpy()
                length = 75 + 25 * part.column(1).to_numpy() * n_docs // max(n_terms, 1)
                lists = part.column(2)
                doc = np.repeat(np.arange(len(part)), np.diff(lists.offsets.to_numpy()))
                leaf = number[np.minimum(lists.flatten().to_numpy(), len(number) - 1)]
                tf = part.column(3).flatten().to_numpy().astype(np.int64)
                doc, leaf, tf = doc[leaf >= 0], leaf[leaf >= 0], tf[leaf >= 0]
                values = np.zeros((len(own), len(part)), np.int64)
                values[leaf, doc] = own[leaf] * (1_000_000_000 * tf // (1000 * tf + 12 * length[doc]))
                scores = sums(values)
                item, doc = np.nonzero(scores >= least[:, None])
                if not len(item):
                    continue
                best = best_of(*(np.concatenate(x) for x in zip(best, (item, scores[item, doc], ids[doc]))), k)
                full = np.flatnonzero(np.bincount(best[0], minlength=len(least)) >= k)
                least[full] = best[1][np.searchsorted(best[0], full, side="right") - 1]
        item, score, doc = best
        yield pa.RecordBatch.from_arrays([pa.array(sums.items[item]), pa.array(doc, mask=doc == NO_ID), pa.array(score)], ["item", "doc_id", "score"])

    return counted.mapInArrow(search, "item long, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text: str = "text", k: int = BEST) -> DataFrame:
    """The ``k`` best documents for each row of ``items(item_id, text)``: ``item_id, rank, doc_id, score``.

    Terms are runs of ASCII letters, digits and characters beyond ASCII, with
    A-Z in lower case.  Rare terms weigh more, and a term counts for less the
    longer the document is and the more often it was counted already (BM25 in
    whole numbers).  Only scores above 0 are returned; equal scores go by
    ascending id, null last.  Ids must be whole numbers.  Repeated documents
    are ranked one by one, repeated items once; items that differ only in text
    are ranked separately.  Null and empty texts match nothing."""
    items = items.where(F.col("text").isNotNull()).select(F.col("item_id").cast("long").alias("item_id"), "text").distinct()
    known = vocabulary(items, "text")
    counted = cut(count_terms(docs, known, id_col, text))
    n_docs, n_terms = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    frequencies = counted.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("df")).toArrow()
    df = np.zeros(len(known), np.int64)
    df[frequencies.column(0).to_numpy()] = frequencies.column(1).to_numpy()
    weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * df + 1))).astype(np.int64)

    batches = -(-items.count() // ITEM_BATCH)
    ranked = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    hasher = WordHasher(separators=NOT_IN_TERMS)
    for b in range(batches):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(batches)) == b).toArrow().sort_by([("item_id", "ascending"), ("text", "ascending")])
        terms = [np.searchsorted(known, hasher(*text_buffer(pa.array([t])))[0]) for t in rows.column("text").to_pylist()]
        if not sum(map(len, terms)):
            continue
        names = docs.sparkSession.createDataFrame(list(enumerate(rows.column("item_id").to_pylist())), "item long, item_id long")
        found = score_documents(counted, SharedSums(terms), weights, n_docs, n_terms, k)
        top = top_k_per_group(found, ["item"], [F.col("score").desc(), F.col("doc_id").asc_nulls_last()], k)
        ranked = ranked.unionByName(top.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"))
    return ranked


def run_rank_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best documents for each benchmark item."""
    return rank_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))

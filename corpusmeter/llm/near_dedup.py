"""Near-duplicate documents by consistent weighted sampling.

A text is a weighted set of shingles of five consecutive words (ASCII letters
folded, ASCII punctuation ignored).  A shingle weighs its count in the text
times a damped inverse document frequency, so boilerplate counts for less.
Improved consistent weighted sampling draws samples that two texts share with
the probability of their weighted Jaccard similarity; bands of samples give
the candidates, and the similarity itself, computed from both whole texts,
decides.  Linked texts form a class.

Candidates are compared in cells of bounded size, by one matrix product per
cell, and a cell reports how its texts hang together, not its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusmeter.llm.hashed_words import WordHasher, shingles, slices, text_buffer
from corpusmeter.operators.components import link_components
from corpusmeter.operators.skew import cut, join_groups
from corpusmeter.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 12, 3
SLOT_BITS = 16, 24  # least and most counters of document frequency, as powers of two
SLOTS_PER_BYTE = 10  # counters for each byte of a text of mean length; shingles in under about 3% of documents weigh alike
DAMPING = 0.25  # a shingle in every document weighs this much less than a rare one
CELL, CELL_BYTES = 256, 16 << 20  # texts compared with each other at once: their number, and about how long they are together
BROADCAST_TEXTS = 1 << 21  # digests of 16 bytes
HASH_BITS = 44
SLICE_BYTES = 1 << 21


def text_key(text: str = "text"):
    """A 128-bit digest that stands for a text; null counts as empty."""
    return F.unhex(F.md5(F.coalesce(F.col(text), F.lit(""))))


def weighted_sets(hasher: WordHasher, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of some texts as sorted ``row << 44 | hash``, and their counts."""
    hashes, starts = shingles(*hasher(data, offsets), SHINGLE_WORDS)
    row = np.repeat(np.arange(len(starts) - 1, dtype=np.uint64), np.diff(starts))
    keys = np.sort((row << np.uint64(HASH_BITS)) | (hashes >> np.uint64(64 - HASH_BITS)))
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, dtype=np.int64)
    return keys[first], np.diff(np.append(first, len(keys)))


def _sets_of(column: pa.Array, hasher: WordHasher) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    data, offsets = text_buffer(column)
    for a, b in slices(offsets, SLICE_BYTES):
        part = offsets[a : b + 1]
        yield a, b, *weighted_sets(hasher, data[part[0] : part[-1]], part - part[0])


def shingle_weights(docs: DataFrame, text: str = "text") -> np.ndarray:
    """The weight of a shingle by its hash modulo the number of weights, from all documents.

    There are many more counters than shingles in a text of mean length, so
    that few shingles share one."""
    n_docs, size = docs.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length(text)), F.lit(0))).first()
    bits = int(np.clip(np.ceil(np.log2(SLOTS_PER_BYTE * max(size, 1) / max(n_docs, 1))), *SLOT_BITS))
    slots = np.uint64((1 << bits) - 1)

    def count(batches):
        hasher, total = WordHasher(letters_only=True), np.zeros(1 << bits, dtype=np.int64)
        for batch in batches:
            for _a, _b, keys, _n in _sets_of(batch.column(0), hasher):
                in_text = np.unique(((keys >> np.uint64(HASH_BITS)) << np.uint64(bits)) | (keys & slots))
                np.add.at(total, (in_text & slots).astype(np.int64), 1)
        slot = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(slot, pa.int32()), pa.array(total[slot])], ["slot", "n"])

    rows = docs.select(text).mapInArrow(count, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    df = np.zeros(1 << bits)
    df[rows.column(0).to_numpy()] = rows.column(1).to_numpy()
    floor = max(2 * df.mean(), 1.0)
    if floor >= n_docs:  # one or two documents tell nothing
        return np.ones(1 << bits, dtype=np.float32)
    rarity = np.log(n_docs / np.clip(df, floor, n_docs)) / np.log(n_docs / floor)
    return (1 - DAMPING * (1 - rarity)).astype(np.float32)


def weight_of(hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return weights[hashes & np.uint64(len(weights) - 1)]


class WeightedSampler:
    """Draws ``BANDS * ROWS`` consistent samples from each weighted set.

    The random numbers of a shingle for one sample come from tables of
    quantiles that bits of its hash point into."""

    def __init__(self):
        rng = np.random.default_rng(20)
        self.r = rng.gamma(2.0, 1.0, 1 << 14).astype(np.float32)
        self.beta = rng.random(1 << 14).astype(np.float32)
        self.log_c = np.log(rng.gamma(2.0, 1.0, 1 << 16)).astype(np.float32)
        self.odd = rng.integers(1 << 62, size=BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def bands(self, hashes: np.ndarray, weights: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """One 64-bit key per band for each set ``starts[i]:starts[i + 1]``, none of them empty."""
        log_w = np.log(weights).astype(np.float32)
        out = np.zeros((len(starts), BANDS), dtype=np.uint64)
        low = np.uint64(0xFFFFFFFF)
        for k, odd in enumerate(self.odd):
            x = (hashes + np.uint64(k + 1)) * odd
            x ^= x >> np.uint64(31)
            x *= np.uint64(0x9E3779B97F4A7C15)
            r = self.r[x >> np.uint64(50)]
            beta = self.beta[(x >> np.uint64(36)) & np.uint64(0x3FFF)]
            t = np.floor(log_w / r + beta)
            log_a = self.log_c[(x >> np.uint64(20)) & np.uint64(0xFFFF)] - r * (t - beta + 1)
            order = np.maximum(log_a + np.float32(128), np.float32(0)).view(np.uint32).astype(np.uint64)
            sample = (x ^ (t.astype(np.int64).astype(np.uint64) * np.uint64(0x85EBCA6B))) & low
            least = np.minimum.reduceat((order << np.uint64(32)) | sample, starts) & low
            band = k // ROWS
            out[:, band] = (out[:, band] ^ (least + np.uint64(k))) * np.uint64(0xFF51AFD7ED558CCD)
            out[:, band] ^= out[:, band] >> np.uint64(32)
        return out


def band_keys(keyed: DataFrame, weights: np.ndarray) -> DataFrame:
    """``(node, bucket, size)`` for each band of each text of ``keyed(node, text)``; the size is in bytes."""

    def sample(batches):
        hasher, sampler = WordHasher(letters_only=True), WeightedSampler()
        for batch in batches:
            sizes = np.diff(text_buffer(batch.column(1))[1])
            for a, _b, keys, n in _sets_of(batch.column(1), hasher):
                if not len(keys):
                    continue
                row = keys >> np.uint64(HASH_BITS)
                starts = np.flatnonzero(np.concatenate([[True], row[1:] != row[:-1]]))
                hashes = keys & np.uint64((1 << HASH_BITS) - 1)
                bands = sampler.bands(hashes, n * weight_of(keys, weights), starts)
                at = np.repeat(row[starts].astype(np.int64) + a, BANDS)
                columns = [batch.column(0).take(pa.array(at)), pa.array(bands.ravel().view(np.int64)), pa.array(sizes[at])]
                yield pa.RecordBatch.from_arrays(columns, ["node", "bucket", "size"])

    return keyed.mapInArrow(sample, "node binary, bucket long, size long")


def similarities(texts: pa.Array, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weights that any two of some texts share, and the weight of each.

    A shingle that occurs n times stands for n different elements, so shared
    weights are a matrix product over the elements found in several texts."""
    keys, n = weighted_sets(WordHasher(letters_only=True), *text_buffer(texts))
    row = np.repeat((keys >> np.uint64(HASH_BITS)).astype(np.int64), n)
    nth = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
    hashes = np.repeat(keys & np.uint64((1 << HASH_BITS) - 1), n)
    weight = weight_of(hashes, weights)
    total = np.bincount(row, weight, len(texts))
    _, element, times = np.unique((hashes << np.uint64(20)) + nth.astype(np.uint64), return_inverse=True, return_counts=True)
    column = np.where(times > 1, np.cumsum(times > 1) - 1, -1)[element]
    order = np.argsort(column, kind="stable")
    row, column, root = row[order], column[order], np.sqrt(weight[order])
    shared = np.zeros((len(texts), len(texts)), np.float32)
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(column, [at, at + 4096])
        part = np.zeros((len(texts), 4096), np.float32)
        part[row[a:b], column[a:b] - at] = root[a:b]
        shared += part @ part.T
    return shared, total


def links_in_cells(cells: DataFrame, texts: DataFrame, weights: np.ndarray, threshold: float) -> DataFrame:
    """Compare all texts within each cell of ``(cell, node)``; the links ``(a, b)``
    join each class of a cell to its smallest node, and none of its pairs else."""

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("node")
        shared, total = similarities(pa.array(rows["text"], pa.string()), weights)
        near = (shared >= threshold * (total[:, None] + total - shared) * (1 - 1e-5)) & (total > 0)
        np.fill_diagonal(near, True)
        label, before = np.arange(len(rows)), None
        while before is None or (label != before).any():
            before, label = label, np.where(near, label, len(rows)).min(axis=1)
        linked = label != np.arange(len(rows))
        node = rows["node"].to_numpy()
        return pd.DataFrame({"a": node[linked], "b": node[label[linked]]})

    return cells.join(texts, "node").groupBy("cell").applyInPandas(compare, "a binary, b binary")


def _find_links(members: DataFrame, buckets: DataFrame, texts: DataFrame, weights: np.ndarray, threshold: float) -> DataFrame:
    """Links that connect all near texts that share a bucket.

    A bucket is cut into cells of few texts and few bytes, each with the bucket's
    first text, which joins most of a large group in one pass.  Texts left outside
    the main class of a large bucket are then compared with all of it."""
    def part(count: str):
        return F.pmod(F.xxhash64("node", F.lit(3)), F.col(count))

    def cell(*columns):
        return F.xxhash64("bucket", *columns).alias("cell")

    def cells_for(n: str, size: str):
        return F.greatest(F.ceil(F.col(n) / CELL), F.least(F.ceil(F.col(size) / CELL_BYTES), F.col(n))).cast("long")

    buckets = buckets.withColumn("cells", cells_for("n", "bytes"))
    rows = cut(join_groups(members, buckets, "bucket", "n"))
    firsts = buckets.where("cells > 1").select("bucket", F.col("first").alias("node"), F.explode(F.sequence(F.lit(0), F.col("cells") - 1)).alias("i"))
    cells = rows.select(cell(part("cells")), "node").unionByName(firsts.select(cell(F.col("i")), "node"))
    links = cut(links_in_cells(cells, texts, weights, threshold))

    large = rows.where("cells > 1")
    if large.isEmpty():
        return links
    labels = cut(link_components(links))
    large = cut(large.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node")))
    main = (large.groupBy("bucket", "label").agg(F.count(F.lit(1)).alias("k"), F.sum("size").alias("size")).groupBy("bucket")
            .agg(F.max(F.struct("k", "label", "size")).alias("s"), F.sum("k").alias("n"), F.sum("size").alias("bytes")).where("s.k < n")
            .select("bucket", "n", F.col("s.label").alias("main"), (F.col("n") - F.col("s.k")).alias("k"), (F.col("bytes") - F.col("s.size")).alias("rest"))
            .withColumn("others", cells_for("k", "rest")).drop("k", "rest"))
    large = cut(join_groups(large.drop("n"), cut(main), "bucket", "n"))
    outside = large.where("label != main").select("bucket", "node", part("others").alias("i"), F.explode(F.sequence(F.lit(0), F.col("cells") - 1)).alias("j"))
    everyone = large.select("bucket", "node", F.explode(F.sequence(F.lit(0), F.col("others") - 1)).alias("i"), part("cells").alias("j"))
    cells = outside.unionByName(everyone).select(cell(F.col("i").cast("long"), F.col("j").cast("long")), "node").distinct()
    known = labels.select(F.col("node").alias("a"), F.col("label").alias("b"))
    return known.unionByName(cut(links_in_cells(cells, texts, weights, threshold)))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text: str = "text", threshold: float = SIMILARITY) -> DataFrame:
    """One row per document with its class of near duplicates.

    Returns ``id_col``, ``text_key`` (a digest of the text), ``class_id`` (the
    smallest id of the class), ``class_size`` (documents in it) and ``kept``
    (true for documents with the class id and, among those, the smallest
    digest).  A null text counts as empty.  Texts without words are alike only
    if identical; a text of under five words is one shingle.  Rows without an
    id are grouped like others; a class of such rows only has a null class id.
    Repeated rows are copies of each other, and each gets its row."""
    weights = shingle_weights(docs, text)
    keyed = docs.select(text_key(text).alias("node"), F.col(text).alias("text"))
    members = cut(band_keys(keyed, weights).distinct())
    buckets = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.min("node").alias("first"), F.sum("size").alias("bytes"),
                                            F.bit_xor(F.xxhash64("node")).alias("all")).where("n > 1")
    buckets = cut(buckets.groupBy("n", "first", "all").agg(F.min("bucket").alias("bucket"), F.min("bytes").alias("bytes")).drop("all"))  # bands often agree
    members = cut(join_groups(members, buckets, "bucket", "n").select("bucket", "node", "size"))
    candidates = cut(members.select("node").distinct())
    if candidates.count() <= BROADCAST_TEXTS:  # then only candidates are shuffled
        keyed = keyed.join(F.broadcast(candidates), "node", "left_semi")
    texts = keyed.groupBy("node").agg(F.any_value("text").alias("text"))  # copies are combined before the join
    texts = cut(texts.join(candidates, "node"))
    labels = link_components(_find_links(members, buckets, texts, weights, threshold))

    rows = docs.select(F.col(id_col).alias("id"), text_key(text).alias("node"))
    nodes = rows.groupBy("node").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("id"))
    nodes = cut(nodes.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node")))
    first = F.min(F.when(F.col("id").isNotNull(), F.struct("id", "node")))
    classes = cut(nodes.groupBy("label").agg(
        F.coalesce(first, F.struct(F.min("id").alias("id"), F.min("node").alias("node"))).alias("first"),
        F.sum("n").alias("class_size"), F.count(F.lit(1)).alias("texts")))
    nodes = cut(join_groups(nodes.drop("id"), classes, "label", "texts").select("node", "n", "first", "class_size"))
    return join_groups(rows, nodes, "node", "n").select(
        F.col("id").alias(id_col), F.col("node").alias("text_key"), F.col("first.id").alias("class_id"), "class_size",
        (F.col("id").eqNullSafe(F.col("first.id")) & (F.col("node") == F.col("first.node"))).alias("kept"),
    )


def run_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return near_duplicates(read_table(spark, tables_dir, "documents"))


def keep_one(docs: DataFrame, classes: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each class of ``near_duplicates``, with all columns of ``docs``.

    Only the few rows whose id and text repeat are compared with each other."""
    kept = cut(classes.where("kept").groupBy(F.col(id_col).alias("_id"), F.col("text_key").alias("_text")).agg(F.count(F.lit(1)).alias("_n")))
    found = docs.join(kept, (text_key(text) == F.col("_text")) & F.col(id_col).eqNullSafe(F.col("_id")))
    once = found.where("_n = 1").select(docs.columns)
    repeated = found.where("_n > 1").dropDuplicates(["_id", "_text"]).select(docs.columns)
    return once.unionByName(repeated)

"""Benchmark passages inside a corpus, found by latent semantic retrieval.

Texts are cut into short passages.  A randomised singular value decomposition
of TF-IDF passages places words that are used alike close together, so that a
passage is near its paraphrases.  What the leading directions leave out is kept
as a sketch of random directions, which tells words of one subject apart.  A
passage is the sum of its words' vectors.  Passages close to a piece of a
benchmark item by cosine are candidates.  An item shorter than a passage would
fill only a part of it, so it is also compared with every run of words of its
own length.  The longest common subsequence of words between the whole item and
the text around the candidate then decides: most of the item must be there, or
half of it together with its last sentence, which holds the answer.  Items of
under four words must occur word for word.

The decomposition is fitted on every passage of every different text; document
frequencies and the search cover all documents.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusmeter.llm.hashed_words import UNSPACED, WordHasher, slices, text_buffer
from corpusmeter.operators.skew import cut
from corpusmeter.sources.tables import read_table

FEATURE_BITS = 15
RANK = 24  # leading singular directions
SPARE = 8  # more directions while they are being found
POWER_STEPS = 3
SKETCH = 24  # random directions
LATENT_SHARE = 0.5  # of the cosine
BLOCK = 8  # passages are two neighbouring blocks of this many words
BLOCKS_AT_ONCE = 1 << 15
COSINE = 0.7
COPIED = 0.7
COPIED_WITH_ANSWER = 0.5
ITEM_BATCH = 20_000  # items in a task's memory; comparing more takes far longer than reading the corpus again
COMPARED = 1 << 18  # cosines at once, as many as stay in the cache
EXACT_WORDS = 4  # items with fewer words must occur word for word
#: a word, or two characters of a script without spaces, which say about as much
WORD = re.compile(f"[{UNSPACED}]{{1,2}}|[^\\s{UNSPACED}]+")
SLICE_BYTES = 1 << 21


def features(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)


def hashed_texts(docs: DataFrame, text: str) -> DataFrame:
    """``(words, n)``: the hashed words of each different text, two bytes each, and the number of documents that hold them.

    Texts without words are left out; texts whose hashed words are all equal count as one."""
    def pack(batches):
        hasher = WordHasher(letters_only=True, characters=True)
        for batch in batches:
            data, offsets = text_buffer(batch.column(0))
            for a, b in slices(offsets, SLICE_BYTES):
                part = offsets[a : b + 1]
                words, starts = hasher(data[part[0] : part[-1]], part - part[0])
                packed = features(words).astype(np.uint16).tobytes()
                ends = (2 * starts).tolist()
                yield pa.RecordBatch.from_arrays([pa.array([packed[i:j] for i, j in zip(ends[:-1], ends[1:]) if j > i], pa.binary())], ["words"])

    packed = docs.select(text).mapInArrow(pack, "words binary")
    return cut(packed.groupBy(F.unhex(F.sha2("words", 256)).alias("key")).agg(F.any_value("words").alias("words"), F.count(F.lit(1)).alias("n")).drop("key"))


def unpack(column: pa.Array):
    """Runs of packed texts ``(first, last + 1)``, their words, and where each text begins (one more at the end)."""
    data, offsets = text_buffer(column)
    for a, b in slices(offsets, SLICE_BYTES):
        part = offsets[a : b + 1]
        yield a, b, np.frombuffer(data[part[0] : part[-1]].tobytes(), np.uint16), (part - part[0]) // 2


def inverse_frequencies(texts: DataFrame, words: str, n_docs: int) -> np.ndarray:
    """Inverse document frequency of each hashed word, over all documents."""
    size = 1 << FEATURE_BITS

    def count(batches):
        total = np.zeros(size, dtype=np.int64)
        for batch in batches:
            copies = batch.column(1).to_numpy()
            for a, b, found, starts in unpack(batch.column(0)):
                for n, i, j in zip(copies[a:b].tolist(), starts[:-1], starts[1:]):
                    total[np.unique(found[i:j])] += n
        slot = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(slot, pa.int32()), pa.array(total[slot])], ["slot", "n"])

    rows = texts.select(words, "n").mapInArrow(count, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    df = np.zeros(size)
    df[rows["slot"].to_numpy()] = rows["n"].to_numpy()
    return np.log((1 + n_docs) / (1 + df)).clip(0.05).astype(np.float32)


def block_starts(starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the blocks of all texts, and the text of each."""
    counts = -(-np.diff(starts) // BLOCK)
    text = np.repeat(np.arange(len(counts)), counts)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    return starts[:-1][text] + nth * BLOCK, text


def passage_vectors(words: np.ndarray, starts: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unit vectors of all passages, their first words and their texts."""
    at, text = block_starts(starts)
    absent = len(vectors)
    found = np.append(features(words), np.full(BLOCK, absent))
    vectors = np.concatenate([vectors, np.zeros((1, vectors.shape[1]), np.float32)])
    ends = starts[1:][text]
    sums = np.zeros((len(at), vectors.shape[1]), np.float32)
    for p in range(0, len(at), 4096):  # as many blocks as stay in the cache
        first, end, out = at[p : p + 4096], ends[p : p + 4096], sums[p : p + 4096]
        for k in range(BLOCK):
            out += vectors.take(np.where(first + k < end, found[first + k], absent), axis=0)
    follows = np.flatnonzero(text[1:] == text[:-1])
    out = sums.copy()
    out[follows] += sums[follows + 1]
    out /= np.maximum(np.sqrt(np.einsum("ij,ij->i", out, out))[:, None], 1e-9)
    return out, at, text


def projections(column: pa.Array, weighted: np.ndarray):
    """Runs of the words of packed texts, the block each word is in, and for each block the sum of its words' ``weighted`` rows."""
    absent = len(weighted)
    weighted = np.vstack([weighted, np.zeros((1, weighted.shape[1]))]).astype(np.float32)
    for _a, _b, words, starts in unpack(column):
        at = np.append(block_starts(starts)[0], len(words))
        for p in range(0, len(at) - 1, BLOCKS_AT_ONCE):
            edges = at[p : p + BLOCKS_AT_ONCE + 1]
            found = words[edges[0] : edges[-1]]
            first, end = edges[:-1] - edges[0], edges[1:] - edges[0]
            padded = np.append(found, np.full(BLOCK, absent, np.uint16))
            sums = np.zeros((len(first), weighted.shape[1]), np.float32)
            for q in range(0, len(first), 4096):  # as many blocks as stay in the cache
                low, high, out = first[q : q + 4096], end[q : q + 4096], sums[q : q + 4096]
                for k in range(BLOCK):
                    out += weighted.take(np.where(low + k < high, padded[low + k], absent), axis=0)
            yield found, np.repeat(np.arange(len(first)), end - first), sums


def add_up(texts: DataFrame, words: str, partial, shape: tuple[int, int]) -> np.ndarray:
    """The sum of the matrices that ``partial`` makes of each task's packed texts, added up column by column on the executors."""
    def make(batches):
        total = partial(batch.column(0) for batch in batches)
        if total.any():
            columns = [column.astype(np.float32).tobytes() for column in total.T]
            yield pa.RecordBatch.from_arrays([pa.array(range(len(columns)), pa.int32()), pa.array(columns)], ["k", "part"])

    def add(parts: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(part.as_buffer(), np.float32) for part in parts.column("part"))
        return pa.table({"k": parts.column("k")[:1], "part": [total.astype(np.float32).tobytes()]})

    schema, total = "k int, part binary", np.zeros(shape)
    for k, part in zip(*texts.select(words).mapInArrow(make, schema).groupBy("k").applyInArrow(add, schema).toArrow().columns):
        total[:, k.as_py()] = np.frombuffer(part.as_buffer(), np.float32)
    return total


def times_covariance(texts: DataFrame, words: str, idf: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """``A' A`` times some directions, where ``A`` has a row of TF-IDF weights per block of words of each different text."""
    def multiply(columns):
        total = np.zeros(directions.T.shape)
        for column in columns:
            for found, block, sums in projections(column, directions * idf[:, None]):
                found = found.astype(np.intp)
                for row, part in zip(total, np.ascontiguousarray(sums.T)):
                    row += np.bincount(found, part.take(block), len(row))
        return total.T * idf[:, None]

    return add_up(texts, words, multiply, directions.shape)


def spread_along(texts: DataFrame, words: str, idf: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """``D' A' A D`` for directions ``D``: how far the blocks of ``times_covariance`` spread along them."""
    def square(columns):
        total = np.zeros((directions.shape[1],) * 2)
        for column in columns:
            for _found, _block, sums in projections(column, directions * idf[:, None]):
                total += sums.T @ sums
        return total

    return add_up(texts, words, square, (directions.shape[1],) * 2)


def unit_rows(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


def fit_word_vectors(texts: DataFrame, words: str, idf: np.ndarray) -> np.ndarray:
    """Vectors of hashed words from a randomised SVD of the TF-IDF passages of all ``hashed_texts``.

    Power steps turn random directions towards the leading right singular
    vectors; only matrices of a few columns reach the driver, which makes them
    orthogonal and solves the small problem that is left.  Words that no document
    holds have random vectors in both parts.  Every word counts by its inverse
    document frequency, else the few most common ones would decide.  What many
    passages share, above all their language, is scaled down until passages
    spread evenly over the leading directions."""
    rng = np.random.default_rng(4)
    basis = np.linalg.qr(rng.normal(size=(len(idf), RANK + SPARE)))[0].astype(np.float32)
    for _ in range(POWER_STEPS):
        image = times_covariance(texts, words, idf, basis)
        if not image.any():
            break
        basis = np.linalg.qr(image)[0].astype(np.float32)
    squares, turn = np.linalg.eigh(spread_along(texts, words, idf, basis))
    latent = basis @ turn[:, np.argsort(-squares)[:RANK]]
    latent = unit_rows(np.where(image.any(axis=1)[:, None], latent, rng.normal(size=latent.shape)))
    both = np.hstack([latent, unit_rows(rng.normal(size=(len(idf), SKETCH)))]).astype(np.float32)
    spread = spread_along(texts, words, idf, both)
    squares, turn = np.linalg.eigh(spread[:RANK, :RANK])
    size = np.trace(spread[RANK:, RANK:]) / RANK * LATENT_SHARE / (1 - LATENT_SHARE)
    both[:, :RANK] = both[:, :RANK] @ (turn * np.sqrt(size / np.maximum(squares, squares.max() * 1e-6 + 1e-9)))
    return (both * idf[:, None]).astype(np.float32)


def common_subsequence(item: np.ndarray, other: np.ndarray) -> int:
    """Length of the longest common subsequence, one bit of an integer per item word."""
    places: dict[int, int] = {}
    for i, w in enumerate(item.tolist()):
        places[w] = places.get(w, 0) | (1 << i)
    full = (1 << len(item)) - 1
    row = full
    for w in other.tolist():
        hit = row & places.get(w, 0)
        if hit:
            row = ((row + hit) | (row - hit)) & full
    return len(item) - row.bit_count()


def run_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """One hash for each run of ``n`` words."""
    out = np.zeros(max(len(words) - n + 1, 0), np.uint64)
    for k in range(n):
        out = out * np.uint64(0x9E3779B97F4A7C15) + words[k : k + len(out)]
    return out


def sums_of_runs(rows: np.ndarray, n: int) -> np.ndarray:
    """The sum of each ``n`` consecutive rows, put together from sums of 1, 2, 4 and so on."""
    total, at, width = np.zeros((max(len(rows) - n + 1, 0), rows.shape[1]), rows.dtype), 0, 1
    while len(total) and at < n:
        if n & width:
            total += rows[at : at + len(total)]
            at += width
        if at < n:
            rows = rows[:-width] + rows[width:]
            width *= 2
    return total


def rows_at_once(pieces: int) -> int:
    """How many vectors to compare with so many pieces of items at once."""
    return int(np.clip(COMPARED // max(pieces, 1), 16, 2048))


class Items:
    """Benchmark items with their words, answers and the vectors of their pieces."""

    def __init__(self, ids: list, texts: list, vectors: np.ndarray):
        hasher = WordHasher(letters_only=True, characters=True)
        self.ids, self.words, self.answers = ids, [], []
        pieces, self.item, self.offset = [], [], []
        short: dict[int, list[int]] = {}
        exact: dict[int, list[int]] = {}
        for i, text in enumerate(texts):
            text = text or ""
            words = hasher(*text_buffer(pa.array([text])))[0]
            sentences = [s for s in re.split("[.?!。？！]", text) if s.strip()]
            self.words.append(words)
            self.answers.append(hasher(*text_buffer(pa.array(sentences[-1:] if len(sentences) > 1 else [""])))[0])
            if len(WORD.findall(text)) < EXACT_WORDS:
                if len(words):
                    exact.setdefault(len(words), []).append(i)
                continue
            if 0 < len(words) < 2 * BLOCK:
                short.setdefault(len(words), []).append(i)
            for at in range(0, max(len(words) - 2 * BLOCK, 0) + BLOCK, BLOCK) if len(words) else ():
                at = min(at, max(len(words) - 2 * BLOCK, 0))
                pieces.append(vectors[features(words[at : at + 2 * BLOCK])].sum(axis=0))
                self.item.append(i)
                self.offset.append(at)
        self.pieces = np.array(pieces, dtype=np.float32).reshape(-1, vectors.shape[1])
        self.pieces /= np.maximum(np.linalg.norm(self.pieces, axis=1, keepdims=True), 1e-9)
        first = {i: k for k, i in reversed(list(enumerate(self.item)))}
        #: by number of words, the items shorter than a passage and their vectors
        self.short = {n: (own, self.pieces[[first[i] for i in own]]) for n, own in short.items()}

        #: by number of words, the hashes of items that must occur word for word, sorted, and the items
        self.exact = {}
        for n, own in exact.items():
            keys = np.array([run_hashes(self.words[i], n)[0] for i in own])
            order = np.argsort(keys)
            self.exact[n] = keys[order], np.array(own)[order]
        self.rows = rows_at_once(len(self.pieces))

    def equal_runs(self, words: np.ndarray):
        """Runs of words that are a very short item: ``(first word, length, item)``."""
        for n, (keys, own) in self.exact.items():
            runs = run_hashes(words, n)
            first, last = (np.searchsorted(keys, runs, side=side) for side in ("left", "right"))
            for q in np.flatnonzero(last > first).tolist():
                for k in range(first[q], last[q]):
                    yield q, n, int(own[k])

    def near_runs(self, words: np.ndarray, vectors: np.ndarray):
        """Runs of words close to a short item of the same length: ``(first word, length, item)``."""
        longest = max(self.short, default=0)
        at_once = rows_at_once(max((len(own) for own, _ in self.short.values()), default=0))
        for p in range(0, len(words) if self.short else 0, at_once):
            found = vectors.take(features(words[p : p + at_once + longest - 1]), axis=0)
            for n, (own, pieces) in self.short.items():
                runs = sums_of_runs(found, n)[:at_once]
                limit = COSINE * np.maximum(np.sqrt(np.einsum("ij,ij->i", runs, runs)), 1e-9)
                for q, k in zip(*(x.tolist() for x in np.nonzero(runs @ pieces.T >= limit[:, None]))):
                    yield p + q, n, own[k]

    def overlap(self, i: int, around: np.ndarray) -> tuple[float, bool]:
        """Share of the item's words found in order, and whether that makes a copy."""
        words, answer = self.words[i], self.answers[i]
        share = common_subsequence(words, around) / len(words)
        answered = len(answer) > 0 and common_subsequence(answer, around) >= 0.8 * len(answer)
        return share, share >= COPIED or (share >= COPIED_WITH_ANSWER and answered)


def find_copies(docs: DataFrame, items: Items, vectors: np.ndarray, id_col: str, text: str) -> DataFrame:
    id_type = docs.schema[id_col].dataType.simpleString()

    def search(batches):
        hasher = WordHasher(letters_only=True, characters=True)
        for batch in batches:
            data, offsets = text_buffer(batch.column(1))
            for a, b in slices(offsets, SLICE_BYTES):
                part = offsets[a : b + 1]
                words, starts = hasher(data[part[0] : part[-1]], part - part[0])
                passages, at, row = passage_vectors(words, starts, vectors)
                best: dict[tuple[int, int], float] = {}
                for p in range(0, len(passages) if len(items.pieces) else 0, items.rows):
                    # Finding the few hits in a flat array is several times as fast.
                    near, piece = np.divmod(np.flatnonzero(passages[p : p + items.rows] @ items.pieces.T >= COSINE), len(items.pieces))
                    for q, k in zip((near + p).tolist(), piece.tolist()):
                        r, i = int(row[q]), items.item[k]
                        if best.get((r, i), 0) >= 1:
                            continue
                        first = int(at[q]) - items.offset[k] - BLOCK
                        around = words[max(first, starts[r]) : min(first + len(items.words[i]) + 2 * BLOCK, starts[r + 1])]
                        share, copied = items.overlap(i, around)
                        if copied:
                            best[r, i] = max(share, best.get((r, i), 0))
                for q, n, i in items.near_runs(words, vectors):
                    r = int(np.searchsorted(starts, q, side="right")) - 1
                    if q + n > starts[r + 1] or best.get((r, i), 0) >= 1:
                        continue
                    share, copied = items.overlap(i, words[max(q - n // 4, starts[r]) : min(q + n + n // 4, starts[r + 1])])
                    if copied:
                        best[r, i] = max(share, best.get((r, i), 0))
                for q, n, i in items.equal_runs(words):
                    r = int(np.searchsorted(starts, q, side="right")) - 1
                    if q + n <= starts[r + 1]:
                        best[r, i] = 1.0
                if best:
                    rows = pa.array([a + r for r, _ in best])
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(rows), pa.array([items.ids[i] for _, i in best], pa.int64()), pa.array(list(best.values()))],
                        [id_col, "item_id", "overlap"],
                    )

    return docs.select(id_col, text).mapInArrow(search, f"{id_col} {id_type}, item_id long, overlap double")


def benchmark_copies(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Documents that hold a benchmark item, one row per document and item.

    ``overlap`` is the share of the item's words found in order.  The items are
    taken in batches of about ``ITEM_BATCH``, each searched against all
    documents.  Null or empty texts and items match nothing.  Items of under four
    words (eight characters in scripts without spaces) must occur word for word.
    Repeated documents are reported as often as they occur, repeated items once."""
    spark = docs.sparkSession
    items = benchmark.where(F.col("text").isNotNull()).select(F.col("item_id").cast("long"), "text").distinct()
    batches = -(-items.count() // ITEM_BATCH)
    found = spark.createDataFrame([], docs.select(id_col).schema.add("item_id", "long").add("overlap", "double"))
    if not batches:
        return found
    texts = hashed_texts(docs, text)
    idf = inverse_frequencies(texts, "words", docs.count())
    vectors = fit_word_vectors(texts, "words", idf)
    for k in range(batches):
        rows: pd.DataFrame = items.where(F.pmod(F.xxhash64("text"), F.lit(batches)) == k).toPandas()
        if len(rows):
            ids = [None if pd.isna(i) else int(i) for i in rows["item_id"]]
            found = found.unionByName(find_copies(docs, Items(ids, list(rows["text"]), vectors), vectors, id_col, text))
    return found


def run_benchmark_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return benchmark_copies(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))

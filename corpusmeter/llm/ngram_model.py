"""Perplexity of whole texts under an interpolated modified Kneser-Ney bigram model.

Tasks count hashed bigrams and send them, packed in arrays, to shards by hash.
A shard merges its counts and writes them as sorted arrays to the shared
checkpoint folder.  Workers map these files into memory to score texts, so a
model may be larger than a worker's memory.  Most bigrams are seen once; they
have a file of their own, which needs no counts.
"""

from __future__ import annotations

import json
import os
import tempfile
import uuid
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusmeter.llm.hashed_words import WordHasher, mix, slices, text_buffer
from corpusmeter.llm.language import fifth
from corpusmeter.session import new_work_dir
from corpusmeter.sources.tables import read_table

START, END = np.uint64(1), np.uint64(2)
DOCS_PER_SHARD = 4000
FLUSH_TOKENS = 3_000_000
SLICE_BYTES = 1 << 22
PAIR = np.dtype([("first", "u8"), ("second", "u8"), ("n", "u4")])
STORED_PAIR = np.dtype([("key", "u8"), ("n", "u4")])
MOST = (1 << 32) - 1  # stands for this count and all above it
SINGLE_PAIR = np.dtype([("key", "u8")])
#: of a word: occurrences, bigrams it starts, those of them seen once, twice and more often, and different words before it
WORD = np.dtype([("key", "u8"), ("n", "u8"), ("starts", "u8"), ("once", "u4"), ("twice", "u4"), ("more", "u4"), ("before", "u4")])


def pair_key(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix(first * np.uint64(0x9E3779B97F4A7C15) + second)


def with_ends(words: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All tokens (each text's words and one end), the token before each, and where texts begin."""
    begins = starts + np.arange(len(starts))
    tokens = np.insert(words, starts[1:], END)
    before = np.roll(tokens, 1)
    before[begins[:-1]] = START
    return tokens, before, begins


def summed(key: np.ndarray, **values: np.ndarray) -> np.ndarray:
    """``WORD`` records with one row per key and the sums of the given fields."""
    order = np.argsort(key)
    key = key[order]
    first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else np.zeros(0, np.int64)
    out = np.zeros(len(first), WORD)
    out["key"] = key[first]
    for name, value in values.items():
        out[name] = np.add.reduceat(value[order], first) if len(first) else 0
    return out


def packed_columns(rows: np.ndarray) -> bytes:
    """Records as bytes, one field after the other, which compresses better than row by row."""
    return b"".join(rows[f].tobytes() for f in rows.dtype.names)


def unpacked(parts, kind: np.dtype) -> np.ndarray:
    """All records of several packed arrays."""
    out = []
    for data in parts:
        rows, at = np.zeros(len(data) // kind.itemsize, kind), 0
        for f in kind.names:
            size = len(rows) * kind[f].itemsize
            rows[f] = np.frombuffer(data[at : at + size], kind[f])
            at += size
        out.append(rows)
    return np.concatenate(out)


def by_shard(rows: np.ndarray, key: np.ndarray, shards: int):
    """Rows in order of ``key``, cut into the shards that its leading bits name."""
    order = np.argsort(key)
    rows, bits = rows[order], shards.bit_length() - 1
    edges = np.searchsorted(key[order] >> np.uint64(64 - bits), np.arange(shards + 1))
    parts = [(s, rows[a:b]) for s, (a, b) in enumerate(zip(edges[:-1], edges[1:])) if b > a]
    return [(s, packed_columns(x[np.argsort(x[x.dtype.names[0]])])) for s, x in parts]


def save_columns(folder: str, rows: np.ndarray) -> str:
    """Write records to a new file, one field after the other; a failed attempt leaves a file that nobody reads."""
    system, path = fs.FileSystem.from_uri(folder)
    name = f"{path}/{uuid.uuid4().hex}.bin"
    system.create_dir(path, recursive=True)
    with system.open_output_stream(name) as out:
        out.write(packed_columns(rows))
    return name.rsplit("/", 1)[1]


def map_columns(folder: str, name: str, kind: np.dtype) -> dict[str, np.ndarray]:
    """Map the fields of saved records into memory, each as an array of its own, so that a search
    reads only the pages it needs.  A file in a remote store is copied to this worker first."""
    system, path = fs.FileSystem.from_uri(folder)
    path = f"{path}/{name}"
    if not isinstance(system, fs.LocalFileSystem):
        local = os.path.join(tempfile.gettempdir(), name)
        if not os.path.exists(local):
            fs.copy_files(path, f"{local}.{os.getpid()}", source_filesystem=system, destination_filesystem=fs.LocalFileSystem())
            os.replace(f"{local}.{os.getpid()}", local)
        path = local
    data, columns, at = np.memmap(path, np.uint8, "r"), {}, 0
    for field in kind.names:  # wide fields come first, so every field is aligned
        size = len(data) // kind.itemsize * kind[field].itemsize
        columns[field] = data[at : at + size].view(kind[field])
        at += size
    return columns


class StoredTable:
    """Records in files by the leading bits of their key; a task opens each file once."""

    def __init__(self, folder: str, shards: int, files: dict[int, str], kind: np.dtype):
        self.folder, self.shards, self.files, self.kind = folder, shards, files, kind
        self.opened: dict[int, dict[str, np.ndarray]] = {}

    def look_up(self, keys: np.ndarray) -> np.ndarray:
        """The stored records of sorted ``keys``; zeros for those that are absent."""
        out = np.zeros(len(keys), self.kind)
        edges = np.searchsorted(keys >> np.uint64(64 - (self.shards.bit_length() - 1)), np.arange(self.shards + 1))
        for s in np.flatnonzero(np.diff(edges)).tolist():
            if s not in self.files:
                continue
            if s not in self.opened:
                self.opened[s] = map_columns(self.folder, self.files[s], self.kind)
            table, part = self.opened[s], keys[edges[s] : edges[s + 1]]
            at = np.minimum(np.searchsorted(table["key"], part), len(table["key"]) - 1)
            found = np.flatnonzero(table["key"][at] == part)
            for field in self.kind.names:
                out[field][edges[s] + found] = table[field][at[found]]
        return out


def discounts(counts: np.ndarray) -> np.ndarray:
    """Discounts for counts of one, two, and three or more, from the numbers of counts of one to four."""
    n1, n2, n3, n4 = np.maximum(counts.astype(float), 1)
    y = n1 / (n1 + 2 * n2)
    return np.clip([1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], 0.05, [0.95, 1.95, 2.95])


@dataclass
class NgramModel:
    folder: str
    shards: int
    pairs: dict[int, str]  # files of bigrams seen twice or more
    singles: dict[int, str]  # files of bigrams seen once
    words: dict[int, str]
    tokens: int
    vocabulary: int
    pair_counts: np.ndarray  # bigrams seen once, twice, three and four times
    before_counts: np.ndarray  # words with one, two, three, four and more different words before them
    kinds: int  # different bigrams
    frequent: dict[int, int]  # counts that do not fit in a file's 32 bits; one for each 4 billion tokens at most

    def open(self) -> tuple[StoredTable, StoredTable, StoredTable]:
        """The stored words, bigrams seen more than once, and bigrams seen once."""
        stored = (self.words, WORD), (self.pairs, STORED_PAIR), (self.singles, SINGLE_PAIR)
        return tuple(StoredTable(self.folder, self.shards, files, kind) for files, kind in stored)

    def pair_count(self, keys: np.ndarray, pairs: StoredTable, singles: StoredTable) -> np.ndarray:
        """How often the bigrams of sorted ``keys`` were seen."""
        n = pairs.look_up(keys)["n"].astype(np.int64) + (singles.look_up(keys)["key"] == keys)
        for i in np.flatnonzero(n == MOST).tolist():
            n[i] = self.frequent[int(keys[i])]
        return n

    def word_probability(self, word: np.ndarray) -> np.ndarray:
        """How likely a word is after any other, from the words seen before it."""
        n = word["before"].astype(float)
        cut = discounts(self.before_counts[:4])
        saved = (cut * [self.before_counts[0], self.before_counts[1], self.before_counts[2:].sum()]).sum()
        cut = np.concatenate([[0.0], cut])[np.minimum(word["before"], 3)]
        return (np.maximum(n - cut, 0) + max(saved, 0.5) / (self.vocabulary + 1)) / max(self.kinds, 1)

    def pair_probability(self, n: np.ndarray, first: np.ndarray, word: np.ndarray) -> np.ndarray:
        cut = discounts(self.pair_counts)
        total = np.maximum(first["starts"].astype(float), 1)
        saved = cut[0] * first["once"] + cut[1] * first["twice"] + cut[2] * first["more"]
        lower = self.word_probability(word)
        kept = np.maximum(n - np.concatenate([[0.0], cut])[np.minimum(n, 3).astype(int)], 0)
        return np.where(first["starts"] > 0, (kept + saved * lower) / total, lower)


def train(docs: DataFrame, text: str = "text") -> NgramModel:
    """Count all texts; only names of files and a few sums per shard reach the driver."""
    shards = 1 << max(4, int(np.ceil(np.log2(max(docs.count() / DOCS_PER_SHARD, 1)))))
    folder = new_work_dir(docs.sparkSession, "ngrams")
    folder = folder if ":" in folder.split("/")[0] else f"file://{folder}"

    def count(batches):
        hasher, waiting, size = WordHasher(), [], 0
        for batch in batches:
            data, offsets = text_buffer(batch.column(0))
            for a, b in slices(offsets, SLICE_BYTES):
                part = offsets[a : b + 1]
                tokens, before, _ = with_ends(*hasher(data[part[0] : part[-1]], part - part[0]))
                waiting.append((before, tokens))
                size += len(tokens)
                if size > FLUSH_TOKENS:
                    yield from packed(waiting)
                    waiting, size = [], 0
        if waiting:
            yield from packed(waiting)

    def packed(waiting):
        first, second = (np.concatenate(x) for x in zip(*waiting))
        key, at, n = np.unique(pair_key(first, second), return_index=True, return_counts=True)
        pairs = np.zeros(len(key), PAIR)
        pairs["first"], pairs["second"], pairs["n"] = first[at], second[at], n
        words = summed(second, n=np.ones(len(second), np.uint64))
        rows = by_shard(pairs, key, shards) + [(shards + s, x) for s, x in by_shard(words, words["key"], shards)]
        for s, x in rows:
            yield pa.RecordBatch.from_arrays([pa.array([s], pa.int32()), pa.array([x], pa.binary())], ["shard", "data"])

    def merge_pairs(rows: pd.DataFrame) -> pd.DataFrame:
        shard = int(rows["shard"].iloc[0])
        if shard >= shards:  # counts of words pass on, merged
            words = unpacked(rows["data"], WORD)
            return pd.DataFrame({"shard": [shard], "data": [packed_columns(summed(words["key"], n=words["n"]))]})
        pairs = unpacked(rows["data"], PAIR)
        key = pair_key(pairs["first"], pairs["second"])
        order = np.argsort(key)
        key, pairs = key[order], pairs[order]
        at = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
        n = np.add.reduceat(pairs["n"].astype(np.int64), at)
        stored, singles = np.zeros(int((n > 1).sum()), STORED_PAIR), np.zeros(int((n == 1).sum()), SINGLE_PAIR)
        stored["key"], stored["n"] = key[at][n > 1], np.minimum(n[n > 1], MOST)
        singles["key"] = key[at][n == 1]
        frequent = np.flatnonzero(n >= MOST)
        one = np.ones(len(at), np.uint32)
        starts = summed(pairs["first"][at], starts=n.astype(np.uint64), once=one * (n == 1), twice=one * (n == 2), more=one * (n > 2))
        follows = summed(pairs["second"][at], before=one)
        both = np.concatenate([starts, follows])
        told = json.dumps({"counts": [len(at), *(int((n == k).sum()) for k in (1, 2, 3, 4))],
                           "files": [save_columns(folder, x) if len(x) else "" for x in (stored, singles)],
                           "frequent": [(int(key[at[i]]), int(n[i])) for i in frequent]}).encode()
        out = [(shards + s, x) for s, x in by_shard(both, both["key"], shards)] + [(shard, told)]
        return pd.DataFrame(out, columns=["shard", "data"])

    def merge_words(rows: pd.DataFrame) -> pd.DataFrame:
        shard = int(rows["shard"].iloc[0])
        if shard < shards:
            return rows
        words = unpacked(rows["data"], WORD)
        words = summed(words["key"], **{f: words[f] for f in WORD.names[1:]})
        seen = words["before"]
        told = np.array([int(words["n"].sum()), int((words["n"] > 0).sum()), *(int((seen == k).sum()) for k in (1, 2, 3, 4)), int((seen > 4).sum())], np.int64)
        return pd.DataFrame({"shard": [shard], "data": [told.tobytes() + save_columns(folder, words).encode()]})

    schema = "shard int, data binary"
    merged = docs.select(text).mapInArrow(count, schema).groupBy("shard").applyInPandas(merge_pairs, schema)
    told = [(r.shard, bytes(r.data)) for r in merged.groupBy("shard").applyInPandas(merge_words, schema).collect()]
    pairs = {s: json.loads(x) for s, x in told if s < shards}
    words = {s - shards: x for s, x in told if s >= shards}
    of_pairs = np.sum([x["counts"] for x in pairs.values()] or [np.zeros(5, np.int64)], axis=0)
    of_words = np.sum([np.frombuffer(x[:56], np.int64) for x in words.values()] or [np.zeros(7, np.int64)], axis=0)
    repeated, singles = ({s: x["files"][k] for s, x in pairs.items() if x["files"][k]} for k in (0, 1))
    return NgramModel(folder, shards, repeated, singles, {s: x[56:].decode() for s, x in words.items()},
                      int(of_words[0]), int(of_words[1]), of_pairs[1:], of_words[2:], int(of_pairs[0]),
                      {key: n for x in pairs.values() for key, n in x["frequent"]})


def score(docs: DataFrame, model: NgramModel, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: tokens, known tokens, and log10 probabilities of the whole text.

    ``base_score`` comes from smoothed word counts, ``score`` from the bigram
    model; ``10 ** (-score / n_tokens)`` is the perplexity.  A null text is
    empty and has one token, its end."""

    def measure(batches):
        hasher, (stored_words, pairs, singles) = WordHasher(), model.open()
        for batch in batches:
            data, offsets = text_buffer(batch.column(1))
            for a, b in slices(offsets, SLICE_BYTES):
                part = offsets[a : b + 1]
                tokens, before, begins = with_ends(*hasher(data[part[0] : part[-1]], part - part[0]))
                words, at = np.unique(np.concatenate([tokens, before]), return_inverse=True)
                found = stored_words.look_up(words)
                word, first = found[at[: len(tokens)]], found[at[len(tokens) :]]
                keys, at = np.unique(pair_key(before, tokens), return_inverse=True)
                n = model.pair_count(keys, pairs, singles)[at].astype(float)
                base = np.log10((word["n"] + 0.5) / (model.tokens + 0.5 * (model.vocabulary + 1)))
                full = np.log10(model.pair_probability(n, first, word))
                sums = [np.add.reduceat(x, begins[:-1]) for x in ((word["n"] > 0).astype(np.int64), base, full)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), pa.array(np.diff(begins)), *map(pa.array, sums)],
                    [id_col, "n_tokens", "n_known", "base_score", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text).mapInArrow(measure, f"{id_col} {kind}, n_tokens long, n_known long, base_score double, score double")


def run_score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents with a model of four fifths of them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = train(docs.where(~fifth("doc_id", 1)))
    return score(docs, model).select("doc_id", fifth("doc_id", 1).alias("held_out"), "n_tokens", "n_known",
                                     F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")

"""Exact deduplication of whole texts with a Grace hash table.

Texts are dealt to tasks by digest.  A task that gets more text than fits in
memory deals it further into files by the next bits of the digest, and again,
until each part fits an open-addressing table that compares complete contents.
The same step first runs where the texts are read, so a text with very many
copies crosses the network once for each input partition at most.
"""

from __future__ import annotations

import pickle
import string
import tempfile
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpusmeter.operators.skew import cut, join_groups
from corpusmeter.sources.tables import read_table

MEMORY_BYTES = 64 << 20
FAN_OUT = 16

Record = tuple[bytes, bytes, int, object]  # digest, content, rows, largest id


class ContentTable:
    """Open addressing with linear probing; two records are one if their whole contents are equal."""

    def __init__(self):
        self.slots = np.full(1024, -1, dtype=np.int64)
        self.records: list[Record] = []

    def _slot(self, digest: bytes, content: bytes) -> int:
        at = int.from_bytes(digest[-8:], "little") % len(self.slots)
        while (i := self.slots[at]) >= 0 and self.records[i][1] != content:
            if self.records[i][0] == digest:
                raise ValueError("two different texts have the same SHA-256 digest")
            at = (at + 1) % len(self.slots)
        return at

    def add(self, record: Record) -> int:
        """Merge a record in; returns the bytes of text this adds."""
        digest, content, n, largest = record
        at = self._slot(digest, content)
        i = self.slots[at]
        if i >= 0:
            _, _, m, other = self.records[i]
            largest = other if largest is None else largest if other is None else max(largest, other)
            self.records[i] = (digest, self.records[i][1], n + m, largest)
            return 0
        self.slots[at] = len(self.records)
        self.records.append(record)
        if 2 * len(self.records) > len(self.slots):
            self.slots = np.full(4 * len(self.slots), -1, dtype=np.int64)
            for k, (d, c, _, _) in enumerate(self.records):
                self.slots[self._slot(d, c)] = k
        return len(content) + 200


def merge_equal(records: Iterable[Record], memory: int = MEMORY_BYTES, level: int = 0) -> Iterator[Record]:
    """One record for each different content, whatever the number and size of the records."""
    table, used, files = ContentTable(), 0, None
    for record in records:
        if files is None:
            used += table.add(record)
            if used <= memory or len(table.records) == 1:
                continue
            files = [tempfile.TemporaryFile() for _ in range(FAN_OUT)]
            waiting, table = table.records, None
        else:
            waiting = [record]
        for r in waiting:
            pickle.dump(r, files[(r[0][level // 2] >> (4 * (level % 2))) % FAN_OUT])
    if files is None:
        yield from table.records
        return
    for file in files:
        file.seek(0)
        yield from merge_equal(_stored(file), memory, level + 1)
        file.close()


def _stored(file) -> Iterator[Record]:
    while True:
        try:
            yield pickle.load(file)
        except EOFError:
            return


def folded(text: str) -> Column:
    """A text with A-Z, and no other letters, in lower case; null counts as empty."""
    return F.translate(F.coalesce(F.col(text), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def distinct_contents(records: DataFrame, id_type: str) -> DataFrame:
    """Merge ``(digest, content, n, keep_id)`` within each partition."""

    def merge(batches):
        rows = (r for b in batches for r in zip(*(c.to_pylist() for c in b.columns)))
        out, size = [], 0
        for record in merge_equal(rows):
            out.append(record)
            size += len(record[1])
            if size > 8 << 20:
                yield batch(out)
                out, size = [], 0
        if out:
            yield batch(out)

    def batch(rows):
        kinds = (pa.binary(), pa.binary(), pa.int64(), pa.string() if id_type == "string" else pa.int64())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], ["digest", "content", "n", "keep_id"])

    return records.mapInArrow(merge, f"digest binary, content binary, n long, keep_id {id_type}")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``id_col``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal if they are the same after folding A-Z; null is empty.  The
    row with the largest id stays, and one of them if rows repeat.  A group
    without any id has a null ``keep_id`` and keeps one row."""
    id_type = "string" if docs.schema[id_col].dataType.simpleString() == "string" else "bigint"
    rows = docs.select(F.col(id_col).cast(id_type).alias("id"), F.unhex(F.sha2(folded(text), 256)).alias("digest"))
    whole = docs.select(F.unhex(F.sha2(folded(text), 256)).alias("digest"), F.encode(folded(text), "UTF-8").alias("content"),
                        F.lit(1).cast("long").alias("n"), F.col(id_col).cast(id_type).alias("keep_id"))
    once = distinct_contents(whole, id_type).repartition("digest")
    groups = cut(distinct_contents(once, id_type).drop("content"))
    copy = F.row_number().over(Window.partitionBy("digest", "id").orderBy("id"))
    return join_groups(rows, groups, "digest", "n").select(
        F.col("id").alias(id_col), "keep_id", F.col("n").alias("group_size"),
        (F.col("id").eqNullSafe(F.col("keep_id")) & (copy == 1)).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def run_exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exact_duplicates(read_table(spark, tables_dir, "documents"))

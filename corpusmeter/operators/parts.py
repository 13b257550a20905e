"""Files of any size, stored as numbered parts of their bytes.

One value of a table holds at most 2 GiB, and a task that reads it holds it
whole.  A table of parts has a row per piece of a file: the file's key, the
number of the part (from 0) and its ``content``.
"""

from __future__ import annotations

import codecs
import hashlib
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Executors need not have this package installed: the Python functions of
# this module travel with each task instead of being imported there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PART_BYTES = 1 << 20
WORDS_IN_MEMORY = 1 << 18  # different words of a file that a task remembers before it passes them on


def split_into_parts(files: DataFrame, keys: list[str], part_bytes: int = PART_BYTES, content: str = "content") -> DataFrame:
    """``keys``, ``part`` and ``content`` of each piece of ``part_bytes`` bytes; an empty file has one empty part."""
    last = F.greatest(F.ceil(F.octet_length(content) / part_bytes) - 1, F.lit(0)).cast("int")
    pieces = F.transform(
        F.sequence(F.lit(0), last),
        lambda i: F.struct(i.cast("long").alias("part"), F.substring(F.col(content), i * part_bytes + 1, F.lit(part_bytes)).alias("content")),
    )
    return files.where(F.col(content).isNotNull()).select(*keys, F.inline(pieces))


class _FileMeter:
    """Measures of one file whose parts come in order; holds a part and a bounded set of words."""

    def __init__(self):
        self.parts = self.n_bytes = self.file_size = self.words = 0
        self.whole = True
        self.decoder = codecs.getincrementaldecoder("utf-8")("replace")
        self.digest = hashlib.sha256()
        self.word, self.in_word = hashlib.md5(), False
        self.seen: set[bytes] = set()

    def add(self, part: int, content: bytes) -> None:
        if part < self.parts:  # a copy of the part before
            return
        self.whole = self.whole and part == self.parts
        self.parts = part + 1
        self.n_bytes += len(content)
        self._text(self.decoder.decode(content))

    def _text(self, text: str) -> None:
        self.file_size += len(text)
        data = text.encode()
        self.digest.update(data)
        first, *others = data.replace(b"\n", b" ").split(b" ")
        self._go_on(first)
        if others:
            self._end_word()
            *inner, last = others
            self.words += sum(1 for w in inner if w)
            self.seen.update(hashlib.md5(w).digest() for w in set(inner) if w)
            self._go_on(last)

    def _go_on(self, piece: bytes) -> None:
        if piece:
            self.word.update(piece)
            self.in_word = True

    def _end_word(self) -> None:
        if self.in_word:
            self.words += 1
            self.seen.add(self.word.digest())
            self.word, self.in_word = hashlib.md5(), False

    def end(self) -> None:
        self._text(self.decoder.decode(b"", final=True))
        self._end_word()


def profile_parts(parts: DataFrame, key: str, words_in_memory: int = WORDS_IN_MEMORY) -> DataFrame:
    """Size, word counts and digest of every file of a table of parts, as if each text were read whole.

    The parts of a file go through one task in order, since a digest can't be
    computed otherwise, but one at a time: memory doesn't grow with the file.
    Different words are told by their MD5; a file with more than
    ``words_in_memory`` of them passes these on to be counted over all tasks.

    Returns ``key``, ``parts``, ``n_bytes``, ``file_size`` (code points),
    ``word_count`` and ``unique_word`` (both NULL without words) and
    ``sha256_hexdigest``.  Rows may come in any order and more than once.  A
    file that lacks a part before its last has only its key and ``parts``."""
    schema = f"_key {parts.schema[key].dataType.simpleString()}, parts long, n_bytes long, file_size long, word_count long, sha256_hexdigest string, _words array<binary>, _seen long"

    def measure(batches):
        key_type, current, meter = None, None, None

        def rows(found):
            columns = [[row[i] for row in found] for i in range(8)]
            types = [key_type, *[pa.int64()] * 4, pa.string(), pa.list_(pa.binary()), pa.int64()]
            names = ["_key", "parts", "n_bytes", "file_size", "word_count", "sha256_hexdigest", "_words", "_seen"]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

        def total(spilled):
            meter.end()
            if not meter.whole:
                return (current, meter.parts, None, None, None, None, None, None)
            words = list(meter.seen) if spilled else None
            return (current, meter.parts, meter.n_bytes, meter.file_size, meter.words or None, meter.digest.hexdigest(), words, None if spilled else len(meter.seen))

        spilled = False
        for batch in batches:
            key_type, found = batch.schema.field(0).type, []
            for name, part, content in zip(*batch.columns):
                name = name.as_py()
                if meter is None or name != current:
                    if meter is not None:
                        found.append(total(spilled))
                    current, meter, spilled = name, _FileMeter(), False
                meter.add(part.as_py(), content.as_py())
                if len(meter.seen) > words_in_memory:
                    yield rows([(current, None, None, None, None, None, list(meter.seen), None)])
                    meter.seen.clear()
                    spilled = True
            if found:
                yield rows(found)
        if meter is not None:
            yield rows([total(spilled)])

    ordered = parts.select(F.col(key).alias("_key"), "part", "content").repartition("_key").sortWithinPartitions("_key", "part")
    return _with_unique_words(ordered.mapInArrow(measure, schema), key)


def _with_unique_words(measured: DataFrame, key: str) -> DataFrame:
    """One row per file: its totals, and the number of its different words over all the rows that hold some."""
    # A row for each word that was passed on, and one without a word for the totals.
    totals = ["parts", "n_bytes", "file_size", "word_count", "sha256_hexdigest", "_seen"]
    words = measured.select("_key", *totals, F.explode(F.concat(F.array(F.lit(None).cast("binary")), F.coalesce("_words", F.array().cast("array<binary>")))).alias("_word"))
    distinct = words.groupBy("_key", "_word").agg(*[F.max(F.when(F.col("_word").isNull(), F.col(c))).alias(c) for c in totals])
    out = distinct.groupBy("_key").agg(*[F.max(c).alias(c) for c in totals], F.count("_word").alias("_passed"))
    unique = F.when(F.col("word_count").isNotNull(), F.coalesce("_seen", "_passed"))
    return out.select(F.col("_key").alias(key), "parts", "n_bytes", "file_size", "word_count", unique.alias("unique_word"), "sha256_hexdigest")

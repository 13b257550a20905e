"""Language identification with averaged subword embeddings.

A text is the average of embeddings of its hashed byte n-grams; a linear
softmax on top tells the language.  As averaging and the last layer are linear,
a trained model is one table of a few numbers per n-gram.

Every different labelled text is used.  Four fifths of them are dealt into
classes of a few thousand.  Each class trains both layers with stochastic
gradient descent in numpy, in a task of its own, and the model is the mean of
their tables.  Languages with few texts send each of them to several classes, so
that no class lacks them.  The other fifth calibrates the score, and the limit
under which a prediction is rejected.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from corpusmeter.llm.hashed_words import fold_latin, text_buffer
from corpusmeter.sources.tables import read_table

BUCKETS = 1 << 13
DIMENSION = 16
CLASS_TEXTS = 4000  # texts that learn together, in the memory of one task
RARE_SHARE = 0.25  # of a class, shared by the languages, is filled with repeated texts where a language has too few
HELD_OUT_FROM = 50  # languages with fewer texts need them all for training
UNKNOWN = "und"
PIECE_BYTES = 1 << 18
SETTLES = 4.0  # steps up to twice the inverse curvature settle; that of a softmax is a half at most
SHARPNESS = (0.25, 0.5, 1, 2, 4)
BINS = 10_000  # of scores, while the limit is sought
UNIT = 2.0**-20  # tables are added up in whole multiples of it, so that their order does not matter


def _letters() -> np.ndarray:
    table = np.full(256, 32, dtype=np.uint32)
    for b in range(256):
        if b >= 128 or chr(b).isalpha():
            table[b] = ord(chr(b).lower()) if b < 128 else b
    return table


LETTERS = _letters()


def ngram_counts(text: np.ndarray) -> np.ndarray:
    """How often each hashed n-gram of two to four bytes occurs in a whole text."""
    total = np.zeros(BUCKETS, dtype=np.int64)
    for at in range(0, len(text), PIECE_BYTES):
        x = LETTERS[fold_latin(text[at : at + PIECE_BYTES + 3])]
        gram = x
        for n in range(1, 4):
            gram = gram[:-1] * np.uint32(0x01000193) + x[n:]
            if n == 1 and not len(gram):
                break
            total += np.bincount((gram * np.uint32(0x9E3779B1)) >> np.uint32(32 - 13), minlength=BUCKETS)
    return total


@dataclass
class LanguageModel:
    languages: list[str]
    table: np.ndarray  # one row of logits for each n-gram
    bias: np.ndarray
    reject_below: float

    def logits(self, counts: np.ndarray) -> np.ndarray:
        return counts @ self.table / max(counts.sum(), 1) + self.bias

    def probabilities(self, counts: np.ndarray) -> np.ndarray:
        logits = self.logits(counts)
        e = np.exp(logits - logits.max())
        return e / e.sum()


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def fit(texts: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, n: int, epochs: int = 12, batch: int = 32) -> tuple[np.ndarray, np.ndarray]:
    """Logits per n-gram and a bias for ``n`` languages, from texts given as their n-grams and the share of each.

    How common a language is among the texts is told to the softmax, so the model itself favours none.
    A text's steps are no longer than lets the training settle, also for short texts, whose n-grams have large shares."""
    rng = np.random.default_rng(5)
    order = rng.permutation(len(labels))
    common = np.log(np.maximum(np.bincount(labels, minlength=n), 0.5) / len(labels)).astype(np.float32)
    embedding = rng.normal(0, 0.1, (BUCKETS, DIMENSION)).astype(np.float32)
    weights, bias = rng.normal(0, 0.1, (DIMENSION, n)).astype(np.float32), np.zeros(n, np.float32)
    sizes = np.array([shares @ shares for _, shares in texts], np.float32) + 1e-9
    for epoch in range(epochs):
        rng.shuffle(order)
        for at in range(0, len(order), batch):
            rows = order[at : at + batch]
            x = np.zeros((len(rows), BUCKETS), np.float32)
            for i, row in enumerate(rows):
                found, shares = texts[row]
                x[i, found] = shares
            hidden = x @ embedding
            slope = _softmax(hidden @ weights + bias + common)
            slope[np.arange(len(rows)), labels[rows]] -= 1
            rate = 8.0 * (1 - (epoch + at / len(order)) / epochs)
            step = np.minimum(50 * rate, SETTLES / (sizes[rows] * (weights**2).sum())) / len(rows)
            back = slope @ weights.T * step[:, None]
            step = np.minimum(rate, SETTLES / ((hidden**2).sum(axis=1) + 1e-9)) / len(rows)
            weights -= hidden.T @ (slope * step[:, None])
            bias -= 0.1 * rate / len(rows) * slope.sum(axis=0)
            embedding -= x.T @ back
    return embedding @ weights, bias


def _part(text: str, parts: int) -> Column:
    return F.pmod(F.xxhash64(text, F.lit("part")), F.lit(parts))


def deal_classes(labelled: DataFrame, counts: dict[str, int], text: str, label: str) -> DataFrame:
    """Every different text with its label and ``class``; a text of a rare language is in several classes."""
    classes = -(-sum(counts.values()) // CLASS_TEXTS)
    least = max(RARE_SHARE * CLASS_TEXTS / len(counts), 1)
    repeats = F.create_map(*(F.lit(x) for name, n in counts.items() for x in (name, min(classes, math.ceil(least * classes / n) if n < least * classes else 1))))
    # One copy of a text is enough, however many there are.
    different = labelled.groupBy(F.sha2(text, 256).alias("digest"), label).agg(F.any_value(text).alias(text))
    turn = F.explode(F.sequence(F.lit(0), repeats[F.col(label)] - 1))
    return different.select("digest", label, text, turn.alias("class")).withColumn("class", F.pmod(_part(text, classes) + F.col("class"), F.lit(classes)))


def _learn(classes: DataFrame, languages: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The mean table and bias of all classes; a language counts where a class has texts of it."""
    number = {name: i for i, name in enumerate(languages)}

    def study(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = []
        for batch in batches:
            data, offsets = text_buffer(batch.column(2))
            for digest, name, a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), offsets[:-1], offsets[1:]):
                grams = ngram_counts(data[a:b])
                found = np.flatnonzero(grams)
                read.append((digest, number[name], found.astype(np.uint16), (grams[found] / max(grams.sum(), 1)).astype(np.float32)))
        read.sort(key=lambda r: r[:2])
        labels = np.array([r[1] for r in read])
        table, bias = fit([r[2:] for r in read], labels, len(languages))
        for i in np.unique(labels):
            column = np.append(table[:, i], bias[i]).astype(np.float32)
            yield pa.RecordBatch.from_pydict({"language": pa.array([i], pa.int32()), "classes": pa.array([1], pa.int64()), "logits": [column.tobytes()]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros(BUCKETS + 1, np.int64), 0
        for batch in batches:
            for column in batch.column(2):
                total += np.rint(np.frombuffer(column.as_buffer(), np.float32) / UNIT).astype(np.int64)
            n += batch.num_rows
            language = batch.column(0)[:1]
        mean = (total * UNIT / n).astype(np.float32)
        yield pa.RecordBatch.from_pydict({"language": language, "classes": pa.array([n], pa.int64()), "logits": [mean.tobytes()]})

    schema = "language int, classes long, logits binary"
    means = classes.groupBy("class").applyInArrow(study, schema).groupBy("language").applyInArrow(add, schema).toArrow()
    whole = np.zeros((BUCKETS + 1, len(languages)), np.float32)
    for i, column in zip(means.column("language").to_pylist(), means.column("logits")):
        whole[:, i] = np.frombuffer(column.as_buffer(), np.float32)
    return whole[:-1], whole[-1]


def _calibrate(texts: DataFrame, model: LanguageModel, text: str, label: str) -> LanguageModel:
    """The model with the sharpness that suits these texts best, and the limit that one in a thousand right answers miss."""
    number = {name: i for i, name in enumerate(model.languages)}

    def judge(batches):
        for batch in batches:
            data, offsets = text_buffer(batch.column(2))
            rows = []
            for name, a, b in zip(batch.column(1).to_pylist(), offsets[:-1], offsets[1:]):
                p = _softmax(np.outer(SHARPNESS, model.logits(ngram_counts(data[a:b]))))
                right = p[0].argmax() == number[name]
                rows.append([{"sharpness": s, "loss": float(-np.log(q[number[name]] + 1e-9)), "bin": int(q.max() * BINS) if right else None}
                             for s, q in zip(SHARPNESS, p)])
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(rows, pa.list_(answer))], ["digest", "label", "answers"])

    answer = pa.struct([("sharpness", pa.float64()), ("loss", pa.float64()), ("bin", pa.int32())])
    judged = texts.select(F.sha2(text, 256), label, text).mapInArrow(
        judge, "digest string, label string, answers array<struct<sharpness: double, loss: double, bin: int>>")
    once = judged.groupBy("digest", "label").agg(F.any_value("answers").alias("answers")).select(F.inline("answers"))
    found = once.groupBy("sharpness", "bin").agg(F.count("*").alias("n"), F.sum("loss").alias("loss")).toPandas()
    sharpness = float(found.groupby("sharpness")["loss"].sum().idxmin())
    right = found[(found["sharpness"] == sharpness) & found["bin"].notna()].sort_values("bin")
    reached = right["n"].cumsum() > 0.001 * right["n"].sum()
    limit = min(0.5, float(right["bin"][reached].iloc[0]) / BINS) if len(right) else 0.0
    return LanguageModel(model.languages, sharpness * model.table, sharpness * model.bias, limit)


def train(docs: DataFrame, text: str = "text", label: str = "lang") -> LanguageModel | None:
    """Fit a model on all different texts with a label; None if there are none."""
    labelled = docs.where(F.col(label).isNotNull() & F.col(text).isNotNull()).select(text, label)
    held = F.pmod(F.xxhash64(text), F.lit(5)) == 0
    different = labelled.select(label, held.alias("held"), F.xxhash64(text).alias("text")).distinct()
    counts = different.groupBy(label).agg(F.count("*"), F.count_if("held")).collect()
    if not counts:
        return None
    languages = sorted(r[0] for r in counts)
    spared = sorted(r[0] for r in counts if r[1] >= HELD_OUT_FROM and r[1] > r[2] > 0)
    held = held & F.col(label).isin(spared)
    taught = {r[0]: r[1] - (r[2] if r[0] in spared else 0) for r in counts}
    table, bias = _learn(deal_classes(labelled.where(~held), taught, text, label), languages)
    return _calibrate(labelled.where(held) if spared else labelled, LanguageModel(languages, table, bias, 0.0), text, label)


def identify(docs: DataFrame, model: LanguageModel | None, text: str = "text", prefix: str = "lang") -> DataFrame:
    """``docs`` with ``lang_pred``, its ``lang_score`` and ``lang_rejected``.

    ``prefix`` names these columns; choose one that no column of ``docs`` has.

    A null text, one without any letter, and every text if there is no model
    get ``und``, a score of 0, and are rejected.  Whole texts are read."""
    made = [(f"{prefix}_pred", "string"), (f"{prefix}_score", "double"), (f"{prefix}_rejected", "boolean")]
    names = [f.name for f in docs.schema]
    at = names.index(text)

    def predict(batches):
        for batch in batches:
            data, offsets = text_buffer(batch.column(at))
            known = batch.column(len(names)).to_pylist()
            out = []
            for i, has_letter in enumerate(known):
                if not has_letter or model is None:
                    out.append((UNKNOWN, 0.0, True))
                    continue
                p = model.probabilities(ngram_counts(data[offsets[i] : offsets[i + 1]]))
                best = int(p.argmax())
                out.append((model.languages[best], float(p[best]), bool(p[best] < model.reject_below)))
            columns = [pa.array(c, t) for c, t in zip(zip(*out), (pa.string(), pa.float64(), pa.bool_()))] if out else []
            if out:
                yield pa.RecordBatch.from_arrays(batch.columns[: len(names)] + columns, names + [n for n, _ in made])

    result = StructType(list(docs.schema.fields))
    for name, kind in made:
        result = result.add(name, kind)
    letter = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    return docs.withColumn("_letter", letter).mapInArrow(predict, result)


def fifth(id_col: str, remainder: int) -> Column:
    """True for the fifth of the ids whose CRC-32 (of the id as text) leaves this remainder."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5, F.lit(0)) == remainder


def run_predict_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language, learnt from four fifths of the documents."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = train(docs.where(~fifth("doc_id", 0)))
    found = identify(docs.select("doc_id", fifth("doc_id", 0).alias("held_out"), "text"), model)
    return found.select("doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"), F.col("lang_rejected").alias("rejected"))

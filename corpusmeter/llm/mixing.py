"""Mix the sources of a corpus to target weights, without repeating any too often.

Each source gets a share of the words in proportion to its weight.  A source
that would be repeated more than ``max_epochs`` times is held at that limit and
the excess goes to the others by weight, until no source is above its limit.
Documents are then repeated whole; a fractional epoch takes a seeded sample.

Everything runs in DataFrame expressions.  The sample needs no sorting of
documents: few large ones are picked first, then whole bins of small ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpusmeter.operators.skew import cut
from corpusmeter.sources.tables import read_table

MAX_EPOCHS = 3
BINS = 1024
LARGE = 100  # a document with more than one in this many of its source's words is large


def word_count(text: str) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long")


def draw(id_col: str, text: str, seed: int) -> Column:
    """A reproducible number of 0 to 2**30 for each document."""
    return F.pmod(F.xxhash64(F.lit(seed), F.col(id_col), F.col(text)), F.lit(1 << 30))


def cyclic_weights(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Weigh the sources in code point order, null last, with these weights in turn."""
    nth = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    choices = F.array(*[F.lit(float(w)) for w in weights])
    return sizes.withColumn("weight", F.element_at(choices, (nth % len(weights) + 1).cast("int")))


def source_targets(sizes: DataFrame, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Add ``target`` to ``(source, source_size, weight)``; the targets share all words.

    With the sources in order of ``limit / weight``, those held at their limit
    come first.  What is left for the others, over the weight left, is the
    level they all get; the first source whose limit lies above it fixes it."""
    limit = F.col("source_size") * F.lit(float(max_epochs))
    ranked = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before = ranked.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    levels = sizes.withColumn("_level", left / weight_left).withColumn("_free", limit / F.col("weight") > F.col("_level"))
    level = F.min_by(F.when(F.col("_free"), F.col("_level")), F.when(F.col("_free"), limit / F.col("weight"))).over(everything)
    return levels.withColumn(
        "target", F.least(limit, F.coalesce(level * F.col("weight"), limit))
    ).drop("_level", "_free")


def plan_mixture(docs: DataFrame, weigh=cyclic_weights, id_col: str = "doc_id", text: str = "text",
                 source: str = "source", max_epochs: int = MAX_EPOCHS, seed: int = 1) -> DataFrame:
    """One row per source: its size, target and which documents get an extra repeat.

    ``weigh`` adds a column ``weight`` (over 0) to ``(source, source_size)``.
    The fraction of an epoch is met by the large documents with the smallest
    draws, then by bins of small documents that fill what is missing."""
    rows = cut(docs.select(F.col(source).alias("source"), word_count(text).alias("size"), draw(id_col, text, seed).alias("draw")))
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = cut(source_targets(weigh(sizes), max_epochs).withColumn("whole", F.floor(epochs).cast("int"))
               .withColumn("missing", F.col("target") - F.col("whole") * F.col("source_size")))
    known = rows.join(plan.select(F.col("source").alias("_s"), "source_size", "missing"), F.col("source").eqNullSafe(F.col("_s"))).drop("_s")
    large = F.col("size") * LARGE > F.col("source_size")
    in_order = Window.partitionBy("source").orderBy("draw").rowsBetween(Window.unboundedPreceding, 0)
    filled = F.sum("size").over(in_order) - F.col("size") / 2  # a part is taken if over half of it fits
    share = F.sum("size").over(Window.partitionBy("source")) * F.col("missing") / F.col("source_size")
    big = (known.where(large).groupBy("source", "draw", "source_size", "missing").agg(F.sum("size").alias("size"))
           .withColumn("_in", filled <= share).where("_in")
           .groupBy(F.col("source").alias("_s")).agg(F.max("draw").alias("large_up_to"), F.sum("size").alias("large_taken")))
    plan = plan.join(big, F.col("source").eqNullSafe(F.col("_s")), "left").drop("_s").fillna(-1, ["large_up_to"]).fillna(0, ["large_taken"])
    plan = cut(plan)
    bins = (known.where(~large).groupBy("source", F.floor(F.col("draw") * BINS / (1 << 30)).cast("int").alias("draw"))
            .agg(F.sum("size").alias("size")))
    small = (bins.join(plan.select(F.col("source").alias("_s"), (F.col("missing") - F.col("large_taken")).alias("_room")),
                       F.col("source").eqNullSafe(F.col("_s"))).drop("_s")
             .withColumn("_in", filled <= F.col("_room")).where("_in")
             .groupBy(F.col("source").alias("_s")).agg(F.max("draw").alias("bins_up_to")))
    return cut(plan.join(small, F.col("source").eqNullSafe(F.col("_s")), "left").drop("_s").fillna(-1, ["bins_up_to"]))


def repeats(docs: DataFrame, plan: DataFrame, id_col: str = "doc_id", text: str = "text", source: str = "source",
            seed: int = 1, prefix: str = "mix") -> DataFrame:
    """``docs`` with ``mix_size`` (its words), ``mix_source_size`` and ``mix_target``
    (its source's) and ``mix_copies``, how often the mix takes the document.

    ``prefix`` names these columns; choose one that no column of ``docs`` has.
    A null source is a source of its own.  Documents without words are taken
    like others; they do not count towards a target."""
    def name(column: str) -> str:
        return f"{prefix}_{column}"

    columns = plan.select(*[F.col(c).alias(name(c)) for c in ("source", "source_size", "target", "whole", "large_up_to", "bins_up_to")])
    number = F.col(name("draw"))
    extra = F.when(F.col(name("size")) * LARGE > F.col(name("source_size")), number <= F.col(name("large_up_to"))).otherwise(
        F.floor(number * BINS / (1 << 30)) <= F.col(name("bins_up_to")))
    return (docs.withColumns({name("size"): word_count(text), name("draw"): draw(id_col, text, seed)})
            .join(columns, F.col(source).eqNullSafe(F.col(name("source"))), "left")
            .withColumn(name("copies"), F.col(name("whole")) + extra.cast("int"))
            .drop(*[name(c) for c in ("draw", "source", "whole", "large_up_to", "bins_up_to")]))


def run_mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of all documents takes from each."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    return repeats(docs, plan_mixture(docs)).select(
        "doc_id", F.col("mix_size").alias("size"), F.col("mix_source_size").alias("source_size"), F.col("mix_target").alias("target"),
        (F.col("mix_size") * F.col("mix_copies")).alias("taken"), "source", F.col("mix_copies").alias("copies"))

"""From raw documents to sharded training data, stage by stage.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents that
go on, with the columns of ``documents``; the last one adds where each document
lies.  ``run`` writes every stage's result as Parquet under the session's
shared checkpoint folder and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusmeter.llm import decontaminate, language, mixing, near_dedup, sharding
from corpusmeter.operators.skew import cut
from corpusmeter.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told."""
    model = language.train(docs)
    return language.identify(docs, model, prefix="_told").where(~F.col("_told_rejected")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return near_dedup.keep_one(docs, near_dedup.near_duplicates(docs))


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, told by their text, as ids may be missing or repeated."""
    keyed = docs.withColumn("_text", near_dedup.text_key("text"))
    found = decontaminate.benchmark_copies(keyed, read_table(spark, tables_dir, "benchmark"), id_col="_text")
    return keyed.join(cut(found.select("_text").distinct()), "_text", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its share of the words."""
    taken = mixing.repeats(docs, mixing.plan_mixture(docs), prefix="_mix")
    return taken.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col("_mix_copies")))).select(docs.columns)


def shard(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Deal the documents into even shards, copies of a text together and texts with common lines near each other."""
    linked = docs.withColumns({"_link": near_dedup.text_key("text"), "_lines": sharding.line_hashes("text")})
    return sharding.balanced_shards(linked, "_link", shared="_lines").drop("_link", "_lines")


STAGES = [
    ("language identification", identify_language),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_copies),
    ("source mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = read_table(spark, tables_dir, "documents")
    for _name, stage in STAGES:
        docs = cut(stage(spark, docs, tables_dir))
    return docs

"""Telling saved HTTP error pages from real text files by their content.

A downloader that saves whatever comes back stores 404/500/503 pages as
files.  The classifier learns from the fetch status which bodies are error
pages, using only the body: hashed word counts of the decoded text plus its
size and a few markup facts.  Training and scoring are Spark ML stages, so
both run distributed.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, RegexTokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusmeter.functions import text as T
from corpusmeter.operators.versions import distinct_by_id, with_content
from corpusmeter.plans.common import table

HASH_FEATURES = 1 << 16
HOLDOUT_PERCENT = 20


def labelled_bodies(downloads: DataFrame) -> DataFrame:
    """Stored bodies with label 1.0 for error pages (status not 200) and a held-out flag."""
    rows = distinct_by_id(with_content(downloads).select("download_id", "http_status", "content"))
    text = T.decode_utf8("content")
    return rows.select(
        "download_id",
        "http_status",
        text.alias("text"),
        F.log1p(T.byte_length("content")).alias("log_bytes"),
        F.lower(text).contains("<html").cast("double").alias("has_html"),
        F.lower(text).contains("<title").cast("double").alias("has_title"),
        (F.col("http_status") != 200).cast("double").alias("label"),
        (F.pmod(F.xxhash64("download_id"), F.lit(100)) < HOLDOUT_PERCENT).alias("held_out"),
    )


def error_page_model(train: DataFrame):
    stages = [
        RegexTokenizer(inputCol="text", outputCol="tokens", pattern="[ \n]", gaps=True, toLowercase=True),
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=HASH_FEATURES),
        VectorAssembler(inputCols=["tf", "log_bytes", "has_html", "has_title"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ]
    return Pipeline(stages=stages).fit(train)


def error_page_classifier(downloads: DataFrame) -> DataFrame:
    """Train on four fifths of the bodies and score them all; ``held_out`` marks the others."""
    data = labelled_bodies(downloads).where(F.col("http_status").isNotNull())
    model = error_page_model(data.where(~F.col("held_out")))
    scored = model.transform(data)
    return scored.select(
        "download_id",
        "http_status",
        (F.col("label") == 1.0).alias("is_error_page"),
        (F.col("prediction") == 1.0).alias("predicted_error_page"),
        vector_to_array("probability").getItem(1).alias("p_error_page"),
        "held_out",
    )


def holdout_accuracy(scored: DataFrame) -> float:
    return scored.where("held_out").agg(F.avg((F.col("is_error_page") == F.col("predicted_error_page")).cast("double"))).first()[0]


def run_error_page_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return error_page_classifier(table(spark, tables_dir, "downloads"))

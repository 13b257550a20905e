"""Profiles of files that are stored in parts, because some are too large for one value."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corpusmeter.operators.parts import PART_BYTES, profile_parts, split_into_parts
from corpusmeter.operators.versions import with_content
from corpusmeter.plans.common import WORDS_SQL, table
from corpusmeter.session import new_work_dir

REPORT_PART_BYTES = 1000  # small enough for the parts' edges to cut words and characters


def write_parts(downloads: DataFrame, path: str, part_bytes: int = PART_BYTES) -> str:
    """Write every stored body as the table ``download_id``, ``part``, ``content``."""
    split_into_parts(with_content(downloads), ["download_id"], part_bytes).write.mode("overwrite").parquet(path)
    return path


def run_profile_files_in_parts(spark: SparkSession, tables_dir: str, part_bytes: int = REPORT_PART_BYTES) -> DataFrame:
    """Store the bodies in parts, then profile the files from these."""
    path = write_parts(table(spark, tables_dir, "downloads"), new_work_dir(spark, "parts"), part_bytes)
    return profile_parts(spark.read.parquet(path), "download_id")


PROFILE_FILES_IN_PARTS_SQL = f"""
WITH b AS (SELECT DISTINCT download_id, content FROM downloads WHERE content IS NOT NULL)
SELECT download_id, greatest(ceil(octet_length(content) / {REPORT_PART_BYTES}), 1)::BIGINT AS parts, octet_length(content)::BIGINT AS n_bytes,
       length(decode(content))::BIGINT AS file_size, CAST(nullif(len({WORDS_SQL}), 0) AS BIGINT) AS word_count,
       CAST(nullif(len(list_distinct({WORDS_SQL})), 0) AS BIGINT) AS unique_word, sha256(decode(content)) AS sha256_hexdigest
FROM b
"""

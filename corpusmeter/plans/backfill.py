"""The profiling outputs of all past runs, made anew in one job.

Every body is measured once, however many runs' folders hold it; what follows
works on these narrow rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpusmeter.functions.names import file_number
from corpusmeter.operators.skew import cut
from corpusmeter.operators.versions import RECENCY, latest_per_key, with_body_measures, with_content
from corpusmeter.plans.common import WORDS_SQL, run_calendar, table
from corpusmeter.plans.profile import PROFILE_COLUMNS
from corpusmeter.session import new_work_dir

REPORT_MIN_BYTES = 400_000


def folders_of_runs(downloads: DataFrame, runs: DataFrame) -> DataFrame:
    """``run_id`` and the measures of each file in the folder as each run of ``runs(run_id)`` left it.

    A file's latest body is found per run that fetched it, then carried on to the
    runs up to its next change.  The list of runs is an array in every row."""
    measures = ["n_bytes", *PROFILE_COLUMNS, "sha256_hexdigest"]
    bodies = with_content(downloads).select("download_id", "run_id", "url", "requested_at", "content")
    measured = with_body_measures(bodies, ["file_name", *measures]).drop("content")
    fetched = latest_per_key(measured, ["file_name", "run_id"], [*RECENCY, *measures])
    by_run = Window.partitionBy("file_name").orderBy("run_id")  # one row for each run at most
    held = F.max(F.struct(*RECENCY, *measures)).over(by_run.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    states = fetched.select("file_name", "run_id", held.alias("held"), F.lead("run_id").over(by_run).alias("until"))
    states = states.withColumn("runs", runs.agg(F.collect_set("run_id")).scalar())
    lasting = F.filter("runs", lambda r: (r >= F.col("run_id")) & (F.col("until").isNull() | (r < F.col("until"))))
    return states.select(F.explode(lasting).alias("run_id"), "file_name", *[F.col(f"held.{m}").alias(m) for m in measures])


def backfill_run_profiles(downloads: DataFrame, run_steps: DataFrame, out_dir: str, min_bytes: int | None = None) -> DataFrame:
    """Write the digest and profile tables of every run again; returns the totals of each run's folder.

    ``<out_dir>/digests`` (``sha256_hexdigest`` only) and ``<out_dir>/profiles``
    have a partition for each run whose folder reaches ``min_bytes`` (default: the
    run's own minimum), in file-number order, NULL first, then by name.  A rerun
    replaces both tables."""
    calendar = cut(run_calendar(run_steps).select("run_id", F.col("run_date").alias("today_date"), "min_bytes"))
    files = cut(folders_of_runs(downloads, calendar))
    chars, words = F.sum("file_size").alias("total_chars"), F.coalesce(F.sum("word_count"), F.lit(0)).alias("total_words")
    totals = files.groupBy("run_id").agg(F.count(F.lit(1)).alias("files"), F.sum("n_bytes").alias("total_bytes"), chars, words)
    sums = ["files", "total_bytes", "total_chars", "total_words"]
    least = F.col("min_bytes") if min_bytes is None else F.lit(min_bytes)
    report = calendar.join(totals, "run_id", "left").fillna(0, sums).select("run_id", "today_date", *sums, (F.col("total_bytes") >= least).alias("passed"))
    report = cut(report)

    order = [F.col("run_id"), file_number("file_name").asc_nulls_first(), F.col("file_name")]
    passed = files.join(F.broadcast(report.where("passed").select("run_id", "today_date")), "run_id")
    ordered = passed.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered.select("run_id", "sha256_hexdigest").write.mode("overwrite").partitionBy("run_id").parquet(f"{out_dir}/digests")
    ordered.select("run_id", "file_name", *PROFILE_COLUMNS, "today_date").write.mode("overwrite").partitionBy("run_id").parquet(f"{out_dir}/profiles")
    return report


def run_backfill_run_profiles(spark: SparkSession, tables_dir: str, min_bytes: int | None = REPORT_MIN_BYTES) -> DataFrame:
    downloads, steps = table(spark, tables_dir, "downloads"), table(spark, tables_dir, "run_steps")
    return backfill_run_profiles(downloads, steps, new_work_dir(spark, "backfill"), min_bytes)


BACKFILL_RUN_PROFILES_SQL = f"""
WITH r AS (SELECT run_id, min(started_at) AS st, min(time_zone) AS tz FROM run_steps GROUP BY run_id),
d AS (SELECT DISTINCT *, regexp_extract(url, '[^/]*$') AS file_name FROM downloads WHERE content IS NOT NULL),
s AS (SELECT r.run_id AS run, d.* FROM r JOIN d ON d.run_id <= r.run_id
      QUALIFY row_number() OVER (PARTITION BY r.run_id, file_name ORDER BY requested_at DESC, download_id DESC) = 1),
t AS (SELECT run, count(*) AS files, sum(octet_length(content)) AS b, sum(length(decode(content))) AS c, sum(len({WORDS_SQL})) AS w FROM s GROUP BY run)
SELECT run_id, CAST(timezone(CASE WHEN tz = 'EST' THEN 'Etc/GMT+5' ELSE tz END, st) AS DATE) AS today_date,
       coalesce(files, 0)::BIGINT AS files, coalesce(b, 0)::BIGINT AS total_bytes, coalesce(c, 0)::BIGINT AS total_chars,
       coalesce(w, 0)::BIGINT AS total_words, coalesce(b, 0) >= {REPORT_MIN_BYTES} AS passed
FROM r LEFT JOIN t ON t.run = r.run_id
"""

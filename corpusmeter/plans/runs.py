"""The job's own record: run dates, step outcomes, restarts and the folder-size gate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusmeter.functions.dates import date_in_zone
from corpusmeter.functions.names import base_name, corpus_path_segments
from corpusmeter.operators.gate import visible_files
from corpusmeter.operators.versions import RECENCY, latest_per_key, with_content
from corpusmeter.plans.common import run_calendar, table


def run_dates(run_steps: DataFrame) -> DataFrame:
    """Per run: its earliest start, zone, date in that zone and date in UTC."""
    cal = run_calendar(run_steps)
    return cal.select(
        "run_id", "time_zone", "started_at", "run_date", date_in_zone("started_at", "UTC").alias("utc_date")
    )


def run_run_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_dates(table(spark, tables_dir, "run_steps"))


def run_status_log(run_steps: DataFrame) -> DataFrame:
    """Final outcome of each step of each run (the attempt with the highest number)."""
    final = F.max_by(F.struct("exit_code", "ended_at"), F.col("attempt"))
    per_step = run_steps.groupBy("run_id", "step").agg(
        F.count(F.lit(1)).cast("long").alias("attempts"), final.alias("_f"), F.min("started_at").alias("started_at")
    )
    code = F.col("_f.exit_code")
    outcome = F.when(code == 0, F.lit("success")).when(code.isNull(), F.lit("killed")).otherwise(F.lit("failure"))
    return per_step.select(
        "run_id", "step", "attempts", code.alias("last_exit_code"), outcome.alias("outcome"),
        "started_at", F.col("_f.ended_at").alias("ended_at"),
    )


def run_run_status_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_status_log(table(spark, tables_dir, "run_steps"))


def run_step_durations(run_steps: DataFrame) -> DataFrame:
    """Per step: attempts, runs, outcomes and durations in seconds."""
    secs = F.when(
        F.col("ended_at").isNotNull(),
        (F.unix_micros("ended_at") - F.unix_micros("started_at")) / F.lit(1_000_000.0),
    )
    return run_steps.groupBy("step").agg(
        F.count(F.lit(1)).cast("long").alias("attempts"),
        F.count_distinct("run_id").cast("long").alias("runs"),
        F.count_if(F.col("exit_code") == 0).cast("long").alias("succeeded"),
        F.count_if(F.col("exit_code").isNotNull() & (F.col("exit_code") != 0)).cast("long").alias("failed"),
        F.count_if(F.col("exit_code").isNull()).cast("long").alias("killed"),
        F.avg(secs).cast("double").alias("mean_seconds"),
        F.max(secs).cast("double").alias("max_seconds"),
    )


def run_run_step_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_step_durations(table(spark, tables_dir, "run_steps"))


RUN_STEP_DURATIONS_SQL = """
SELECT step, count(*)::BIGINT AS attempts, count(DISTINCT run_id)::BIGINT AS runs,
       count(*) FILTER (WHERE exit_code = 0)::BIGINT AS succeeded,
       count(*) FILTER (WHERE exit_code IS NOT NULL AND exit_code <> 0)::BIGINT AS failed,
       count(*) FILTER (WHERE exit_code IS NULL)::BIGINT AS killed,
       avg(epoch(ended_at) - epoch(started_at))::DOUBLE AS mean_seconds,
       max(epoch(ended_at) - epoch(started_at))::DOUBLE AS max_seconds
FROM run_steps GROUP BY step
"""


def restart_plan(run_steps: DataFrame) -> DataFrame:
    """Per run: which step a restart begins with and that step's next attempt number."""
    dl = F.col("step") == "download"
    pr = F.col("step") == "profile"
    per_run = run_steps.groupBy("run_id").agg(
        F.count_if(dl).cast("long").alias("download_attempts"),
        F.count_if(pr).cast("long").alias("profile_attempts"),
        F.bool_or(dl & (F.col("exit_code") == 0)).alias("_dl_ok"),
        F.bool_or(pr & (F.col("exit_code") == 0)).alias("_pr_ok"),
        F.max(F.when(dl, F.col("attempt"))).alias("_dl_max"),
        F.max(F.when(pr, F.col("attempt"))).alias("_pr_max"),
    )
    dl_ok = F.coalesce(F.col("_dl_ok"), F.lit(False))
    pr_ok = F.coalesce(F.col("_pr_ok"), F.lit(False))
    restart = F.when(~dl_ok, F.lit("download")).when(~pr_ok, F.lit("profile"))
    nxt = (
        F.when(~dl_ok, F.coalesce(F.col("_dl_max"), F.lit(0)) + 1)
        .when(~pr_ok, F.coalesce(F.col("_pr_max"), F.lit(0)) + 1)
        .cast("int")
    )
    return per_run.select("run_id", "download_attempts", "profile_attempts", restart.alias("restart_from"), nxt.alias("next_attempt"))


def run_restart_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return restart_plan(table(spark, tables_dir, "run_steps"))


RESTART_PLAN_SQL = """
WITH r AS (
  SELECT run_id,
         count(*) FILTER (WHERE step = 'download')::BIGINT AS download_attempts,
         count(*) FILTER (WHERE step = 'profile')::BIGINT AS profile_attempts,
         coalesce(bool_or(step = 'download' AND exit_code = 0), false) AS dl_ok,
         coalesce(bool_or(step = 'profile' AND exit_code = 0), false) AS pr_ok,
         coalesce(max(attempt) FILTER (WHERE step = 'download'), 0) AS dl_max,
         coalesce(max(attempt) FILTER (WHERE step = 'profile'), 0) AS pr_max
  FROM run_steps GROUP BY run_id)
SELECT run_id, download_attempts, profile_attempts,
       CASE WHEN NOT dl_ok THEN 'download' WHEN NOT pr_ok THEN 'profile' END AS restart_from,
       CAST(CASE WHEN NOT dl_ok THEN dl_max + 1 WHEN NOT pr_ok THEN pr_max + 1 END AS INTEGER) AS next_attempt
FROM r
"""


# --- folder listings and the size gate ----------------------------------------------------

def list_corpus_files(folder_listing: DataFrame) -> DataFrame:
    """Visible files of each run's download folder, split into site, owner and repo."""
    seg = corpus_path_segments("path")
    return visible_files(folder_listing).select(
        "run_id", "path", seg.getItem(0).alias("site"), seg.getItem(1).alias("owner"), seg.getItem(2).alias("repo"),
        base_name("path").alias("file_name"), "size_bytes",
    )


def run_list_corpus_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return list_corpus_files(table(spark, tables_dir, "folder_listing"))


def _listed_per_run(folder_listing: DataFrame) -> DataFrame:
    return visible_files(folder_listing).groupBy("run_id").agg(
        F.count(F.lit(1)).cast("long").alias("listed_files"),
        F.count("size_bytes").cast("long").alias("files"),
        F.coalesce(F.sum("size_bytes"), F.lit(0)).cast("long").alias("total_bytes"),
        F.count_if(F.col("size_bytes").isNull()).cast("long").alias("unreadable"),
    )


def size_gate_per_run(folder_listing: DataFrame, run_steps: DataFrame, min_bytes: int | None = None) -> DataFrame:
    """Per run: files and bytes of the listed folder and whether they reach the minimum."""
    runs = run_calendar(run_steps).select("run_id", "min_bytes")
    if min_bytes is not None:
        runs = runs.withColumn("min_bytes", F.lit(min_bytes).cast("long"))
    out = runs.join(_listed_per_run(folder_listing), "run_id", "left").select(
        "run_id",
        F.coalesce("files", F.lit(0)).cast("long").alias("files"),
        F.coalesce("unreadable", F.lit(0)).cast("long").alias("unreadable"),
        F.coalesce("total_bytes", F.lit(0)).cast("long").alias("total_bytes"),
        F.col("min_bytes").cast("long").alias("min_bytes"),
    )
    return out.withColumn("passed", F.col("total_bytes") >= F.col("min_bytes"))


def run_size_gate_per_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    return size_gate_per_run(table(spark, tables_dir, "folder_listing"), table(spark, tables_dir, "run_steps"))


def gate_audit(folder_listing: DataFrame, run_steps: DataFrame) -> DataFrame:
    """Recomputed size verdict per run against the outcome its download step logged."""
    gate = size_gate_per_run(folder_listing, run_steps).select("run_id", "total_bytes", "min_bytes", F.col("passed").alias("gate_passed"))
    logged = run_steps.groupBy("run_id").agg(
        F.coalesce(F.bool_or((F.col("step") == "download") & (F.col("exit_code") == 0)), F.lit(False)).alias("logged_ok")
    )
    return gate.join(logged, "run_id", "left").select(
        "run_id", "total_bytes", "min_bytes", "gate_passed",
        F.coalesce("logged_ok", F.lit(False)).alias("logged_ok"),
    ).withColumn("agrees", F.col("gate_passed") == F.col("logged_ok"))


def run_gate_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gate_audit(table(spark, tables_dir, "folder_listing"), table(spark, tables_dir, "run_steps"))


def listing_download_reconcile(folder_listing: DataFrame, downloads: DataFrame) -> DataFrame:
    """Per run: what the folder listing shows against what the downloads wrote."""
    listed = _listed_per_run(folder_listing).select(
        "run_id", "listed_files", F.col("total_bytes").alias("listed_bytes"), F.col("unreadable").alias("null_sizes")
    )
    bodies = with_content(downloads).select(
        "download_id", "run_id", "url", "requested_at", F.octet_length("content").cast("long").alias("n_bytes")
    )
    latest = latest_per_key(bodies, ["run_id", "url"], ["n_bytes"], RECENCY)
    written = latest.groupBy("run_id").agg(
        F.count(F.lit(1)).cast("long").alias("written_files"), F.sum("n_bytes").cast("long").alias("written_bytes")
    )
    runs = folder_listing.select("run_id").union(downloads.select("run_id")).distinct()
    out = runs.join(listed, "run_id", "left").join(written, "run_id", "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "run_id",
        F.coalesce("listed_files", zero).alias("listed_files"),
        F.coalesce("listed_bytes", zero).alias("listed_bytes"),
        F.coalesce("null_sizes", zero).alias("null_sizes"),
        F.coalesce("written_files", zero).alias("written_files"),
        F.coalesce("written_bytes", zero).alias("written_bytes"),
    )


def run_listing_download_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listing_download_reconcile(table(spark, tables_dir, "folder_listing"), table(spark, tables_dir, "downloads"))




RUN_STATUS_LOG_SQL = """
WITH f AS (SELECT run_id, step, count(*)::BIGINT AS attempts, min(started_at) AS started_at,
                  arg_max({'c': exit_code, 'e': ended_at}, attempt) AS fin
           FROM run_steps GROUP BY run_id, step)
SELECT run_id, step, attempts, fin.c AS last_exit_code,
       CASE WHEN fin.c = 0 THEN 'success' WHEN fin.c IS NULL THEN 'killed' ELSE 'failure' END AS outcome,
       started_at, fin.e AS ended_at
FROM f
"""

VISIBLE_LISTING_SQL = (
    "SELECT * FROM folder_listing WHERE NOT is_dir AND NOT list_has_any("
    "list_transform(string_split(substr(path, 13), '/'), lambda s: left(s, 1)), ['_', '.'])"
)

LIST_CORPUS_FILES_SQL = f"""
SELECT run_id, path, string_split(substr(path, 13), '/')[1] AS site, string_split(substr(path, 13), '/')[2] AS owner,
       string_split(substr(path, 13), '/')[3] AS repo, regexp_extract(path, '[^/]*$') AS file_name, size_bytes
FROM ({VISIBLE_LISTING_SQL})
"""

SIZE_GATE_PER_RUN_SQL = f"""
WITH r AS (SELECT run_id, min(min_bytes) AS min_bytes FROM run_steps GROUP BY run_id),
l AS (SELECT run_id, count(size_bytes) AS files, count(*) FILTER (WHERE size_bytes IS NULL) AS unreadable,
             sum(size_bytes) AS total FROM ({VISIBLE_LISTING_SQL}) GROUP BY run_id)
SELECT r.run_id, coalesce(files, 0)::BIGINT AS files, coalesce(unreadable, 0)::BIGINT AS unreadable,
       coalesce(total, 0)::BIGINT AS total_bytes, r.min_bytes, coalesce(total, 0) >= r.min_bytes AS passed
FROM r LEFT JOIN l USING (run_id)
"""

GATE_AUDIT_SQL = f"""
WITH r AS (SELECT run_id, min(min_bytes) AS min_bytes,
                  coalesce(bool_or(step = 'download' AND exit_code = 0), false) AS logged_ok
           FROM run_steps GROUP BY run_id),
l AS (SELECT run_id, sum(size_bytes) AS total FROM ({VISIBLE_LISTING_SQL}) GROUP BY run_id)
SELECT r.run_id, coalesce(total, 0)::BIGINT AS total_bytes, r.min_bytes, coalesce(total, 0) >= r.min_bytes AS gate_passed,
       r.logged_ok, (coalesce(total, 0) >= r.min_bytes) = r.logged_ok AS agrees
FROM r LEFT JOIN l USING (run_id)
"""

LISTING_DOWNLOAD_RECONCILE_SQL = f"""
WITH runs AS (SELECT run_id FROM folder_listing UNION SELECT run_id FROM downloads),
l AS (SELECT run_id, count(*) AS listed_files, sum(size_bytes) AS listed_bytes,
             count(*) FILTER (WHERE size_bytes IS NULL) AS null_sizes FROM ({VISIBLE_LISTING_SQL}) GROUP BY run_id),
w AS (SELECT run_id, count(*) AS written_files, sum(octet_length(content)) AS written_bytes FROM (
        SELECT * FROM (SELECT DISTINCT * FROM downloads WHERE content IS NOT NULL)
        QUALIFY row_number() OVER (PARTITION BY run_id, url ORDER BY requested_at DESC, download_id DESC) = 1)
      GROUP BY run_id)
SELECT run_id, coalesce(listed_files, 0)::BIGINT AS listed_files, coalesce(listed_bytes, 0)::BIGINT AS listed_bytes,
       coalesce(null_sizes, 0)::BIGINT AS null_sizes, coalesce(written_files, 0)::BIGINT AS written_files,
       coalesce(written_bytes, 0)::BIGINT AS written_bytes
FROM runs LEFT JOIN l USING (run_id) LEFT JOIN w USING (run_id)
"""

RUN_DATES_SQL = """
WITH r AS (SELECT run_id, min(started_at) AS started_at, min(time_zone) AS time_zone FROM run_steps GROUP BY run_id)
SELECT run_id, time_zone, started_at,
       CAST(timezone(CASE WHEN time_zone = 'EST' THEN 'Etc/GMT+5' ELSE time_zone END, started_at) AS DATE) AS run_date,
       CAST(timezone('UTC', started_at) AS DATE) AS utc_date
FROM r
"""

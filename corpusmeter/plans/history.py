"""Version history of file URLs across runs.

A URL's successful attempts, ordered by request time then id, form its
history; a new version starts wherever the digest differs from the
previous attempt's.  Digests are computed where the bodies are read, so the
per-URL ordering shuffles narrow rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpusmeter.functions import text as T
from corpusmeter.functions.names import base_name
from corpusmeter.operators.versions import RECENCY, distinct_by_id, latest_per_key, successful, with_body_measures
from corpusmeter.plans.common import SUCCESSFUL_SQL, WORDS_SQL, table
from corpusmeter.session import new_work_dir
from corpusmeter.streaming.tables import bucket_of, merge_partitions, stored_table


def successful_digests(downloads: DataFrame, measures: list[str] | None = None) -> DataFrame:
    """One row per successful attempt with its digest, byte size and any other measures."""
    cols = ["download_id", "run_id", "url", "requested_at", "content"]
    wanted = ["sha256_hexdigest", "n_bytes", *(measures or [])]
    measured = with_body_measures(successful(downloads).select(*cols), wanted)
    return distinct_by_id(measured.drop("content"))


def latest_file_versions(downloads: DataFrame) -> DataFrame:
    """Current version of every URL with its number of distinct digests and successes.

    Attempts are combined per URL and digest first, then per URL, so the log is
    read once and a URL with very many attempts is spread over tasks."""
    recency = F.struct(*RECENCY)
    current = F.struct("download_id", "run_id", "requested_at", "n_bytes")
    contents = successful_digests(downloads).groupBy("url", "sha256_hexdigest").agg(
        F.max_by(current, recency).alias("last"), F.count(F.lit(1)).alias("n")
    )
    latest = F.max_by(F.struct("last.*", "sha256_hexdigest"), F.struct("last.requested_at", "last.download_id"))
    urls = contents.groupBy("url").agg(
        latest.alias("latest"),
        F.count(F.lit(1)).cast("long").alias("versions"),
        F.sum("n").cast("long").alias("successes"),
    )
    return urls.select("url", "latest.*", "versions", "successes").select(
        "url", base_name("url").alias("file_name"), "download_id", "run_id", "requested_at",
        "n_bytes", "sha256_hexdigest", "versions", "successes",
    )


def write_latest_file_versions(versions: DataFrame, path: str) -> str:
    """Replace the table at ``path``, clustered and sorted by url."""
    versions.repartitionByRange("url").sortWithinPartitions("url").write.mode("overwrite").parquet(path)
    return path


def run_latest_file_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the table of current versions and return it."""
    path = new_work_dir(spark, "latest_file_versions")
    return spark.read.parquet(write_latest_file_versions(latest_file_versions(table(spark, tables_dir, "downloads")), path))


def _ordered_attempts(rows: DataFrame) -> DataFrame:
    w = Window.partitionBy("url").orderBy(*RECENCY)
    return rows.withColumn("_prev_digest", F.lag("sha256_hexdigest").over(w)).withColumn(
        "_prev", F.lag(F.struct("download_id", "run_id", "n_bytes")).over(w)
    )


def changed_files_between_runs(downloads: DataFrame) -> DataFrame:
    """Each consecutive pair of a URL's successful attempts whose digests differ."""
    rows = _ordered_attempts(successful_digests(downloads))
    return rows.where(F.col("_prev").isNotNull() & (F.col("_prev_digest") != F.col("sha256_hexdigest"))).select(
        "url",
        F.col("_prev.download_id").alias("from_download_id"),
        F.col("download_id").alias("to_download_id"),
        F.col("_prev.run_id").alias("from_run"),
        F.col("run_id").alias("to_run"),
        F.col("_prev.n_bytes").alias("bytes_before"),
        F.col("n_bytes").alias("bytes_after"),
    )


def run_changed_files_between_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return changed_files_between_runs(table(spark, tables_dir, "downloads"))


def version_starts(rows: DataFrame) -> DataFrame:
    """Rows that open a version, numbered per URL, with the run the next version starts."""
    ordered = _ordered_attempts(rows)
    starts = ordered.where(F.col("_prev_digest").isNull() | (F.col("_prev_digest") != F.col("sha256_hexdigest")))
    w = Window.partitionBy("url").orderBy(*RECENCY)
    return starts.withColumn("version", F.row_number().over(w).cast("int")).withColumn(
        "valid_to_run", F.lead("run_id").over(w)
    )


def profile_history(downloads: DataFrame) -> DataFrame:
    """Every content version of each URL with the runs during which it was current."""
    rows = successful_digests(downloads, ["file_size", "word_count"])
    return version_starts(rows).select(
        "url", "version", "sha256_hexdigest",
        F.col("run_id").alias("valid_from_run"), "valid_to_run", "download_id", "file_size", "word_count",
    )


def run_profile_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge every run of the log into a new history table and return it."""
    path = new_work_dir(spark, "profile_history")
    merge_history_runs(table(spark, tables_dir, "downloads"), path)
    return read_history_table(spark, path)


def run_batches(downloads: DataFrame, measures: list[str]) -> DataFrame:
    """Per (run, url): the run's latest successful attempt, with measures."""
    rows = successful_digests(downloads, measures)
    return latest_per_key(rows, ["run_id", "url"], ["download_id", "requested_at", "sha256_hexdigest", *measures])


PROFILE_MEASURES = ["file_size", "word_count", "unique_word"]


def incremental_profile(downloads: DataFrame) -> DataFrame:
    """The profile table keyed by URL after merging every run in order, computed in one pass.

    Merging a run inserts new URLs, updates URLs whose digest changed and
    only touches ``last_seen_run`` otherwise.  So per URL: first_run is its
    first batch, last_changed_run the last batch whose digest differs from
    the batch before it, and the profile follows the last batch."""
    batches = run_batches(downloads, PROFILE_MEASURES)
    w = Window.partitionBy("url").orderBy("run_id")
    marked = batches.withColumn("_prev", F.lag("sha256_hexdigest").over(w)).withColumn(
        "_changed", F.col("_prev").isNull() | (F.col("_prev") != F.col("sha256_hexdigest"))
    )
    last = F.max_by(F.struct("sha256_hexdigest", *PROFILE_MEASURES), F.col("run_id"))
    return marked.groupBy("url").agg(
        F.min("run_id").alias("first_run"),
        F.max(F.when(F.col("_changed"), F.col("run_id"))).alias("last_changed_run"),
        F.max("run_id").alias("last_seen_run"),
        last.alias("_last"),
    ).select("url", "first_run", "last_changed_run", "last_seen_run", "_last.*")


def run_incremental_profile_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge every run of the log into a new profile table and return it."""
    path = new_work_dir(spark, "profile_by_url")
    merge_profile_runs(table(spark, tables_dir, "downloads"), path)
    return read_profile_table(spark, path)


def new_urls_per_run(downloads: DataFrame) -> DataFrame:
    """Per URL: the run it first succeeded in, that run's first attempt and later successes."""
    rows = distinct_by_id(successful(downloads).select("download_id", "run_id", "url"))
    per_run = rows.groupBy("url", "run_id").agg(F.min("download_id").alias("first_id"), F.count(F.lit(1)).alias("n"))
    return per_run.groupBy("url").agg(
        F.min(F.struct("run_id", "first_id", "n")).alias("_first"), F.sum("n").alias("_total")
    ).select(
        "url",
        F.col("_first.run_id").alias("first_run"),
        F.col("_first.first_id").alias("first_download_id"),
        (F.col("_total") - F.col("_first.n")).cast("long").alias("later_successes"),
    )


def run_new_urls_per_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    return new_urls_per_run(table(spark, tables_dir, "downloads"))


def vocabulary_growth_by_run(downloads: DataFrame) -> DataFrame:
    """Per run: successful bodies, new distinct words and the cumulative vocabulary.

    Each word is attributed to the first run it appears in (one aggregate
    over distinct (run, word) pairs); the cumulative count is a running sum
    over the runs, a table with one row per run."""
    per_run = successful(downloads).select("download_id", "run_id").distinct().groupBy("run_id").agg(F.count(F.lit(1)).cast("long").alias("bodies"))
    words = F.explode_outer(F.array_distinct(T.words(T.decode_utf8("content")))).alias("word")
    pairs = successful(downloads).select("run_id", words).where("word IS NOT NULL")
    first_seen = pairs.groupBy("word").agg(F.min("run_id").alias("run_id"))
    new = first_seen.groupBy("run_id").agg(F.count(F.lit(1)).cast("long").alias("new_words"))
    w = Window.orderBy("run_id").rowsBetween(Window.unboundedPreceding, 0)
    out = per_run.join(new, "run_id", "left").withColumn("new_words", F.coalesce("new_words", F.lit(0)).cast("long"))
    return out.withColumn("cumulative_words", F.sum("new_words").over(w).cast("long")).select(
        "run_id", "bodies", "new_words", "cumulative_words"
    )


def run_vocabulary_growth_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vocabulary_growth_by_run(table(spark, tables_dir, "downloads"))


# --- check statements (DuckDB) --------------------------------------------------------------

LATEST_FILE_VERSIONS_SQL = f"""
WITH s AS ({SUCCESSFUL_SQL}),
d AS (SELECT *, sha256(decode(content)) AS h FROM s),
c AS (SELECT url, count(DISTINCT h)::BIGINT AS versions, count(*)::BIGINT AS successes FROM d GROUP BY url),
l AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY url ORDER BY requested_at DESC, download_id DESC) = 1)
SELECT l.url, regexp_extract(l.url, '[^/]*$') AS file_name, l.download_id, l.run_id, l.requested_at,
       octet_length(l.content)::BIGINT AS n_bytes, l.h AS sha256_hexdigest, c.versions, c.successes
FROM l JOIN c USING (url)
"""

CHANGED_FILES_BETWEEN_RUNS_SQL = f"""
WITH s AS ({SUCCESSFUL_SQL}),
d AS (SELECT *, sha256(decode(content)) AS h,
             lag(sha256(decode(content))) OVER w AS ph, lag(download_id) OVER w AS pid,
             lag(run_id) OVER w AS prun, lag(octet_length(content)) OVER w AS pbytes
      FROM s WINDOW w AS (PARTITION BY url ORDER BY requested_at, download_id))
SELECT url, pid AS from_download_id, download_id AS to_download_id, prun AS from_run, run_id AS to_run,
       pbytes::BIGINT AS bytes_before, octet_length(content)::BIGINT AS bytes_after
FROM d WHERE pid IS NOT NULL AND ph <> h
"""

PROFILE_HISTORY_SQL = f"""
WITH s AS ({SUCCESSFUL_SQL}),
d AS (SELECT *, sha256(decode(content)) AS h,
             lag(sha256(decode(content))) OVER (PARTITION BY url ORDER BY requested_at, download_id) AS ph
      FROM s),
v AS (SELECT *, row_number() OVER w AS version, lead(run_id) OVER w AS valid_to_run
      FROM d WHERE ph IS NULL OR ph <> h WINDOW w AS (PARTITION BY url ORDER BY requested_at, download_id))
SELECT url, CAST(version AS INTEGER) AS version, h AS sha256_hexdigest, run_id AS valid_from_run, valid_to_run,
       download_id, length(decode(content))::BIGINT AS file_size,
       CAST(nullif(len({WORDS_SQL}), 0) AS BIGINT) AS word_count
FROM v
"""

INCREMENTAL_PROFILE_UPSERT_SQL = f"""
WITH s AS ({SUCCESSFUL_SQL}),
b AS (SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY run_id, url ORDER BY requested_at DESC, download_id DESC) = 1),
d AS (SELECT *, sha256(decode(content)) AS h, {WORDS_SQL} AS ws FROM b),
m AS (SELECT *, lag(h) OVER (PARTITION BY url ORDER BY run_id) AS ph FROM d)
SELECT url, min(run_id) AS first_run, max(run_id) FILTER (WHERE ph IS NULL OR ph <> h) AS last_changed_run,
       max(run_id) AS last_seen_run, arg_max(h, run_id) AS sha256_hexdigest,
       arg_max(length(decode(content)), run_id)::BIGINT AS file_size,
       arg_max(CAST(nullif(len(ws), 0) AS BIGINT), run_id) AS word_count,
       arg_max(CAST(nullif(len(list_distinct(ws)), 0) AS BIGINT), run_id) AS unique_word
FROM m GROUP BY url
"""

NEW_URLS_PER_RUN_SQL = f"""
WITH s AS ({SUCCESSFUL_SQL}),
f AS (SELECT url, min(run_id) AS first_run FROM s GROUP BY url)
SELECT f.url, f.first_run, min(s.download_id) FILTER (WHERE s.run_id = f.first_run) AS first_download_id,
       count(*) FILTER (WHERE s.run_id > f.first_run)::BIGINT AS later_successes
FROM f JOIN s USING (url) GROUP BY f.url, f.first_run
"""

VOCABULARY_GROWTH_BY_RUN_SQL = f"""
WITH s AS ({SUCCESSFUL_SQL}),
b AS (SELECT run_id, count(*)::BIGINT AS bodies FROM s GROUP BY run_id),
w AS (SELECT run_id, unnest({WORDS_SQL}) AS word FROM s),
f AS (SELECT word, min(run_id) AS run_id FROM w GROUP BY word),
n AS (SELECT run_id, count(*) AS new_words FROM f GROUP BY run_id)
SELECT b.run_id, b.bodies, coalesce(n.new_words, 0)::BIGINT AS new_words,
       (sum(coalesce(n.new_words, 0)) OVER (ORDER BY b.run_id))::BIGINT AS cumulative_words
FROM b LEFT JOIN n USING (run_id)
"""


# --- the profile table merged run by run ----------------------------------------------------

UPSERT_COLUMNS = ["url", "first_run", "last_changed_run", "last_seen_run", "sha256_hexdigest", *PROFILE_MEASURES]
UPSERT_BUCKETS = 16
PROFILE_TABLE = """url string, first_run long, last_changed_run long, last_seen_run long, sha256_hexdigest string,
    file_size long, word_count long, unique_word long"""
HISTORY_TABLE = """url string, version int, sha256_hexdigest string, valid_from_run long, valid_to_run long, download_id long,
    file_size long, word_count long"""


def merged_runs(spark: SparkSession, table_path: str) -> list[int]:
    """Runs already merged into the table at ``table_path``."""
    marks = stored_table(spark, f"{table_path}/_merged_runs")
    return [] if marks is None else sorted({r.run_id for r in marks.select("run_id").collect()})


def _merge_new_runs(downloads: DataFrame, table_path: str, name: str, summarize, up_to_run: int | None) -> list[int]:
    """Bring the rows of all URLs that unmerged runs touch up to date.

    Their rows are computed anew from the merged and the new runs, and replace
    the stored ones.  So a run may arrive after later ones, and a merge that
    stopped half-way gives the same table when it is repeated."""
    spark = downloads.sparkSession
    done = merged_runs(spark, table_path)
    runs = successful(downloads).select("run_id").distinct().where(~F.col("run_id").isin(done))
    if up_to_run is not None:
        runs = runs.where(F.col("run_id") <= up_to_run)
    pending = sorted(r.run_id for r in runs.collect())
    if not pending:
        return []
    touched = successful(downloads.where(F.col("run_id").isin(pending))).select("url").distinct()
    log = downloads.where(F.col("run_id").isin(done + pending)).join(touched, "url", "left_semi").select(*downloads.columns)
    rows = summarize(log).withColumn("bucket", bucket_of("url", UPSERT_BUCKETS))
    merge_partitions(rows, f"{table_path}/{name}", ["url"], "bucket")
    spark.createDataFrame([(r,) for r in pending], "run_id long").write.mode("append").parquet(f"{table_path}/_merged_runs")
    return pending


def merge_profile_runs(downloads: DataFrame, table_path: str, up_to_run: int | None = None) -> list[int]:
    """Merge every run not yet merged into the profile table, one row per URL; returns these runs."""
    return _merge_new_runs(downloads, table_path, "profile", incremental_profile, up_to_run)


def read_profile_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The merged profile table; without rows if no run had a successful attempt."""
    stored = stored_table(spark, f"{table_path}/profile")
    return spark.createDataFrame([], PROFILE_TABLE) if stored is None else stored.select(*UPSERT_COLUMNS)


# --- the version history merged run by run ------------------------------------------------

HISTORY_COLUMNS = ["url", "version", "sha256_hexdigest", "valid_from_run", "valid_to_run", "download_id", "file_size", "word_count"]


def merge_history_runs(downloads: DataFrame, table_path: str, up_to_run: int | None = None) -> list[int]:
    """Merge every run not yet merged into the version history; returns these runs."""
    return _merge_new_runs(downloads, table_path, "history", profile_history, up_to_run)


def read_history_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The merged version history; without rows if no run had a successful attempt."""
    stored = stored_table(spark, f"{table_path}/history")
    return spark.createDataFrame([], HISTORY_TABLE) if stored is None else stored.select(*HISTORY_COLUMNS)

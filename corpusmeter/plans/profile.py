"""Per-body profiles of the stored download bodies.

Every measure depends on one body only, so the measures are computed where
the body is read; the copies of an attempt are then dropped on the narrow
measure rows, and no body crosses a shuffle unless the report returns it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusmeter.functions import text as T
from corpusmeter.functions.dates import run_date
from corpusmeter.functions.names import base_name, file_number
from corpusmeter.operators.gate import DEFAULT_MIN_BYTES, size_gate
from corpusmeter.operators.ranking import global_rank
from corpusmeter.operators.skew import cut
from corpusmeter.operators.tokens import split_lines, tokenize, term_frequencies as _term_frequencies
from corpusmeter.operators.versions import (
    RECENCY,
    distinct_by_id,
    latest_per_key,
    successful,
    with_body_measures,
    with_content,
)
from corpusmeter.plans.common import DEFAULT_AS_OF, WORDS_SQL, latest_run, run_calendar, table
from corpusmeter.session import new_work_dir
from corpusmeter.sources.files import list_files, read_text_files
from corpusmeter.sources.sinks import write_ordered_parquet, write_partitioned

PROFILE_COLUMNS = ["file_size", "word_count", "unique_word"]


# --- file_profile -------------------------------------------------------------------------

def file_profile(downloads: DataFrame, as_of=None) -> DataFrame:
    """Character size, word count, distinct word count and run date of every stored body."""
    measured = with_body_measures(
        with_content(downloads).select("download_id", "url", "content"),
        ["file_name"] + PROFILE_COLUMNS,
    )
    return distinct_by_id(measured.select("download_id", "file_name", *PROFILE_COLUMNS)).select(
        "download_id", "file_name", *PROFILE_COLUMNS, run_date(as_of).alias("today_date")
    )


def run_file_profile(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return file_profile(table(spark, tables_dir, "downloads"), as_of)


FILE_PROFILE_SQL = """
WITH bodies AS (
  SELECT DISTINCT download_id, url, decode(content) AS text FROM downloads WHERE content IS NOT NULL
), w AS (
  SELECT download_id, list_filter(regexp_split_to_array(text, '[ \\n]'), lambda x: x <> '') AS ws FROM bodies
)
SELECT b.download_id, regexp_extract(b.url, '[^/]*$') AS file_name,
       CAST(length(b.text) AS BIGINT) AS file_size,
       CAST(nullif(len(w.ws), 0) AS BIGINT) AS word_count,
       CAST(nullif(len(list_distinct(w.ws)), 0) AS BIGINT) AS unique_word,
       DATE '2024-01-01' AS today_date
FROM bodies b JOIN w USING (download_id)
"""


# --- file_hashes and file_numbers ---------------------------------------------------------

def file_hashes(downloads: DataFrame) -> DataFrame:
    """SHA-256 digest and file number of every stored body; equal contents keep their rows."""
    measured = with_body_measures(
        with_content(downloads).select("download_id", "url", "content"), ["file_name", "sha256_hexdigest"]
    )
    return distinct_by_id(measured.select("download_id", "file_name", "sha256_hexdigest")).select(
        "download_id", "file_name", file_number("file_name").alias("file_number"), "sha256_hexdigest"
    )


def write_digest_table(hashes: DataFrame, path: str) -> str:
    """The digest-only table: one file, in file-number order (NULL first), then name and id."""
    order = [F.col("file_number").asc_nulls_first(), F.col("file_name"), F.col("download_id")]
    return write_ordered_parquet(hashes, path, order, ["sha256_hexdigest"])


def run_file_hashes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return file_hashes(table(spark, tables_dir, "downloads"))


def file_numbers(downloads: DataFrame) -> DataFrame:
    """Every distinct file name with its numeric sort key and its rank in that order."""
    names = downloads.select(base_name("url").alias("file_name")).distinct()
    keyed = names.withColumn("file_number", file_number("file_name"))
    ranked = global_rank(keyed, [F.col("file_number").asc_nulls_first(), F.col("file_name").asc()])
    return ranked.select("file_name", "file_number", "rank")


def run_file_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return file_numbers(table(spark, tables_dir, "downloads"))


FILE_NUMBERS_SQL = """
WITH n AS (SELECT DISTINCT regexp_extract(url, '[^/]*$') AS file_name FROM downloads),
k AS (SELECT file_name, TRY_CAST(nullif(regexp_extract(file_name, '([0-9]+)', 1), '') AS INTEGER) AS file_number FROM n)
SELECT file_name, file_number,
       CAST(row_number() OVER (ORDER BY file_number ASC NULLS FIRST, file_name) AS BIGINT) AS rank
FROM k
"""


# --- the corpus as text, lines and tokens -------------------------------------------------

BROADCAST_IDS = 1 << 20


def _repeated_attempts(downloads: DataFrame) -> DataFrame:
    """``(download_id, copies)`` of the attempts whose body the log holds several times, found on narrow columns."""
    repeated = cut(with_content(downloads).groupBy("download_id").agg(F.count(F.lit(1)).alias("copies")).where("copies > 1"))
    return F.broadcast(repeated) if repeated.count() <= BROADCAST_IDS else repeated


def _from_each_body(downloads: DataFrame, make, keys: list[str]) -> DataFrame:
    """What ``make`` turns bodies into, once per attempt.

    Only what comes from repeated rows is compared, by ``keys``; no body is shuffled."""
    repeated = _repeated_attempts(downloads)
    bodies = with_content(downloads).select("download_id", "url", "content")
    single = make(bodies.join(repeated, "download_id", "left_anti"))
    return single.unionByName(make(bodies.join(repeated, "download_id", "left_semi")).dropDuplicates(keys))


def read_corpus_files(downloads: DataFrame) -> DataFrame:
    """Stored bodies as a corpus table of file name and valid UTF-8 text."""
    return _from_each_body(downloads, lambda bodies: bodies.select(
        "download_id",
        base_name("url").alias("file_name"),
        T.decode_utf8("content").alias("text"),
        T.byte_length("content").alias("n_bytes"),
        (~T.is_valid_utf8("content")).alias("replaced"),
    ), ["download_id"])


def run_read_corpus_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_corpus_files(table(spark, tables_dir, "downloads"))


def corpus_lines(downloads: DataFrame) -> DataFrame:
    """Every LF-separated line of every stored body, empty lines kept."""
    lines = _from_each_body(downloads, lambda bodies: split_lines(
        bodies.select("download_id", T.decode_utf8("content").alias("text")), "text", ["download_id"]), ["download_id", "line_no"])
    return lines.select(
        "download_id",
        F.col("line_no").cast("int").alias("line_no"),
        "line",
        F.length("line").cast("int").alias("n_chars"),
    )


def run_corpus_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corpus_lines(table(spark, tables_dir, "downloads"))


def word_tokens(downloads: DataFrame) -> DataFrame:
    """One row per word of every stored body, with its 0-based position."""
    toks = _from_each_body(downloads, lambda bodies: tokenize(
        bodies.select("download_id", T.decode_utf8("content").alias("text")), "text", ["download_id"]), ["download_id", "pos"])
    return toks.select("download_id", F.col("pos").cast("int").alias("pos"), "word")


def run_word_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return word_tokens(table(spark, tables_dir, "downloads"))


def term_frequencies(downloads: DataFrame) -> DataFrame:
    """Occurrences of each word in each stored body; the counts of a repeated row are divided by its copies.

    Words are counted where a body is read; only the counts of repeated rows are put together."""
    keys = ["download_id", "copies"]
    bodies = with_content(downloads).join(_repeated_attempts(downloads), "download_id", "left")
    texts = bodies.select(*keys, T.decode_utf8("content").alias("text"))

    def count(some: DataFrame) -> DataFrame:
        return _term_frequencies(tokenize(some, "text", keys, together=True), keys)

    repeated = count(texts.where("copies IS NOT NULL OR download_id IS NULL")).groupBy(*keys, "word").agg(F.sum("n").alias("n"))
    terms = count(texts.where("copies IS NULL AND download_id IS NOT NULL")).unionByName(repeated)
    return terms.select("download_id", "word", F.expr("n div coalesce(copies, 1)").alias("n"))


def run_term_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return term_frequencies(table(spark, tables_dir, "downloads"))


# --- encoding facts and validation --------------------------------------------------------

def encoding_profile(downloads: DataFrame) -> DataFrame:
    """Per stored body, why byte size, character size and digests may differ."""
    src = with_content(downloads).select("download_id", "content")
    text = T.decode_utf8("content")
    facts = src.select(
        "download_id",
        T.byte_length("content").alias("n_bytes"),
        T.is_valid_utf8("content").alias("valid_utf8"),
        T.char_length(text).alias("n_chars"),
        T.replacement_count("content").alias("replacements"),
        T.has_bom("content").alias("has_bom"),
        T.non_ascii_count(text).alias("non_ascii"),
        T.count_substring(text, "\t").alias("tabs"),
        T.count_substring(text, "\u00a0").alias("nbsp"),
    )
    return distinct_by_id(facts)


def run_encoding_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return encoding_profile(table(spark, tables_dir, "downloads"))


def validation_reasons(downloads: DataFrame) -> DataFrame:
    """Each stored row of the log and its ``n_bytes`` with the first failed check, NULL when it is valid.

    Checks in order: error page (status not 200), empty, invalid UTF-8, no words."""
    src = with_content(downloads)
    words = T.words(T.decode_utf8("content"))
    reason = (
        F.when(F.col("http_status").isNull() | (F.col("http_status") != 200), F.lit("error_page"))
        .when(F.octet_length("content") == 0, F.lit("empty"))
        .when(~T.is_valid_utf8("content"), F.lit("invalid_utf8"))
        .when(F.size(words) == 0, F.lit("no_words"))
    )
    return src.withColumns({"reason": reason, "n_bytes": T.byte_length("content")})


def validate_corpus_files(downloads: DataFrame) -> DataFrame:
    return distinct_by_id(validation_reasons(downloads).select("download_id", "url", "reason", "n_bytes"))


def write_validated(downloads: DataFrame, corpus_path: str, quarantine_path: str) -> tuple[str, str]:
    """Route every checked body to exactly one table: valid ones to the corpus, the rest with their reason."""
    checked = validation_reasons(downloads)
    distinct_by_id(checked.where(F.col("reason").isNull())).drop("reason").write.mode("overwrite").parquet(corpus_path)
    distinct_by_id(checked.where(F.col("reason").isNotNull())).write.mode("overwrite").parquet(quarantine_path)
    return corpus_path, quarantine_path


def run_validate_corpus_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the corpus and the quarantine table and list the bodies of both."""
    path = new_work_dir(spark, "validated")
    corpus, quarantine = write_validated(table(spark, tables_dir, "downloads"), f"{path}/corpus", f"{path}/quarantine")
    valid = spark.read.parquet(corpus).withColumn("reason", F.lit(None).cast("string"))
    return valid.unionByName(spark.read.parquet(quarantine)).select("download_id", "url", "reason", "n_bytes")


# --- per-run profiles ---------------------------------------------------------------------

def profile_by_run(downloads: DataFrame, run_steps: DataFrame) -> DataFrame:
    """Profile of each successful body with the date of its run (in the run's zone)."""
    measured = with_body_measures(
        successful(downloads).select("download_id", "run_id", "url", "content"), PROFILE_COLUMNS
    )
    rows = distinct_by_id(measured.select("download_id", "run_id", "url", *PROFILE_COLUMNS))
    dates = run_calendar(run_steps).select("run_id", "run_date")
    return rows.join(dates, "run_id", "left").select(
        "run_date", "run_id", "download_id", "url", *PROFILE_COLUMNS
    )


def write_profile_by_run(profile: DataFrame, path: str) -> str:
    """Partitioned by run date and, within it, by run; writing a run again replaces only its own rows."""
    return write_partitioned(profile, path, ["run_date", "run_id"], sort_within=["run_date", "run_id", "download_id"])


def run_profile_by_run_partitioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the partitioned table and return it."""
    profile = profile_by_run(table(spark, tables_dir, "downloads"), table(spark, tables_dir, "run_steps"))
    path = write_profile_by_run(profile, new_work_dir(spark, "profile_by_run"))
    return spark.read.schema(profile.schema).parquet(path).select(profile.columns)


# --- the folder state of a run and the whole profiling job --------------------------------

def folder_state(downloads: DataFrame, run, measures: list[str] | None = None, payload: list[str] | None = None) -> DataFrame:
    """What a single flat download folder holds after run ``run``.

    Per file name, the latest stored body of runs up to ``run`` (error pages
    included, since a downloader saves whatever came back).  ``measures`` are
    computed before the choice so only they cross the shuffle; ``payload``
    columns are carried as they are."""
    bound = run if isinstance(run, Column) else F.lit(run)
    src = with_content(downloads).where(F.col("run_id") <= bound)
    src = src.withColumn("file_name", base_name("url"))
    if measures:
        src = with_body_measures(src, measures)
    carried = ["download_id", "url", "run_id", *(measures or []), *(payload or [])]
    return latest_per_key(src, ["file_name"], carried, RECENCY)


def profile_corpus(downloads: DataFrame, run_steps: DataFrame, run=None) -> DataFrame:
    """The profile rows of run ``run``'s folder (default: the latest run)."""
    bound = latest_run(downloads) if run is None else F.lit(run)
    state = folder_state(downloads, bound, ["n_bytes", *PROFILE_COLUMNS, "sha256_hexdigest"])
    cal = run_calendar(run_steps).select("run_id", F.col("run_date").alias("today_date"))
    day = cal.where(F.col("run_id") == bound).select("today_date")
    return state.select(
        "file_name", *PROFILE_COLUMNS, "sha256_hexdigest", day.scalar().alias("today_date"), "n_bytes"
    )


class SizeGateError(RuntimeError):
    """The corpus is smaller than the run's minimum size."""


def write_profile_files(rows: DataFrame, out_dir: str) -> tuple[str, str]:
    """Write ``hashes.pq`` and ``data.pq``, one file each, whose rows match by position.

    Both are in file-number order, NULL first, then by name; a rerun overwrites them."""
    order = [file_number("file_name").asc_nulls_first(), F.col("file_name"), F.col("sha256_hexdigest")]
    hashes = write_ordered_parquet(rows, f"{out_dir}/hashes.pq", order, ["sha256_hexdigest"])
    data = write_ordered_parquet(rows, f"{out_dir}/data.pq", order, ["file_name", *PROFILE_COLUMNS, "today_date"])
    return hashes, data


def run_profiling_job(
    spark: SparkSession,
    downloads: DataFrame,
    run_steps: DataFrame,
    out_dir: str,
    run: int | None = None,
    min_bytes: int | None = None,
) -> dict:
    """Gate the folder of run ``run`` and write the digest and profile tables.

    Fails with ``SizeGateError`` and writes nothing when the chosen bodies
    total fewer than ``min_bytes`` (default: the run's own minimum).  Both
    tables are one file each in file-number order, NULL first, then name; a
    rerun overwrites them."""
    if run is None:
        run = downloads.agg(F.max("run_id")).first()[0]
    rows = profile_corpus(downloads, run_steps, run).persist()
    try:
        if min_bytes is None:
            got = run_calendar(run_steps).where(F.col("run_id") == run).select("min_bytes").first()
            min_bytes = int(got[0]) if got and got[0] is not None else DEFAULT_MIN_BYTES
        total = rows.agg(F.coalesce(F.sum("n_bytes"), F.lit(0))).first()[0]
        if total < min_bytes:
            raise SizeGateError(f"corpus of run {run} has {total} bytes, below the minimum of {min_bytes}")
        hashes_path, data_path = write_profile_files(rows, out_dir)
        return {"run": run, "total_bytes": total, "min_bytes": min_bytes, "hashes": hashes_path, "data": data_path}
    finally:
        rows.unpersist()


def run_profile_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = profile_corpus(table(spark, tables_dir, "downloads"), table(spark, tables_dir, "run_steps"))
    return out.drop("n_bytes")


def file_vocabulary(downloads: DataFrame, run=None) -> DataFrame:
    """Distinct words of each file name in the folder after run ``run`` (default: latest)."""
    bound = latest_run(downloads) if run is None else F.lit(run)
    state = cut(folder_state(downloads, bound).select("download_id", "file_name"))
    bodies = with_content(downloads).select("download_id", "content")
    bodies = bodies.join(F.broadcast(state) if state.count() <= BROADCAST_IDS else state, "download_id")
    words = F.explode_outer(F.array_distinct(T.words(T.decode_utf8("content")))).alias("word")
    return bodies.select("file_name", words).where("word IS NOT NULL").distinct()  # a body may be in the log several times


def run_file_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return file_vocabulary(table(spark, tables_dir, "downloads"))


def folder_state_diff(downloads: DataFrame, run_a=None, run_b=None) -> DataFrame:
    """File names added or changed between the folder after run A and after run B (A < B).

    Defaults: B is the latest run of the log and A the run before it.  Both
    states come from one aggregate: the latest row up to A and the latest up
    to B per file name.  A name once present never leaves the folder."""
    runs = downloads.select("run_id").distinct()
    b = latest_run(downloads) if run_b is None else F.lit(run_b)
    a = runs.where(F.col("run_id") < b).agg(F.max("run_id")).scalar() if run_a is None else F.lit(run_a)
    src = with_body_measures(
        with_content(downloads).select("download_id", "run_id", "requested_at", "url", "content"),
        ["file_name", "n_bytes", "sha256_hexdigest"],
    )
    recency = F.struct("requested_at", "download_id")
    state = F.struct("sha256_hexdigest", "n_bytes")
    both = src.groupBy("file_name").agg(
        F.max_by(state, F.when(F.col("run_id") <= a, recency)).alias("before"),
        F.max_by(state, F.when(F.col("run_id") <= b, recency)).alias("after"),
    )
    change = (
        F.when(F.col("before").isNull() & F.col("after").isNotNull(), F.lit("added"))
        .when(F.col("before.sha256_hexdigest") != F.col("after.sha256_hexdigest"), F.lit("changed"))
    )
    return (
        both.withColumn("change", change)
        .where(F.col("change").isNotNull())
        .select(
            "file_name",
            "change",
            F.col("before.n_bytes").alias("bytes_before"),
            F.col("after.n_bytes").alias("bytes_after"),
        )
    )


def run_folder_state_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    return folder_state_diff(table(spark, tables_dir, "downloads"))


# --- check statements (DuckDB) --------------------------------------------------------------

BODIES_SQL = "SELECT DISTINCT * FROM downloads WHERE content IS NOT NULL"

FILE_HASHES_SQL = f"""
SELECT download_id, regexp_extract(url, '[^/]*$') AS file_name,
       TRY_CAST(nullif(regexp_extract(regexp_extract(url, '[^/]*$'), '([0-9]+)', 1), '') AS INTEGER) AS file_number,
       sha256(decode(content)) AS sha256_hexdigest
FROM ({BODIES_SQL})
"""

READ_CORPUS_FILES_SQL = f"""
SELECT download_id, regexp_extract(url, '[^/]*$') AS file_name, decode(content) AS text,
       octet_length(content)::BIGINT AS n_bytes, false AS replaced
FROM ({BODIES_SQL})
"""

CORPUS_LINES_SQL = f"""
WITH b AS (SELECT download_id, string_split(decode(content), chr(10)) AS ls FROM ({BODIES_SQL}))
SELECT download_id, CAST(generate_subscripts(ls, 1) - 1 AS INTEGER) AS line_no, unnest(ls) AS line,
       CAST(length(unnest(ls)) AS INTEGER) AS n_chars
FROM b
"""

WORD_TOKENS_SQL = f"""
WITH b AS (SELECT download_id, {WORDS_SQL} AS ws FROM ({BODIES_SQL}))
SELECT download_id, CAST(generate_subscripts(ws, 1) - 1 AS INTEGER) AS pos, unnest(ws) AS word FROM b
"""

TERM_FREQUENCIES_SQL = f"""
WITH t AS (SELECT download_id, unnest({WORDS_SQL}) AS word FROM ({BODIES_SQL}))
SELECT download_id, word, count(*)::BIGINT AS n FROM t GROUP BY download_id, word
"""

VALIDATE_CORPUS_FILES_SQL = f"""
SELECT download_id, url,
       CASE WHEN http_status IS NULL OR http_status <> 200 THEN 'error_page'
            WHEN octet_length(content) = 0 THEN 'empty'
            WHEN try(decode(content)) IS NULL THEN 'invalid_utf8'
            WHEN len({WORDS_SQL}) = 0 THEN 'no_words' END AS reason,
       octet_length(content)::BIGINT AS n_bytes
FROM ({BODIES_SQL})
"""

FOLDER_STATE_SQL = """
SELECT * FROM (SELECT DISTINCT *, regexp_extract(url, '[^/]*$') AS file_name FROM downloads
               WHERE content IS NOT NULL AND run_id <= {run})
QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY requested_at DESC, download_id DESC) = 1
"""

PROFILE_CORPUS_SQL = f"""
WITH s AS ({FOLDER_STATE_SQL.format(run="(SELECT max(run_id) FROM downloads)")}),
r AS (SELECT run_id, min(started_at) AS st, min(time_zone) AS tz FROM run_steps GROUP BY run_id)
SELECT file_name, length(decode(content))::BIGINT AS file_size,
       CAST(nullif(len({WORDS_SQL}), 0) AS BIGINT) AS word_count,
       CAST(nullif(len(list_distinct({WORDS_SQL})), 0) AS BIGINT) AS unique_word,
       sha256(decode(content)) AS sha256_hexdigest,
       (SELECT CAST(timezone(CASE WHEN tz = 'EST' THEN 'Etc/GMT+5' ELSE tz END, st) AS DATE) FROM r
        WHERE run_id = (SELECT max(run_id) FROM downloads)) AS today_date
FROM s
"""

FILE_VOCABULARY_SQL = f"""
WITH s AS ({FOLDER_STATE_SQL.format(run="(SELECT max(run_id) FROM downloads)")})
SELECT DISTINCT file_name, unnest({WORDS_SQL}) AS word FROM s
"""

PROFILE_BY_RUN_PARTITIONED_SQL = f"""
WITH r AS (SELECT run_id, min(started_at) AS st, min(time_zone) AS tz FROM run_steps GROUP BY run_id),
b AS (SELECT DISTINCT * FROM downloads WHERE http_status = 200 AND content IS NOT NULL)
SELECT CAST(timezone(CASE WHEN tz = 'EST' THEN 'Etc/GMT+5' ELSE tz END, st) AS DATE) AS run_date,
       b.run_id, download_id, url, length(decode(content))::BIGINT AS file_size,
       CAST(nullif(len({WORDS_SQL}), 0) AS BIGINT) AS word_count,
       CAST(nullif(len(list_distinct({WORDS_SQL})), 0) AS BIGINT) AS unique_word
FROM b LEFT JOIN r USING (run_id)
"""


# --- corpora given as a table of texts ----------------------------------------------------

def text_file_profile(
    files: DataFrame, as_of=None, name_col: str = "file_name", text_col: str = "text", extra: dict[str, Column] | None = None
) -> DataFrame:
    """The five profile columns of a ``(file_name, text)`` table, one row per input row, and any ``extra`` ones.

    A projection only: the word array is built once per row and both counts
    come from it, so the plan has no shuffle and no Python."""
    w = T.words(text_col)
    return files.select(
        F.col(name_col).alias("file_name"),
        T.char_length(text_col).alias("file_size"),
        T.word_count(w).alias("word_count"),
        T.unique_word_count(w).alias("unique_word"),
        run_date(as_of).alias("today_date"),
        *[c.alias(name) for name, c in (extra or {}).items()],
    )


def text_file_hashes(files: DataFrame, as_of=None, name_col: str = "file_name", text_col: str = "text") -> DataFrame:
    """Name, digest, file number and run date of each row of a ``(file_name, text)`` table."""
    return files.select(
        F.col(name_col).alias("file_name"),
        T.content_sha256(text_col).alias("sha256_hexdigest"),
        file_number(name_col).alias("file_number"),
        run_date(as_of).alias("today_date"),
    )


def profile_text_folder(spark: SparkSession, folder: str, out_dir: str, min_bytes: int = DEFAULT_MIN_BYTES, as_of=None) -> DataFrame:
    """Profile every text file of a folder and its subfolders: size gate, then ``hashes.pq`` and ``data.pq`` under ``out_dir``.

    Fails with ``SizeGateError`` and writes nothing when the files total fewer
    than ``min_bytes``.  Returns the profile with the digest, one row per file."""
    total = size_gate(list_files(spark, folder), min_bytes).first()
    if not total.passed:
        raise SizeGateError(f"the files of {folder} have {total.total_bytes} bytes, below the minimum of {min_bytes}")
    files = read_text_files(spark, folder)
    rows = cut(text_file_profile(files, as_of, extra={"sha256_hexdigest": T.content_sha256("text")}))
    write_profile_files(rows, out_dir)
    return rows.select("file_name", *PROFILE_COLUMNS, "sha256_hexdigest", "today_date")

"""Reports over the current corpus: per URL, its latest successful body.

Reports that need only per-body numbers measure every successful body where
it is read and let the latest-version choice shuffle those numbers; reports
that need the words choose the current bodies first and split them after
the choice.  Word statistics start from per-body term frequencies, which
collapse each body's tokens to one row per distinct word before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusmeter.functions import text as T
from corpusmeter.functions.names import base_name
from corpusmeter.operators.components import connected_components
from corpusmeter.operators.ranking import top_k, top_k_per_group
from corpusmeter.operators.sketches import approx_distinct, approx_quantiles, heavy_hitters
from corpusmeter.operators.skew import cut, join_groups
from corpusmeter.operators.tokens import term_frequencies
from corpusmeter.operators.versions import (
    current_versions,
    distinct_by_id,
    latest_per_key,
    successful,
    with_body_measures,
)
from corpusmeter.plans.common import CURRENT_SQL, WORDS_SQL, table


BROADCAST_BYTES = 64 << 20
ATTEMPT_BYTES = 64  # of an attempt besides its url


def current_measures(downloads: DataFrame, measures: list[str], extra: list[str] | None = None) -> DataFrame:
    """Per URL of the current corpus: the named body measures of its current version."""
    cols = ["download_id", "requested_at", "url", "page_id", "content"]
    measured = with_body_measures(successful(downloads).select(*cols), measures)
    measured = measured.select("download_id", "requested_at", "url", "page_id", *measures, *(extra or []))
    return current_versions(measured, ["download_id", "page_id", *measures, *(extra or [])])


def current_attempts(downloads: DataFrame) -> DataFrame:
    """Per URL of the current corpus: its attempt's ``download_id``, ``page_id`` and number of ``copies`` in the log."""
    attempts = successful(downloads).groupBy("url", "download_id", "requested_at").agg(
        F.min("page_id").alias("page_id"), F.count(F.lit(1)).alias("copies")
    )
    return latest_per_key(attempts, ["url"], ["download_id", "page_id", "copies"])


def broadcastable_attempts(downloads: DataFrame) -> DataFrame:
    """``current_attempts``, chosen on narrow columns and marked for broadcast unless they take too much memory."""
    attempts = cut(current_attempts(downloads))
    size = attempts.agg(F.sum(F.octet_length("url") + ATTEMPT_BYTES)).first()[0] or 0
    return F.broadcast(attempts) if size <= BROADCAST_BYTES else attempts


def current_words(downloads: DataFrame, attempts: DataFrame) -> DataFrame:
    """``(download_id, url, page_id, copies, words)``: the word array of each body of ``attempts``.

    With few attempts, other bodies are neither decoded nor split."""
    chosen = successful(downloads).select("download_id", "content").join(attempts, "download_id")
    return chosen.select("download_id", "url", "page_id", "copies", T.words(T.decode_utf8("content")).alias("words"))


def count_terms(words: DataFrame, most: int | None = None) -> DataFrame:
    """``(download_id, url, page_id, n_words, word, n)`` from ``current_words``, of each body's ``most`` most frequent words or of all.

    A body that the log holds several times counts once."""
    keys = ["download_id", "url", "page_id", "n_words"]
    texts = words.withColumn("n_words", F.size("words").cast("long"))
    repeated = term_frequencies(texts.where("copies > 1"), [*keys, "copies"], most).groupBy(*keys, "copies", "word").agg(F.sum("n").alias("n"))
    return term_frequencies(texts.where("copies = 1"), keys, most).unionByName(repeated.select(*keys, "word", F.expr("n div copies").alias("n")))


def current_terms(downloads: DataFrame, most: int | None = None) -> DataFrame:
    """``(download_id, url, page_id, n_words, word, n)``: term frequencies of each current body and its word total.

    With ``most``, only so many of the most frequent words of each body.

    Words are counted where a body is read; only the counts of repeated bodies are shuffled."""
    return count_terms(current_words(downloads, broadcastable_attempts(downloads)), most)


def with_site(df: DataFrame, index_pages: DataFrame) -> DataFrame:
    """Add the site of the index page each row cites (NULL when unknown)."""
    sites = index_pages.select("page_id", "site")
    return df.join(sites, "page_id", "left")


# --- totals -------------------------------------------------------------------------------

def corpus_summary(downloads: DataFrame) -> DataFrame:
    """One row: urls, bytes, characters, words, vocabulary size and word-less files."""
    per_url = current_measures(downloads, ["n_bytes", "file_size", "word_count"])
    vocabulary = current_terms(downloads).select("word").distinct().agg(F.count(F.lit(1))).scalar()
    return per_url.agg(
        F.count(F.lit(1)).alias("urls"),
        F.coalesce(F.sum("n_bytes"), F.lit(0)).cast("long").alias("total_bytes"),
        F.coalesce(F.sum("file_size"), F.lit(0)).cast("long").alias("total_chars"),
        F.coalesce(F.sum("word_count"), F.lit(0)).cast("long").alias("total_words"),
        F.count_if(F.col("word_count").isNull()).cast("long").alias("wordless"),
    ).select("urls", "total_bytes", "total_chars", "total_words", vocabulary.cast("long").alias("distinct_words"), "wordless")


def run_corpus_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corpus_summary(table(spark, tables_dir, "downloads"))


def site_corpus_summary(downloads: DataFrame, index_pages: DataFrame) -> DataFrame:
    """Per source site: urls, bytes, words and mean words per file."""
    per_url = with_site(current_measures(downloads, ["n_bytes", "word_count"]), index_pages)
    return per_url.groupBy("site").agg(
        F.count(F.lit(1)).alias("urls"),
        F.coalesce(F.sum("n_bytes"), F.lit(0)).cast("long").alias("total_bytes"),
        F.coalesce(F.sum("word_count"), F.lit(0)).cast("long").alias("total_words"),
    ).withColumn("mean_words", F.col("total_words") / F.col("urls"))


def run_site_corpus_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return site_corpus_summary(table(spark, tables_dir, "downloads"), table(spark, tables_dir, "index_pages"))


# --- word statistics ----------------------------------------------------------------------

def word_totals(terms: DataFrame) -> DataFrame:
    """Per word: files containing it (``df``) and total occurrences (``cf``)."""
    return terms.groupBy("word").agg(
        F.count(F.lit(1)).cast("long").alias("df"), F.sum("n").cast("long").alias("cf")
    )


def document_frequency(downloads: DataFrame) -> DataFrame:
    return word_totals(current_terms(downloads)).select("word", "df", "cf")


def run_document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return document_frequency(table(spark, tables_dir, "downloads"))


def corpus_word_frequencies(downloads: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words (ties by word) with the number of files holding each."""
    totals = word_totals(current_terms(downloads)).select(
        "word", F.col("cf").alias("occurrences"), F.col("df").alias("files")
    )
    ranked = top_k(totals, [F.col("occurrences").desc(), F.col("word").asc()], k)
    return ranked.select("rank", "word", "occurrences", "files")


def run_corpus_word_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corpus_word_frequencies(table(spark, tables_dir, "downloads"))


def top_words_per_file(downloads: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most frequent words of each current file, ties by word.

    They are picked where a file is counted, so that no task sorts all terms."""
    terms = current_terms(downloads, k)
    ranked = top_k_per_group(terms, ["url"], [F.col("n").desc(), F.col("word").asc()], k)
    return ranked.select("url", "rank", "word", F.col("n").cast("long").alias("n"))


def run_top_words_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_words_per_file(table(spark, tables_dir, "downloads"))


def tfidf_top_terms(downloads: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most characteristic words of each current file by TF-IDF.

    tf = occurrences / words of the file; idf = ln(N / df) with N the files
    that have words.  The term rows are written once and read for both the
    document frequencies and the scores; a common word's rows are split over
    tasks when its frequency is joined back.  Terms are joined and ranked by
    the short id of their file; only the chosen ones get its URL."""
    terms = cut(current_terms(downloads))
    files = cut(terms.select("download_id", "url").distinct())
    n_files = files.count()
    dfs = cut(terms.groupBy("word").agg(F.count(F.lit(1)).alias("df")))
    scored = join_groups(terms.select("download_id", "word", "n", "n_words"), dfs, "word", "df").select(
        "download_id", "word", ((F.col("n") / F.col("n_words")) * F.log(F.lit(n_files) / F.col("df"))).alias("score")
    )
    ranked = top_k_per_group(scored, ["download_id"], [F.col("score").desc(), F.col("word").asc()], k)
    return ranked.join(files, "download_id").select("url", "rank", "word", F.col("score").cast("double").alias("score"))


def run_tfidf_top_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tfidf_top_terms(table(spark, tables_dir, "downloads"))


def word_length_distribution(downloads: DataFrame) -> DataFrame:
    """Per word length in code points: occurrences and distinct words."""
    per_word = current_terms(downloads).groupBy("word").agg(F.sum("n").alias("occ"))
    return per_word.groupBy(F.length("word").cast("int").alias("length")).agg(
        F.sum("occ").cast("long").alias("occurrences"), F.count(F.lit(1)).cast("long").alias("distinct_words")
    )


def run_word_length_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return word_length_distribution(table(spark, tables_dir, "downloads"))


# --- sizes and shapes ---------------------------------------------------------------------

def largest_files(downloads: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` largest current files by bytes, ties by url."""
    per_url = current_measures(downloads, ["n_bytes", "file_size"])
    ranked = top_k(per_url, [F.col("n_bytes").desc(), F.col("url").asc()], k)
    return ranked.select(
        "rank", "url", base_name("url").alias("file_name"), "n_bytes", F.col("file_size").alias("n_chars")
    )


def run_largest_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return largest_files(table(spark, tables_dir, "downloads"))


def file_size_histogram(downloads: DataFrame) -> DataFrame:
    """Current files in power-of-two byte buckets."""
    per_url = current_measures(downloads, ["n_bytes"])
    return (
        per_url.withColumn("bucket", T.size_bucket("n_bytes"))
        .groupBy("bucket")
        .agg(F.count(F.lit(1)).cast("long").alias("files"), F.sum("n_bytes").cast("long").alias("total_bytes"))
        .select("bucket", T.bucket_lower_bound("bucket").alias("lower_bytes"), "files", "total_bytes")
    )


def run_file_size_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return file_size_histogram(table(spark, tables_dir, "downloads"))


def line_ending_profile(downloads: DataFrame) -> DataFrame:
    """Current files by line-ending style and final newline."""
    src = successful(downloads).select(
        "download_id", "requested_at", "url", "page_id",
        T.line_ending_style("content").alias("style"), T.ends_with_lf("content").alias("final_newline"),
    )
    per_url = current_versions(src, ["style", "final_newline"])
    return per_url.groupBy("style", "final_newline").agg(F.count(F.lit(1)).cast("long").alias("files"))


def run_line_ending_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return line_ending_profile(table(spark, tables_dir, "downloads"))


# --- identical content --------------------------------------------------------------------

def duplicate_content_groups(downloads: DataFrame) -> DataFrame:
    """Digests shared by two or more current URLs, with the URLs and file names."""
    per_url = current_measures(downloads, ["sha256_hexdigest", "n_bytes"])
    groups = per_url.groupBy("sha256_hexdigest").agg(
        F.count(F.lit(1)).cast("long").alias("n_urls"),
        F.min("n_bytes").cast("long").alias("n_bytes"),
        F.array_sort(F.collect_list("url")).alias("urls"),
        F.array_sort(F.collect_set(base_name("url"))).alias("file_names"),
    )
    return groups.where(F.col("n_urls") >= 2)


def run_duplicate_content_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_content_groups(table(spark, tables_dir, "downloads"))


def content_mirror_groups(downloads: DataFrame) -> DataFrame:
    """URLs linked, directly or through others, by having served identical content.

    Components of the URL-digest graph over all successful versions; each
    group is named by its smallest URL."""
    versions = with_body_measures(successful(downloads).select("download_id", "url", "content"), ["sha256_hexdigest"])
    edges = versions.select("url", "sha256_hexdigest").distinct()
    labels = connected_components(edges, "url", "sha256_hexdigest")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).cast("long").alias("group_size"))
    return (
        labels.join(sizes, "label")
        .where(F.col("group_size") >= 2)
        .select("url", F.col("label").alias("group_id"), "group_size")
    )


def run_content_mirror_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return content_mirror_groups(table(spark, tables_dir, "downloads"))


# --- approximate summaries ----------------------------------------------------------------

def approx_distinct_words(downloads: DataFrame, index_pages: DataFrame) -> DataFrame:
    """Per site: exact url count and a theta-sketch estimate of its vocabulary."""
    urls = with_site(current_attempts(downloads), index_pages).groupBy("site").agg(F.count(F.lit(1)).cast("long").alias("urls"))
    words = with_site(current_terms(downloads).select("page_id", "word"), index_pages)
    est = words.groupBy("site").agg(approx_distinct("word").alias("est_distinct_words"))
    joined = urls.join(est, urls["site"].eqNullSafe(est["site"]), "left")
    return joined.select(
        urls["site"], "urls", F.coalesce(F.col("est_distinct_words"), F.lit(0)).cast("long").alias("est_distinct_words")
    )


def run_approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_words(table(spark, tables_dir, "downloads"), table(spark, tables_dir, "index_pages"))


QUANTILES = (0.5, 0.9, 0.99)


def approx_file_size_quantiles(downloads: DataFrame, quantiles=QUANTILES) -> DataFrame:
    """Approximate quantiles of current file sizes in bytes, one row per quantile."""
    per_url = current_measures(downloads, ["n_bytes"])
    qs = [float(q) for q in quantiles]
    values = per_url.agg(approx_quantiles("n_bytes", qs).alias("v"))
    pairs = values.select(F.inline(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("v").alias("n_bytes"))))
    return pairs.select(F.col("q").cast("double").alias("q"), F.col("n_bytes").cast("long").alias("n_bytes"))


def run_approx_file_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_file_size_quantiles(table(spark, tables_dir, "downloads"))


def approx_top_words(downloads: DataFrame, k: int = 20) -> DataFrame:
    """Heavy hitters of the current corpus, estimated from summaries that each task keeps of the words it reads.

    Only bodies that the log holds several times are counted exactly first."""
    words = current_words(downloads, broadcastable_attempts(downloads))
    read_once = words.where("copies = 1").select(F.explode_outer("words").alias("word")).where("word IS NOT NULL")
    repeated = count_terms(words.where("copies > 1")).select(F.explode(F.array_repeat("word", F.col("n").cast("int"))).alias("word"))
    cands = heavy_hitters(read_once.unionByName(repeated), k)
    ranked = top_k(cands, [F.col("est_count").desc(), F.col("word").asc()], k)
    return ranked.select("rank", "word", "est_count")


def run_approx_top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_top_words(table(spark, tables_dir, "downloads"))


# --- check statements (DuckDB) --------------------------------------------------------------

CORPUS_SUMMARY_SQL = f"""
WITH cur AS ({CURRENT_SQL}),
w AS (SELECT url, content, {WORDS_SQL} AS ws FROM cur)
SELECT count(*)::BIGINT AS urls, sum(octet_length(content))::BIGINT AS total_bytes,
       sum(length(decode(content)))::BIGINT AS total_chars, sum(len(ws))::BIGINT AS total_words,
       (SELECT count(DISTINCT x) FROM (SELECT unnest(ws) AS x FROM w))::BIGINT AS distinct_words,
       count(*) FILTER (WHERE len(ws) = 0)::BIGINT AS wordless
FROM w
"""

SITE_CORPUS_SUMMARY_SQL = f"""
WITH cur AS ({CURRENT_SQL}),
w AS (SELECT c.url, c.content, p.site, {WORDS_SQL} AS ws FROM cur c LEFT JOIN index_pages p USING (page_id))
SELECT site, count(*)::BIGINT AS urls, sum(octet_length(content))::BIGINT AS total_bytes,
       sum(len(ws))::BIGINT AS total_words, (sum(len(ws)) / count(*))::DOUBLE AS mean_words
FROM w GROUP BY site
"""

CURRENT_TERMS_SQL = f"""
cur AS ({CURRENT_SQL}),
tok AS (SELECT url, unnest({WORDS_SQL}) AS word FROM cur),
terms AS (SELECT url, word, count(*) AS n FROM tok GROUP BY url, word)
"""

DOCUMENT_FREQUENCY_SQL = f"""
WITH {CURRENT_TERMS_SQL}
SELECT word, count(*)::BIGINT AS df, sum(n)::BIGINT AS cf FROM terms GROUP BY word
"""

CORPUS_WORD_FREQUENCIES_SQL = f"""
WITH {CURRENT_TERMS_SQL},
t AS (SELECT word, sum(n)::BIGINT AS occurrences, count(*)::BIGINT AS files FROM terms GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY occurrences DESC, word) AS INTEGER) AS rank, word, occurrences, files
FROM t ORDER BY occurrences DESC, word LIMIT 100
"""

TOP_WORDS_PER_FILE_SQL = f"""
WITH {CURRENT_TERMS_SQL}
SELECT url, CAST(rank AS INTEGER) AS rank, word, n::BIGINT AS n FROM (
  SELECT url, word, n, row_number() OVER (PARTITION BY url ORDER BY n DESC, word) AS rank FROM terms)
WHERE rank <= 5
"""

TFIDF_TOP_TERMS_SQL = f"""
WITH {CURRENT_TERMS_SQL},
len AS (SELECT url, sum(n) AS total FROM terms GROUP BY url),
dfs AS (SELECT word, count(*) AS df FROM terms GROUP BY word),
nd AS (SELECT count(DISTINCT url) AS n_docs FROM terms),
sc AS (SELECT t.url, t.word, (t.n / l.total) * ln((SELECT n_docs FROM nd) / d.df) AS score
       FROM terms t JOIN len l USING (url) JOIN dfs d USING (word))
SELECT url, CAST(rank AS INTEGER) AS rank, word, score FROM (
  SELECT url, word, score, row_number() OVER (PARTITION BY url ORDER BY score DESC, word) AS rank FROM sc)
WHERE rank <= 3
"""

WORD_LENGTH_DISTRIBUTION_SQL = f"""
WITH {CURRENT_TERMS_SQL},
pw AS (SELECT word, sum(n) AS occ FROM terms GROUP BY word)
SELECT CAST(length(word) AS INTEGER) AS length, sum(occ)::BIGINT AS occurrences, count(*)::BIGINT AS distinct_words
FROM pw GROUP BY length(word)
"""

LARGEST_FILES_SQL = f"""
WITH cur AS ({CURRENT_SQL})
SELECT CAST(row_number() OVER (ORDER BY octet_length(content) DESC, url) AS INTEGER) AS rank, url,
       regexp_extract(url, '[^/]*$') AS file_name, octet_length(content)::BIGINT AS n_bytes,
       length(decode(content))::BIGINT AS n_chars
FROM cur ORDER BY octet_length(content) DESC, url LIMIT 20
"""

FILE_SIZE_HISTOGRAM_SQL = f"""
WITH cur AS ({CURRENT_SQL}),
b AS (SELECT octet_length(content) AS n,
             CASE WHEN octet_length(content) = 0 THEN 0 ELSE length(bin(octet_length(content))) END AS bucket
      FROM cur)
SELECT CAST(bucket AS INTEGER) AS bucket, CAST(CASE WHEN bucket = 0 THEN 0 ELSE 2 ** (bucket - 1) END AS BIGINT) AS lower_bytes,
       count(*)::BIGINT AS files, sum(n)::BIGINT AS total_bytes
FROM b GROUP BY bucket
"""

LINE_ENDING_PROFILE_SQL = f"""
WITH cur AS ({CURRENT_SQL}),
d AS (SELECT decode(content) AS t FROM cur),
c AS (SELECT t, strlen(t) - strlen(replace(t, chr(10), '')) AS lf_all,
             (strlen(t) - strlen(replace(t, chr(13) || chr(10), ''))) // 2 AS crlf
      FROM d)
SELECT CASE WHEN lf_all = 0 THEN 'none' WHEN crlf = lf_all THEN 'crlf' WHEN crlf = 0 THEN 'lf' ELSE 'mixed' END AS style,
       ends_with(t, chr(10)) AS final_newline, count(*)::BIGINT AS files
FROM c GROUP BY ALL
"""

DUPLICATE_CONTENT_GROUPS_SQL = f"""
WITH cur AS ({CURRENT_SQL})
SELECT sha256(decode(content)) AS sha256_hexdigest, count(*)::BIGINT AS n_urls, min(octet_length(content))::BIGINT AS n_bytes,
       list_sort(list(url)) AS urls, list_sort(list(DISTINCT regexp_extract(url, '[^/]*$'))) AS file_names
FROM cur GROUP BY sha256(decode(content)) HAVING count(*) >= 2
"""

"""Lines, tokens, term frequencies and the relational form of the file profile."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusmeter.functions import text as T
from corpusmeter.operators.ranking import top_k_per_group


def split_lines(files: DataFrame, text_col: str = "text", keys: list[str] | None = None) -> DataFrame:
    """One row per LF-separated line (``line_no`` 0-based, empty lines kept)."""
    keys = keys or ["file_name"]
    return files.select(*keys, F.posexplode(T.split_lines(text_col)).alias("line_no", "line"))


def tokenize(files: DataFrame, text_col: str = "text", keys: list[str] | None = None, together: bool = False) -> DataFrame:
    """One row per word with its 0-based position; empties never become tokens.

    ``together`` leaves the words of a text in one row, as the array ``words``."""
    keys = keys or ["file_name"]
    if together:
        return files.select(*keys, T.words(text_col).alias("words"))
    # posexplode() would add a filter that splits every text once more; posexplode_outer() does not.
    return files.select(*keys, F.posexplode_outer(T.words(text_col)).alias("pos", "word")).where("word IS NOT NULL")


def drop_empty_tokens(tokens: DataFrame, word_col: str = "word") -> DataFrame:
    """Remove zero-length tokens (for token tables built by other splitters)."""
    return tokens.where(F.col(word_col) != "")


def term_frequencies(tokens: DataFrame, keys: list[str] | None = None, most: int | None = None) -> DataFrame:
    """Occurrences per (key, word), or those of each key's ``most`` most frequent words (ties by word).

    Tokens are rows with a ``word``, or rows with the array ``words`` of a whole
    text.  Arrays are counted row by row, so that a task holds the words of one
    text at a time and nothing is shuffled; texts of equal keys stay apart."""
    keys = keys or ["file_name"]
    if "words" not in tokens.columns:
        counted = tokens.groupBy(*keys, "word").agg(F.count(F.lit(1)).alias("n"))
        return top_k_per_group(counted, keys, [F.col("n").desc(), F.col("word").asc()], most).drop("rank") if most else counted
    # In a sorted array, a word occurs as often as there are places from its first one to that of the next word.
    texts = tokens.select(*keys, F.sort_array("words").alias("words"))
    first = F.transform("words", lambda word, i: F.when(~word.eqNullSafe(F.get("words", i - 1)), i))
    texts = texts.withColumn("firsts", F.array_compact(first))
    n = lambda i, k: F.coalesce(F.get("firsts", k + 1), F.size("words")) - i
    terms = F.transform("firsts", lambda i, k: F.struct(F.get("words", i).alias("word"), n(i, k).cast("long").alias("n")))
    if most:
        ordered = F.sort_array(F.transform(terms, lambda term: F.struct((-term["n"]).alias("minus_n"), term["word"].alias("word"))))
        terms = F.transform(F.slice(ordered, 1, most), lambda term: F.struct(term["word"].alias("word"), (-term["minus_n"]).alias("n")))
    # inline() would add a filter that counts every text once more; inline_outer() does not.
    return texts.select(*keys, F.inline_outer(terms)).where("word IS NOT NULL")


def word_counts(terms: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Total tokens per key, from term frequencies."""
    keys = keys or ["file_name"]
    return terms.groupBy(*keys).agg(F.sum("n").cast("long").alias("word_count"))


def file_vocabulary(tokens: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Distinct (key, word) pairs."""
    keys = keys or ["file_name"]
    return tokens.select(*keys, "word").distinct()


def unique_word_counts(terms: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Distinct tokens per key, from term frequencies (one row per distinct word)."""
    keys = keys or ["file_name"]
    return terms.groupBy(*keys).agg(F.count(F.lit(1)).cast("long").alias("unique_word"))


def join_file_stats(sizes: DataFrame, word_count_df: DataFrame, unique_df: DataFrame, key: str = "file_name") -> DataFrame:
    """Sizes left-joined with both counts: a file without tokens keeps NULL counts."""
    return sizes.join(word_count_df, key, "left").join(unique_df, key, "left")


def join_file_attributes(stats: DataFrame, hashes: DataFrame, key: str = "file_name") -> DataFrame:
    """Add ``today_date`` and ``file_number`` from the digest table (not the digest)."""
    return stats.join(hashes.select(key, "today_date", "file_number"), key, "left")

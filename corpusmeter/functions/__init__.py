"""Column expressions. Every function takes and returns ``pyspark.sql.Column``
objects and stays inside Spark's JVM expressions, except ``anchor_hrefs``,
which runs the standard library's HTML parser in an Arrow-batched UDF."""

from corpusmeter.functions.text import (
    decode_utf8,
    is_valid_utf8,
    words,
    word_count,
    unique_word_count,
    char_length,
    byte_length,
    content_sha256,
    split_lines,
    count_substring,
    replacement_count,
    non_ascii_count,
    has_bom,
    line_ending_style,
    ends_with_lf,
    size_bucket,
    bucket_lower_bound,
)
from corpusmeter.functions.names import (
    base_name,
    file_number,
    url_host,
    rewrite_url,
    corpus_path_segments,
    is_visible_corpus_path,
    page_key,
)
from corpusmeter.functions.dates import date_in_zone, run_date
from corpusmeter.functions.html import anchor_hrefs

__all__ = [
    "decode_utf8", "is_valid_utf8", "words", "word_count", "unique_word_count",
    "char_length", "byte_length", "content_sha256", "split_lines", "count_substring",
    "replacement_count", "non_ascii_count", "has_bom", "line_ending_style",
    "ends_with_lf", "size_bucket", "bucket_lower_bound", "base_name", "file_number",
    "url_host", "rewrite_url", "corpus_path_segments", "is_visible_corpus_path",
    "page_key", "date_in_zone", "run_date", "anchor_hrefs",
]

"""Text measures over file bodies.

A body arrives as bytes (``binary``).  It is decoded as UTF-8 with every
invalid sequence replaced by U+FFFD under the maximal-subpart rule, which is
what ``make_valid_utf8`` does; the result then feeds the character count, the
word split and the digest.  Words are separated by the space character and
LF only: tab, CR, no-break space, a BOM, case and punctuation all stay inside
a word.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two characters that separate words.
WORD_SEPARATORS = "[ \n]"
REPLACEMENT_CHAR = "\ufffd"
BOM = "\ufeff"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def raw_string(content) -> Column:
    """The body's bytes viewed as a string without any repair (byte-level work only)."""
    return _col(content).cast("string")


def decode_utf8(content) -> Column:
    """Decode a binary body as UTF-8, replacing each invalid sequence with U+FFFD."""
    return F.make_valid_utf8(raw_string(content))


def is_valid_utf8(content) -> Column:
    """True when the body's bytes are valid UTF-8."""
    return F.is_valid_utf8(raw_string(content))


def words(text) -> Column:
    """Words of a text: split on space and LF, empty pieces dropped."""
    return F.array_remove(F.split(_col(text), WORD_SEPARATORS, -1), "")


def word_count(word_array) -> Column:
    """Number of words, NULL (not 0) when there are none."""
    return F.nullif(F.array_size(_col(word_array)), F.lit(0)).cast("long")


def unique_word_count(word_array) -> Column:
    """Number of distinct words, NULL (not 0) when there are none."""
    return F.nullif(F.array_size(F.array_distinct(_col(word_array))), F.lit(0)).cast("long")


def char_length(text) -> Column:
    """Length in Unicode code points."""
    return F.length(_col(text)).cast("long")


def byte_length(content) -> Column:
    """Length in bytes."""
    return F.octet_length(_col(content)).cast("long")


def content_sha256(text) -> Column:
    """Lowercase hex SHA-256 of the UTF-8 encoding of a (valid) text."""
    return F.sha2(_col(text), 256)


def split_lines(text) -> Column:
    """LF-separated lines, empty lines kept; an empty text is one empty line."""
    t = _col(text)
    return F.when(t == "", F.array(F.lit(""))).otherwise(F.split(t, "\n", -1))


def count_substring(s, needle: str) -> Column:
    """Non-overlapping occurrences of ``needle``, counted on bytes."""
    s = _col(s)
    removed = F.replace(s, F.lit(needle), F.lit(""))
    width = len(needle.encode("utf-8"))
    return ((F.octet_length(s) - F.octet_length(removed)) / F.lit(width)).cast("long")


def replacement_count(content) -> Column:
    """Invalid sequences replaced while decoding.

    U+FFFD characters in the decoded text minus the ones the raw bytes already
    spelled out validly (EF BF BD can never be part of another sequence)."""
    return count_substring(decode_utf8(content), REPLACEMENT_CHAR) - count_substring(
        raw_string(content), REPLACEMENT_CHAR
    )


def non_ascii_count(text) -> Column:
    """Code points above U+007F."""
    return F.length(F.regexp_replace(_col(text), "[\\x00-\\x7F]", "")).cast("long")


def has_bom(content) -> Column:
    """True when the bytes start with EF BB BF."""
    return F.startswith(raw_string(content), F.lit(BOM))


def ends_with_lf(content) -> Column:
    """True when the last byte is LF."""
    return F.endswith(raw_string(content), F.lit("\n"))


def line_ending_style(content) -> Column:
    """'none' without LF, 'crlf' if every LF follows a CR, 'lf' if none does, else 'mixed'."""
    raw = raw_string(content)
    lf_all = count_substring(raw, "\n")
    crlf = count_substring(raw, "\r\n")
    return (
        F.when(lf_all == 0, F.lit("none"))
        .when(crlf == lf_all, F.lit("crlf"))
        .when(crlf == 0, F.lit("lf"))
        .otherwise(F.lit("mixed"))
    )


def size_bucket(n_bytes) -> Column:
    """Power-of-two bucket: 0 for 0 bytes, else the bit length of the size."""
    n = _col(n_bytes)
    return F.when(n == 0, F.lit(0)).otherwise(F.length(F.bin(n))).cast("int")


def bucket_lower_bound(bucket) -> Column:
    """Smallest size in a bucket: 0 for bucket 0, else 2^(bucket-1)."""
    b = _col(bucket)
    return F.when(b == 0, F.lit(0)).otherwise(F.pow(F.lit(2), b - 1)).cast("long")

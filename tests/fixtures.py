"""Small hand-made inputs that hold the edge cases the generated tables lack.

All values are made up for the tests."""

import datetime as dt

from pyspark.sql import types as T

# (file_name, content bytes, file_size, word_count, unique_word, digest prefix)
CORPUS = [
    ("f_0.txt", b"a b a\n", 6, 3, 2, "3ca1ed300c701d9f"),
    ("f_1.txt", b"", 0, None, None, "e3b0c44298fc1c14"),
    ("f_2.txt", b" \n \n", 4, None, None, "402da4330a8ac77d"),
    ("f_3.txt", b"a\tb  c", 6, 2, 2, "d07d7fe6416b74e4"),
    ("f_4.txt", b"a\r\na\r\n\r\na", 9, 4, 3, "0f2178fe57d840fb"),
    ("f_5.txt", b"The the the,", 12, 3, 3, "cdf964d49fa91f4a"),
    ("f_6.txt", b"\xc3\xa9 \xf0\x9f\x98\x80", 3, 2, 2, "e02a2dea95a65290"),
    ("f_7.txt", b"a\xffb", 3, 1, 1, "05087813392efc16"),
    ("f_8.txt", b"\xef\xbb\xbfa a", 4, 2, 2, "370d82966e2b31a2"),
    ("f_9.txt", b"a\xc2\xa0b", 3, 1, 1, "9507017c6d887511"),
    ("f_10.txt", b"a b a\n", 6, 3, 2, "3ca1ed300c701d9f"),
    ("my file+11.txt", b"x", 1, 1, 1, "2d711642b726b044"),
]

# (file_name, expected file_number) in expected order
FILE_NAMES = [
    ("f_99999999999.txt", None),
    ("notes.txt", None),
    ("v2_part10.txt", 2),
    ("f_-3.txt", 3),
    ("f_007.txt", 7),
]

# Anchor fragments of one index page and the raw URL each should give
# (None: no link kept).
LINK_FRAGMENTS = [
    ('<a href="/o/r/blob/m/f_0.txt">', "https://raw.test/o/r/m/f_0.txt"),
    ('<a href="/o/r/blob/dev/f_0.txt">', "https://raw.test/o/r/dev/f_0.txt"),
    ('<a href="/o/r/blob/m/F.TXT">', None),
    ('<a href="/o/r/blob/m/f_1.txt?raw=1">', None),
    ('<a href="/o/blobs/f_2.txt">', "https://raw.test/os/f_2.txt"),
    ('<a href="https://x.test/f_3.txt">', "https://raw.testhttps://x.test/f_3.txt"),
    ("<A HREF='/a.txt'>", "https://raw.test/a.txt"),
    ("<a href=/b.txt>", "https://raw.test/b.txt"),
    ('<a href="/c&amp;d.txt">', "https://raw.test/c&d.txt"),
    ('<a href="/1.txt" href="/2.txt">', "https://raw.test/2.txt"),
    ('<!-- <a href="/no.txt"> -->', None),
    ("<script>'<a href=\"/no2.txt\">'</script>", None),
    ('<a name="x">', None),
]

DOWNLOADS_SCHEMA = T.StructType([
    T.StructField("download_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("error", T.StringType()),
    T.StructField("content", T.BinaryType()),
])

T0 = dt.datetime(2026, 1, 1, 0, 0, 0)


def corpus_downloads(spark, repeat_first: bool = True):
    """The corpus as download-log rows (one run, status 200), with one copied row."""
    rows = []
    for i, (name, content, *_rest) in enumerate(CORPUS):
        rows.append((100 + i, 1, 10, f"https://raw.test/o/r/{name}", T0 + dt.timedelta(minutes=i), 200, None, content))
    if repeat_first:
        rows.append(rows[0])
    return spark.createDataFrame(rows, DOWNLOADS_SCHEMA)

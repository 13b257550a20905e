"""Names, paths and URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CORPUS_ROOT = "/srv/corpus/"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def base_name(path) -> Column:
    """Text after the last '/' of a path or URL (the whole value when there is none)."""
    return F.substring_index(_col(path), "/", -1)


def file_number(name) -> Column:
    """First run of ASCII digits as a 32-bit int, sign ignored; NULL if none or overflowing."""
    return F.regexp_extract(_col(name), "([0-9]+)", 1).try_cast("int")


def url_host(url) -> Column:
    """Text between the first '://' and the next '/' (the whole remainder if no '/')."""
    rest = F.substring_index(F.split(_col(url), "://", 2).getItem(1), "/", 1)
    return F.when(F.instr(_col(url), "://") > 0, rest)


def rewrite_url(href, prefix, remove: str = "/blob") -> Column:
    """Prefix a link, then delete every occurrence of ``remove``.

    Plain string work, no URL resolution: an absolute href still gets the
    prefix and '/blobs' becomes 's'.  ``prefix`` may be a string or Column."""
    p = F.lit(prefix) if isinstance(prefix, str) else prefix
    joined = F.concat(p, _col(href))
    return F.replace(joined, F.lit(remove), F.lit("")) if remove else joined


def corpus_path_segments(path, root: str = CORPUS_ROOT) -> Column:
    """Path segments below the corpus root, as an array."""
    p = _col(path)
    rel = F.when(F.startswith(p, F.lit(root)), F.substring(p, len(root) + 1, 1 << 30)).otherwise(p)
    return F.split(rel, "/", -1)


def is_visible_corpus_path(path, root: str = CORPUS_ROOT) -> Column:
    """False when any segment below the root starts with '_' or '.' (hidden or partial)."""
    return ~F.exists(
        corpus_path_segments(path, root), lambda s: F.startswith(s, F.lit("_")) | F.startswith(s, F.lit("."))
    )


def page_key(url) -> Column:
    """Index page URL with any '?' suffix and a trailing '/' removed."""
    no_query = F.substring_index(_col(url), "?", 1)
    return F.regexp_replace(no_query, "/$", "")

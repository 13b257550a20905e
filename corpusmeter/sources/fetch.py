"""Fetch URLs on the executors.

``fetch_urls`` turns a table of URLs into a table of bytes.  Each Spark task
fetches its share of rows with a small thread pool, so the partition count
and ``threads_per_task`` together bound the number of concurrent requests.
Fetching is a side effect that Spark repeats on retries and on every action:
write the result to a table once and profile that table.

``fetch_urls`` returns each body as one value, which holds at most 2 GiB;
``fetch_parts`` returns bodies of any size in numbered parts.
"""

from __future__ import annotations

import datetime as _dt
import urllib.error
import urllib.request
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

import sys
from pyspark import cloudpickle

# Executors need not have this package installed: the Python functions of
# this module travel with each task instead of being imported there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FETCH_SCHEMA = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("content", T.BinaryType()),
    T.StructField("error", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

DEFAULT_SCHEMES = ("http", "https")
CHUNK_BYTES = 1 << 20


def _fetch_one(url, timeout, schemes, max_bytes):
    now = _dt.datetime.now(_dt.timezone.utc)
    if url is None:
        return None, None, "no url", now
    scheme = url.split(":", 1)[0].lower() if ":" in url else ""
    if scheme not in schemes:
        return None, None, f"scheme not allowed: {scheme or '(none)'}", now
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            status = getattr(resp, "status", None) or 200
            chunks, total = [], 0
            while True:
                chunk = resp.read(CHUNK_BYTES)
                if not chunk:
                    break
                chunks.append(chunk)
                total += len(chunk)
                if max_bytes is not None and total > max_bytes:
                    return status, None, f"body larger than {max_bytes} bytes", now
            return int(status), b"".join(chunks), None, now
    except urllib.error.HTTPError as e:
        # An error page is still a response: keep its body, as a downloader would.
        try:
            body = e.read()
        except Exception:
            body = None
        return int(e.code), body, None, now
    except Exception as e:
        reason = getattr(e, "reason", None)
        return None, None, str(reason if reason is not None else e) or type(e).__name__, now


def fetch_urls(
    urls: DataFrame,
    url_col: str = "url",
    partitions: int | None = None,
    timeout: float = 30.0,
    threads_per_task: int = 8,
    allowed_schemes=DEFAULT_SCHEMES,
    max_bytes: int | None = 1 << 31,
) -> DataFrame:
    """Fetch every URL of ``urls`` on the executors.

    Returns ``url, http_status, content, error, fetched_at`` plus the other
    input columns.  A failure gives NULL ``content`` and an ``error`` text;
    HTTP error pages keep their status and body.  A task holds the bodies of
    ``threads_per_task`` URLs at a time.  Only ``http`` and ``https``
    are allowed unless ``allowed_schemes`` says otherwise (``file`` is for
    tests), because the URLs come from page content."""
    schemes = tuple(s.lower() for s in allowed_schemes)
    extra = [f for f in urls.schema.fields if f.name != url_col and f.name not in FETCH_SCHEMA.names]
    out_schema = T.StructType(list(FETCH_SCHEMA.fields) + extra)
    extra_names = [f.name for f in extra]
    src = urls.withColumnRenamed(url_col, "url") if url_col != "url" else urls
    if partitions:
        src = src.repartition(partitions)

    threads = max(1, threads_per_task)

    def run(batches):
        with ThreadPoolExecutor(max_workers=threads) as pool:
            for pdf in (batch.iloc[at : at + threads] for batch in batches for at in range(0, len(batch), threads)):
                results = list(pool.map(lambda u: _fetch_one(u, timeout, schemes, max_bytes), pdf["url"]))
                out = pd.DataFrame({
                    "url": pdf["url"],
                    "http_status": pd.Series([r[0] for r in results], dtype="Int32", index=pdf.index),
                    "content": pd.Series([r[1] for r in results], dtype=object, index=pdf.index),
                    "error": pd.Series([r[2] for r in results], dtype=object, index=pdf.index),
                    "fetched_at": pd.Series(pd.to_datetime([r[3] for r in results], utc=True), index=pdf.index),
                })
                for name in extra_names:
                    out[name] = pdf[name].values
                yield out

    return src.mapInPandas(run, schema=out_schema)


PARTS_SCHEMA = "url string, http_status int, part long, content binary, error string, fetched_at timestamp"


def _open(url, timeout):
    try:
        return urllib.request.urlopen(url, timeout=timeout)
    except urllib.error.HTTPError as page:  # an error page is still a response
        return page


def _parts_of(url, timeout, schemes, part_bytes):
    """The rows of one URL, each as soon as its part has arrived."""
    now, status = _dt.datetime.now(_dt.timezone.utc), None
    try:
        scheme = url.split(":", 1)[0].lower() if ":" in url else ""
        if scheme not in schemes:
            raise ValueError(f"scheme not allowed: {scheme or '(none)'}")
        with _open(url, timeout) as response:
            status, part = int(getattr(response, "status", None) or 200), 0
            while True:
                pieces, missing = [], part_bytes
                while missing and (piece := response.read(missing)):
                    pieces.append(piece)
                    missing -= len(piece)
                if pieces or not part:
                    yield url, status, part, b"".join(pieces), None, now
                if missing:
                    return
                part += 1
    except Exception as error:
        yield url, status, None, None, str(getattr(error, "reason", None) or error) or type(error).__name__, now


def fetch_parts(
    urls: DataFrame,
    part_bytes: int = 1 << 20,
    url_col: str = "url",
    partitions: int | None = None,
    timeout: float = 30.0,
    allowed_schemes=DEFAULT_SCHEMES,
) -> DataFrame:
    """Fetch every URL of ``urls`` in parts of ``part_bytes`` bytes, numbered from 0, so that a body may have any size.

    Returns ``url, http_status, part, content, error, fetched_at``.  An empty
    body has one empty part.  If a URL fails, also half-way, it has a row with an
    ``error`` and without a part; ``whole_files`` leaves such URLs out.  NULL URLs
    are skipped.  A task holds one part at a time and fetches its URLs one after
    another, so ``partitions`` bounds the number of concurrent requests."""
    schemes = tuple(s.lower() for s in allowed_schemes)
    src = urls.select(F.col(url_col).alias("url")).where("url IS NOT NULL").distinct()
    if partitions:
        src = src.repartition(partitions)
    names = [field.split()[0] for field in PARTS_SCHEMA.split(", ")]

    def run(batches):
        for batch in batches:
            for url in batch["url"]:
                for row in _parts_of(url, timeout, schemes, part_bytes):
                    yield pd.DataFrame([row], columns=names).astype({"http_status": "Int32", "part": "Int64"})

    return src.mapInPandas(run, schema=PARTS_SCHEMA)


def whole_files(parts: DataFrame) -> DataFrame:
    """The parts of the URLs that arrived whole; ``parts`` is the written table of ``fetch_parts``."""
    failed = parts.where("error IS NOT NULL").select("url").distinct()
    return parts.join(failed, "url", "left_anti").select("url", "http_status", "part", "content")

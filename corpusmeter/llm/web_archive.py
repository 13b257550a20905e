"""Web captures as WARC records: write archives, read them back, assemble captures.

A page becomes a response record, or a revisit record if another page has the
same payload, with a request and a metadata record that name it in
``WARC-Concurrent-To``.  Reading yields one row per record; joins through that
field put each capture together again as one nested row.  A revisit is resolved
through its payload digest.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusmeter.operators.skew import cut, join_groups
from corpusmeter.session import new_work_dir
from corpusmeter.sources.tables import read_table

END_OF_RECORD = "\r\n\r\n"
RECORDS_PER_FILE = 5000
BATCH_BYTES = 8 << 20
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
RECORD = "record_id string, type string, concurrent_to string, target_uri string, digest string, length long, fields string, payload binary"


def base32_sha1(value: Column) -> Column:
    """The SHA-1 of a string in upper-case base32; five hexadecimal digits make four characters."""
    code = F.sha1(value)
    out = []
    for i in range(8):
        part = F.conv(F.substr(code, F.lit(5 * i + 1), F.lit(5)), 16, 10).cast("int")
        out += [F.substr(F.lit(BASE32), F.shiftright(part, 15 - 5 * k).bitwiseAND(F.lit(31)) + 1, F.lit(1)) for k in range(4)]
    return F.concat(*out)


def _record(kind: Column, record_id: Column, concurrent_to: Column | None, uri: Column, content_type: str, body: Column, extra: Column | None = None) -> Column:
    lines = [F.lit("WARC/1.0"), F.concat(F.lit("WARC-Type: "), kind), F.concat(F.lit("WARC-Record-ID: <urn:uuid:"), record_id, F.lit(">")),
             F.concat(F.lit("WARC-Date: "), F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
             F.concat(F.lit("WARC-Target-URI: "), uri), F.lit(f"Content-Type: {content_type}"),
             F.concat(F.lit("Content-Length: "), F.octet_length(body).cast("string"))]
    if concurrent_to is not None:
        lines.append(F.concat(F.lit("WARC-Concurrent-To: <urn:uuid:"), concurrent_to, F.lit(">")))
    if extra is not None:
        lines.append(extra)
    return F.concat(F.concat_ws("\r\n", *lines), F.lit(END_OF_RECORD), body)


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url: str = "url", payload: str = "html", least_bytes: int = 0) -> None:
    """Write compressed archives of all pages to a new folder.

    Of pages with equal payloads of ``least_bytes`` or more, the one with the
    largest id is the response.  A null payload is empty, a null URL too; line
    breaks in a URL are escaped.  Repeated rows make a capture each."""
    body = F.coalesce(F.col(payload), F.lit(""))
    pages = pages.select(F.col(id_col).cast("string").alias("id"), F.col(id_col).alias("key"), body.alias("body"), base32_sha1(body).alias("digest"),
                         F.regexp_replace(F.regexp_replace(F.coalesce(F.col(url), F.lit("")), "\r", "%0D"), "\n", "%0A").alias("uri"))
    groups = cut(pages.groupBy("digest").agg(F.max("key").alias("last"), F.count(F.lit(1)).alias("n")))
    captures = join_groups(pages, groups, "digest", "n")
    first = F.col("key").eqNullSafe(F.col("last")) | (F.octet_length("body") < least_bytes)
    captures = captures.withColumns({"kind": F.when(first, "response").otherwise("revisit"), "capture": F.expr("uuid()"), "request": F.expr("uuid()"), "about": F.expr("uuid()")})
    response = _record(F.col("kind"), F.col("capture"), None, F.col("uri"), "text/html", F.when(F.col("kind") == "response", F.col("body")).otherwise(""),
                       F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")))
    request = _record(F.lit("request"), F.col("request"), F.col("capture"), F.col("uri"), "text/plain", F.concat(F.lit("GET "), F.col("uri")))
    about = _record(F.lit("metadata"), F.col("about"), F.col("capture"), F.col("uri"), "application/warc-fields", F.concat(F.lit("page-id: "), F.coalesce("id", F.lit(""))))
    captures.select(F.explode(F.array(response, request, about)).alias("value")).write.option("lineSep", END_OF_RECORD).option(
        "compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def parse_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and body of each record of an archive."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not the start of a WARC record: {line[:60]!r}")
        fields = {}
        while (line := stream.readline()) not in (b"\r\n", b""):
            name, _, value = line.decode("utf-8").rstrip("\r\n").partition(":")
            fields[name.lower()] = value.strip()
        length = int(fields["content-length"])
        body = stream.read(length)
        if len(body) < length or stream.read(4) != END_OF_RECORD.encode():
            raise ValueError("a WARC record ends too early")
        yield fields, body


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """One row per record; ``digest`` and ``length`` are those of the payload as read."""

    def read(batches):
        rows, size = [], 0
        for batch in batches:
            for content in batch.column(0):
                for fields, body in parse_records(io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(content.as_py())))):
                    kind = fields["warc-type"]
                    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
                    if kind == "response":
                        digest = base64.b32encode(hashlib.sha1(body).digest()).decode()
                    text = body.decode("utf-8") if kind == "metadata" else None
                    payload = body if with_payload and kind == "response" else None
                    rows.append((fields["warc-record-id"], kind, fields.get("warc-concurrent-to"), fields.get("warc-target-uri"), digest, len(body), text, payload))
                    size += 500 + len(payload or b"")
                    if size > BATCH_BYTES:
                        yield batch_of(rows)
                        rows, size = [], 0
        if rows:
            yield batch_of(rows)

    def batch_of(rows):
        names = [f.split()[0] for f in RECORD.split(", ")]
        kinds = [pa.string()] * 5 + [pa.int64(), pa.string(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return files.select("content").mapInArrow(read, RECORD)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: ``capture``, its ``request`` and its ``metadata`` record (null if missing)."""
    whole = F.struct(*[c for c in records.columns])
    captures = records.where(F.col("type").isin("response", "revisit")).select(F.col("record_id").alias("_id"), whole.alias("capture"))
    for name in ("request", "metadata"):
        other = records.where(F.col("type") == name).groupBy(F.col("concurrent_to").alias("_id")).agg(F.min_by(F.struct(*[c for c in records.columns if c != "payload"]), "record_id").alias(name))
        captures = captures.join(other, "_id", "left")
    return captures.drop("_id")


def run_archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and tell what became of each page."""
    path = new_work_dir(spark, "archives")
    write_archives(read_table(spark, tables_dir, "pages"), path)
    captures = assemble_captures(cut(read_archives(spark, path, with_payload=False)))
    page = F.regexp_extract("metadata.fields", "page-id: (.*)", 1).try_cast("long")
    rows = cut(captures.select(page.alias("page_id"), F.col("capture.digest").alias("payload_digest"), F.col("capture.type").alias("record_type"), F.col("capture.length").alias("length")))
    responses = cut(rows.groupBy("payload_digest").agg(
        F.max(F.when(F.col("record_type") == "response", F.col("page_id"))).alias("response"),
        F.max(F.when(F.col("record_type") == "response", F.col("length"))).alias("payload_bytes"), F.count(F.lit(1)).alias("n")))
    return join_groups(rows, responses, "payload_digest", "n").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", F.when(F.col("record_type") == "revisit", F.col("response")).alias("refers_to"))

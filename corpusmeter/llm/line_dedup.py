"""Drop lines that many documents repeat, such as menus, notices and licence texts.

Lines are compared without white space at their ends and with A-Z in lower
case.  Each line is hashed once into a narrow table; the documents that hold a
hash are counted there, and only the positions of lines to drop are joined back
to the texts, which are then put together again without them.  Everything runs
in DataFrame expressions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusmeter.operators.skew import cut, join_groups
from corpusmeter.sources.tables import read_table

WHITE_SPACE = " \t\n\x0b\x0c\r"
LEAST_LENGTH = 20  # code points; shorter lines are never dropped
LEAST_DOCUMENTS = 3


def folded(line: Column) -> Column:
    """A-Z, and no other letters, in lower case.  Plain ASCII, told by its length in bytes, takes the faster function."""
    return F.when(F.octet_length(line) == F.length(line), F.lower(line)).otherwise(
        F.translate(line, string.ascii_uppercase, string.ascii_lowercase))


def _lines(text: str) -> Column:
    return F.split(F.coalesce(F.col(text), F.lit("")), "\n", -1)


def _without(lines: Column, dropped: Column) -> Column:
    """``lines`` without those at the sorted positions ``dropped``: the runs between them, in order."""
    def run(i: Column) -> Column:
        start = F.when(i == 0, 0).otherwise(F.get(dropped, i - 1) + 1)
        return F.slice(lines, start + 1, F.coalesce(F.get(dropped, i), F.size(lines)) - start)

    return F.flatten(F.transform(F.sequence(F.lit(0), F.size(dropped)), run))


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text: str = "text",
                   least_length: int = LEAST_LENGTH, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """``(_id, _text, _dropped)``: by id and hash of the text, the sorted positions of the lines to drop."""
    rows = docs.select(F.col(id_col).alias("_id"), F.xxhash64(text).alias("_text"), F.posexplode(_lines(text)).alias("_at", "_line"))
    rows = rows.withColumn("_line", F.btrim("_line", F.lit(WHITE_SPACE))).where(F.length("_line") >= least_length)
    rows = rows.withColumn("_line", folded(F.col("_line")))
    key = F.struct(F.xxhash64("_line").alias("a"), F.xxhash64(F.lit(1), "_line").alias("b"))
    rows = cut(rows.select("_id", "_text", "_at", key.alias("_key")))
    in_document = rows.groupBy("_key", "_id", "_text").agg(F.count(F.lit(1)).alias("_n"))
    groups = in_document.groupBy("_key").agg(F.count(F.lit(1)).alias("_documents"), F.sum("_n").alias("_n"), F.max("_id").alias("_keep"))
    groups = cut(groups.where(F.col("_documents") >= least_documents).drop("_documents"))
    dropped = join_groups(rows, groups, "_key", "_n").where(~F.col("_id").eqNullSafe(F.col("_keep")))
    return dropped.groupBy("_id", "_text").agg(F.array_sort(F.collect_set("_at")).alias("_dropped"))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text: str = "text", prefix: str = "lines", **limits: int) -> DataFrame:
    """``docs`` with the repeated lines taken out of ``text``; ``lines_total`` and ``lines_dropped`` count them.

    A line of at least ``least_length`` code points that at least
    ``least_documents`` documents hold stays only in the one with the largest
    id, there as often as it occurs.  Lines that stay are unchanged.  A null or
    empty text is one empty line and comes back empty.  Repeated rows are one
    document.  If only rows without an id hold a line, it stays in all of them.
    ``prefix`` names the new columns; choose one that no column of ``docs``
    has.  Names that start with an underscore are reserved."""
    found = cut(repeated_lines(docs, id_col, text, **limits))
    rows = docs.withColumns({"_hash": F.xxhash64(text), "_all": _lines(text)})
    rows = rows.join(found, F.col(id_col).eqNullSafe(F.col("_id")) & (F.col("_hash") == F.col("_text")), "left")
    kept = F.when(F.col("_dropped").isNull(), F.coalesce(F.col(text), F.lit(""))).otherwise(
        F.array_join(_without(F.col("_all"), F.col("_dropped")), "\n"))
    made = {f"{prefix}_total": F.size("_all").cast("long"), f"{prefix}_dropped": F.coalesce(F.size("_dropped"), F.lit(0)).cast("long")}
    return rows.withColumns({**made, text: kept}).select(*docs.columns, *made)


def run_drop_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many lines it has and loses, and the digest of what stays."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select(
        "doc_id", F.col("lines_total").alias("n_lines"), F.col("lines_dropped").alias("n_dropped"), F.sha2("text", 256).alias("kept_sha256"))

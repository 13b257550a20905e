"""File-system sources: whole text files and recursive folder listings.

Folders are listed by Spark tasks, level by level, and files are read by the
tasks that need them, so no list of paths is held by the driver.
"""

from __future__ import annotations

import re
import sys
from functools import reduce

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusmeter.functions.names import base_name
from corpusmeter.functions.text import decode_utf8
from corpusmeter.operators.skew import cut

# Executors need not have this package installed: the Python functions of
# this module travel with each task instead of being imported there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ENTRY = "path string, is_dir boolean, size_bytes long"
TASK_BYTES = 128 << 20
WILDCARD = re.compile(r"[*?\[{]")


def _file_system(uri: str) -> tuple[fs.FileSystem, str]:
    local = re.match(r"file:(?://)?(?=/)", uri)
    return (fs.LocalFileSystem(), uri[local.end() :]) if local else fs.FileSystem.from_uri(uri)


def _glob_pattern(glob: str) -> str:
    """A regular expression for ``*``, ``?``, ``[...]`` and ``{a,b}``; none of them but the last spans a ``/``."""
    parts = {"*": "[^/]*", "?": "[^/]", "{": "(?:", "}": ")", ",": "|"}
    out, depth = "", 0
    for token in re.findall(r"\[[^\]]*\]|.", glob, re.DOTALL):
        depth += (token == "{") - (token == "}")
        if len(token) > 1:
            out += "[" + token[1:-1].replace("\\", "\\\\").replace("!", "^", 1) + "]"
        else:
            out += parts[token] if token in parts and (token != "," or depth) else re.escape(token)
    return f"^{out}$"


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Recursive listing: ``path``, base ``file_name`` and ``size_bytes``; a file path lists itself.

    ``path`` may end in a pattern with ``*``, ``?``, ``[...]`` or ``{a,b}``, which must
    match the whole path of a file.  Files and folders below ``path`` whose names start
    with '_' or '.' are skipped, as Spark's file sources do.  A missing path is an error."""
    wild = WILDCARD.search(path)
    root = path[: wild.start()].rpartition("/")[0] if wild else path
    system, top = _file_system(root)
    start = system.get_file_info([top])[0]
    if start.type == fs.FileType.NotFound:
        raise FileNotFoundError(root)
    before = root.removesuffix(top) if ":" in root.split("/")[0] else "file:"
    before = "file:" if before.startswith("file:") else before

    def list_level(batches):
        own, _ = _file_system(root)
        for batch in batches:
            for folder in batch.column(0).to_pylist():
                found = [x for x in own.get_file_info(fs.FileSelector(folder)) if x.base_name[:1] not in ("_", ".")]
                for at in range(0, len(found), 10_000):
                    part = found[at : at + 10_000]
                    yield pa.RecordBatch.from_arrays([pa.array([x.path for x in part], pa.string()), pa.array([x.type == fs.FileType.Directory for x in part]),
                                                      pa.array([x.size for x in part], pa.int64())], ["path", "is_dir", "size_bytes"])

    is_dir = start.type == fs.FileType.Directory
    level = spark.createDataFrame([(top, is_dir, start.size)], ENTRY)
    levels = [level.where("NOT is_dir")]
    while is_dir:
        folders = level.where("is_dir").select("path")
        level = cut(folders.repartition("path").mapInArrow(list_level, ENTRY))
        levels.append(level.where("NOT is_dir"))
        is_dir = not level.where("is_dir").isEmpty()
    files = reduce(DataFrame.unionByName, levels).select(F.concat(F.lit(before), "path").alias("path"), base_name("path").alias("file_name"), "size_bytes")
    return files.where(F.col("path").rlike(_glob_pattern(before + top + path[len(root) :]))) if wild else files


def read_text_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per file that ``list_files`` finds: ``path``, base ``file_name`` and full ``text``.

    Text is decoded as UTF-8 with invalid sequences replaced.  Empty files have
    an empty text.  Compressed files, told by their extension, are decompressed."""
    files = list_files(spark, path)
    n, size = files.agg(F.count(F.lit(1)), F.coalesce(F.sum("size_bytes"), F.lit(0))).first()
    tasks = max(1, min(n, max(size // TASK_BYTES, spark.sparkContext.defaultParallelism)))

    def read(batches):
        for batch in batches:
            for at, name in enumerate(batch.column(0).to_pylist()):
                system, inner = _file_system(name)
                with system.open_input_stream(inner, compression="detect") as stream:
                    yield pa.RecordBatch.from_arrays([*batch.slice(at, 1).columns, pa.array([stream.read()], pa.binary())], ["path", "file_name", "content"])

    read_files = files.select("path", "file_name").repartition(tasks).mapInArrow(read, "path string, file_name string, content binary")
    return read_files.select("path", "file_name", decode_utf8("content").alias("text"))

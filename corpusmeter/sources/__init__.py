"""Readers and writers."""

from corpusmeter.sources.tables import read_table, read_parquet, TABLE_NAMES
from corpusmeter.sources.files import read_text_files, list_files
from corpusmeter.sources.fetch import fetch_urls, FETCH_SCHEMA
from corpusmeter.sources.sinks import (
    write_parquet,
    write_ordered_parquet,
    write_sorted_parquet,
    write_partitioned,
)

__all__ = [
    "read_table", "read_parquet", "TABLE_NAMES", "read_text_files", "list_files",
    "fetch_urls", "FETCH_SCHEMA", "write_parquet", "write_ordered_parquet",
    "write_sorted_parquet", "write_partitioned",
]

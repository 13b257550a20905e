"""Links and listed files of HTML pages, read with the standard library's parser.

Rules (those of an HTML tokenizer): anchors inside comments or inside
``<script>``/``<style>`` contents are not tags; tag and attribute names ignore
case; values may be double-, single- or unquoted; character references are
decoded; when ``href`` repeats in a tag the last value counts; anchors without
``href`` are skipped.  A bare ``href`` attribute counts as an empty value.

A listed file is a link in a table row that also has a cell of class ``size``.
A row ends where the next one starts, so tables within a row are not nested.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

import sys
from pyspark import cloudpickle

# Executors need not have this package installed: the Python functions of
# this module travel with each task instead of being imported there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class _AnchorCollector(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.hrefs: list[str] = []

    def handle_starttag(self, tag, attrs):
        if tag != "a":
            return
        href = None
        for name, value in attrs:
            if name == "href":
                href = "" if value is None else value
        if href is not None:
            self.hrefs.append(href)


def parse_hrefs(html: str | None) -> list[str] | None:
    """Hrefs of the <a> tags of one page, in page order."""
    if html is None:
        return None
    parser = _AnchorCollector()
    parser.feed(html)
    parser.close()
    return parser.hrefs


@F.pandas_udf(T.ArrayType(T.StringType()))
def _anchor_hrefs_udf(html: pd.Series) -> pd.Series:
    return html.map(parse_hrefs)


def anchor_hrefs(html) -> Column:
    """Array of anchor hrefs in page order (NULL for NULL html)."""
    return _anchor_hrefs_udf(F.col(html) if isinstance(html, str) else html)


LISTED_SIZE = re.compile(r"\s*([0-9]+(?:\.[0-9]+)?)\s*KB\s*")


class _ListingCollector(_AnchorCollector):
    def __init__(self):
        super().__init__()
        self.files: list[tuple[str, float]] = []
        self.row_start, self.in_row, self.cell, self.size = 0, False, None, None

    def handle_starttag(self, tag, attrs):
        super().handle_starttag(tag, attrs)
        if tag == "tr":
            self.end_row()
            self.row_start, self.in_row = len(self.hrefs), True
        elif tag in ("td", "th"):
            self.end_cell()
            if tag == "td" and "size" in (dict(attrs).get("class") or "").split():
                self.cell = ""

    def handle_data(self, data):
        if self.cell is not None:
            self.cell += data

    def handle_endtag(self, tag):
        if tag in ("td", "th"):
            self.end_cell()
        elif tag in ("tr", "table"):
            self.end_row()

    def end_cell(self):
        stated = LISTED_SIZE.fullmatch(self.cell or "")
        self.size, self.cell = float(stated[1]) if stated else self.size, None

    def end_row(self):
        self.end_cell()
        if self.in_row and self.size is not None:
            self.files += [(href, self.size) for href in self.hrefs[self.row_start:]]
        self.in_row, self.size = False, None


def parse_listed_files(html: str | None) -> list[tuple[str, float]] | None:
    """``(href, size in KB)`` of the files that one page lists with their size, in page order."""
    if html is None:
        return None
    parser = _ListingCollector()
    parser.feed(html)
    parser.close()
    parser.end_row()
    return parser.files


LISTED_FILES = T.ArrayType(T.StructType([T.StructField("href", T.StringType()), T.StructField("listed_kb", T.DoubleType())]))


@F.udf(LISTED_FILES, useArrow=True)
def listed_files(html: str | None):
    """Array of the files that a page lists with their size, in page order (NULL for NULL html)."""
    return parse_listed_files(html)

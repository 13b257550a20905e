"""Resolving links against the address of their page, by the rules of RFC 3986 (section 5.2)."""

from __future__ import annotations

import re
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Executors need not have this package installed: the Python functions of
# this module travel with each task instead of being imported there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ADDRESS = re.compile(r"(?:([A-Za-z][A-Za-z0-9+.-]*):)?(?://([^/?#]*))?([^?#]*)")


def without_dots(path: str) -> str:
    """The path with its ``.`` and ``..`` segments carried out."""
    path = re.sub(r"^(\.\.?/)+", "", path)
    kept: list[str] = []
    steps = re.findall(r"/[^/]*|^[^/]+", path)
    for i, step in enumerate(steps):
        if step not in ("/.", "/..", ".", ".."):
            kept.append(step)
            continue
        if step == "/.." and kept:
            kept.pop()
        if i == len(steps) - 1 and step.startswith("/"):
            kept.append("/")
    return "".join(kept)


def resolve(page: str | None, href: str | None) -> str | None:
    """The full address of ``href`` on the page at ``page``, without query and fragment."""
    if page is None or href is None:
        return None
    scheme, host, path = ADDRESS.match(href).groups()
    if scheme is None:
        scheme, page_host, page_path = ADDRESS.match(page).groups()
        if host is None:
            host = page_host
            if not path:
                return _joined(scheme, host, page_path)
            if not path.startswith("/"):
                folder = page_path[: page_path.rfind("/") + 1]
                path = (folder or ("/" if host is not None else "")) + path
    return _joined(scheme, host, without_dots(path))


def _joined(scheme: str | None, host: str | None, path: str) -> str:
    return ("" if scheme is None else f"{scheme}:") + ("" if host is None else f"//{host}") + path


@F.pandas_udf(T.StringType())
def resolved_address(page: pd.Series, href: pd.Series) -> pd.Series:
    return pd.Series([resolve(p, h) for p, h in zip(page, href)], dtype=object)

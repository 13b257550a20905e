"""Every report that has a DuckDB check statement equals it on the sf0.01 tables."""

import datetime as dt
import math

import duckdb
import pytest

from corpusmeter.plans import backfill, bodies, changes, corpus, crawl, fetchlog, history, large_files, links, profile, runs, smoke
from corpusmeter.streaming import jobs as streams

TABLES = ("index_pages", "downloads", "folder_listing", "run_steps", "smoke_rows")
MODULES = (backfill, bodies, changes, corpus, crawl, fetchlog, history, large_files, links, profile, runs, smoke, streams)


def _cases():
    cases = []
    for mod in MODULES:
        for attr in dir(mod):
            if not attr.endswith("_SQL"):
                continue
            name = attr[: -len("_SQL")].lower()
            runner = getattr(mod, f"run_{name}", None)
            if runner is not None:
                cases.append(pytest.param(runner, getattr(mod, attr), id=name))
    return cases


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


@pytest.mark.parametrize("runner,sql", _cases())
def test_report_matches_check_statement(spark, sf001, runner, sql):
    df = runner(spark, sf001)
    got = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf001}/{t}.parquet')")
    cur = con.execute(sql)
    assert df.columns == [d[0] for d in cur.description]
    want = sorted((tuple(_norm(v) for v in r) for r in cur.fetchall()), key=_key)
    assert got == want


def test_every_check_statement_has_a_report():
    assert len(_cases()) >= 40

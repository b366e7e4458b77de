"""Each report that has an independent DuckDB statement must return the same rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb
import pytest

from orderlake.operators.sql import reference_sql
from orderlake.plans import reports
from orderlake.plans.warehouse import RAW_TABLES
from orderlake.sources.raw import DEFAULT_FILE_NAMES

STATEMENTS = reference_sql()


def _plain(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _same(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def _sorted(rows):
    def key(r):
        return tuple((x is None, round(x, 4) if isinstance(x, float) else str(x)) for x in r)

    return sorted(rows, key=key)


def _duckdb(folder: str):
    con = duckdb.connect()
    for table in RAW_TABLES:
        name = DEFAULT_FILE_NAMES[table]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_dir):
    path = f"{data_dir}/{request.param}"
    if not os.path.isdir(path):
        pytest.skip(f"{path} is not there")
    return path


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_report_matches_reference_sql(spark, folder, name):
    report = getattr(reports, name)(spark, folder)
    got = _sorted([tuple(_plain(v) for v in r) for r in report.collect()])
    rel = _duckdb(folder).sql(STATEMENTS[name])
    assert rel.columns == report.columns
    want = _sorted([tuple(_plain(v) for v in r) for r in rel.fetchall()])
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert all(_same(a, b) for a, b in zip(g, w)), (g, w)

"""Shared fixtures: one Spark session, the test-data folders and a DuckDB comparator."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import pytest

from seedbed.sources.schemas import TABLES


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    from seedbed.session import build_session
    session = build_session("local[4]", "seedbed-tests", shuffle_partitions=8)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


def duck(folder: str):
    import duckdb
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def duck001(sf001):
    return duck(sf001)


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).normalize()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalized(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def assert_same(spark_df, duck_con, sql: str, ordered: bool = False):
    """Spark rows equal DuckDB rows, column by column (order-insensitive unless asked)."""
    got = [tuple(r) for r in spark_df.collect()]
    res = duck_con.execute(sql)
    names = [d[0] for d in res.description]
    want = [tuple(r) for r in res.fetchall()]
    assert list(spark_df.columns) == names, (spark_df.columns, names)
    if ordered:
        assert [tuple(_norm(x) for x in r) for r in got] == [tuple(_norm(x) for x in r) for r in want]
    else:
        g, w = normalized(got), normalized(want)
        if g != w:
            extra = [r for r in g if r not in w][:5]
            missing = [r for r in w if r not in g][:5]
            raise AssertionError(f"{len(g)} vs {len(w)} rows; extra {extra}; missing {missing}")

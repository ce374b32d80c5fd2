"""Shared fixtures: one local session and the table folders.

``TEST_DATA_DIR`` names the folder that holds ``sf0.001``, ``sf0.01`` and
``sf0.1`` (and the small dirty copy ``odd``); it has no default.
"""

from __future__ import annotations

import datetime
import os
import tempfile

import duckdb
import pytest

from cograph.session import local_session

TABLES = ["movies", "ratings", "rating_lines", "history_lines", "edges", "edge_lines", "state_lines"]


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="cograph-tests-")
    session = local_session(app="cograph-tests", cores="4", shuffle_partitions=8, work_dir=work, driver_memory="4g")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return f"{data_root}/odd"


@pytest.fixture()
def scratch(tmp_path) -> str:
    return str(tmp_path)


def norm(v):
    """A comparable, hashable form of a result value."""
    if isinstance(v, float):
        return round(v, 9) + 0.0
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple((k, norm(x)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, norm(x)) for k, x in v.asDict().items())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def bag(rows) -> list:
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


def duck(sql: str, folder: str):
    """Run ``sql`` in DuckDB over the project tables of ``folder``; (columns, rows)."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    res = con.sql(sql)
    return res.columns, res.fetchall()


def assert_same(df, sql: str, folder: str):
    cols, expected = duck(sql, folder)
    assert df.columns == cols
    assert bag(df.collect()) == bag(expected)

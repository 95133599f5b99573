"""Shared fixtures and helpers: one local Spark session, the test-data folders, result comparison."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from framelake.session import local_session
from framelake.sources.tables import TABLES

__all__ = ["spark", "small_dir", "tiny_dir", "odd_dir", "duck", "normalise", "same_value", "assert_same", "check_sql"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    s = local_session(cores=8, app="framelake-tests")
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="framelake-ckpt-"))
    yield s


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``data_dir`` as a view under its own name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _sort_key(v):
    if isinstance(v, float):
        return round(v, 4)
    if isinstance(v, tuple):
        return tuple(_sort_key(x) for x in v)
    return v


def normalise(rows) -> list:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=lambda r: repr(_sort_key(r)))


def same_value(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same_value(x, y) for x, y in zip(a, b))
    return a == b


def assert_same(spark_df, duck_rows, columns=None):
    """Compare a Spark result with DuckDB rows as multisets; floats within 1e-9."""
    cols = columns or spark_df.columns
    got = normalise(spark_df.select(*cols).collect())
    want = normalise(duck_rows)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert same_value(g, w), f"{g} != {w}"


def check_sql(spark, data_dir, fn, sql, columns=None):
    df = fn(spark, data_dir)
    rows = duck(data_dir).execute(sql).fetchall()
    assert_same(df, rows, columns)
    return df

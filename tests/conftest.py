"""Shared fixtures: one local Spark session and helpers to compare results with DuckDB."""

from __future__ import annotations

import datetime
import math
import os
import tempfile

import pytest

from quarry.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(scale: str = "0.01") -> str:
    return os.path.join(data_root(), f"sf{scale}")


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8, app="quarry-tests",
                            checkpoint=tempfile.mkdtemp(prefix="quarry-test-ckpt-"))
    yield session
    session.stop()


def _norm(v, digits):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    return v


def normalize(rows, digits: int = 6):
    return sorted((tuple(_norm(v, digits) for v in r) for r in rows), key=repr)


def duckdb_rows(sql: str, data_dir: str, names=None):
    import duckdb

    con = duckdb.connect()
    names = names or [f[:-8] for f in os.listdir(data_dir) if f.endswith(".parquet")]
    for n in names:
        con.execute(f"CREATE VIEW {n} AS SELECT * FROM read_parquet('{data_dir}/{n}.parquet')")
    con.execute("SET TimeZone='UTC'")
    return con.execute(sql).fetchall()


def assert_same(df, sql: str, data_dir: str, digits: int = 6):
    got = normalize(df.collect(), digits)
    want = normalize(duckdb_rows(sql, data_dir), digits)
    assert len(got) == len(want), (len(got), len(want))
    assert got == want

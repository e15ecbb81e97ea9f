"""Shared fixtures: one local Spark session and DuckDB comparison helpers.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` table sets is
taken from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
from collections import Counter

import pytest

from eventide.session import build_session

TABLES = ["user_behavior", "behavior_log", "text_lines", "category_config",
          "user_locations", "student_roster", "course_scores", "operation_versions"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", "eventide-tests", 8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def norm(v):
    """Canonical form of a value for multiset comparison."""
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", round(v, 6))
    if hasattr(v, "asDict"):
        return tuple(sorted((k, norm(x)) for k, x in v.asDict(recursive=False).items()))
    if isinstance(v, dict):
        return tuple(sorted((norm(k), norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "__int__") and not isinstance(v, (bool, int, str)):
        try:
            f = float(v)
            return ("f", round(f, 6)) if f != int(f) else int(f)
        except (TypeError, ValueError):
            pass
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    return df.columns, [tuple(r) for r in rows]


def assert_same(df, data_dir: str, sql: str):
    names, got = spark_rows(df)
    dnames, want = duck_rows(data_dir, sql)
    assert names == dnames, f"columns differ: {names} vs {dnames}"
    g = Counter(tuple(norm(v) for v in r) for r in got)
    w = Counter(tuple(norm(v) for v in r) for r in want)
    if g != w:
        extra = list((g - w).items())[:5]
        missing = list((w - g).items())[:5]
        raise AssertionError(f"{sum(g.values())} rows vs {sum(w.values())} expected;\n"
                             f"unexpected: {extra}\nmissing: {missing}")

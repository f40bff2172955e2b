"""Shared fixtures: one local Spark session, DuckDB over the same tables, and a
comparison of a job's rows with reference rows."""

from __future__ import annotations

import datetime as dt
import math
import os
import sys
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

TABLES = ("order_messages", "order_export_rows", "customer_dim", "product_catalog", "totals_changelog",
          "access_log_lines", "app_log_lines", "link_posts", "link_votes", "store_replies",
          "archived_orders", "archived_totals")


def data_dir(scale: str = "sf0.01") -> str:
    root = os.environ["TEST_DATA_DIR"]
    return f"{root.rstrip('/')}/{scale}"


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="streamtally-tests-")
    session = (SparkSession.builder.master("local[4]")
               .appName("streamtally-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.checkpoint.dir", work)
               .config("spark.sql.session.timeZone", "America/New_York")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def base() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def duck(base):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.astimezone()
        return ("ts", round(v.timestamp() * 1_000_000))
    if isinstance(v, float) and math.isnan(v):
        return ("nan",)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("bytes", bytes(v))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if isinstance(a, tuple) or isinstance(b, tuple):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b):
        return all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def sort_key(row):
    return tuple((x is None, repr(x)) for x in row)


def assert_rows_match(actual, expected, rel: float = 1e-9, ordered: bool = False):
    """Multiset equality of rows, floats compared with a relative tolerance."""
    a = [tuple(_norm(x) for x in r) for r in actual]
    e = [tuple(_norm(x) for x in r) for r in expected]
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    if not ordered:
        a.sort(key=sort_key)
        e.sort(key=sort_key)
    bad = [(x, y) for x, y in zip(a, e) if not _close(x, y, rel)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"


def assert_matches_sql(df, duck, sql: str, rel: float = 1e-9, ordered: bool = False):
    expected = duck.execute(sql).fetchall()
    names = [d[0] for d in duck.description]
    assert df.columns == names, f"columns {df.columns} != {names}"
    assert_rows_match(df.collect(), expected, rel=rel, ordered=ordered)

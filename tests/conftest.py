"""Shared fixtures: one local Spark session, test-data folders and a row comparer.

The folder that holds the scale folders (``sf0.001``, ``sf0.01``, ...) comes
from the ``TEST_DATA_DIR`` environment variable; there is no default.
"""

from __future__ import annotations

import datetime as _dt
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("reviews", "review_lines", "manifests", "lexicon_files")


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding the sf0.001, sf0.01 and sf0.1 tables")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="domainlex-tests-")
    session = (SparkSession.builder.master("local[4]")
               .appName("domainlex-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
               .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf01() -> str:
    return os.path.join(data_root(), "sf0.1")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows tables in TEST_DATA_DIR")
    return path


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per stored table of the folder."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _canon(v):
    if v is None:
        return (0, 0)
    if isinstance(v, float):
        if math.isnan(v):
            return (0, 1)
        return (1, round(v, 6) + 0.0)
    if isinstance(v, bool):
        return (2, int(v))
    if isinstance(v, (list, tuple)):
        return (3, tuple(_canon(x) for x in v))
    if isinstance(v, _dt.datetime):
        return (4, v.replace(tzinfo=None).isoformat())
    if isinstance(v, _dt.date):
        return (4, v.isoformat())
    if hasattr(v, "asDict"):
        return (5, tuple(_canon(x) for x in v))
    return (6, v)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, _dt.datetime) and isinstance(b, _dt.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    if isinstance(a, bool) or isinstance(b, bool):
        return a is not None and b is not None and bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(spark_df, expected_rows, expected_columns=None):
    """Compare a Spark DataFrame with expected tuples as multisets (floats within 1e-9)."""
    got = [tuple(r) for r in spark_df.collect()]
    if expected_columns is not None:
        assert [c.lower() for c in spark_df.columns] == [c.lower() for c in expected_columns]
    assert len(got) == len(expected_rows), f"{len(got)} rows, expected {len(expected_rows)}"
    got_sorted = sorted(got, key=lambda r: tuple(_canon(v) for v in r))
    exp_sorted = sorted((tuple(r) for r in expected_rows), key=lambda r: tuple(_canon(v) for v in r))
    for g, e in zip(got_sorted, exp_sorted):
        assert len(g) == len(e)
        assert all(_close(x, y) for x, y in zip(g, e)), f"row differs:\n got      {g}\n expected {e}"


def assert_matches_sql(spark_df, tables_dir: str, sql: str):
    con = duck(tables_dir)
    rel = con.sql(sql)
    assert_same_rows(spark_df, rel.fetchall(), rel.columns)

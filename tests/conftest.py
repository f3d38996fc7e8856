"""Shared fixtures: one local Spark session, the test table folders, and a
DuckDB runner for the SQL statements of the queries."""

from __future__ import annotations

import math
import os
import tempfile
import time

import pytest

from cellscope.session import build_session

os.environ["TZ"] = "UTC"
time.tzset()

TABLES = (
    "attach_events", "service_request_events", "bearer_events", "tau_events",
    "mr_lines", "grid_squares", "cell_sites",
)


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="cellscope-test-ckpt-")
    session = build_session(
        "cellscope-tests", master="local[4]",
        conf={"spark.sql.shuffle.partitions": "8",
              "spark.checkpoint.dir": ckpt,
              "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_small() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf_mid() -> str:
    return os.path.join(data_root(), "sf0.01")


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with each table of the folder as a view."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9)
    if hasattr(value, "tzinfo") and value is not None and getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None)
    return value


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows),
                  key=lambda r: tuple((v is None, str(v)) for v in r))


def assert_same_rows(df, tables_dir: str, sql: str):
    """The DataFrame and the SQL give the same columns and the same rows
    (as multisets; doubles to 9 decimals)."""
    cols, expected = duckdb_rows(tables_dir, sql)
    assert df.columns == cols
    got = [tuple(r) for r in df.collect()]
    assert len(got) == len(expected)
    assert normalise(got) == normalise(expected)

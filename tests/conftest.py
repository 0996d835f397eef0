"""Shared fixtures: a local Spark session and the stored table folders.

TEST_DATA_DIR must name the folder holding sf0.001, sf0.01, sf0.1 and odd.
"""

from __future__ import annotations

import glob
import os
import tempfile

import duckdb
import pytest

from feedlens.session import build_session


def data_dir() -> str:
    value = os.environ.get("TEST_DATA_DIR")
    if not value:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding the stored tables")
    return value


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="feedlens-tests-")
    session = build_session("local[4]", app_name="feedlens-tests", conf={
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
        "spark.local.dir": os.path.join(scratch, "local"),
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def scratch_dir():
    return tempfile.mkdtemp(prefix="feedlens-out-")


def tables(name: str) -> str:
    return os.path.join(data_dir(), name)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with every stored table of ``folder`` as a view."""
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{path}'")
    return con


def normalise(rows) -> list[tuple]:
    """Order-free, type-stable form of result rows for comparison."""
    out = []
    for r in rows:
        vals = []
        for v in r:
            if isinstance(v, (bytearray, memoryview)):
                v = bytes(v)
            elif isinstance(v, float):
                v = round(v, 6)
            elif isinstance(v, dict):
                v = tuple(sorted(v.items()))
            vals.append(v)
        out.append(tuple(vals))
    return sorted(out, key=repr)

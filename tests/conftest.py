"""Shared fixtures: one local Spark session per test run and the test table folders.

TEST_DATA_DIR names the folder that holds the sf0.001, sf0.01, sf0.1 and odd
table folders; it has no default.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from biblink.session import build_session

TABLES = ("articles", "inproceedings", "bib_xml", "titles", "link_lines", "venue_areas")


def data_dir(name: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="biblink-tests-")
    session = build_session("local[4]", app_name="biblink-tests", shuffle_partitions=8,
                            **{"spark.checkpoint.dir": os.path.join(scratch, "checkpoints")})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="biblink-test-")


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def canon(rows, digits: int = 6):
    """Rows as sorted tuples with floats rounded and lists made hashable."""
    def fix(v):
        if isinstance(v, float):
            return round(v, digits)
        if isinstance(v, (list, tuple)):
            return tuple(fix(x) for x in v)
        return v
    return sorted((tuple(fix(v) for v in r) for r in rows), key=repr)

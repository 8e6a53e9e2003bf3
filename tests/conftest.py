"""Shared fixtures: one local Spark session and DuckDB views over the tables."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from tillwise.session import build_session, checkpoint_root
from tillwise.sources.schemas import ALL_TABLES
from tillwise.sources.tables import load_tables


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str = "0.01") -> str:
    return os.path.join(data_root(), f"sf{sf}")


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", "tillwise-tests", {"spark.sql.shuffle.partitions": "8",
                                                           "spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    if checkpoint_root(session) is None:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tillwise-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def tables(spark):
    return load_tables(spark, sf_dir("0.01"))


@pytest.fixture(scope="session")
def odd_tables(spark):
    return load_tables(spark, os.path.join(data_root(), "odd"))


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in ALL_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def duck():
    return duck_connection(sf_dir("0.01"))


@pytest.fixture(scope="session")
def odd_duck():
    return duck_connection(os.path.join(data_root(), "odd"))


@pytest.fixture()
def scratch(tmp_path):
    return str(tmp_path)

"""Shared fixtures: a local Spark session, the test tables and a DuckDB connection."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from gammamap.session import build_session

TABLES = ["readings", "upload_lines", "detector_events", "weather_days", "source_sites",
          "footprints", "survey_points"]


def data_dir() -> str:
    """The folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="gammamap-test-ckpt-")
    session = build_session("local[8]", "gammamap-tests", 8, {
        "spark.checkpoint.dir": ckpt,
        "spark.driver.memory": "8g",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session


def duck_for(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


@pytest.fixture(scope="session")
def sf001_root() -> str:
    return os.path.join(data_dir(), "sf0.01")


@pytest.fixture(scope="session")
def odd_root() -> str:
    return os.path.join(data_dir(), "odd")


@pytest.fixture(scope="session")
def duck_sf001(sf001_root):
    return duck_for(sf001_root)


@pytest.fixture(scope="session")
def duck_odd(odd_root):
    return duck_for(odd_root)

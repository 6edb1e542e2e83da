"""Shared fixtures: one local Spark session and the data-set folders."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from coursepulse.session import build_session

TABLES = ["event_log", "roster", "outcomes", "code_states", "problems", "dataset_metadata"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        app_name="coursepulse-tests",
        master="local[4]",
        shuffle_partitions=8,
        extra_conf={"spark.driver.memory": "4g", "spark.sql.adaptive.coalescePartitions.enabled": "false"},
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="coursepulse-tests-"))
    yield session


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    folder = os.path.join(data_root(), "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd tables")
    return folder


@pytest.fixture(scope="session")
def tiny_dir():
    return os.path.join(data_root(), "sf0.001")


def duckdb_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    return con


def _normal(value, digits):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, digits)
    if isinstance(value, (list, tuple)):
        return tuple(_normal(v, digits) for v in value)
    return value


def normalised_rows(rows, digits=6):
    out = [tuple(_normal(v, digits) for v in row) for row in rows]
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))


def assert_same_rows(spark_df, con, sql, digits=6):
    """The Spark result and the DuckDB statement hold the same rows (as multisets)."""
    expected = con.execute(sql)
    ref_cols = [d[0] for d in expected.description]
    ref_rows = expected.fetchall()
    assert spark_df.columns == ref_cols, (spark_df.columns, ref_cols)
    got = [tuple(r) for r in spark_df.collect()]
    import datetime

    def conv(v):
        if isinstance(v, datetime.datetime) and v.tzinfo is not None:
            return v.replace(tzinfo=None)
        return v

    ref_rows = [tuple(conv(v) for v in r) for r in ref_rows]
    got_n = normalised_rows(got, digits)
    ref_n = normalised_rows(ref_rows, digits)
    if got_n != ref_n:
        missing = [r for r in ref_n if r not in got_n][:5]
        extra = [r for r in got_n if r not in ref_n][:5]
        raise AssertionError(f"rows differ: {len(got_n)} vs {len(ref_n)}; missing {missing}; extra {extra}")

"""Shared fixtures: one local Spark session, the test tables, and a DuckDB second opinion."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["physicians", "payments", "companies", "tuning_trials", "fold_predictions"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("TEST_DATA_DIR must name the folder holding the sf0.001, sf0.01 and sf0.1 tables")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="paytrail-tests-")
    session = (SparkSession.builder.master("local[*]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.driver.memory", "8g")
               .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_dir():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(data_root(), "odd")


def duck_for(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def duck(sf_dir):
    return duck_for(sf_dir)


@pytest.fixture(scope="session")
def duck_odd(odd_dir):
    return duck_for(odd_dir)


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (2, round(v, 6))
    if hasattr(v, "isoformat"):
        return (3, v.isoformat()[:19])
    return (4, v)


def rows_of(records):
    return sorted(tuple(_norm(v) for v in r) for r in records)


def assert_same_rows(spark_df, con, sql, rel=1e-9):
    """The Spark result and the DuckDB statement give the same columns and the same row multiset."""
    expected = con.execute(sql)
    exp_cols = [d[0] for d in expected.description]
    exp_rows = expected.fetchall()
    assert spark_df.columns == exp_cols, (spark_df.columns, exp_cols)
    got_rows = [tuple(r) for r in spark_df.collect()]
    assert len(got_rows) == len(exp_rows)
    got, exp = rows_of(got_rows), rows_of(exp_rows)
    for g, e in zip(got, exp):
        for a, b in zip(g, e):
            if isinstance(a[1], float) and isinstance(b[1], float):
                assert math.isclose(a[1], b[1], rel_tol=rel, abs_tol=1e-9), (g, e)
            else:
                assert a == b, (g, e)

"""Shared fixtures: a local Spark session, the data folders and a DuckDB comparison helper."""

from __future__ import annotations

import math
import os
import tempfile
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import SparkSession

from starwright.sources.schemas import RAW_TABLES


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="starwright-tests-")
    session = (SparkSession.builder.master("local[*]")
               .appName("starwright-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
               .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
               .config("spark.driver.memory", "6g")
               .config("spark.ui.showConsoleProgress", "false")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def sf0001() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def odd() -> str:
    return f"{data_root()}/odd"


@pytest.fixture
def scratch_dir():
    return tempfile.mkdtemp(prefix="starwright-case-")


def duck(sources_dir: str, sql: str):
    """Run ``sql`` in DuckDB with the raw tables of ``sources_dir`` as views; rows and columns."""
    import duckdb

    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sources_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.6g}")
    if isinstance(v, Decimal):
        return Decimal(v).normalize()
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, date):
        return v
    return v


def canon(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def assert_same_rows(spark_df, sources_dir: str, sql: str):
    cols, expected = duck(sources_dir, sql)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got = canon([tuple(r) for r in spark_df.collect()])
    want = canon(expected)
    assert len(got) == len(want), (len(got), len(want))
    if got != want:
        missing = [r for r in want if r not in set(got)][:5]
        extra = [r for r in got if r not in set(want)][:5]
        raise AssertionError(f"rows differ; missing {missing}; extra {extra}")

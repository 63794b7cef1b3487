"""Shared fixtures: a local Spark session, the test-table folders and a
comparison of a job's rows with the same question answered by DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

DATA_ROOT = os.environ["TEST_DATA_DIR"]
TABLES = [
    "yellow_trips", "green_trips", "fhv_trips", "hvfhv_trips", "taxi_zones",
    "rest_pages", "product_feeds", "book_responses", "players",
]


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("farebox-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
    )
    session = builder.getOrCreate()
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="farebox-tests-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def small_dir():
    return f"{DATA_ROOT}/sf0.001"


@pytest.fixture(scope="session")
def mid_dir():
    return f"{DATA_ROOT}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir():
    return f"{DATA_ROOT}/odd"


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def duck_rows(sql: str, tables_dir: str):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = f"{tables_dir}/{t}.parquet"
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    return con.sql(sql).fetchall()


def assert_same_rows(df, sql: str, tables_dir: str):
    got = _rows(df.collect())
    want = _rows(duck_rows(sql, tables_dir))
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    if got != want:
        got_set, want_set = set(got), set(want)
        missing = [r for r in want if r not in got_set][:3]
        extra = [r for r in got if r not in want_set][:3]
        raise AssertionError(f"rows differ: missing {missing} extra {extra}")


@pytest.fixture
def stored_beside(spark):
    """The columns of every table in a workspace but the named ones."""
    def columns(ws, *but):
        return {t: spark.read.parquet(ws.path(t)).columns for t in os.listdir(ws.root) if t not in but}

    return columns


@pytest.fixture
def same_rows():
    return assert_same_rows

"""Shared fixtures: one local Spark session and the table folders named by TEST_DATA_DIR."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from strata.session import DEFAULT_CONF

TABLES = ["sales_files", "sales_landing", "sales_history", "store_managers", "store_changes",
          "telemetry_files", "truck_telemetry", "truck_logs", "employees", "role_mapping",
          "warehouse_metering"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="strata-tests-")
    builder = (SparkSession.builder.master("local[8]").appName("strata-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.driver.memory", "8g")
               .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse")))
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture
def scratch_dir():
    return tempfile.mkdtemp(prefix="strata-case-")


def duck(scale: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir(scale), f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, decimal.Decimal):
        return ("n", float(value))
    if isinstance(value, bool):
        return ("b", value)
    if isinstance(value, (int, float)):
        if isinstance(value, float) and math.isnan(value):
            return ("nan", 0)
        return ("n", float(value))
    if isinstance(value, dt.datetime):
        return ("t", value.replace(tzinfo=None).isoformat())
    if isinstance(value, dt.date):
        return ("d", value.isoformat())
    if value is None:
        return ("null", 0)
    return ("s", str(value))


def _close(a, b) -> bool:
    if a[0] == "n" and b[0] == "n":
        return math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(actual_rows, expected_rows):
    """Compare two row lists as multisets, with a float tolerance."""
    a = sorted((tuple(_norm(v) for v in r) for r in actual_rows), key=repr)
    e = sorted((tuple(_norm(v) for v in r) for r in expected_rows), key=repr)
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_) and all(_close(x, y) for x, y in zip(ra, re_)), (ra, re_)


def assert_matches_sql(df, sql: str, scale: str = "sf0.01"):
    """Run ``sql`` in DuckDB over the tables of ``scale`` and compare with ``df``'s rows."""
    expected = duck(scale).execute(sql).fetchall()
    assert_same_rows([tuple(r) for r in df.collect()], expected)

"""Reports that put rows in context: the version or reading in force at a time, and the fields that documents carry.
All rows and documents are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import defaultdict

import pytest

from strata.operators.as_of import with_last_earlier
from strata.plans import regional_sales, sales, truck_faults
from strata.plans.truck_faults import logged_faults
from strata.sources.tables import read_table
from tests.conftest import assert_matches_sql, assert_same_rows, data_dir


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_last_earlier_row_on_odd_rows(spark):
    rng = random.Random(1)
    at = lambda: rng.choice([None, *[dt.datetime(2024, 1, rng.randrange(1, 9), rng.randrange(4)) for _ in range(9)]])
    right = list({(k, t): (k, t, rng.choice([None, 1, 2])) for k, t in ((rng.choice([None, 1, 2, 3]), at()) for _ in range(60))}.values())
    left = [(n // 2, rng.choice([None, 1, 2, 3, 4]), at()) for n in range(200)]
    got = with_last_earlier(spark.createDataFrame(left, "n long, k long, t timestamp_ntz"), spark.createDataFrame(right, "k long, since timestamp_ntz, v long"), "k", "t", "since", "found")
    expected = []
    for n, k, t in left:
        earlier = [r for r in right if k is not None and t and r[0] == k and r[1] and r[1] <= t]
        expected.append((n, k, t, max(earlier, key=lambda r: r[1], default=None)))
    assert sorted([(*r[:3], r[3] and tuple(r[3])) for r in got.collect()], key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_regional_sales(spark, scale):
    found = regional_sales.run_regional_daily_sales(spark, data_dir(scale))
    assert_matches_sql(found, regional_sales.REGIONAL_DAILY_SALES_SQL, scale)
    total = "sum(daily_revenue), sum(daily_units_sold), sum(daily_txn_count)"
    parts = [df.selectExpr(*total.split(", ")).first() for df in (found, sales.run_store_daily_rollup(spark, data_dir(scale)))]
    assert tuple(parts[0]) == tuple(parts[1])


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_fault_readings(spark, scale):
    readings = defaultdict(list)
    for r in read_table(spark, data_dir(scale), "truck_telemetry").collect():
        if r.truck_id is not None and r.event_timestamp:
            readings[r.truck_id].append((r.event_timestamp, r.speed_mph, r.engine_temp))
    expected = []
    for log_id, truck, logged, signature in rows(logged_faults(read_table(spark, data_dir(scale), "truck_logs"))):
        at = max((t for t, _, _ in readings[truck] if t <= logged), default=None)
        greatest = [max((r[k] for r in readings[truck] if r[0] == at and r[k] is not None), default=None) for k in (1, 2)]
        expected.append((log_id, truck, logged, signature, at, *greatest))
    assert_same_rows(rows(truck_faults.run_truck_fault_readings(spark, data_dir(scale))), expected)


def profile(docs):
    """The rule over parsed JSON documents with their file paths."""
    kinds = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}
    found = defaultdict(list)

    def walk(value, path, seen):
        for key, inner in value.items():
            seen.add((path + key, kinds.get(type(inner), "number")))
            if isinstance(inner, dict):
                walk(inner, f"{path}{key}.", seen)
        return seen
    for file, doc in docs:
        for field in walk(doc, "", set()) if isinstance(doc, dict) else ():
            found[field].append(file)
    return sorted((*field, len(files), min(files), max(files)) for field, files in found.items())

"""Field splitting, casts, document typing and signatures against plain-Python statements of the rules."""

from __future__ import annotations

import duckdb
import pytest

from strata.plans import fleet, landing
from tests import rule_statements as ref
from tests.conftest import assert_same_rows, data_dir


def _table(scale, name, cols):
    return duckdb.connect().execute(
        f"SELECT {cols} FROM read_parquet('{data_dir(scale)}/{name}.parquet')").fetchall()


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_csv_fields_match_rules(spark, scale):
    lines = _table(scale, "sales_files", "file_path, line_no, line")
    expected = [(f, n, *ref.split_line(line)) for f, n, line in lines if n > 1]
    actual = landing.run_sales_csv_fields(spark, data_dir(scale)).collect()
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_signatures_match_rules(spark, scale):
    rows = _table(scale, "truck_logs", "log_id, truck_id, log_text")
    expected = [(i, t, ref.signature(text)) for i, t, text in rows]
    assert_same_rows(fleet.run_truck_log_signatures(spark, data_dir(scale)).collect(), expected)


def test_week_signature_features_match_rules(spark):
    import collections
    import datetime as dt

    rows = _table("sf0.01", "truck_logs", "truck_id, logged_at, log_text")
    groups = collections.defaultdict(collections.Counter)
    for truck, logged_at, text in rows:
        day = logged_at.date()
        groups[(truck, day - dt.timedelta(days=day.weekday()))][ref.signature(text)] += 1
    expected = []
    for (truck, week), counts in groups.items():
        coded = {s: n for s, n in counts.items() if s != "UNKNOWN"}
        top = min(coded.items(), key=lambda kv: (-kv[1], kv[0]))[0] if coded else None
        expected.append((truck, week, sum(counts.values()), sum(coded.values()), len(coded), top))
    logs = spark.read.parquet(f"{data_dir('sf0.01')}/truck_logs.parquet")
    assert_same_rows(fleet.week_signature_features(logs).collect(), expected)

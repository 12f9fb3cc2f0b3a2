"""Plan shape of the batch jobs: no Cartesian products or nested-loop joins, no Python evaluation
outside model scoring, filters and column pruning reaching the Parquet scans."""

from __future__ import annotations

import pytest

from strata.plans import fleet, governance, refresh, sales
from tests.conftest import data_dir


def hashed_directory(spark, tables_dir):
    return governance.run_employee_pii_hash(spark, tables_dir, salt="k9-test-salt")  # made up for the test


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_refresh_merges_the_batch_once(spark):
    daily = refresh.run_truck_daily_refresh(spark, data_dir("sf0.001"))
    assert "max_by" not in _plan(daily)  # the merged rows are stored, not merged again for the refreshed days


def test_scoring_is_the_only_python(spark):
    plan = _plan(fleet.run_at_risk_truck_scoring(spark, data_dir("sf0.001")))
    assert "ArrowEvalPython" in plan and "MapInPandas" not in plan


def test_projection_and_filters_reach_the_scan(spark):
    df = sales.run_store_daily_for_role(spark, data_dir("sf0.01"), role="STORE_MGR_R01")
    formatted = df._sc._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    explained = df._jdf.queryExecution().explainString(formatted)
    assert "EqualTo(manager_role_name,STORE_MGR_R01)" in explained
    assert "ReadSchema: struct<transaction_id:string,store_id:bigint,quantity:bigint,price:decimal(10,2)," \
           "transaction_date:timestamp_ntz>" in explained

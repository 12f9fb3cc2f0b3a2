"""Jobs whose result can be stated in SQL, compared with DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt

import pytest

from strata.plans import fleet, sales
from tests.conftest import assert_matches_sql, data_dir

CASES = [
    (fleet.run_truck_daily_stats, fleet.TRUCK_DAILY_STATS_SQL),
    (fleet.run_fleet_weekly_alerts, fleet.FLEET_WEEKLY_ALERTS_SQL),
    (fleet.run_at_risk_truck_weeks, fleet.AT_RISK_TRUCK_WEEKS_SQL),
    (fleet.run_partner_fleet_extract, fleet.PARTNER_FLEET_EXTRACT_SQL),
    (fleet.run_fleet_recall_report, fleet.FLEET_RECALL_REPORT_SQL),
    (sales.run_store_daily_rollup, sales.STORE_DAILY_ROLLUP_SQL),
    (sales.run_store_revenue_tiers, sales.STORE_REVENUE_TIERS_SQL),
    (sales.run_high_revenue_store_days, sales.HIGH_REVENUE_STORE_DAYS_SQL),
    (sales.run_top_store_day, sales.TOP_STORE_DAY_SQL),
    (sales.run_top_store_days, sales.TOP_STORE_DAYS_SQL),
    (sales.run_store_daily_for_role, sales.STORE_DAILY_FOR_ROLE_SQL),
    (sales.run_store_performance_report, sales.STORE_PERFORMANCE_REPORT_SQL),
    (sales.run_governed_store_tiers, sales.GOVERNED_STORE_TIERS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, job, sql, scale):
    assert_matches_sql(job(spark, data_dir(scale)), sql, scale)


from strata.plans import cost, governance, stores  # noqa: E402

MORE_CASES = [
    (governance.run_employee_department_policy, governance.EMPLOYEE_DEPARTMENT_POLICY_SQL),
    (governance.run_employee_email_mask, governance.EMPLOYEE_EMAIL_MASK_SQL),
    (governance.run_employee_tag_masks, governance.EMPLOYEE_TAG_MASKS_SQL),
    (governance.run_governed_employee_read, governance.GOVERNED_EMPLOYEE_READ_SQL),
    (governance.run_employee_column_tags, governance.EMPLOYEE_COLUMN_TAGS_SQL),
    (cost.run_warehouse_running_credits, cost.WAREHOUSE_RUNNING_CREDITS_SQL),
    (cost.run_warehouse_budget_alerts, cost.WAREHOUSE_BUDGET_ALERTS_SQL),
    (cost.run_account_budget_alerts, cost.ACCOUNT_BUDGET_ALERTS_SQL),
    (cost.run_warehouse_monthly_usage, cost.WAREHOUSE_MONTHLY_USAGE_SQL),
    (stores.run_store_history_scd2, stores.STORE_HISTORY_SCD2_SQL),
    (stores.run_store_current_dimension, stores.STORE_CURRENT_DIMENSION_SQL),
    (stores.run_store_snapshot_diff, stores.STORE_SNAPSHOT_DIFF_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", MORE_CASES, ids=[c[0].__name__ for c in MORE_CASES])
def test_more_jobs_match_sql(spark, job, sql, scale):
    assert_matches_sql(job(spark, data_dir(scale)), sql, scale)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_hashed_directory_matches_sql(spark, scale):
    hashed = governance.run_employee_pii_hash(spark, data_dir(scale), salt="k9-test-salt")  # made up for the test
    assert_matches_sql(hashed, governance.EMPLOYEE_PII_HASH_SQL, scale)


from strata.plans import landing  # noqa: E402


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_file_selection_matches_sql(spark, scale):
    assert_matches_sql(landing.run_sales_file_selection(spark, data_dir(scale)),
                       landing.SALES_FILE_SELECTION_SQL, scale)

"""Cost reports over hourly warehouse metering: running credits, budget alerts and monthly usage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.budget import (ACCOUNT_QUOTA, RUNNING_TYPE, WAREHOUSE_QUOTA, first_crossings,
                                     highest_threshold, pct_of_quota, running_total)
from strata.sources.tables import read_table


def warehouse_running(metering: DataFrame) -> DataFrame:
    """Metering rows with their month and running monthly credits per warehouse."""
    return running_total(metering, ["warehouse_name"], "start_time", "usage_id", "credits_used")


def run_warehouse_running_credits(spark: SparkSession, tables_dir: str,
                                  quota: int = WAREHOUSE_QUOTA) -> DataFrame:
    """Every metering row with its running monthly credits and share of the quota."""
    running = warehouse_running(read_table(spark, tables_dir, "warehouse_metering"))
    return running.select("usage_id", "warehouse_name", "usage_month", "start_time", "credits_used",
                          "running_credits", pct_of_quota(F.col("running_credits"), quota).alias("pct_of_quota"))


def run_warehouse_budget_alerts(spark: SparkSession, tables_dir: str,
                                quota: int = WAREHOUSE_QUOTA) -> DataFrame:
    """First row of each warehouse and month reaching 75, 90, 100 and 110 percent of the quota."""
    running = warehouse_running(read_table(spark, tables_dir, "warehouse_metering"))
    return first_crossings(running, ["warehouse_name"], quota, "start_time", "usage_id").select(
        "warehouse_name", "usage_month", "threshold_pct", "action", "reached_at", "usage_id", "running_credits")


def run_account_budget_alerts(spark: SparkSession, tables_dir: str, quota: int = ACCOUNT_QUOTA) -> DataFrame:
    """First hour of each month when the whole account reaches each threshold of its quota.

    Credits are summed per hour first, so the month-wide running sum sees one row per hour.
    """
    hourly = (read_table(spark, tables_dir, "warehouse_metering")
              .groupBy(F.window("start_time", "1 hour")["start"].alias("start_time"))  # keeps wall time in any session zone
              .agg(F.sum("credits_used").alias("credits_used")))
    running = running_total(hourly, [], "start_time", "start_time", "credits_used")
    return first_crossings(running, [], quota, "start_time", None).select(
        "usage_month", "threshold_pct", "action", "reached_at", "running_credits")


def run_warehouse_monthly_usage(spark: SparkSession, tables_dir: str, quota: int = WAREHOUSE_QUOTA) -> DataFrame:
    """Per warehouse and month: credits, metered hours, share of quota and highest threshold reached."""
    running = warehouse_running(read_table(spark, tables_dir, "warehouse_metering"))
    monthly = running.groupBy("warehouse_name", "usage_month").agg(
        F.sum("credits_used").cast(RUNNING_TYPE).alias("credits"),
        F.count(F.lit(1)).alias("hours"),
        F.max(highest_threshold(F.col("running_credits"), quota)).alias("top_threshold"))
    return monthly.select("warehouse_name", "usage_month", "credits", "hours",
                          pct_of_quota(F.col("credits"), quota).alias("pct_of_quota"), "top_threshold")


# Reference SQL (DuckDB dialect); the tests compare the jobs above with it. DuckDB divides decimals in
# double precision, so shares of the quota are computed exactly in micro-credits instead: with
# m = credits * 10^6, percent * 100 = m / 15000, rounded half away from zero.
_RUNNING_SQL = """
WITH running AS (
  SELECT *, CAST(date_trunc('month', start_time) AS DATE) AS usage_month,
         CAST(sum(credits_used) OVER (PARTITION BY warehouse_name, date_trunc('month', start_time)
                                      ORDER BY start_time, usage_id
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
              AS DECIMAL(38,6)) AS running_credits
  FROM warehouse_metering),
triggers AS (
  SELECT * FROM (VALUES (75, 'NOTIFY'), (90, 'NOTIFY'), (100, 'SUSPEND'), (110, 'SUSPEND_IMMEDIATE'))
         AS t(threshold_pct, action))
"""

WAREHOUSE_RUNNING_CREDITS_SQL = _RUNNING_SQL + """
SELECT usage_id, warehouse_name, usage_month, start_time, credits_used, running_credits,
       CAST(sign(m) * ((abs(m) * 2 + 15000) // 30000) AS DECIMAL(38,0)) * 0.01 AS pct_of_quota
FROM (SELECT *, CAST(running_credits * 1000000 AS HUGEINT) AS m FROM running)
"""

WAREHOUSE_BUDGET_ALERTS_SQL = _RUNNING_SQL + """
SELECT warehouse_name, usage_month, CAST(threshold_pct AS INTEGER) AS threshold_pct, action,
       arg_min(start_time, (start_time, usage_id)) AS reached_at,
       arg_min(usage_id, (start_time, usage_id)) AS usage_id,
       arg_min(running_credits, (start_time, usage_id)) AS running_credits
FROM running JOIN triggers ON running_credits * 100 >= 150 * threshold_pct
GROUP BY warehouse_name, usage_month, threshold_pct, action
"""

ACCOUNT_BUDGET_ALERTS_SQL = """
WITH hourly AS (
  SELECT date_trunc('hour', start_time) AS start_time, sum(credits_used) AS credits_used
  FROM warehouse_metering GROUP BY 1),
running AS (
  SELECT *, CAST(date_trunc('month', start_time) AS DATE) AS usage_month,
         CAST(sum(credits_used) OVER (PARTITION BY date_trunc('month', start_time) ORDER BY start_time
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
              AS DECIMAL(38,6)) AS running_credits
  FROM hourly),
triggers AS (
  SELECT * FROM (VALUES (75, 'NOTIFY'), (90, 'NOTIFY'), (100, 'SUSPEND'), (110, 'SUSPEND_IMMEDIATE'))
         AS t(threshold_pct, action))
SELECT usage_month, CAST(threshold_pct AS INTEGER) AS threshold_pct, action,
       min(start_time) AS reached_at, arg_min(running_credits, start_time) AS running_credits
FROM running JOIN triggers ON running_credits * 100 >= 2000 * threshold_pct
GROUP BY usage_month, threshold_pct, action
"""

WAREHOUSE_MONTHLY_USAGE_SQL = _RUNNING_SQL + """
SELECT warehouse_name, usage_month, CAST(sum(credits_used) AS DECIMAL(38,6)) AS credits,
       CAST(count(*) AS BIGINT) AS hours,
       CAST(sign(CAST(sum(credits_used) * 1000000 AS HUGEINT))
            * ((abs(CAST(sum(credits_used) * 1000000 AS HUGEINT)) * 2 + 15000) // 30000)
            AS DECIMAL(38,0)) * 0.01 AS pct_of_quota,
       CAST(max(CASE WHEN running_credits * 100 >= 150 * 110 THEN 110
                     WHEN running_credits * 100 >= 150 * 100 THEN 100
                     WHEN running_credits * 100 >= 150 * 90 THEN 90
                     WHEN running_credits * 100 >= 150 * 75 THEN 75 END) AS INTEGER) AS top_threshold
FROM running GROUP BY warehouse_name, usage_month
"""

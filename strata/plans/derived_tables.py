"""Refresh every derived table of both flows and keep a refresh log, listable by name prefix."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from strata.functions.numbers import utc_now
from strata.operators.refresh_log import refresh_history, write_logged
from strata.plans import fleet, sales
from strata.session import work_path
from strata.sources.tables import read_table


def refresh_all(spark: SparkSession, tables_dir: str, out_dir: str, log_table: str,
                now: dt.datetime | None = None) -> None:
    """Rebuild the truck-day, weekly alert and store-day tables under ``out_dir``.

    Each refresh is logged at ``now``, by default the time (UTC) at which it starts.
    """
    telemetry = read_table(spark, tables_dir, "truck_telemetry")
    daily_path = f"{out_dir}/dt_truck_daily_stats"
    write_logged(fleet.daily_stats(telemetry), "dt_truck_daily_stats", daily_path, log_table, now or utc_now())
    weekly = fleet.weekly_counts(spark.read.parquet(daily_path))
    write_logged(weekly, "dt_fleet_weekly_alerts", f"{out_dir}/dt_fleet_weekly_alerts", log_table, now or utc_now())
    write_logged(sales.store_daily(read_table(spark, tables_dir, "sales_landing")),
                 "store_daily_aggregates", f"{out_dir}/store_daily_aggregates", log_table, now or utc_now())


def run_refresh_history_log(spark: SparkSession, tables_dir: str, name_prefix: str = "dt_",
                            now: dt.datetime | None = None) -> DataFrame:
    """Refresh the derived tables and list the refreshes of those named ``name_prefix``..."""
    out = work_path(spark, "derived_tables")
    refresh_all(spark, tables_dir, out, f"{out}/_refresh_log", now)
    return refresh_history(spark, f"{out}/_refresh_log", name_prefix).select(
        "table_name", "refreshed_at", "rows_written")

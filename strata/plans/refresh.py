"""Keeping the rollups fresh: truck-day and weekly alert tables after a telemetry upsert, and the
store-day rollup as raw sales arrive.

Changed truck-days are taken from both the stored and the merged rows of the upserted events, and
recomputed from the merged table (an update can lower a maximum or move an average). Weekly counts
are recomputed only for the weeks of changed days, from the refreshed daily table, and kept
unfiltered, so a week whose counts fall to 0 drops out of the alert view. Store-days only grow
(raw sales are append-only), so their sums are combined with the new rows' sums.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.merge import changed_groups
from strata.operators.refresh import combine_additive, refresh_groups
from strata.plans import fleet, sales, telemetry
from strata.session import materialize
from strata.sources.tables import read_table


def with_report_date(flat: DataFrame) -> DataFrame:
    return flat.withColumn("report_date", F.to_date("event_timestamp"))


def refresh_truck_daily(daily: DataFrame, before: DataFrame, source: DataFrame,
                        upsert: Callable[[DataFrame, DataFrame], DataFrame]) -> tuple[DataFrame, DataFrame]:
    """``(new daily table, changed truck-day keys)`` for upserting ``source`` into ``before``.

    Only the batch's own events are merged (stored rows with a batch id, plus new ids), and only the
    truck-days they touch are re-aggregated, from the untouched stored rows of those days plus the
    merged rows; the rest of the flat table is streamed past the batch keys, never rebuilt.
    """
    keys = source.select("event_id").distinct()
    # Stored, because every later step would find and merge them anew, with the sorts of all these joins in one task.
    touched_before = materialize(before.join(keys, "event_id", "left_semi"))
    touched_after = materialize(upsert(touched_before, source))
    # Changed days come from the stored and the merged rows; they feed both the removal and the
    # recompute, so they are stored once (they are few).
    changed = materialize(changed_groups(touched_before, touched_after, keys, ["event_id"],
                                         [F.col("truck_id"), F.to_date("event_timestamp").alias("report_date")]))
    untouched = with_report_date(before).join(keys, "event_id", "left_anti")
    day_rows = untouched.unionByName(with_report_date(touched_after).select(*untouched.columns))
    refreshed = refresh_groups(daily, changed, fleet.DAILY_KEYS, day_rows,
                               lambda rows: fleet.daily_stats(rows.drop("report_date")))
    return refreshed, changed


def refresh_weekly(weekly: DataFrame, daily: DataFrame, changed_days: DataFrame) -> DataFrame:
    """Recompute the weekly counts of the weeks that contain a changed day."""
    changed_weeks = changed_days.select("truck_id", fleet.week_start(F.col("report_date")).alias("report_week"))
    source = daily.withColumn("report_week", fleet.week_start(F.col("report_date")))
    return refresh_groups(weekly, changed_weeks, fleet.WEEKLY_KEYS, source,
                          lambda rows: fleet.weekly_counts(rows.drop("report_week")))


def refresh_fleet_rollups(daily: DataFrame, weekly: DataFrame, before: DataFrame, source: DataFrame,
                          upsert: Callable[[DataFrame, DataFrame], DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Daily first, then weekly from the refreshed daily rows; returns both new tables."""
    new_daily, changed = refresh_truck_daily(daily, before, source, upsert)
    return new_daily, refresh_weekly(weekly, new_daily, changed)


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    before = read_table(spark, tables_dir, "truck_telemetry")
    return before, telemetry.accepted_batch(spark, tables_dir)


def run_truck_daily_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The truck-day table after one upsert of the arriving telemetry, refreshed incrementally."""
    before, source = _inputs(spark, tables_dir)
    daily = materialize(fleet.daily_stats(before))
    return refresh_truck_daily(daily, before, source, telemetry.upsert_telemetry)[0]


def run_fleet_rollups_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weekly alerts after one upsert, with daily and weekly tables refreshed incrementally."""
    before, source = _inputs(spark, tables_dir)
    daily = materialize(fleet.daily_stats(before))
    weekly = materialize(fleet.weekly_counts(daily))
    _, new_weekly = refresh_fleet_rollups(daily, weekly, before, source, telemetry.upsert_telemetry)
    return fleet.alerting_weeks(new_weekly).select(*fleet.WEEKLY_COLUMNS)

"""Overheating spells: runs of days on which a truck overheated, with the faults it logged meanwhile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.plans import fleet
from strata.plans.truck_faults import logged_faults
from strata.sources.tables import read_table

SPELL = ["truck_id", "spell"]


def spells(daily: DataFrame, logs: DataFrame) -> DataFrame:
    """One row per longest run of overheating days of a truck on consecutive dates, also across weeks and months.

    ``at_risk`` tells whether one of its weeks is at risk as a whole. Faults of a spell's days are counted, and the most
    frequent signature is named (the first in code-point order on a tie). Days without truck or date are left out.
    """
    hot = daily.where(F.col("max_temp_recorded") > fleet.ENGINE_TEMP_LIMIT).where("truck_id IS NOT NULL AND report_date IS NOT NULL")
    place = F.row_number().over(Window.partitionBy("truck_id").orderBy("report_date"))
    in_week = F.count("*").over(Window.partitionBy("truck_id", fleet.week_start(F.col("report_date"))))
    # Consecutive dates minus consecutive places give the same date, which names the spell.
    days = hot.select("truck_id", "report_date", "max_temp_recorded", F.date_sub("report_date", place).alias("spell"), (in_week > fleet.AT_RISK_MIN_DAYS).alias("at_risk"))
    found = days.groupBy(*SPELL).agg(
        F.min("report_date").alias("first_day"), F.max("report_date").alias("last_day"), F.count("*").alias("days"),
        F.max("max_temp_recorded").alias("max_temp"), F.max("at_risk").alias("at_risk"))
    faults = logged_faults(logs).groupBy("truck_id", F.to_date("logged_at").alias("report_date"), "signature").agg(F.count("*").alias("n"))
    logged = faults.join(days.select(*SPELL, "report_date"), ["truck_id", "report_date"]).groupBy(*SPELL, "signature").agg(F.sum("n").alias("n"))
    logged = logged.groupBy(*SPELL).agg(F.sum("n").alias("faults"), F.min_by("signature", F.struct(-F.col("n"), "signature")).alias("main_signature"))
    return found.join(logged, SPELL, "left").select(
        "truck_id", "first_day", "last_day", "days", "max_temp", "at_risk", F.coalesce("faults", F.lit(0)).alias("faults"), "main_signature")


def run_overheating_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overheating spells of all trucks."""
    return spells(fleet.daily_stats(read_table(spark, tables_dir, "truck_telemetry")), read_table(spark, tables_dir, "truck_logs"))

"""Truck faults in context: what a truck last reported before a fault was logged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.signature import UNKNOWN_SIGNATURE, anomaly_signature
from strata.operators.as_of import with_last_earlier
from strata.sources.tables import read_table


def logged_faults(logs: DataFrame) -> DataFrame:
    """Log lines with a fault code: ``log_id, truck_id, logged_at, signature``."""
    found = logs.select("log_id", "truck_id", "logged_at", anomaly_signature(F.col("log_text")).alias("signature"))
    return found.where(F.col("signature") != UNKNOWN_SIGNATURE)


def fault_readings(logs: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Each fault with the time of the truck's last reading at or before it, and that moment's speed and engine temperature.

    Several readings of one moment count as one with the greatest values. Earlier moments don't fill in a missing value.
    """
    moments = telemetry.groupBy("truck_id", F.col("event_timestamp").alias("reading_at")).agg(F.max("speed_mph").alias("speed_mph"), F.max("engine_temp").alias("engine_temp"))
    found = with_last_earlier(logged_faults(logs), moments, "truck_id", "logged_at", "reading_at", "reading")
    return found.select("log_id", "truck_id", "logged_at", "signature", "reading.reading_at", "reading.speed_mph", "reading.engine_temp")


def run_truck_fault_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every logged fault with the truck's last readings before it."""
    return fault_readings(read_table(spark, tables_dir, "truck_logs"), read_table(spark, tables_dir, "truck_telemetry"))

"""Fleet flow: truck-day statistics, weekly speeding and overheating alerts, recall and partner reports.

Telemetry rows carry ``truck_id``, ``speed_mph`` (whole numbers), ``engine_temp`` and
``event_timestamp``. Days and weeks are tumbling buckets made by grouping, so a late row simply
corrects its day and week when the rollups are refreshed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.registry import register_functions
from strata.functions.signature import anomaly_signature
from strata.session import work_path
from strata.sources.tables import publish_extract, read_table

# Alert thresholds: a day is speeding when its top speed is above 80 mph and overheating when its
# top engine temperature is above 220; a truck-week is at risk with more than 5 overheating days.
SPEED_LIMIT_MPH = 80
ENGINE_TEMP_LIMIT = 220
AT_RISK_MIN_DAYS = 5

# Receipts of the recall report.
RECALL_NONE_MESSAGE = "SUCCESS. No trucks require critical maintenance scoring right now."
RECALL_PREFIX = "SCORING COMPLETE. Trucks flagged for immediate recall: "

DAILY_KEYS = ["truck_id", "report_date"]
WEEKLY_KEYS = ["truck_id", "report_week"]
WEEKLY_COLUMNS = ["truck_id", "report_week", "days_over_speed_limit", "days_overheating"]


def daily_stats(telemetry: DataFrame) -> DataFrame:
    """One row per (truck_id, report_date): event count, top and mean speed and engine temperature.

    NULL truck ids and NULL dates form their own groups. The aggregate is partial on the map
    side, so a truck holding a large share of all rows shuffles only one row per task.
    """
    return (telemetry
            .groupBy("truck_id", F.to_date("event_timestamp").alias("report_date"))
            .agg(F.count(F.lit(1)).alias("total_events_logged"),
                 F.max("speed_mph").alias("max_speed_recorded"),
                 F.avg("speed_mph").cast("double").alias("avg_speed"),
                 F.max("engine_temp").alias("max_temp_recorded"),
                 F.avg("engine_temp").cast("double").alias("avg_temp")))


def week_start(day: Column) -> Column:
    """The Monday on or before ``day`` (a date); NULL stays NULL."""
    return F.trunc(day, "week")


def weekly_counts(daily: DataFrame, speed_limit: int = SPEED_LIMIT_MPH,
                  temp_limit: float = ENGINE_TEMP_LIMIT) -> DataFrame:
    """Per (truck_id, report_week): the number of days whose maximum speed or temperature exceeded
    its limit (strictly). A day with a NULL maximum counts as 0. Unfiltered, so that a week
    whose counts drop to 0 can be retracted downstream."""
    return (daily
            .groupBy("truck_id", week_start(F.col("report_date")).alias("report_week"))
            .agg(F.count_if(F.col("max_speed_recorded") > speed_limit).alias("days_over_speed_limit"),
                 F.count_if(F.col("max_temp_recorded") > temp_limit).alias("days_overheating")))


def alerting_weeks(weekly: DataFrame) -> DataFrame:
    """Truck-weeks where either day count is above 0 (applied on read of the weekly table)."""
    return weekly.where((F.col("days_over_speed_limit") > 0) | (F.col("days_overheating") > 0))


def at_risk_weeks(weekly: DataFrame, min_days: int = AT_RISK_MIN_DAYS) -> DataFrame:
    """Truck-weeks with more than ``min_days`` overheating days."""
    return weekly.where(F.col("days_overheating") > min_days).select(*WEEKLY_COLUMNS)


def partner_view(weekly: DataFrame) -> DataFrame:
    """What the maintenance partner may see: weeks with overheating days, four columns only."""
    return weekly.where(F.col("days_overheating") > 0).select(*WEEKLY_COLUMNS)


def recall_receipt(at_risk: DataFrame) -> DataFrame:
    """One-row receipt listing the truck of every at-risk week, ascending, NULL written ``None``.

    Weeks are first counted per truck, so what reaches the single final row is one entry per
    distinct truck, not one per week; the entries are expanded back into the sorted list there.
    """
    per_truck = at_risk.groupBy("truck_id").agg(F.count(F.lit(1)).alias("weeks"))
    entries = F.sort_array(F.collect_list(F.struct(
        F.col("truck_id").isNull().alias("missing"), F.col("truck_id"), F.col("weeks"))))
    listed = F.array_join(
        F.transform(entries, lambda e: F.array_join(
            F.array_repeat(F.coalesce(e["truck_id"].cast("string"), F.lit("None")),
                           e["weeks"].cast("int")), ", ")),
        ", ")
    return per_truck.agg(
        F.when(F.count(F.lit(1)) == 0, F.lit(RECALL_NONE_MESSAGE))
        .otherwise(F.concat(F.lit(RECALL_PREFIX + "["), listed, F.lit("]")))
        .alias("message"))


# ---------------------------------------------------------------------------------------------
# Jobs over stored tables
# ---------------------------------------------------------------------------------------------

def _weekly_from_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weekly_counts(daily_stats(read_table(spark, tables_dir, "truck_telemetry")))


def run_truck_daily_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Truck-day rollup of the flat telemetry table."""
    return daily_stats(read_table(spark, tables_dir, "truck_telemetry"))


def run_fleet_weekly_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Truck-weeks with speeding or overheating days."""
    return alerting_weeks(_weekly_from_store(spark, tables_dir)).select(*WEEKLY_COLUMNS)


def run_at_risk_truck_weeks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Truck-weeks with more than five overheating days."""
    return at_risk_weeks(_weekly_from_store(spark, tables_dir))


def run_fleet_recall_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-line recall receipt over the at-risk weeks."""
    return recall_receipt(run_at_risk_truck_weeks(spark, tables_dir))


def run_partner_fleet_extract(spark: SparkSession, tables_dir: str,
                              extract_path: str | None = None) -> DataFrame:
    """Publish the weeks with overheating days for the maintenance partner as a separate Parquet
    copy holding only those rows and the four shared columns, and return a scan of the copy.

    Without ``extract_path`` the copy goes to a fresh folder under the checkpoint folder.
    """
    weekly = _weekly_from_store(spark, tables_dir)
    path = extract_path or work_path(spark, "partner_fleet_extract")
    return publish_extract(weekly, WEEKLY_COLUMNS, F.col("days_overheating") > 0, path)


def run_truck_log_signatures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Anomaly signature per truck log line, through the SQL-callable ``anomaly_signature``."""
    register_functions(spark)
    return read_table(spark, tables_dir, "truck_logs").select(
        "log_id", "truck_id", F.expr("anomaly_signature(log_text)").alias("signature"))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating what the jobs above return; the tests compare with it.
# ---------------------------------------------------------------------------------------------

TRUCK_DAILY_STATS_SQL = """
SELECT truck_id, CAST(event_timestamp AS DATE) AS report_date,
       CAST(count(*) AS BIGINT) AS total_events_logged,
       max(speed_mph) AS max_speed_recorded,
       CAST(avg(speed_mph) AS DOUBLE) AS avg_speed,
       max(engine_temp) AS max_temp_recorded,
       CAST(avg(engine_temp) AS DOUBLE) AS avg_temp
FROM truck_telemetry
GROUP BY 1, 2
"""

_WEEKLY_COUNTS_SQL = """
WITH daily AS (
  SELECT truck_id, CAST(event_timestamp AS DATE) AS report_date,
         max(speed_mph) AS max_speed_recorded, max(engine_temp) AS max_temp_recorded
  FROM truck_telemetry GROUP BY 1, 2),
weekly AS (
  SELECT truck_id, CAST(date_trunc('week', report_date) AS DATE) AS report_week,
         CAST(count(*) FILTER (WHERE max_speed_recorded > 80) AS BIGINT) AS days_over_speed_limit,
         CAST(count(*) FILTER (WHERE max_temp_recorded > 220) AS BIGINT) AS days_overheating
  FROM daily GROUP BY 1, 2)
"""

FLEET_WEEKLY_ALERTS_SQL = _WEEKLY_COUNTS_SQL + """
SELECT * FROM weekly WHERE days_over_speed_limit > 0 OR days_overheating > 0
"""

AT_RISK_TRUCK_WEEKS_SQL = _WEEKLY_COUNTS_SQL + """
SELECT * FROM weekly WHERE days_overheating > 5
"""

PARTNER_FLEET_EXTRACT_SQL = _WEEKLY_COUNTS_SQL + """
SELECT * FROM weekly WHERE days_overheating > 0
"""

FLEET_RECALL_REPORT_SQL = _WEEKLY_COUNTS_SQL + """
SELECT CASE WHEN count(*) = 0
            THEN 'SUCCESS. No trucks require critical maintenance scoring right now.'
            ELSE 'SCORING COMPLETE. Trucks flagged for immediate recall: [' ||
                 string_agg(coalesce(CAST(truck_id AS VARCHAR), 'None'), ', '
                            ORDER BY truck_id ASC NULLS LAST) || ']' END AS message
FROM weekly WHERE days_overheating > 5
"""


def run_at_risk_truck_scoring(spark: SparkSession, tables_dir: str, model_factory=None) -> DataFrame:
    """At-risk truck-weeks with one maintenance score each, from ``model_factory`` (a callable that
    builds the model once per task; by default a transparent overheating-share rule)."""
    from strata.operators.scoring import OverheatShareModel, score_batches

    return score_batches(run_at_risk_truck_weeks(spark, tables_dir),
                         ["days_over_speed_limit", "days_overheating"],
                         model_factory or OverheatShareModel, "maintenance_score")


def week_signature_features(logs: DataFrame) -> DataFrame:
    """Per (truck_id, report_week) of the log lines: lines logged, lines carrying an error code,
    distinct signatures, and the most frequent signature (ties to the alphabetically first).

    Lines are first counted per (truck, week, signature), a partial aggregate, so a truck with a
    large share of the logs sends one row per task and signature into the shuffle.
    """
    signed = logs.select("truck_id", week_start(F.to_date("logged_at")).alias("report_week"),
                         anomaly_signature(F.col("log_text")).alias("signature"))
    per_signature = signed.groupBy("truck_id", "report_week", "signature").agg(F.count(F.lit(1)).alias("n"))
    coded = F.col("signature") != F.lit("UNKNOWN")
    return per_signature.groupBy("truck_id", "report_week").agg(
        F.sum("n").alias("log_lines"),
        F.coalesce(F.sum(F.when(coded, F.col("n"))), F.lit(0)).cast("long").alias("coded_lines"),
        F.count_if(coded).alias("distinct_signatures"),
        F.min_by(F.when(coded, F.col("signature")),
                 F.when(coded, F.struct(-F.col("n"), F.col("signature")))).alias("top_signature"))


def run_truck_week_signatures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly speeding and overheating day counts of every truck-week, with the log signature
    features of the same week (zero lines when the truck logged nothing that week): the inputs a
    maintenance model scores."""
    weekly = _weekly_from_store(spark, tables_dir)
    features = week_signature_features(read_table(spark, tables_dir, "truck_logs")).alias("f")
    joined = weekly.alias("w").join(
        features, (F.col("w.truck_id").eqNullSafe(F.col("f.truck_id")))
        & (F.col("w.report_week").eqNullSafe(F.col("f.report_week"))), "left")
    return joined.select("w.truck_id", "w.report_week", "w.days_over_speed_limit", "w.days_overheating",
                         F.coalesce("f.log_lines", F.lit(0)).alias("log_lines"),
                         F.coalesce("f.coded_lines", F.lit(0)).alias("coded_lines"),
                         F.coalesce("f.distinct_signatures", F.lit(0)).alias("distinct_signatures"),
                         F.col("f.top_signature"))

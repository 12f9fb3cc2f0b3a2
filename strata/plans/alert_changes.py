"""Which weekly fleet alerts newly arrived telemetry raised, changed or withdrew, date by date.

An upsert changes a truck-day's alert only by way of how many of its events are beyond a limit. So each arriving version
of an event is turned into what it adds to or takes from these counts. Their running sums over the arrival dates tell
when a day becomes or ceases to be a speeding or overheating day, and the running sums of that, per week, are the
alerts after each date. No state of the tables in between is built.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators.merge import first_per_key, last_per_key
from strata.plans import fleet, telemetry
from strata.session import work_path
from strata.sources.files import arrival_date
from strata.sources.tables import read_table

COUNTS = ["days_over_speed_limit", "days_overheating"]
BEYOND = ["speeding", "hot"]


def _beyond() -> list[Column]:
    """1 for an event beyond the speed and the temperature limit, 0 otherwise."""
    return [F.coalesce((F.col(c) > limit).cast("long"), F.lit(0)).alias(name)
            for name, c, limit in zip(BEYOND, ("speed_mph", "engine_temp"), (fleet.SPEED_LIMIT_MPH, fleet.ENGINE_TEMP_LIMIT))]


def _running(steps: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Per key and arrival date (NULL: from the start) the sums so far, and those before as ``previous_...``."""
    steps = steps.groupBy(*keys, "arrival_date").agg(*[F.sum(v).alias(v) for v in values])
    so_far = Window.partitionBy(*keys).orderBy(F.col("arrival_date").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    sums = steps.select(*keys, "arrival_date", *[F.sum(v).over(so_far).alias(v) for v in values], *[F.col(v).alias(f"__{v}") for v in values])
    return sums.select(*keys, "arrival_date", *values, *[(F.col(v) - F.col(f"__{v}")).alias(f"previous_{v}") for v in values])


def alert_changes(flat: DataFrame, arrived: DataFrame) -> DataFrame:
    """One row per arrival date and alert that differs after it.

    ``flat`` is stored telemetry; ``arrived`` holds accepted telemetry rows with their place of arrival and
    ``arrival_date``. Stored rows keep truck and time, a new id those of its first row.
    """
    day = [F.to_date("event_timestamp").alias("report_date")]
    versions = last_per_key(arrived.select("event_id", "arrival_date", *telemetry.ARRIVAL_ORDER, "speed_mph", "engine_temp"), ["event_id", "arrival_date"], telemetry.ARRIVAL_ORDER)
    in_order = Window.partitionBy("event_id").orderBy("arrival_date")
    versions = versions.select("event_id", "arrival_date", *_beyond())
    versions = versions.select("*", *[F.lag(b).over(in_order).alias(f"last_{b}") for b in BEYOND])

    stored = flat.select("event_id", "truck_id", *day, *[b.alias(f"start_{name}") for name, b in zip(BEYOND, _beyond())])
    new = first_per_key(arrived.select("event_id", *telemetry.ARRIVAL_ORDER, "truck_id", "event_timestamp"), ["event_id"], telemetry.ARRIVAL_ORDER)
    known = stored.select("event_id").join(new.select("event_id"), "event_id", "left_semi").distinct()
    new = new.join(known, "event_id", "left_anti").select("event_id", "truck_id", *day, *[F.lit(0).cast("long").alias(f"start_{b}") for b in BEYOND])
    changed = versions.join(stored.unionByName(new), "event_id").select(
        "truck_id", "report_date", "arrival_date", *[(F.col(b) - F.coalesce(f"last_{b}", f"start_{b}")).alias(b) for b in BEYOND])
    start = stored.select("truck_id", "report_date", F.lit(None).cast("date").alias("arrival_date"), *[F.col(f"start_{b}").alias(b) for b in BEYOND])

    days = _running(start.unionByName(changed), ["truck_id", "report_date"], BEYOND)
    flips = [((F.col(b) > 0).cast("long") - (F.col(f"previous_{b}") > 0).cast("long")).alias(c) for b, c in zip(BEYOND, COUNTS)]
    weeks = _running(days.select("truck_id", fleet.week_start(F.col("report_date")).alias("report_week"), "arrival_date", *flips), ["truck_id", "report_week"], COUNTS)
    before, after = (F.greatest(*[F.col(p + c) for c in COUNTS]) > 0 for p in ("previous_", ""))
    differs = F.col(COUNTS[0]).eqNullSafe(F.col(f"previous_{COUNTS[0]}")) & F.col(COUNTS[1]).eqNullSafe(F.col(f"previous_{COUNTS[1]}"))
    change = F.when(~before, "RAISED").when(~after, "WITHDRAWN").otherwise("CHANGED")
    return weeks.where(F.col("arrival_date").isNotNull() & ~differs).select(
        "arrival_date", "truck_id", "report_week", change.alias("change"), *COUNTS, *[f"previous_{c}" for c in COUNTS])


def run_fleet_alert_changes(spark: SparkSession, tables_dir: str, log_path: str | None = None) -> DataFrame:
    """Store the alert changes of all arriving telemetry as a log, one folder per arrival date, and return a scan of it.

    Writing a date again replaces its folder, so a repeated run leaves one copy. Files without a date in
    their path arrive with the earliest one. Without ``log_path`` the log goes under the checkpoint folder.
    """
    path = log_path or work_path(spark, "alert_changes")
    lines = read_table(spark, tables_dir, "telemetry_files").select("file_path", "line_no", "line")
    first = lines.agg(F.min(arrival_date(F.col("file_path")))).first()[0]
    arrived = telemetry.flattened(lines).withColumn("arrival_date", F.coalesce(arrival_date(F.col("file_path")), F.lit(first)))
    changes = alert_changes(read_table(spark, tables_dir, "truck_telemetry"), arrived)
    changes.hint("rebalance", "arrival_date").write.mode("overwrite").partitionBy("arrival_date").parquet(path)
    return spark.read.schema(changes.schema).parquet(path).select(*changes.columns)

"""A maintenance model: how many days will a truck overheat next week?

Features of a truck-week come from telemetry and logs up to its Sunday. The model is trained on the weeks before a
cut-off and stored, so that scoring jobs load it instead of training again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.plans import fleet
from strata.plans.truck_faults import logged_faults
from strata.session import work_path
from strata.sources.tables import read_table

KEYS = fleet.WEEKLY_KEYS
FEATURES = ["days_overheating", "days_over_speed_limit", "days_reported", "hottest", "mean_temp", "last_day_hot", "hot_before", "hot_in_month", "faults"]
SCORE_FROM = dt.date(2024, 2, 19)


def weekly_features(daily: DataFrame, logs: DataFrame) -> DataFrame:
    """One row per truck-week with the :data:`FEATURES` and ``actual``, the overheating days of the truck's following week.

    ``hot_before`` and ``hot_in_month`` are overheating days of the week before and of the four weeks up to this one.
    Truck-weeks without a truck or a date are left out. ``actual`` is NULL where the truck has no following week.
    """
    dated = daily.where("truck_id IS NOT NULL AND report_date IS NOT NULL").withColumn("report_week", fleet.week_start(F.col("report_date")))
    hot = F.col("max_temp_recorded") > fleet.ENGINE_TEMP_LIMIT
    more = dated.groupBy(*KEYS).agg(
        F.count("*").alias("days_reported"), F.max("max_temp_recorded").alias("hottest"), F.avg("avg_temp").alias("mean_temp"),
        F.max_by(F.coalesce(hot, F.lit(False)).cast("int"), "report_date").alias("last_day_hot"))
    faults = logged_faults(logs).groupBy("truck_id", fleet.week_start(F.to_date("logged_at")).alias("report_week")).agg(F.count("*").alias("faults"))
    weeks = fleet.weekly_counts(dated.drop("report_week")).join(more, KEYS).join(faults, KEYS, "left")

    number = F.datediff("report_week", F.lit(dt.date(1970, 1, 5))) / 7
    of_truck = Window.partitionBy("truck_id").orderBy(number)
    days = F.sum("days_overheating")
    return weeks.select(
        "*", days.over(of_truck.rangeBetween(1, 1)).alias("actual"), days.over(of_truck.rangeBetween(-1, -1)).alias("hot_before"),
        days.over(of_truck.rangeBetween(-3, 0)).alias("hot_in_month")).fillna(0, [f for f in FEATURES if f not in ("hottest", "mean_temp")])


def train(features: DataFrame, before: dt.date, model_path: str) -> None:
    """Fit a linear model to the weeks ``before`` a date whose following week is known, and store it.

    The fit is one distributed pass that sums products of features, whatever the number of rows. At least one such
    week is needed.
    """
    known = features.where((F.col("report_week") < F.lit(before)) & F.col("actual").isNotNull())
    steps = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), LinearRegression(labelCol="actual", regParam=0.01, solver="normal")])
    steps.fit(_filled(known)).write().overwrite().save(model_path)


def _filled(features: DataFrame) -> DataFrame:
    """Truck-weeks without any temperature count as cool."""
    return features.fillna(0.0, ["hottest", "mean_temp"])


def forecast(features: DataFrame, model_path: str) -> DataFrame:
    """``truck_id, report_week, predicted, actual`` from a stored model; predictions lie between 0 and 7 days."""
    scored = PipelineModel.load(model_path).transform(_filled(features))
    return scored.select(*KEYS, F.least(F.greatest("prediction", F.lit(0.0)), F.lit(7.0)).alias("predicted"), "actual")


def run_maintenance_forecast(spark: SparkSession, tables_dir: str, score_from: dt.date = SCORE_FROM, root: str | None = None) -> DataFrame:
    """Store the truck-week features and a model trained on the weeks before ``score_from``, and forecast the weeks from then on.

    Without ``root`` both go to a fresh folder under the checkpoint folder.
    """
    root = root or work_path(spark, "maintenance")
    daily = fleet.daily_stats(read_table(spark, tables_dir, "truck_telemetry"))
    weekly_features(daily, read_table(spark, tables_dir, "truck_logs")).write.mode("overwrite").parquet(f"{root}/features")
    features = spark.read.parquet(f"{root}/features")
    train(features, score_from, f"{root}/model")
    return forecast(features.where(F.col("report_week") >= F.lit(score_from)), f"{root}/model")

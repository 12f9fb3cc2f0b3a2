"""How the reported sales of a store-day changed as late and re-sent files arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.plans import sales
from strata.sources import csv
from strata.sources.files import arrival_date
from strata.sources.tables import read_table


def restated_days(lines: DataFrame) -> DataFrame:
    """One row per store-day and arrival date: the figures reported from then on, and the change in revenue.

    ``lines`` are numbered lines of sales files. Each date's arrivals are summed first, so the running sums go over one
    row per store-day and date. Files without a date in their path arrive with the earliest one.
    """
    taken = lines.where(csv.matches_file_pattern(F.col("file_path")))
    first = taken.agg(F.min(arrival_date(F.col("file_path")))).first()[0]
    good = csv.good_rows(csv.load_sales_lines(taken), ["file_path"])
    keys = ["store_id", F.to_date("transaction_date").alias("sales_date"), F.coalesce(arrival_date(F.col("file_path")), F.lit(first)).alias("arrival_date")]
    arrived = good.groupBy(*keys).agg(F.count("transaction_id").alias("txns"), F.sum("quantity").alias("units"), F.sum(F.col("quantity") * F.col("price")).alias("revenue"))
    in_order = Window.partitionBy(*sales.DAILY_KEYS).orderBy("arrival_date")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    figures = arrived.select(
        *sales.DAILY_KEYS, "arrival_date", (F.row_number().over(in_order) - 1).cast("long").alias("restatement"), F.sum("txns").over(so_far).alias("daily_txn_count"),
        F.sum("units").over(so_far).alias("daily_units_sold"), F.sum("revenue").over(so_far).cast("decimal(38,2)").alias("daily_revenue"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(38,2)").alias("revenue_change"))
    return figures


def run_store_day_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restatements of all store-days by the arriving sales files."""
    return restated_days(read_table(spark, tables_dir, "sales_files").select("file_path", "line_no", "line"))

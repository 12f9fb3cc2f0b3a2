"""Sales per region, by the region that a store belonged to when it sold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.as_of import with_last_earlier
from strata.plans import stores
from strata.sources.tables import read_table


def regional_daily(sales: DataFrame, versions: DataFrame) -> DataFrame:
    """One row per region and calendar day: selling stores, transactions, units and exact revenue.

    ``versions`` is the type 2 history of stores; a sale counts in the version valid at its time, so a store that
    moves keeps its earlier sales where they were. Regions compare without surrounding spaces and in upper
    case. Sales without a store, a time, a version or a region form the group NULL, so that all regions together
    hold what the store-day rollup holds.
    """
    region = F.nullif(F.upper(F.trim("region")), F.lit(""))
    placed = with_last_earlier(sales.select("transaction_id", "store_id", "quantity", "price", "transaction_date"),
                               versions.select("store_id", "valid_from", region.alias("region")), "store_id", "transaction_date", "valid_from", "version")
    return placed.groupBy(F.col("version.region").alias("region"), F.to_date("transaction_date").alias("sales_date")).agg(
        F.count_distinct("store_id").alias("stores"),
        F.count("transaction_id").alias("daily_txn_count"),
        F.sum("quantity").alias("daily_units_sold"),
        F.sum(F.col("quantity") * F.col("price")).cast("decimal(38,2)").alias("daily_revenue"))


def run_regional_daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily sales per region over all raw sales."""
    return regional_daily(read_table(spark, tables_dir, "sales_landing"), stores.store_history(read_table(spark, tables_dir, "store_changes")))


REGIONAL_DAILY_SALES_SQL = "WITH versions_of AS (" + stores.STORE_HISTORY_SCD2_SQL + """)
SELECT nullif(upper(trim(v.region)), '') AS region, CAST(s.transaction_date AS DATE) AS sales_date,
       count(DISTINCT s.store_id) AS stores, count(s.transaction_id) AS daily_txn_count,
       CAST(sum(s.quantity) AS BIGINT) AS daily_units_sold, CAST(sum(s.quantity * s.price) AS DECIMAL(38,2)) AS daily_revenue
FROM sales_landing s LEFT JOIN versions_of v
  ON v.store_id = s.store_id AND v.valid_from <= s.transaction_date AND (v.valid_to IS NULL OR s.transaction_date < v.valid_to)
GROUP BY ALL
"""

"""Sales flow: store-day rollup, revenue tiers, top-store reports and the store row policy.

The rollup reads raw sales, not the merged history, so a re-sent transaction counts each time it
arrives; revenue is exact decimal arithmetic throughout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.registry import register_functions
from strata.functions.revenue import revenue_tier
from strata.operators.governance import store_row_policy
from strata.sources.tables import read_table

# A store-day is "high revenue" above 10,000; reports keep at most 100 such rows by default.
HIGH_REVENUE_THRESHOLD = 10000
DEFAULT_MAX_RECORDS = 100
# Receipts of the store performance report.
REPORT_NONE_MESSAGE = "No highly performing stores found today."
REPORT_PREFIX = "Execution success. Top Store ID: "
# Role the store jobs run as unless told otherwise.
DEFAULT_STORE_ROLE = "STORE_MGR_R02"

DAILY_KEYS = ["store_id", "sales_date"]
DAILY_COLUMNS = ["store_id", "sales_date", "daily_txn_count", "daily_units_sold", "daily_revenue"]


def store_daily(sales: DataFrame) -> DataFrame:
    """One row per (store_id, sales_date): non-NULL transaction ids, units sold and exact revenue.

    NULL stores and dates form their own groups; a line with a NULL quantity or price adds nothing
    to revenue. Partial aggregation before the shuffle keeps a hot store's share to one row per task.
    """
    return (sales
            .groupBy("store_id", F.to_date("transaction_date").alias("sales_date"))
            .agg(F.count("transaction_id").alias("daily_txn_count"),
                 F.sum("quantity").alias("daily_units_sold"),
                 F.sum(F.col("quantity") * F.col("price")).cast("decimal(38,2)").alias("daily_revenue")))


def with_revenue_tier(daily: DataFrame) -> DataFrame:
    """Add ``revenue_tier`` to a rollup."""
    return daily.withColumn("revenue_tier", revenue_tier(F.col("daily_revenue")))


def high_revenue_days(daily: DataFrame, threshold: int = HIGH_REVENUE_THRESHOLD) -> DataFrame:
    """Store-days whose revenue is strictly above ``threshold``."""
    return daily.where(F.col("daily_revenue") > threshold)


def _best_first():
    return [F.col("daily_revenue").desc_nulls_last(), F.col("store_id").asc_nulls_last(),
            F.col("sales_date").asc_nulls_last()]


def top_days(daily: DataFrame, max_records: int = DEFAULT_MAX_RECORDS) -> DataFrame:
    """The ``max_records`` best high-revenue store-days, ranked 1, 2, ... best first.

    ``orderBy().limit()`` plans as a distributed top-k (each task keeps its best ``max_records``);
    the ranks are then numbered inside one aggregate row of at most ``max_records`` entries, so no
    window ever gathers unbounded rows into one task.
    """
    best = high_revenue_days(daily).orderBy(*_best_first()).limit(max_records)
    entry = F.struct((-F.col("daily_revenue")).alias("neg_revenue"),
                     F.col("store_id").isNull().alias("no_store"), F.col("store_id"),
                     F.col("sales_date").isNull().alias("no_date"), F.col("sales_date"),
                     F.col("daily_revenue"))
    ranked = best.agg(F.sort_array(F.collect_list(entry)).alias("entries")).select(
        F.posexplode("entries").alias("pos", "e"))
    return ranked.select((F.col("pos") + 1).cast("int").alias("rank"), "e.store_id", "e.sales_date",
                         "e.daily_revenue")


def top_day(daily: DataFrame) -> DataFrame:
    """The store-day with the highest non-NULL revenue; ties to the smallest store, then earliest day."""
    return (daily.where(F.col("daily_revenue").isNotNull())
            .orderBy(*_best_first()).limit(1)
            .select("store_id", "sales_date", "daily_revenue"))


def performance_receipt(daily_visible: DataFrame, max_records: int = DEFAULT_MAX_RECORDS) -> DataFrame:
    """One-row receipt naming the top high-revenue store-day among the first ``max_records``.

    A global aggregate over at most one row: it yields exactly one row even on empty input, and
    only that row leaves the executors.
    """
    best = high_revenue_days(daily_visible).orderBy(*_best_first()).limit(min(max_records, 1))
    text = F.concat(F.lit(REPORT_PREFIX), F.coalesce(F.col("store_id").cast("string"), F.lit("None")),
                    F.lit(" with Revenue: "), F.col("daily_revenue").cast("decimal(38,2)").cast("string"))
    return best.agg(F.coalesce(F.first(text, ignorenulls=True), F.lit(REPORT_NONE_MESSAGE)).alias("message"))


def tier_mix(daily: DataFrame) -> DataFrame:
    """Store-days and revenue per revenue tier."""
    return (with_revenue_tier(daily).groupBy("revenue_tier")
            .agg(F.count(F.lit(1)).alias("store_days"),
                 F.sum("daily_revenue").cast("decimal(38,2)").alias("total_revenue")))


# ---------------------------------------------------------------------------------------------
# Jobs over stored tables
# ---------------------------------------------------------------------------------------------

def _daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_daily(read_table(spark, tables_dir, "sales_landing"))


def _visible_daily(spark: SparkSession, tables_dir: str, role: str | None) -> DataFrame:
    return store_row_policy(_daily(spark, tables_dir), read_table(spark, tables_dir, "store_managers"), role)


def run_store_daily_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store-day rollup of raw sales."""
    return _daily(spark, tables_dir)


def run_store_revenue_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every store-day with its revenue tier, through the SQL-callable ``classify_revenue``."""
    register_functions(spark)
    return _daily(spark, tables_dir).select(
        "store_id", "sales_date", "daily_revenue", F.expr("classify_revenue(daily_revenue)").alias("revenue_tier"))


def run_high_revenue_store_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store-days with revenue above 10,000."""
    return high_revenue_days(_daily(spark, tables_dir))


def run_top_store_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The single best store-day."""
    return top_day(_daily(spark, tables_dir))


def run_top_store_days(spark: SparkSession, tables_dir: str,
                       max_records: int = DEFAULT_MAX_RECORDS) -> DataFrame:
    """The ranked best high-revenue store-days."""
    return top_days(_daily(spark, tables_dir), max_records)


def run_store_daily_for_role(spark: SparkSession, tables_dir: str,
                             role: str | None = DEFAULT_STORE_ROLE) -> DataFrame:
    """The store-days ``role`` may see."""
    return _visible_daily(spark, tables_dir, role)


def run_store_performance_report(spark: SparkSession, tables_dir: str,
                                 role: str | None = DEFAULT_STORE_ROLE,
                                 max_records: int = DEFAULT_MAX_RECORDS) -> DataFrame:
    """The one-line top-store receipt for ``role``."""
    return performance_receipt(_visible_daily(spark, tables_dir, role), max_records)


def run_governed_store_tiers(spark: SparkSession, tables_dir: str,
                             role: str | None = DEFAULT_STORE_ROLE) -> DataFrame:
    """Tier mix of the store-days ``role`` may see."""
    return tier_mix(_visible_daily(spark, tables_dir, role))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating what the jobs above return; the tests compare with it.
# ---------------------------------------------------------------------------------------------

_ROLLUP_SQL = """
WITH daily AS (
  SELECT store_id, CAST(transaction_date AS DATE) AS sales_date,
         CAST(count(transaction_id) AS BIGINT) AS daily_txn_count,
         CAST(sum(quantity) AS BIGINT) AS daily_units_sold,
         CAST(sum(quantity * price) AS DECIMAL(38,2)) AS daily_revenue
  FROM sales_landing GROUP BY 1, 2),
tiered AS (
  SELECT *, CASE WHEN daily_revenue IS NULL THEN 'UNKNOWN' WHEN daily_revenue < 1000 THEN 'LOW'
                 WHEN daily_revenue <= 5000 THEN 'MEDIUM' ELSE 'HIGH' END AS revenue_tier
  FROM daily),
visible AS (
  SELECT * FROM daily d
  WHERE EXISTS (SELECT 1 FROM store_managers m
                WHERE m.store_id = d.store_id AND m.manager_role_name = 'STORE_MGR_R02'))
"""

STORE_DAILY_ROLLUP_SQL = _ROLLUP_SQL + "SELECT * FROM daily"

STORE_REVENUE_TIERS_SQL = _ROLLUP_SQL + \
    "SELECT store_id, sales_date, daily_revenue, revenue_tier FROM tiered"

HIGH_REVENUE_STORE_DAYS_SQL = _ROLLUP_SQL + "SELECT * FROM daily WHERE daily_revenue > 10000"

TOP_STORE_DAY_SQL = _ROLLUP_SQL + """
SELECT store_id, sales_date, daily_revenue FROM daily WHERE daily_revenue IS NOT NULL
ORDER BY daily_revenue DESC, store_id ASC NULLS LAST, sales_date ASC NULLS LAST LIMIT 1
"""

TOP_STORE_DAYS_SQL = _ROLLUP_SQL + """
SELECT CAST(row_number() OVER (ORDER BY daily_revenue DESC, store_id ASC NULLS LAST,
                                        sales_date ASC NULLS LAST) AS INTEGER) AS rank,
       store_id, sales_date, daily_revenue
FROM daily WHERE daily_revenue > 10000
QUALIFY rank <= 100
"""

STORE_DAILY_FOR_ROLE_SQL = _ROLLUP_SQL + "SELECT * FROM visible"

STORE_PERFORMANCE_REPORT_SQL = _ROLLUP_SQL + """
SELECT coalesce(max('Execution success. Top Store ID: ' || CAST(store_id AS VARCHAR) ||
                    ' with Revenue: ' || CAST(daily_revenue AS VARCHAR)),
                'No highly performing stores found today.') AS message
FROM (SELECT * FROM visible WHERE daily_revenue > 10000
      ORDER BY daily_revenue DESC, store_id ASC NULLS LAST, sales_date ASC NULLS LAST LIMIT 1)
"""

GOVERNED_STORE_TIERS_SQL = _ROLLUP_SQL + """
SELECT CASE WHEN daily_revenue IS NULL THEN 'UNKNOWN' WHEN daily_revenue < 1000 THEN 'LOW'
            WHEN daily_revenue <= 5000 THEN 'MEDIUM' ELSE 'HIGH' END AS revenue_tier,
       CAST(count(*) AS BIGINT) AS store_days,
       CAST(sum(daily_revenue) AS DECIMAL(38,2)) AS total_revenue
FROM visible GROUP BY 1
"""

"""Store dimension jobs over the store change log: current attributes, type 2 history, snapshot diffs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.numbers import wall_time
from strata.operators import history
from strata.sources.tables import read_table

KEY = "store_id"
TRACKED = ["store_name", "region", "store_format", "manager_role_name"]
TS, SEQ, CHANGE_ID = "changed_at", "change_seq", "change_id"

# Cut-offs of the two snapshots compared by the diff job.
OLD_SNAPSHOT_BEFORE = dt.datetime(2024, 2, 1)
NEW_SNAPSHOT_BEFORE = dt.datetime(2024, 3, 1)


def store_history(changes: DataFrame) -> DataFrame:
    """Type 2 history of store attributes."""
    return history.scd2_history(changes, KEY, TRACKED, TS, SEQ, CHANGE_ID)


def store_current(changes: DataFrame) -> DataFrame:
    """Current attributes of every store with changes."""
    return history.current_state(changes, KEY, TRACKED, TS, SEQ, CHANGE_ID)


def run_store_history_scd2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type 2 history of stores from the whole change log."""
    return store_history(read_table(spark, tables_dir, "store_changes"))


def run_store_current_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current store attributes."""
    return store_current(read_table(spark, tables_dir, "store_changes"))


def run_store_snapshot_diff(spark: SparkSession, tables_dir: str,
                            old_before: dt.datetime = OLD_SNAPSHOT_BEFORE,
                            new_before: dt.datetime = NEW_SNAPSHOT_BEFORE) -> DataFrame:
    """Inserts, updates and deletes between the store dimension as of two cut-offs."""
    changes = read_table(spark, tables_dir, "store_changes")
    old = store_current(changes.where(F.col(TS) < wall_time(old_before)))
    new = store_current(changes.where(F.col(TS) < wall_time(new_before)))
    return history.snapshot_diff(old, new, KEY, TRACKED)


# Reference SQL (DuckDB dialect); the tests compare the jobs above with it.
_EFFECTIVE_SQL = """
WITH dedup AS (SELECT DISTINCT * FROM store_changes),
eff AS (
  SELECT store_id, changed_at, arg_max_null(store_name, change_seq) AS store_name,
         arg_max_null(region, change_seq) AS region, arg_max_null(store_format, change_seq) AS store_format,
         arg_max_null(manager_role_name, change_seq) AS manager_role_name, max(change_seq) AS change_seq
  FROM dedup GROUP BY store_id, changed_at),
flagged AS (
  SELECT *, lag(store_name) OVER w AS p1, lag(region) OVER w AS p2, lag(store_format) OVER w AS p3,
         lag(manager_role_name) OVER w AS p4, row_number() OVER w AS rn
  FROM eff WINDOW w AS (PARTITION BY store_id ORDER BY changed_at, change_seq)),
versions AS (
  SELECT * FROM flagged
  WHERE rn = 1 OR store_name IS DISTINCT FROM p1 OR region IS DISTINCT FROM p2
     OR store_format IS DISTINCT FROM p3 OR manager_role_name IS DISTINCT FROM p4)
"""

STORE_HISTORY_SCD2_SQL = _EFFECTIVE_SQL + """
SELECT store_id, store_name, region, store_format, manager_role_name, changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY store_id ORDER BY changed_at) AS valid_to,
       lead(changed_at) OVER (PARTITION BY store_id ORDER BY changed_at) IS NULL AS is_current,
       change_seq
FROM versions
"""

STORE_CURRENT_DIMENSION_SQL = """
SELECT store_id, arg_max_null(store_name, (changed_at, change_seq)) AS store_name,
       arg_max_null(region, (changed_at, change_seq)) AS region,
       arg_max_null(store_format, (changed_at, change_seq)) AS store_format,
       arg_max_null(manager_role_name, (changed_at, change_seq)) AS manager_role_name,
       max(changed_at) AS changed_at, arg_max_null(change_seq, (changed_at, change_seq)) AS change_seq
FROM store_changes GROUP BY store_id
"""

STORE_SNAPSHOT_DIFF_SQL = """
WITH cur_old AS (
  SELECT store_id, arg_max_null(store_name, (changed_at, change_seq)) AS store_name,
         arg_max_null(region, (changed_at, change_seq)) AS region,
         arg_max_null(store_format, (changed_at, change_seq)) AS store_format,
         arg_max_null(manager_role_name, (changed_at, change_seq)) AS manager_role_name
  FROM store_changes WHERE changed_at < TIMESTAMP '2024-02-01 00:00:00' GROUP BY store_id),
cur_new AS (
  SELECT store_id, arg_max_null(store_name, (changed_at, change_seq)) AS store_name,
         arg_max_null(region, (changed_at, change_seq)) AS region,
         arg_max_null(store_format, (changed_at, change_seq)) AS store_format,
         arg_max_null(manager_role_name, (changed_at, change_seq)) AS manager_role_name
  FROM store_changes WHERE changed_at < TIMESTAMP '2024-03-01 00:00:00' GROUP BY store_id)
SELECT coalesce(n.store_id, o.store_id) AS store_id,
       CASE WHEN o.store_id IS NULL THEN 'INSERT' WHEN n.store_id IS NULL THEN 'DELETE' ELSE 'UPDATE' END
         AS change_type,
       CASE WHEN n.store_id IS NULL THEN o.store_name ELSE n.store_name END AS store_name,
       CASE WHEN n.store_id IS NULL THEN o.region ELSE n.region END AS region,
       CASE WHEN n.store_id IS NULL THEN o.store_format ELSE n.store_format END AS store_format,
       CASE WHEN n.store_id IS NULL THEN o.manager_role_name ELSE n.manager_role_name END
         AS manager_role_name
FROM cur_old o FULL OUTER JOIN cur_new n ON o.store_id = n.store_id
WHERE o.store_id IS NULL OR n.store_id IS NULL
   OR o.store_name IS DISTINCT FROM n.store_name OR o.region IS DISTINCT FROM n.region
   OR o.store_format IS DISTINCT FROM n.store_format
   OR o.manager_role_name IS DISTINCT FROM n.manager_role_name
"""

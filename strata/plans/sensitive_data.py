"""Search all text columns for personal data, to find columns that lack a sensitivity tag."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.governance import SENSITIVITY_TAG, column_tags
from strata.plans.governance import tagged_directory
from strata.sources.tables import read_table

# Social security numbers (nnn-nn-nnnn on their own) and email addresses.
PATTERNS = {
    "ssn": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
    "email": r"[A-Za-z0-9._%+-]@[A-Za-z0-9.-]+[.][A-Za-z]{2}",
}
STORED_TABLES = ["sales_files", "sales_landing", "sales_history", "store_managers", "store_changes", "telemetry_files", "truck_telemetry",
                 "truck_logs", "employees", "role_mapping", "warehouse_metering"]


def scan_columns(table: DataFrame, name: str) -> DataFrame:
    """``table_name, column_name, kind, rows_found, tag_value`` per text column of ``table`` that holds personal data.

    One pass counts the matching rows of all columns and kinds. The tag is read from the column's metadata.
    """
    tags = {column: value for column, tag, value in column_tags(table) if tag == SENSITIVITY_TAG}
    columns = [column for column, kind in table.dtypes if kind == "string"]
    found = [F.struct(F.lit(name).alias("table_name"), F.lit(column).alias("column_name"), F.lit(kind).alias("kind"),
                      F.count_if(F.col(column).rlike(pattern)).alias("rows_found"), F.lit(tags.get(column.lower())).cast("string").alias("tag_value"))
             for column in columns for kind, pattern in PATTERNS.items()]
    return table.agg(F.array(*found).alias("found")).select(F.inline("found")).where("rows_found > 0")


def run_sensitive_data_scan(spark: SparkSession, tables_dir: str, tables: list[str] = STORED_TABLES) -> DataFrame:
    """Text columns with personal data in all stored tables, and their sensitivity tags."""
    read = {name: read_table(spark, tables_dir, name) for name in tables}
    if "employees" in read:
        read["employees"] = tagged_directory(read["employees"])
    with_text = {name: table for name, table in read.items() if "string" in dict(table.dtypes).values()}
    return reduce(DataFrame.unionByName, [scan_columns(table, name) for name, table in with_text.items()])
